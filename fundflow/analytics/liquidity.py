"""Liquidity metrics: the share of net assets redeemed over daily, weekly, monthly and quarterly horizons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, when

from fundflow.analytics.business_days import filter_business_days
from fundflow.operators.ordering import exact_quantiles
from fundflow.operators.rows import drop_missing
from fundflow.register.snapshots import latest_entries
from fundflow.storage.scratch import materialize

# In business days.
HORIZONS = (1, 5, 21, 63)


def redeemed_shares(
    reports: DataFrame,
    register: DataFrame,
    holidays: DataFrame,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Compute the mean and exact 95th and 99th percentiles of the share redeemed, by fund class and horizon.

    A report with positive net assets starts a period if the fund reports redemptions on every following business
    day within the horizon. Periods overlap. A class is never collected into a single task, regardless of its size.
    """

    def build_period_struct(horizon: int) -> Column:
        forward_window = (
            Window.partitionBy("co_prd")
            .orderBy("business_day_no")
            .rangeBetween(1, horizon)
        )
        is_valid_period = (count("resg_dia").over(forward_window) == horizon) & (
            col("vl_patrim_liq") > 0
        )
        share = when(
            is_valid_period,
            F.sum("resg_dia").over(forward_window) / col("vl_patrim_liq"),
        )
        return struct(lit(horizon).alias("horizon"), share.alias("share"))

    periods_col = array(*map(build_period_struct, sorted(set(horizons)))).alias(
        "periods"
    )
    classes_df = latest_entries(register).select("co_prd", "classe")
    periods_df = (
        filter_business_days(reports, holidays)
        .select("co_prd", periods_col)
        .join(classes_df, "co_prd", "left")
    )
    shares_df = materialize(
        drop_missing(periods_df.select("classe", inline("periods")), ["share"]),
        "redeemed-shares",
    )
    aggregates = [count("*").alias("period_count"), avg("share").alias("mean_share")]
    return exact_quantiles(
        shares_df,
        ["classe", "horizon"],
        "share",
        {"p95_share": 0.95, "p99_share": 0.99},
        aggregates,
    )
