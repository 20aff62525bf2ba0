"""Market-wide redemption analytics by day, administrator and class.

The number of funds per day, class or administrator grows with the market, so none of these groups is ever
collected into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bit_count,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
)

from fundflow.functions.dates import month_number
from fundflow.functions.numbers import is_finite
from fundflow.operators.joins import as_of_join, skew_join
from fundflow.operators.ordering import (
    exact_quantiles,
    top_per_group,
    with_descending_rank,
)
from fundflow.operators.rows import drop_missing
from fundflow.plans.panel import filter_positive_base, with_ratio
from fundflow.register.products import get_product_keys
from fundflow.register.snapshots import latest_entries, deduplicate_snapshots
from fundflow.schemas import REPORT_KEY
from fundflow.storage.scratch import materialize

TOP_FUNDS = 10
MIN_REPORTS_FOR_FIT = 20
THRESHOLD_QUANTILES = {"p75": 0.75, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile is at most 1 / accuracy of the month's ratio count.
_QUANTILE_ACCURACY = 5_000


def _weighted_ratio() -> Column:
    return F.sum("resg_dia") / F.sum("previous_assets")


def daily_market(reports: DataFrame) -> DataFrame:
    """Compute the daily asset-weighted market ratio and the exact median and 95th percentile of fund ratios."""
    ratios_df = materialize(
        filter_positive_base(reports).select(
            "dt_ref", "resg_dia", "previous_assets", "pc_resg"
        ),
        "ratios",
    )
    aggregates = [
        count("*").alias("funds"),
        F.sum("resg_dia").alias("total_resg"),
        _weighted_ratio().alias("market_ratio"),
    ]
    return exact_quantiles(
        ratios_df,
        ["dt_ref"],
        "pc_resg",
        {"median_ratio": 0.5, "p95_ratio": 0.95},
        also=aggregates,
    )


def daily_by_administrator(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the daily asset-weighted ratio per administrator, using the register as of each report date."""
    snapshots_df = deduplicate_snapshots(register).select(
        "co_prd", "snapshot_date", "admin"
    )
    joined_df = as_of_join(reports, snapshots_df, "co_prd", "dt_ref", "snapshot_date")
    return (
        filter_positive_base(joined_df)
        .groupBy("admin", "dt_ref")
        .agg(
            count("*").alias("funds"),
            F.sum("resg_dia").alias("total_resg"),
            F.sum("previous_assets").alias("total_base"),
            _weighted_ratio().alias("weighted_ratio"),
        )
    )


def monthly_rollup(facts: DataFrame, register: DataFrame) -> DataFrame:
    """Roll up stored redemptions by month, class and administrator, with subtotals.

    ``depth`` is the number of dimensions a row is grouped by. It distinguishes subtotal rows from groups
    with a null class or administrator.
    """
    dimensions = ["ref_month", "classe", "admin"]
    fund_months_df = (
        drop_missing(facts, ["dt_ref"])
        .groupBy("co_prd", month_number("dt_ref").alias("ref_month"))
        .agg(count("*").alias("rows"), F.sum("resg_dia").alias("redeemed"))
    )
    totals_df = (
        fund_months_df.join(latest_entries(register), "co_prd", "left")
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            F.sum("rows").alias("fact_rows"),
            count_distinct("co_prd").alias("funds"),
            F.sum("redeemed").alias("total_resg"),
        )
    )
    return totals_df.select("depth", *dimensions, "fact_rows", "funds", "total_resg")


def top_funds_per_day(
    reports: DataFrame, register: DataFrame, limit: int = TOP_FUNDS
) -> DataFrame:
    """Return the funds with the highest positive ratio each day, along with their latest registered name."""
    positive_ratios_df = with_ratio(reports).filter(col("pc_resg") > 0)
    top_df = top_per_group(
        positive_ratios_df, ["dt_ref"], [desc("pc_resg"), asc("co_prd")], limit, "place"
    )
    enriched_df = top_df.join(
        latest_entries(register).select("co_prd", "denom_social"), "co_prd", "left"
    )
    return enriched_df.select(
        "dt_ref", "place", "co_prd", "denom_social", "resg_dia", "pc_resg"
    )


def peer_ranks(facts: DataFrame, register: DataFrame, products: DataFrame) -> DataFrame:
    """Rank each fund that has a product against all funds in its class by daily ratio."""
    finite_df = drop_missing(facts, REPORT_KEY).filter(is_finite("pc_resg"))
    ratios_df = finite_df.groupBy(*REPORT_KEY).agg(F.max("pc_resg").alias("pc_resg"))
    funds_df = drop_missing(latest_entries(register), ["classe"]).select(
        "co_prd", "classe"
    )
    funds_df = funds_df.join(
        get_product_keys(products).withColumn("has_product", lit(True)),
        "co_prd",
        "left",
    )
    peers_df = materialize(ratios_df.join(funds_df, "co_prd"), "peers")

    group_cols = ["classe", "dt_ref"]
    stats_df = peers_df.groupBy(*group_cols).agg(
        count("*").alias("peer_count"), avg("pc_resg").alias("peer_mean")
    )
    ranked_df = with_descending_rank(
        peers_df, group_cols, "pc_resg", "peer_rank"
    ).filter("has_product")
    return skew_join(ranked_df, stats_df, group_cols).select(
        *REPORT_KEY, "classe", "pc_resg", "peer_count", "peer_rank", "peer_mean"
    )


def compute_market_sensitivities(
    reports: DataFrame, min_reports: int = MIN_REPORTS_FOR_FIT
) -> DataFrame:
    """Fit a least-squares regression of each fund's daily ratio on the market ratio."""
    ratios_df = materialize(
        filter_positive_base(reports).select(
            *REPORT_KEY, "resg_dia", "previous_assets", "pc_resg"
        ),
        "ratios",
    )
    market_df = ratios_df.groupBy("dt_ref").agg(_weighted_ratio().alias("market_ratio"))
    # One row per day, so the broadcast size is bounded by the calendar.
    regression_df = (
        ratios_df.join(broadcast(market_df), "dt_ref")
        .groupBy("co_prd")
        .agg(
            count("*").alias("report_count"),
            regr_slope("pc_resg", "market_ratio").alias("slope"),
            regr_intercept("pc_resg", "market_ratio").alias("intercept"),
            (F.min("market_ratio") < F.max("market_ratio")).alias("market_moved"),
        )
    )
    return regression_df.filter(
        (col("report_count") >= min_reports) & col("market_moved")
    ).drop("market_moved")


def monthly_thresholds(reports: DataFrame) -> DataFrame:
    """Compute approximate upper quantiles of the ratio per month, for setting alert thresholds."""
    approx_quantiles = percentile_approx(
        "pc_resg", list(THRESHOLD_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        drop_missing(with_ratio(reports), ["pc_resg"])
        .groupBy(month_number("dt_ref").alias("ref_month"))
        .agg(
            count("*").alias("ratio_count"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(THRESHOLD_QUANTILES)
            ),
        )
    )
