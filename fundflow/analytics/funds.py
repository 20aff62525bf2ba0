"""Per-fund time series analysis of redemptions.

``reports`` is the panel returned by :func:`fundflow.plans.panel.deduplicate_reports`. Within each analysis, all
windows and aggregations share a single shuffle by fund.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lead,
    lit,
    max_by,
    row_number,
    stddev_samp,
    struct,
    unix_date,
)

from fundflow.functions.columns import sum_where
from fundflow.functions.dates import month_number
from fundflow.functions.keys import pad_key
from fundflow.functions.numbers import divide, is_finite
from fundflow.operators.clipping import clip_high_outliers
from fundflow.operators.joins import skew_join
from fundflow.plans.export import HISTORY_REPORTS
from fundflow.plans.panel import fund_date_window, with_ratio
from fundflow.schemas import REPORT_KEY

ROLLING_DAYS = 30
SPIKE_HISTORY = 60
SPIKE_MIN_HISTORY = 20
OUTLIER_DEVIATIONS = 3.0
MIN_STREAK_LENGTH = 3
MIN_RATIOS_FOR_LIMIT = 5


def _ratio_aggregates() -> dict[str, Column]:
    return {"mean_ratio": avg("pc_resg"), "max_ratio": F.max("pc_resg")}


def monthly_summary(reports: DataFrame) -> DataFrame:
    """Aggregate report count, redemptions, closing net assets and ratio statistics by fund and month."""
    return (
        with_ratio(reports)
        .groupBy("co_prd", month_number("dt_ref").alias("ref_month"))
        .agg(
            count("*").alias("report_count"),
            F.sum("resg_dia").alias("total_resg"),
            max_by("vl_patrim_liq", "dt_ref").alias("closing_assets"),
            *(expr.alias(name) for name, expr in _ratio_aggregates().items()),
        )
    )


def rolling_summary(reports: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Compute each fund's report count, redemptions and ratio statistics over a trailing calendar-day window."""
    window = (
        Window.partitionBy("co_prd")
        .orderBy(unix_date("dt_ref"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    aggregates = {
        "report_count": count("*"),
        "total_resg": F.sum("resg_dia"),
        **_ratio_aggregates(),
    }
    rolling_cols = [expr.over(window).alias(name) for name, expr in aggregates.items()]
    return with_ratio(reports).select(*REPORT_KEY, *rolling_cols)


def detect_spikes(
    reports: DataFrame,
    lookback: int = SPIKE_HISTORY,
    min_history: int = SPIKE_MIN_HISTORY,
    num_stddevs: float = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Find ratios more than ``num_stddevs`` standard deviations above the fund's trailing mean.

    Rows are skipped if their lookback window has fewer than ``min_history`` ratios or zero variance.
    """
    lookback_window = fund_date_window().rowsBetween(-lookback, -1)
    stats_df = (
        with_ratio(reports)
        .filter(col("pc_resg").isNotNull())
        .select(
            *REPORT_KEY,
            "pc_resg",
            count("*").over(lookback_window).alias("history_count"),
            avg("pc_resg").over(lookback_window).alias("history_mean"),
            stddev_samp("pc_resg").over(lookback_window).alias("history_sd"),
        )
    )
    has_history = (col("history_count") >= min_history) & (col("history_sd") > 0)
    is_spike = col("pc_resg") - col("history_mean") > num_stddevs * col("history_sd")
    return stats_df.filter(has_history & is_spike).drop("history_count")


def find_outflow_streaks(
    reports: DataFrame, min_reports: int = MIN_STREAK_LENGTH
) -> DataFrame:
    """Find streaks of consecutive reports in which a fund's redemptions exceed its subscriptions."""
    is_outflow = coalesce(col("resg_dia") > col("captc_dia"), lit(False))
    cumulative_window = fund_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged_df = reports.withColumns(
        {
            "breaks": count_if(~is_outflow).over(cumulative_window),
            "is_last": lead("dt_ref").over(fund_date_window()).isNull(),
        }
    )
    streaks_df = (
        flagged_df.filter(is_outflow)
        .groupBy("co_prd", "breaks")
        .agg(
            F.min("dt_ref").alias("first_date"),
            F.max("dt_ref").alias("last_date"),
            count("*").alias("report_count"),
            F.sum(col("resg_dia") - col("captc_dia")).alias("net_outflow"),
            bool_or("is_last").alias("ongoing"),
        )
    )
    return streaks_df.filter(col("report_count") >= min_reports).drop("breaks")


def compute_max_drawdowns(reports: DataFrame) -> DataFrame:
    """Compute each fund's maximum drawdown in net assets and its total redemptions from peak to trough.

    Only positive net assets are considered. Ties between peaks or drawdowns are broken by earliest date.
    """
    cumulative_window = fund_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Negate the amount so a single min() selects the largest amount and breaks ties by earliest date.
    peak = F.min(struct((-col("vl_patrim_liq")).alias("negated"), "dt_ref")).over(
        cumulative_window
    )
    drawdown = 1 - col("vl_patrim_liq") / -col("peak.negated")
    drawdown_struct = struct(
        -drawdown,
        col("dt_ref").alias("trough_date"),
        col("peak.dt_ref").alias("peak_date"),
        drawdown.alias("max_fall"),
    )
    drawdowns_df = (
        reports.filter(col("vl_patrim_liq") > 0)
        .withColumn("peak", peak)
        .withColumn(
            "deepest", F.min(drawdown_struct).over(Window.partitionBy("co_prd"))
        )
        .select(
            *REPORT_KEY,
            "resg_dia",
            "deepest.max_fall",
            "deepest.peak_date",
            "deepest.trough_date",
        )
    )
    in_drawdown = (col("dt_ref") > col("peak_date")) & (
        col("dt_ref") <= col("trough_date")
    )
    return drawdowns_df.groupBy("co_prd", "max_fall", "peak_date", "trough_date").agg(
        sum_where(in_drawdown, "resg_dia").alias("total_resg")
    )


def recent_reports_per_product(
    reports: DataFrame, products: DataFrame, limit: int = HISTORY_REPORTS
) -> DataFrame:
    """Return the latest reports and ratios for each product's fund. ``recency`` 1 is the most recent."""
    recency_window = Window.partitionBy("co_prd").orderBy(desc("dt_ref"))
    recent_df = reports.select(
        row_number().over(recency_window).alias("recency"),
        *REPORT_KEY,
        "vl_patrim_liq",
        "resg_dia",
        divide("resg_dia", lead("vl_patrim_liq").over(recency_window)).alias("pc_resg"),
    ).filter(col("recency") <= limit)
    product_keys_df = products.select("product_id", pad_key("co_prd").alias("co_prd"))
    return skew_join(product_keys_df, recent_df, ["co_prd"]).select(
        "product_id", *recent_df.columns
    )


def normal_ratio_limits(
    facts: DataFrame,
    num_stddevs: float = OUTLIER_DEVIATIONS,
    min_ratios: int = MIN_RATIOS_FOR_LIMIT,
) -> DataFrame:
    """Compute each fund's upper limit for normal positive ratios by sigma clipping until no outliers remain."""
    ratios_df = facts.filter(
        col("co_prd").isNotNull() & (col("pc_resg") > 0) & is_finite("pc_resg")
    )
    limits_df = clip_high_outliers(ratios_df, "co_prd", "pc_resg", num_stddevs)
    renamed_df = limits_df.withColumnsRenamed(
        {"value_count": "ratio_count", "passes": "rounds"}
    )
    return renamed_df.filter(col("ratio_count") >= min_ratios)
