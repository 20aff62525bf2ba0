"""Change tracking over captured lines. Each capture re-downloads two months of data, which exposes report revisions."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from fundflow.functions.dates import (
    truncate_to_day,
    published_through,
    refresh_start,
    time_literal,
)
from fundflow.operators.dedup import keep_last
from fundflow.operators.joins import skew_join
from fundflow.operators.sequences import detect_changes, build_timeline
from fundflow.plans.panel import deduplicate_reports, filter_complete_lines, with_ratio
from fundflow.schemas import RATIO_INPUT_COLUMNS, REPORT_KEY


def find_corrections(lines: DataFrame) -> DataFrame:
    """Return the reports ``added``, ``changed`` or ``withdrawn`` between consecutive captures.

    A report that only aged out of the two-month refresh window does not count as withdrawn.
    """
    snapshots = _join_timeline(
        deduplicate_reports(lines, within=["captured_at"]), lines
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "withdrawn")
        .otherwise("changed")
    )
    return (
        detect_changes(snapshots, REPORT_KEY, "captured_at", RATIO_INPUT_COLUMNS)
        .filter(col("dt_ref") >= refresh_start("captured_at"))
        .select(
            "captured_at",
            *REPORT_KEY,
            change_type.alias("change_type"),
            col("old.vl_patrim_liq").alias("old_assets"),
            col("new.vl_patrim_liq").alias("new_assets"),
            col("old.resg_dia").alias("old_resg"),
            col("new.resg_dia").alias("new_resg"),
        )
    )


def versions(lines: DataFrame) -> DataFrame:
    """Return every version of each report with its validity interval in capture time (SCD Type 2)."""
    report_window = Window.partitionBy(*REPORT_KEY).orderBy("captured_at")
    amounts = struct(*RATIO_INPUT_COLUMNS)
    snapshots = deduplicate_reports(lines, within=["captured_at"])
    return (
        snapshots.withColumn(
            "is_new", ~lag(amounts).over(report_window).eqNullSafe(amounts)
        )
        .filter("is_new")
        .select(
            *REPORT_KEY,
            row_number().over(report_window).alias("version_no"),
            col("captured_at").alias("known_from"),
            lead("captured_at").over(report_window).alias("known_until"),
            *RATIO_INPUT_COLUMNS,
        )
    )


def compute_reporting_delays(lines: DataFrame) -> DataFrame:
    """Compute each fund's reporting delay in days and its number of late reports.

    A report is late if it was missing from a capture that should have included it. Reports in the first capture
    are excluded, since their publication time is unknown.
    """
    first_seen = (
        filter_complete_lines(lines)
        .groupBy(*REPORT_KEY)
        .agg(F.min("captured_at").alias("captured_at"))
    )
    delay = datediff(truncate_to_day("captured_at"), "dt_ref")
    return (
        _join_timeline(first_seen, lines)
        .filter(col("previous_step").isNotNull())
        .groupBy("co_prd")
        .agg(
            count("*").alias("report_count"),
            count_if(col("dt_ref") <= published_through("previous_step")).alias(
                "late_reports"
            ),
            avg(delay).alias("mean_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def reports_as_of(lines: DataFrame, as_of: datetime.datetime | str) -> DataFrame:
    """Return a point-in-time view of the reports and ratios, excluding corrections captured after ``as_of``."""
    captured_lines = filter_complete_lines(
        lines.filter(col("captured_at") <= time_literal(as_of))
    )
    reports = keep_last(captured_lines, REPORT_KEY, struct("captured_at", "seq"))
    return with_ratio(reports, infinite=True).select(
        *REPORT_KEY, "captured_at", *RATIO_INPUT_COLUMNS, "pc_resg"
    )


def _join_timeline(df: DataFrame, lines: DataFrame) -> DataFrame:
    return skew_join(df, build_timeline(lines, "captured_at"), ["captured_at"])
