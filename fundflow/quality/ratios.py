"""Checks that the ratio's denominator comes from the correct previous report and that its net assets are plausible."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, struct, try_divide, unix_date

from fundflow.functions.numbers import divide, is_finite
from fundflow.operators.dedup import keep_unique_keys, keep_last
from fundflow.operators.joins import as_of_join
from fundflow.operators.rows import drop_missing
from fundflow.plans.panel import (
    filter_complete_lines,
    expected_assets,
    fund_date_window,
)
from fundflow.schemas import REPORT_KEY

RATIO_TOLERANCE = 1e-9
BREAK_TOLERANCE = 0.01


def find_stale_ratios(
    stored: DataFrame, tolerance: float = RATIO_TOLERANCE
) -> DataFrame:
    """Return stored ratios that differ from those recomputed from the stored amounts, e.g. after a partial reload.

    Duplicate (fund, date) keys are excluded, since there is no way to tell which row is authoritative.
    """
    unique_facts = keep_unique_keys(drop_missing(stored, REPORT_KEY), REPORT_KEY)
    compared = unique_facts.select(
        *REPORT_KEY,
        lag("dt_ref").over(fund_date_window()).alias("previous_date"),
        "pc_resg",
        try_divide("resg_dia", lag("vl_patrim_liq").over(fund_date_window())).alias(
            "expected_ratio"
        ),
    )
    actual = col("pc_resg")
    expected = col("expected_ratio")
    exceeds_tolerance = F.abs(actual - expected) > tolerance * greatest(
        F.abs(actual), F.abs(expected)
    )
    return compared.filter(is_finite(actual) & is_finite(expected) & exceeds_tolerance)


def compute_first_report_ratios(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute the ratio of each fund's earliest report, which a load drops, from the preceding stored net assets."""
    earliest_date_latest_seq = struct(-unix_date("dt_ref"), "seq")
    first_reports = keep_last(
        filter_complete_lines(lines), ["co_prd"], earliest_date_latest_seq
    ).select(*REPORT_KEY, "resg_dia")
    stored_assets = stored.groupBy("co_prd", col("dt_ref").alias("previous_date")).agg(
        F.max("vl_patrim_liq").alias("previous_assets")
    )
    joined = as_of_join(
        first_reports, stored_assets, "co_prd", "dt_ref", "previous_date", strict=True
    )
    return joined.withColumn("pc_resg", divide("resg_dia", "previous_assets"))


def find_out_of_order_reports(reports: DataFrame) -> DataFrame:
    """Return reports whose predecessor by arrival (used by backfill and export) differs from the one by date."""
    windows = {
        "date": fund_date_window(),
        "arrival": Window.partitionBy("co_prd").orderBy("seq"),
    }
    compared = reports.select(
        *REPORT_KEY,
        *(
            lag("dt_ref").over(window).alias(f"previous_by_{name}")
            for name, window in windows.items()
        ),
        *(
            lag("vl_patrim_liq").over(window).alias(f"assets_by_{name}")
            for name, window in windows.items()
        ),
    )
    return compared.filter(
        ~col("previous_by_date").eqNullSafe(col("previous_by_arrival"))
    )


def find_net_asset_breaks(
    reports: DataFrame, tolerance: float = BREAK_TOLERANCE
) -> DataFrame:
    """Return reports whose net assets do not reconcile with the repriced previous net assets plus the day's net flow.

    ``tolerance`` is the allowed difference, as a fraction of the previous net assets.
    """
    lag_sources = {
        "previous_date": "dt_ref",
        "previous_assets": "vl_patrim_liq",
        "previous_price": "vl_quota",
    }
    lagged = reports.withColumns(
        {
            name: lag(column).over(fund_date_window())
            for name, column in lag_sources.items()
        }
    )
    lagged = lagged.withColumn("expected_assets", expected_assets())
    previous_assets = col("previous_assets")
    previous_price = col("previous_price")
    exceeds_tolerance = (
        F.abs(col("vl_patrim_liq") - col("expected_assets"))
        > tolerance * previous_assets
    )
    return lagged.filter(
        (previous_assets > 0) & (previous_price > 0) & exceeds_tolerance
    ).select(*REPORT_KEY, "previous_date", "vl_patrim_liq", "expected_assets")
