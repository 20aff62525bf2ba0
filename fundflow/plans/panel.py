"""Base panel data for analyses: one clean report per fund and date, consistent with the incremental load.

Deduplication runs before any window function, so a fund's window partition has at most one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, try_divide

from fundflow.functions.numbers import divide
from fundflow.operators.dedup import keep_last
from fundflow.operators.rows import drop_missing
from fundflow.plans.rules import with_report_key
from fundflow.schemas import REPORT_KEY


def fund_date_window() -> WindowSpec:
    """Return a window partitioned by fund and ordered by report date."""
    return Window.partitionBy("co_prd").orderBy("dt_ref")


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Add ``co_prd`` and ``dt_ref`` and keep the lines with a fund and a valid date. Does not deduplicate."""
    # Filter on the tax id rather than the key to allow predicate pushdown and avoid deriving the key twice.
    return drop_missing(with_report_key(lines), ["cnpj_fundo", "dt_ref"])


def deduplicate_reports(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest complete line for each combination of fund, date and ``within`` columns."""
    return keep_last(filter_complete_lines(lines), [*REPORT_KEY, *within])


def with_ratio(reports: DataFrame, *, infinite: bool = False) -> DataFrame:
    """Add ``previous_assets`` and the redemption ratio ``pc_resg``. Division by zero gives null unless ``infinite``."""
    ratio = (divide if infinite else try_divide)("resg_dia", "previous_assets")
    previous_assets = lag("vl_patrim_liq").over(fund_date_window())
    return reports.withColumn("previous_assets", previous_assets).withColumn(
        "pc_resg", ratio
    )


def expected_assets() -> Column:
    """Return the previous report's net assets revalued at the current share price, plus the day's net flow."""
    previous_assets, previous_price = (
        lag(name).over(fund_date_window()) for name in ("vl_patrim_liq", "vl_quota")
    )
    return (
        try_divide(previous_assets * col("vl_quota"), previous_price)
        + col("captc_dia")
        - col("resg_dia")
    )


def filter_positive_base(reports: DataFrame) -> DataFrame:
    """Add the ratio and keep reports eligible for asset weighting: non-null redemptions, positive previous assets."""
    return with_ratio(reports).filter(
        col("resg_dia").isNotNull() & (col("previous_assets") > 0)
    )
