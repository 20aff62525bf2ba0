"""Business-day calendar operations on reports. Business days are Monday to Friday, excluding bank holidays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    floor,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    weekday,
    when,
)

from fundflow.functions.columns import ColumnOrName
from fundflow.functions.dates import date_literal, is_weekday
from fundflow.plans.panel import fund_date_window
from fundflow.schemas import REPORT_KEY

_REFERENCE_MONDAY = "2001-01-01"


def find_reporting_gaps(reports: DataFrame, holidays: DataFrame) -> DataFrame:
    """Find reports that follow unreported business days, meaning their ratio is based on stale net assets.

    Gaps are computed by subtracting weekday indices, so a centuries-long gap from a mistyped year adds no cost.
    """
    start_index = col("first")
    end_index = col("end")
    holiday_indices = col("closed")
    gaps_df = (
        reports.select(
            *REPORT_KEY, lag("dt_ref").over(fund_date_window()).alias("previous_date")
        )
        .withColumns(
            {
                "first": _weekday_index(date_add("previous_date", 1)),
                "end": _weekday_index("dt_ref"),
            }
        )
        .filter(start_index < end_index)
        .withColumn("closed", _holiday_weekday_indices(holidays))
        .withColumn(
            "closed",
            F.filter(holiday_indices, lambda x: x.between(start_index, end_index - 1)),
        )
    )
    leading_holidays = size(
        F.filter(holiday_indices, lambda x, i: x == start_index + i)
    )
    trailing_holidays = size(
        F.filter(
            holiday_indices, lambda x, i: x == end_index - size(holiday_indices) + i
        )
    )
    return gaps_df.filter(end_index - start_index > size(holiday_indices)).select(
        *REPORT_KEY,
        "previous_date",
        (end_index - start_index - size(holiday_indices)).alias("missing_days"),
        _weekday_index_to_date(start_index + leading_holidays).alias("first_missing"),
        _weekday_index_to_date(end_index - 1 - trailing_holidays).alias("last_missing"),
    )


def build_filled_panel(reports: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return one row per fund and business day, from the fund's first report to its last.

    Net assets are a balance, so they are forward-filled across gaps. Redemptions are a flow and are not filled.
    """
    cumulative_window = fund_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_df = reports.withColumns(
        {
            "net_assets": last("vl_patrim_liq", ignorenulls=True).over(
                cumulative_window
            ),
            "assets_date": F.max(
                when(col("vl_patrim_liq").isNotNull(), col("dt_ref"))
            ).over(cumulative_window),
            "next_date": lead("dt_ref").over(fund_date_window()),
        }
    )
    days_covered = coalesce(datediff("next_date", "dt_ref"), lit(1))
    is_reported = col("business_day") == col("dt_ref")
    return _explode_business_days(
        filled_df, col("dt_ref"), days_covered, holidays
    ).select(
        "co_prd",
        "business_day",
        is_reported.alias("reported"),
        when(is_reported, col("resg_dia")).alias("resg_dia"),
        "net_assets",
        "assets_date",
    )


def filter_business_days(reports: DataFrame, holidays: DataFrame) -> DataFrame:
    """Keep reports dated on business days and add ``business_day_no``, a consecutive business-day index."""
    day_index = col("business_day_no")
    holiday_indices = col("closed")
    return (
        reports.filter(is_weekday("dt_ref"))
        .withColumns(
            {
                "business_day_no": _weekday_index("dt_ref"),
                "closed": _holiday_weekday_indices(holidays),
            }
        )
        .filter(~array_contains(holiday_indices, day_index))
        .withColumn(
            "business_day_no",
            day_index - size(F.filter(holiday_indices, lambda x: x < day_index)),
        )
        .drop("closed")
    )


def _weekday_index(day: ColumnOrName) -> Column:
    """Return the date's offset in weekdays from the reference Monday. Weekends map to the following Monday."""
    return (
        floor(datediff(day, date_literal(_REFERENCE_MONDAY)) / 7) * 5
        + least(weekday(day), lit(5))
    ).cast("int")


def _weekday_index_to_date(index: Column) -> Column:
    return date_add(
        date_literal(_REFERENCE_MONDAY),
        (floor(index / 5) * 7 + pmod(index, lit(5))).cast("int"),
    )


def _holiday_weekday_indices(holidays: DataFrame) -> Column:
    """Return the sorted indices of holidays that fall on weekdays. The array size is bounded by the calendar."""
    return (
        holidays.filter(is_weekday("holiday"))
        .agg(sort_array(collect_set(_weekday_index("holiday"))))
        .scalar()
    )


def _explode_business_days(
    df: DataFrame, start_date: Column, num_days: Column, holidays: DataFrame
) -> DataFrame:
    """Explode each row into one per ``business_day`` in the ``num_days`` calendar days from ``start_date``."""
    exploded_df = df.withColumn("offset", explode(sequence(lit(0), num_days - 1)))
    weekdays_df = exploded_df.withColumn(
        "business_day", date_add(start_date, "offset")
    ).filter(is_weekday("business_day"))
    # Dates are deduplicated, so the broadcast size is bounded by the calendar.
    holiday_dates_df = holidays.select(col("holiday").alias("business_day")).distinct()
    return weekdays_df.join(broadcast(holiday_dates_df), "business_day", "left_anti")
