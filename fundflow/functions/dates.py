"""Expressions for report dates, listing timestamps and the publication calendar.

Timestamps are local and timezone-naive, so nothing here depends on the session time zone.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_sub,
    lit,
    lpad,
    month,
    raise_error,
    trunc,
    weekday,
    when,
    year,
)

from fundflow.functions.columns import ColumnOrName, as_column, matches

PUBLICATION_DELAY_DAYS = 2

_YEAR = "(?!0000)[0-9]{4}"
_DATE = _YEAR + "-[0-9]{1,2}-[0-9]{1,2}"
_MINUTE = _YEAR + "-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in exactly ``yyyy-M-d`` format, returning null if it is invalid."""
    return when(matches(text, _DATE), as_column(text).try_cast("date"))


def is_malformed_date(text: ColumnOrName) -> Column:
    """Check whether a string is non-null but not a valid date. Never returns null."""
    return as_column(text).isNotNull() & parse_date(text).isNull()


def parse_date_strict(text: ColumnOrName) -> Column:
    """Parse like :func:`parse_date`, but fail the job on malformed input. Null input still returns null."""
    parse_error = raise_error(concat(lit("malformed report date: "), as_column(text)))
    return when(as_column(text).isNotNull(), coalesce(parse_date(text), parse_error))


def parse_minute(text: ColumnOrName) -> Column:
    """Parse a timestamp in exactly ``yyyy-MM-dd HH:mm`` format, returning null if it is invalid."""
    return when(matches(text, _MINUTE), as_column(text).try_cast("timestamp_ntz"))


def date_literal(day: datetime.date | str) -> Column:
    """Create a date literal from a date or an ISO string."""
    return lit(str(day)).cast("date")


def time_literal(timestamp: datetime.datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime or an ISO string."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(timestamp).cast("date")


def month_number(day: ColumnOrName) -> Column:
    """Return the month of a date as the integer ``YYYYMM``."""
    return year(day) * 100 + month(day)


def month_number_of(day: datetime.date) -> int:
    """Return the equivalent of :func:`month_number` for a Python date."""
    return day.year * 100 + day.month


def month_text(day: ColumnOrName) -> Column:
    """Format a date as the six-character ``YYYYMM`` string used in file names."""
    return lpad(month_number(day).cast("string"), 6, "0")


def previous_month(day: ColumnOrName) -> Column:
    """Subtract one month from a date, clamping to the last day of a shorter month."""
    return add_months(day, -1)


def published_through(run_time: ColumnOrName) -> Column:
    """Return the latest report date expected to be available at ``run_time``."""
    return date_sub(truncate_to_day(run_time), PUBLICATION_DELAY_DAYS)


def refresh_start(run_time: ColumnOrName) -> Column:
    """Return the start date of the two-month window that a run at ``run_time`` re-downloads."""
    return trunc(previous_month(published_through(run_time)), "month")


def is_weekday(day: ColumnOrName) -> Column:
    """Check whether the date falls on Monday to Friday."""
    return weekday(day) < 5
