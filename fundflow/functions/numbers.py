"""Numeric parsing and the division semantics used by the load jobs."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    signum,
    try_divide,
    when,
)
from pyspark.sql.types import DataType

from fundflow.functions.columns import ColumnOrName, as_column

# Strings that represent missing values in the published files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL")

INTEGER_PATTERN = "-?[0-9]+"
DECIMAL_PATTERN = "-?[0-9]+(?:[.][0-9]+)?"


def divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two columns, returning infinity with the sign of ``x`` for ``x / 0`` and null for ``0 / 0``.

    The load jobs keep infinities so that redemptions from funds with zero reported assets stay visible.
    Statistics use Spark's ``try_divide`` instead, because an infinity would dominate the result.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    is_unbounded = (divisor == 0) & (dividend != 0)
    return when(is_unbounded, signum(dividend) * math.inf).otherwise(
        try_divide(dividend, divisor)
    )


def is_finite(number: ColumnOrName) -> Column:
    """Check whether the number is neither infinite nor NaN. Null input returns null."""
    return F.abs(number) < math.inf


def is_infinite(number: ColumnOrName) -> Column:
    """Check whether the number is positive or negative infinity. Null input returns null."""
    return F.abs(number) == math.inf


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace missing-value tokens with null."""
    text = as_column(text)
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_number_strict(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string as a number. Missing-value tokens become null; other non-numeric input fails the job."""
    text = as_column(text)
    parse_error = raise_error(concat(lit("not a number: "), text))
    return when(
        ~text.isin(*MISSING_TOKENS), coalesce(text.try_cast(data_type), parse_error)
    )
