"""Date format inference for report dates.

A string such as ``03/04/2024`` matches two formats and cannot be disambiguated on its own. For each file, one
format is therefore selected from each group of ambiguous formats: the one that parses the most lines. Ties are
broken by the number of lines dated in the month of the file name, then by the order of ``DATE_FORMATS``.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    regexp_replace,
    struct,
    when,
)

from fundflow.functions.columns import matches
from fundflow.functions.dates import month_number, parse_date
from fundflow.functions.urls import file_month
from fundflow.operators.joins import skew_join
from fundflow.operators.rows import drop_missing
from fundflow.storage.scratch import materialize

# Day-first takes precedence over month-first, as it is the convention in the reports' locale.
DATE_FORMATS = [
    "yyyy-M-d",
    "yyyy/M/d",
    "d/M/yyyy",
    "M/d/yyyy",
    "d-M-yyyy",
    "M-d-yyyy",
    "d.M.yyyy",
    "yyyyMMdd",
    "ddMMyyyy",
]

_FIELD_DIGITS = {"yyyy": "{4}", "MM": "{2}", "dd": "{2}", "M": "{1,2}", "d": "{1,2}"}
_FIELD_PATTERN = re.compile("|".join(_FIELD_DIGITS))
_TIME_OF_DAY_PATTERN = "(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?"


def with_inferred_dates(lines: DataFrame) -> DataFrame:
    """Add each line's ``date_format`` and ``dt_ref``; both are null if no selected format parses its date."""
    date_counts = (
        drop_missing(lines, ["dt_comptc"])
        .groupBy("file_name", "dt_comptc")
        .agg(count("*").alias("lines"))
    )
    parse_exprs = [
        struct(
            lit(date_format).alias("date_format"),
            lit(_format_signature(date_format)).alias("look"),
            lit(-index).alias("preference"),
            _parse_with_format(date_format).alias("dt_ref"),
        )
        for index, date_format in enumerate(DATE_FORMATS)
    ]
    candidates = materialize(
        drop_missing(date_counts.select("*", inline(array(*parse_exprs))), ["dt_ref"]),
        "date-formats",
    )

    lines_in_month = when(
        month_number("dt_ref") == file_month("file_name"), col("lines")
    ).otherwise(0)
    scores = candidates.groupBy("file_name", "look", "date_format").agg(
        struct(F.sum("lines"), F.sum(lines_in_month), F.max("preference")).alias(
            "support"
        )
    )
    best_formats = scores.groupBy("file_name", "look").agg(
        max_by("date_format", "support").alias("date_format")
    )
    inferred = skew_join(
        candidates, best_formats.drop("look"), ["file_name", "date_format"], "left_semi"
    )
    return skew_join(
        lines,
        inferred.select("file_name", "dt_comptc", "date_format", "dt_ref"),
        ["file_name", "dt_comptc"],
        "left",
    )


def with_iso_dates(lines: DataFrame) -> DataFrame:
    """Normalize dates to ``yyyy-MM-dd`` for loading, leaving those that cannot be inferred unchanged."""
    normalized_date = coalesce(col("dt_ref").cast("string"), "dt_comptc")
    return (
        with_inferred_dates(lines)
        .withColumn("dt_comptc", normalized_date)
        .select(lines.columns)
    )


def _format_signature(date_format: str) -> str:
    """Return the digit and separator pattern shared by mutually ambiguous formats."""
    return re.sub("[yMd]", "9", date_format)


def _parse_with_format(date_format: str) -> Column:
    """Parse ``dt_comptc`` with one format, allowing surrounding spaces and a time of day; null on failure."""
    date_pattern = _FIELD_PATTERN.sub(
        lambda match: f"(?<{match[0][0]}>[0-9]{_FIELD_DIGITS[match[0]]})",
        re.escape(date_format),
    )
    pattern = f" *{date_pattern}{_TIME_OF_DAY_PATTERN} *"
    return when(
        matches("dt_comptc", pattern),
        parse_date(regexp_replace("dt_comptc", pattern, "${y}-${M}-${d}")),
    )
