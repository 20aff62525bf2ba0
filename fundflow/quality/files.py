"""Data quality checks to run on raw files before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    count,
    count_if,
    get,
    is_valid_utf8,
    length,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    split,
    when,
)

from fundflow.functions.columns import matches
from fundflow.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, null_if_missing
from fundflow.functions.urls import file_month, is_csv
from fundflow.operators.rows import with_columns_no_pushdown
from fundflow.operators.sequences import with_previous_row
from fundflow.sources.deliveries import (
    header_line,
    monthly_files,
    split_lines,
    text_lines,
)
from fundflow.sources.downloads import SEPARATOR

# Columns a file must have for ratios to be computed.
REQUIRED_HEADINGS = ["CNPJ_FUNDO", "DT_COMPTC", "VL_PATRIM_LIQ", "RESG_DIA"]
# Column types from narrowest to widest; each can hold the values of those before it.
TYPE_WIDENING_ORDER = ["empty", "integer", "decimal", "text"]

_FILE_ID_BLOCK_BITS = 16


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List each file with the month in its name, its size, its data line count and whether it is valid UTF-8."""
    month = file_month("file_name")
    data_lines = F.filter(text_lines(), lambda line, index: (index > 0) & (line != ""))
    return files.select(
        "file_id",
        "file_name",
        is_csv("file_name").alias("is_csv"),
        (month / 100).cast("int").alias("file_year"),
        (month % 100).alias("file_month"),
        length("content").cast("long").alias("size_bytes"),
        size(data_lines).cast("long").alias("data_lines"),
        is_valid_utf8(col("content").cast("string")).alias("is_utf8"),
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return the monthly files whose header differs from that of the previous file in the same folder."""
    headers = with_columns_no_pushdown(monthly_files(files), header=header_line()).drop(
        "content"
    )
    # File names repeat when a folder receives redeliveries, so also split the blocks by file id.
    block_keys = ["file_name", shiftright("file_id", _FILE_ID_BLOCK_BITS)]
    lagged = with_previous_row(
        headers.filter(col("header") != ""),
        ["folder"],
        ["file_name", "file_id"],
        block_keys,
    )
    current = split("header", SEPARATOR)
    previous = split("previous.header", SEPARATOR)

    def format_difference(left: Column, right: Column) -> Column:
        return array_join(sort_array(array_except(left, right)), SEPARATOR)

    return lagged.filter(col("header") != col("previous.header")).select(
        "file_id",
        col("previous.file_id").alias("previous_file_id"),
        format_difference(current, previous).alias("added"),
        format_difference(previous, current).alias("removed"),
        (
            array_intersect(current, previous) != array_intersect(previous, current)
        ).alias("reordered"),
        (size(array_except(lit(REQUIRED_HEADINGS), current)) == 0).alias("loadable"),
    )


def column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that holds all values of each column in each monthly file.

    A single non-numeric value widens a numeric column to ``text``, as it would in a reader's schema inference.
    """
    with_header = with_columns_no_pushdown(
        monthly_files(files).select("file_id", "content"), header=header_line()
    )
    with_header = with_header.filter(col("header") != "").withColumn(
        "headings", split("header", SEPARATOR)
    )
    # Keep the header line, excluded from the counts, so that a file without data still lists its columns.
    lines = split_lines(with_header, first_line_no=1).filter(
        size("fields") <= size("headings")
    )
    cells = lines.select(
        "file_id", "line_no", "fields", posexplode("headings").alias("index", "heading")
    )

    is_data = col("line_no") > 1
    value = when(is_data, null_if_missing(get("fields", "index")))
    type_rank = (
        when(value.isNull(), 0)
        .when(matches(value, INTEGER_PATTERN), 1)
        .when(matches(value, DECIMAL_PATTERN), 2)
    ).otherwise(3)
    return cells.groupBy(
        "file_id", (col("index") + 1).alias("column_no"), "heading"
    ).agg(
        count(value).alias("value_count"),
        count_if(is_data & value.isNull()).alias("null_count"),
        get(lit(TYPE_WIDENING_ORDER), F.max(type_rank)).alias("inferred_type"),
    )
