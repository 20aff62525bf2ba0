"""Read and parse raw deliveries: report files stored as binary, one per row, with any column layout.

A file is ``;``-delimited Latin-1 text with a header line, no quoting and LF or CRLF line endings. Each
file's lines are parsed against its own header within the task that holds the file, so mixed layouts need
neither a shuffle nor a separate pass over the headers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    decode,
    get,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_from_entries,
    posexplode,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from fundflow.functions.columns import matches
from fundflow.functions.numbers import DECIMAL_PATTERN, null_if_missing
from fundflow.functions.urls import file_month, file_name_of, folder_of
from fundflow.operators.ordering import with_row_number
from fundflow.operators.rows import with_columns_no_pushdown
from fundflow.schemas import RATIO_INPUT_COLUMNS, REPORT_FILE_SCHEMA
from fundflow.sources.downloads import LATIN_1, SEPARATOR

KNOWN_COLUMNS = ["tp_fundo", *REPORT_FILE_SCHEMA.names]


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all files under ``path`` as ``file_id``, ``folder``, ``file_name`` and ``content``.

    Ids are assigned in arrival order: by modification time, then path.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_ids = with_row_number(
        files.select("path", "modificationTime"),
        ["modificationTime", "path"],
        "file_id",
    )
    return files.join(file_ids.select("path", "file_id"), "path").select(
        "file_id",
        folder_of("path").alias("folder"),
        file_name_of("path").alias("file_name"),
        "content",
    )


def monthly_files(files: DataFrame) -> DataFrame:
    """Return the files whose names exactly match the monthly report pattern."""
    return files.filter(file_month("file_name").isNotNull())


def text_lines(content_col: str = "content") -> Column:
    """Decode a file into an array of lines, without line endings."""
    return split(_decode_content(content_col), "\n")


def header_line(content_col: str = "content") -> Column:
    """Return the decoded first line of a file, or an empty string for an empty file."""
    return substring_index(_decode_content(content_col), "\n", 1)


def _decode_content(content_col: str) -> Column:
    return replace(decode(content_col, LATIN_1), lit("\r\n"), lit("\n"))


def split_lines(files: DataFrame, first_line_no: int = 2) -> DataFrame:
    """Explode files into one row per non-empty line, with file metadata, ``line_no``, ``raw_line`` and ``fields``.

    Line numbers are 1-based and count the header and empty lines, matching what an editor shows.
    """
    metadata_cols = [name for name in files.columns if name != "content"]
    lines = files.select(
        *metadata_cols, posexplode(text_lines()).alias("index", "raw_line")
    )
    lines = lines.select(
        *metadata_cols, (col("index") + 1).cast("long").alias("line_no"), "raw_line"
    )
    filtered_lines = lines.filter(
        (col("line_no") >= first_line_no) & (col("raw_line") != "")
    )
    return with_columns_no_pushdown(filtered_lines, fields=split("raw_line", SEPARATOR))


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse the lines of the monthly files into string columns, setting ``reason`` on malformed lines.

    A line is malformed if it has more fields than its header, or if a redemption ratio input is not numeric.
    Fields that do not belong to a known column go into the ``other_fields`` map.
    """
    known_headers = [name.upper() for name in KNOWN_COLUMNS]
    positions = {
        f"{name}_at": array_position("headings", name.upper()).cast("int") - 1
        for name in KNOWN_COLUMNS
    }

    def get_extra_field_index(header: Column, index: Column) -> Column:
        return when(
            ~header.isin(known_headers)
            & (array_position("headings", header) == index + 1),
            index,
        )

    files_with_positions = (
        monthly_files(files)
        .select(
            "file_id",
            "file_name",
            "content",
            split(header_line(), SEPARATOR).alias("headings"),
        )
        .withColumns(positions)
        .withColumn(
            "others_at", array_compact(transform("headings", get_extra_field_index))
        )
    )

    def get_field(position: Column) -> Column:
        return null_if_missing(get("fields", position))

    values = {name: get_field(col(f"{name}_at")) for name in KNOWN_COLUMNS}
    assets_valid, redemptions_valid = (
        matches(values[name], DECIMAL_PATTERN) for name in RATIO_INPUT_COLUMNS
    )
    reason = when(size("fields") > size("headings"), "surplus_fields").when(
        ~assets_valid | ~redemptions_valid, "bad_number"
    )
    other_fields = map_from_entries(
        transform("others_at", lambda i: struct(get("headings", i), get_field(i)))
    )
    return split_lines(files_with_positions).select(
        "file_id",
        "line_no",
        "file_name",
        *(value.alias(name) for name, value in values.items()),
        when(size("others_at") > 0, other_fields).alias("other_fields"),
        reason.alias("reason"),
        "raw_line",
    )


def get_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid lines, with net assets and redemptions cast to double."""
    casts = {name: col(name).try_cast("double") for name in RATIO_INPUT_COLUMNS}
    return (
        parsed_lines.filter(col("reason").isNull())
        .drop("reason", "raw_line")
        .withColumns(casts)
    )


def cast_measures(lines: DataFrame) -> DataFrame:
    """Cast the remaining measures of valid lines to their schema types. Unparseable values move to ``other_fields``."""
    numeric_fields = [
        field for field in REPORT_FILE_SCHEMA if isinstance(field.dataType, NumericType)
    ]
    casts = {
        field.name: when(
            matches(field.name, DECIMAL_PATTERN),
            col(field.name).try_cast(field.dataType),
        )
        for field in numeric_fields
        if field.name not in RATIO_INPUT_COLUMNS
    }
    invalid_values = array(
        *(when(cast_expr.isNull(), col(name)) for name, cast_expr in casts.items())
    )
    headers = lit([name.upper() for name in casts])
    invalid_fields = map_filter(
        map_from_arrays(headers, invalid_values), lambda _, value: value.isNotNull()
    )
    other_fields = when(array_max(invalid_values).isNull(), col("other_fields"))
    other_fields = other_fields.otherwise(
        coalesce(map_concat("other_fields", invalid_fields), invalid_fields)
    )
    return lines.withColumns({**casts, "other_fields": other_fields})


def get_malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their file id, line number and rejection reason."""
    return parsed_lines.filter(col("reason").isNotNull()).select(
        "file_id", "line_no", "reason", "raw_line"
    )
