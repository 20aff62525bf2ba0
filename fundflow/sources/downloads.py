"""Read and write the download folder: monthly reports and register snapshots, semicolon-delimited with a header.

A file is stored in one of two forms:

- as published, ``<folder>/inf_diario_fi_202401.csv``;
- as landed from a table by :func:`land_files`, ``<folder>/file_name=inf_diario_fi_202401.csv/part-*.csv.gz``,
  so that no single task has to write a whole month.
"""

import fnmatch
import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    url_decode,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from fundflow.functions.numbers import null_if_missing, parse_number_strict
from fundflow.functions.urls import MONTHLY_FILE_PATTERN
from fundflow.operators.ordering import row_index_in_partition
from fundflow.operators.rows import union_by_name
from fundflow.schemas import REGISTER_FILE_SCHEMA, REPORT_FILE_SCHEMA
from fundflow.storage import folders
from fundflow.storage.table import create_empty_df

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"

REPORT_FILE_GLOB = "inf_diario_fi_*.csv"
REGISTER_FILE_GLOB = "cadastro_fi_*.csv"

SEPARATOR = ";"
REPORT_HEADER = SEPARATOR.join(REPORT_FILE_SCHEMA.names).upper()
# Quotes are escaped by doubling, as in RFC 4180; there is no other escape character.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
CSV_OPTIONS = {"sep": SEPARATOR, "header": True, **QUOTE_OPTIONS}
KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FILE_PARTITION_PREFIX = "file_name="
# Gzip files are not splittable, so cap the records per part file to limit what one task has to read.
_LANDING_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}
_LINEAGE_SCHEMA = StructType().add("seq", "long").add("file_name", "string")
# Bits of a generated seq reserved for the position within a file: enough for 8 TB.
_POSITION_BITS = 43
# Spark stores the raw line in this column if its field count does not match the schema.
_CORRUPT_RECORD_COLUMN = "_uneven_line"
_QUOTED_FIELD_PATTERN = rf'(?<![^{SEPARATOR}])"(?:[^"]++|"")*+"'
TEXT_OPTIONS = {**CSV_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}


def land_files(
    lines: DataFrame, folder: str, encoding: str = LATIN_1, under: Sequence[str] = ()
) -> None:
    """Write lines as CSV to a new download folder, partitioned by ``file_name``.

    ``under`` lists additional partition columns placed above ``file_name``. All other columns, including ``seq``,
    become CSV fields. Part files are compressed because plain text is three times the size of the source table.
    """
    partition_cols = [*under, "file_name"]
    data_cols = [
        col(name).alias(name.upper())
        for name in lines.columns
        if name not in partition_cols
    ]
    writer = (
        lines.select(*data_cols, *partition_cols)
        .write.partitionBy(*partition_cols)
        .options(**_LANDING_WRITE_OPTIONS)
    )
    writer.csv(folder, encoding=encoding, **CSV_OPTIONS, **KEEP_WHITESPACE_OPTIONS)


def generate_seq(file_rank: Column, split_start: Column) -> Column:
    """Generate a ``seq`` for lines that lack one, increasing monotonically by file and then by line.

    Apply it directly to a file scan. A task reads fewer lines than a split has bytes, so adding the line's
    index to the split's byte offset never overlaps the next split.
    """
    return (
        shiftleft(file_rank.cast("long"), _POSITION_BITS)
        + split_start
        + row_index_in_partition()
    )


def build_scan_schema(
    names: Sequence[str], declared_schema: StructType | None = None
) -> StructType:
    """Build a schema for the given column names, using their declared types and defaulting to string."""
    types = {field.name: field.dataType for field in declared_schema or ()}
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


def schema_from_header(
    header: str, declared_schema: StructType = REPORT_FILE_SCHEMA
) -> StructType:
    """Build a schema from a header line, normalizing column names to be unique and lowercase."""
    names: list[str] = []
    for position, raw_name in enumerate(header.split(SEPARATOR), start=1):
        name = re.sub(r"\W+", "_", raw_name).strip("_").lower() or "column"
        names.append(
            f"{name}_{position}" if name in (*names, "column", "file_name") else name
        )
    return build_scan_schema(names, declared_schema)


def build_text_schema(file_schema: StructType) -> StructType:
    """Build an all-string schema with the corrupt record column, for ``TEXT_OPTIONS`` and :func:`fail_on_extra_fields`."""
    return build_scan_schema([*file_schema.names, _CORRUPT_RECORD_COLUMN])


def fail_on_extra_fields(raw_df: DataFrame, file_schema: StructType) -> DataFrame:
    """Fail on a line with more fields than its header, whose values may have moved into the wrong columns.

    A line with fewer fields is fine. Being a filter, the check stays whichever columns are read later.
    """
    unquoted = regexp_replace(_CORRUPT_RECORD_COLUMN, _QUOTED_FIELD_PATTERN, "")
    has_extra_fields = regexp_count(unquoted, lit(SEPARATOR)) >= len(file_schema)
    # Spark only checks a line's field count when all columns are read, which the error message forces.
    error_msg = concat(
        lit("a line has more fields than its header: "),
        concat_ws(SEPARATOR, *file_schema.names),
    )
    return raw_df.filter(when(has_extra_fields, raise_error(error_msg)).otherwise(True))


def parse_published_fields(
    file_schema: StructType, *, keep_text: bool = False
) -> list[Column]:
    """Return expressions that parse a published file's string fields. An unparseable number fails the job.

    Missing-value tokens become null. With ``keep_text``, this applies only to numeric columns.
    """

    def parse_field(field: StructField) -> Column:
        if isinstance(field.dataType, NumericType):
            return parse_number_strict(field.name, field.dataType)
        return col(field.name) if keep_text else null_if_missing(field.name)

    return [parse_field(field).alias(field.name) for field in file_schema]


class DownloadFolder:
    """A download folder whose file listing is cached at construction."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._entries = {
            (
                unquote(entry.removeprefix(_FILE_PARTITION_PREFIX))
                if entry.startswith(_FILE_PARTITION_PREFIX)
                else entry
            ): entry
            for entry in folders.list_names(spark, path)
        }

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted file names that match a case-sensitive glob pattern."""
        return sorted(
            name for name in self._entries if fnmatch.fnmatchcase(name, pattern)
        )

    def listing(self) -> DataFrame:
        """Return all file names as a DataFrame with a ``file_name`` column."""
        return self.spark.tvf.explode(lit(self.names()).cast("array<string>")).toDF(
            "file_name"
        )

    def months(self) -> dict[str, int]:
        """Map each file name that exactly matches the monthly report pattern to its ``YYYYMM``."""
        return {
            name: int(match[1])
            for name in self.names()
            if (match := re.fullmatch(MONTHLY_FILE_PATTERN, name))
        }

    def add_empty_report_file(self, name: str) -> None:
        """Create a header-only report file."""
        folders.create_file(
            self.spark, f"{self.path}/{name}", f"{REPORT_HEADER}\n".encode()
        )
        self._entries[name] = name

    def read_reports(
        self, names: Collection[str] | None = None, encoding: str = LATIN_1
    ) -> DataFrame:
        """Read the named report files, or all report files by default."""
        return self.read(
            self.names(REPORT_FILE_GLOB) if names is None else names,
            REPORT_FILE_SCHEMA,
            encoding,
        )

    def read_newest_register(self, pattern: str = REGISTER_FILE_GLOB) -> DataFrame:
        """Read the latest register snapshot by file name. Raises ``FileNotFoundError`` if there is none."""
        if not self.names(pattern):
            raise FileNotFoundError(f"no register {pattern} in {self.path}")
        return self.read(self.names(pattern)[-1:], REGISTER_FILE_SCHEMA)

    def read(
        self, names: Collection[str], schema: StructType, encoding: str = LATIN_1
    ) -> DataFrame:
        """Read the named files into one DataFrame: ``seq``, ``file_name``, schema columns, then extras as strings.

        Spark maps CSV fields by position, which silently swaps reordered columns. Files are therefore
        grouped by header, and each group gets its own splittable scan.
        """
        names = sorted(set(names))
        paths_by_layout: dict[tuple[str, bool], list[str]] = defaultdict(list)
        for name in names:
            path = f"{self.path}/{self._entries[name]}"
            if header := folders.first_line(self.spark, path, encoding):
                paths_by_layout[header, self._entries[name] != name].append(path)

        declared_schema = StructType([*_LINEAGE_SCHEMA, *schema])
        scans = [create_empty_df(self.spark, declared_schema)]
        for (header, is_landed), paths in paths_by_layout.items():
            file_schema = schema_from_header(header, declared_schema)
            reader = self.spark.read.options(encoding=encoding, **TEXT_OPTIONS)
            if is_landed:
                reader = reader.schema(
                    file_schema.add(_LINEAGE_SCHEMA["file_name"])
                ).option("basePath", self.path)
                scans.append(reader.csv(paths, mode="FAILFAST"))
            else:
                scans.append(_scan_published(reader, paths, file_schema, names))
        return union_by_name(scans)


def _scan_published(
    reader: DataFrameReader,
    paths: list[str],
    file_schema: StructType,
    all_names: list[str],
) -> DataFrame:
    """Read published files that share a schema. If absent, ``seq`` is generated using each file's rank in ``all_names``."""
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    columns = [*parse_published_fields(file_schema), file_name.alias("file_name")]
    if "seq" not in file_schema.names:
        file_rank = array_position(lit(all_names), file_name)
        columns.append(
            generate_seq(file_rank, col("_metadata.file_block_start")).alias("seq")
        )
    return fail_on_extra_fields(
        reader.schema(build_text_schema(file_schema)).csv(paths), file_schema
    ).select(columns)
