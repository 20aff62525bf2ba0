"""Read and write the CSV export: comma-separated UTF-8 with a header, for tools outside Spark.

Each run writes a new numbered version under the export folder, and the latest completed version is the
current export. A failed run therefore leaves the previous export in place.
"""

from pyspark.sql import DataFrame, SparkSession

from fundflow.functions.dates import parse_date
from fundflow.functions.keys import restore_leading_zeros
from fundflow.schemas import EXPORT_FILE_SCHEMA
from fundflow.sources.downloads import (
    KEEP_WHITESPACE_OPTIONS,
    QUOTE_OPTIONS,
    build_scan_schema,
)
from fundflow.storage import folders

_OPTIONS = {"header": True, **QUOTE_OPTIONS}
_VERSION_PREFIX = "edition-"


def write_export(df: DataFrame, path: str) -> str:
    """Write a new export version under ``path``, superseding earlier ones, and return its folder."""
    versions = _list_versions(df.sparkSession, path)
    next_version = (
        int(versions[-1].removeprefix(_VERSION_PREFIX)) + 1 if versions else 1
    )
    version_path = f"{path}/{_VERSION_PREFIX}{next_version:06d}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).csv(
        version_path, **_OPTIONS, **KEEP_WHITESPACE_OPTIONS
    )
    return version_path


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest completed export version under ``path``."""
    for version in reversed(_list_versions(spark, path)):
        if folders.exists(spark, f"{path}/{version}/_SUCCESS"):
            return f"{path}/{version}"
    raise FileNotFoundError(f"no finished export at {path}")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export, resolving columns by header. Amounts are numeric; keys and dates remain strings.

    Types are declared, not inferred: schema inference takes a second pass and turns fund keys into numbers.
    """
    version_path = get_current_version_path(spark, path)
    file_schema = build_scan_schema(
        folders.first_line(spark, version_path).split(","), EXPORT_FILE_SCHEMA
    )
    return spark.read.csv(
        version_path,
        schema=file_schema,
        enforceSchema=False,
        mode="FAILFAST",
        **_OPTIONS,
    )


def restore_keys_and_dates(export_df: DataFrame) -> DataFrame:
    """Restore the leading zeros that spreadsheets strip from fund keys, and parse ``dt_ref`` as a date."""
    return export_df.withColumns(
        {"co_prd": restore_leading_zeros("co_prd"), "dt_ref": parse_date("dt_ref")}
    )


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in folders.list_names(spark, path)
        if name.startswith(_VERSION_PREFIX)
    ]
