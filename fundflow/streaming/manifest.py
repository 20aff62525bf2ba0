"""A streaming job over the manifest, whose rows arrive as Parquet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fundflow.monitoring.manifest import filter_csv_entries
from fundflow.schemas import MANIFEST_SCHEMA
from fundflow.storage.table import StoredTable
from fundflow.streaming.feed import Feed

_VERSION_KEY = ["url", "dt_modificacao"]
_AGGREGATED_VERSION_KEY = "counted version of the sightings"


def track_file_versions(source: Feed, sightings_path: str, versions_path: str) -> None:
    """Maintain one row per published version of each CSV file: when it was first and last seen, and how often.

    Sightings (manifest rows) are deduplicated into a separate table, so a run that was appended twice counts
    once. Each commit to the versions table also records the last sightings table version it aggregated.
    """

    def process_batch(batch_df: DataFrame) -> None:
        sightings = StoredTable(
            batch_df.sparkSession, sightings_path, monthly_by="dt_captura"
        )
        sightings.append_new(
            batch_df.distinct(), MANIFEST_SCHEMA.names, sightings.months_of(batch_df)
        )
        versions = StoredTable(batch_df.sparkSession, versions_path)
        pending_df = sightings.read_added_since(
            int(versions.progress.get(_AGGREGATED_VERSION_KEY, 0))
        )
        versions.merge(
            _to_version_stats(pending_df),
            _merge_version_stats,
            progress={_AGGREGATED_VERSION_KEY: str(sightings.version)},
        )

    manifest_df = filter_csv_entries(source.read(MANIFEST_SCHEMA))
    StoredTable(
        source.spark, versions_path, monthly_by="dt_modificacao"
    ).create_if_absent(_to_version_stats(manifest_df).schema)
    source.for_each_batch(manifest_df, process_batch)


def _to_version_stats(sightings: DataFrame) -> DataFrame:
    timestamp_cols = [
        col("dt_captura").alias(name) for name in ("first_seen", "last_seen")
    ]
    return sightings.select(
        *_VERSION_KEY, *timestamp_cols, lit(1).cast("long").alias("sightings")
    )


def _merge_version_stats(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_VERSION_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    )
