"""Queries that monitor the publisher's files and reports over time."""

from pyspark.sql import DataFrame, SparkSession

from fundflow.monitoring import captures, manifest, mirrors
from fundflow.sources.tables import read_table
from fundflow.storage.facts import FactTable
from fundflow.storage.scratch import create_scratch_folder


def files_not_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published CSV files that are missing from the download folder."""
    landed_files = read_table(spark, data_dir, "landed_files")
    return manifest.pending_downloads(
        read_table(spark, data_dir, "file_manifest"), landed_files
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV files that were added, removed or modified between consecutive runs."""
    return manifest.file_changes(read_table(spark, data_dir, "file_manifest"))


def months_to_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly files republished after leaving the incremental load's lookback window."""
    return manifest.late_republications(read_table(spark, data_dir, "file_manifest"))


def missed_captures(
    spark: SparkSession,
    data_dir: str,
    period_seconds: int = manifest.RUN_PERIOD_SECONDS,
) -> DataFrame:
    """Return the outages of the scheduled capture job for each monitored folder."""
    return manifest.capture_outages(
        read_table(spark, data_dir, "file_manifest"), period_seconds
    )


def mirror_lag(
    spark: SparkSession,
    data_dir: str,
    daily_folder: str = "http://data.example.com/daily/",
    register_folder: str = "http://data.example.com/register/",
) -> DataFrame:
    """Return each mirror's replication lag behind its primary folder for each new file version."""
    return mirrors.mirror_lags(
        read_table(spark, data_dir, "mirror_manifest"), [daily_folder, register_folder]
    )


def report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that were added, changed or withdrawn in each capture."""
    return captures.find_corrections(read_table(spark, data_dir, "captured_reports"))


def report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every report version with its validity interval (SCD Type 2) and return the table."""
    versions = captures.versions(read_table(spark, data_dir, "captured_reports"))
    return (
        FactTable(spark, create_scratch_folder(spark, "versions"))
        .overwrite(versions)
        .read()
    )


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publication delay statistics for each fund's reports."""
    return captures.compute_reporting_delays(
        read_table(spark, data_dir, "captured_reports")
    )


def reports_as_known_at(
    spark: SparkSession, data_dir: str, moment: str = "2024-02-09 00:00:00"
) -> DataFrame:
    """Return a point-in-time view of the reports and ratios as of ``moment``."""
    return captures.reports_as_of(
        read_table(spark, data_dir, "captured_reports"), moment
    )
