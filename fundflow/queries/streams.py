"""Run the streaming jobs by replaying the dataset's history in batches, restarting after each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from fundflow.queries.dataset import copy_fact_table
from fundflow.schemas import NUMBERED_REPORT_FILE_SCHEMA
from fundflow.sources.tables import read_table
from fundflow.storage.scratch import create_scratch_folder
from fundflow.storage.table import StoredTable
from fundflow.streaming import reports
from fundflow.streaming.manifest import track_file_versions
from fundflow.streaming.refresh import refresh_facts
from fundflow.streaming.register import report_unregistered_changes
from fundflow.streaming.replay import StreamingJob, replay_captures, replay_rows


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captures as CSV folders, apply them to the stored facts and return the final fact table."""
    path = copy_fact_table(spark, data_dir, create_scratch_folder(spark, "facts")).path
    lines = read_table(spark, data_dir, "captured_reports")
    replay_captures(
        lines, lambda feed: refresh_facts(feed, path, NUMBERED_REPORT_FILE_SCHEMA)
    )
    return StoredTable(spark, path).read()


def stream_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the captured lines into a table holding the latest version of each report and return it."""
    path = create_scratch_folder(spark, "latest-reports")
    _replay_captured_lines(
        spark, data_dir, lambda feed: reports.track_latest_reports(feed, path)
    )
    return StoredTable(spark, path).read().drop("seq")


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the captured lines and return the market totals per report date."""
    root = create_scratch_folder(spark, "daily-totals")
    reports_path = f"{root}/reports"
    totals_path = f"{root}/totals"
    _replay_captured_lines(
        spark,
        data_dir,
        lambda feed: reports.track_daily_totals(feed, reports_path, totals_path),
    )
    return StoredTable(spark, totals_path).read()


def stream_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the captured reports, append each distinct version to an output table and return it."""
    path = create_scratch_folder(spark, "report-versions")
    _replay_captured_lines(
        spark, data_dir, lambda feed: reports.append_new_versions(feed, path)
    )
    return StoredTable(spark, path).read()


def stream_redemption_alerts(
    spark: SparkSession, data_dir: str, least_ratio: float = reports.ALERT_RATIO
) -> DataFrame:
    """Alert on large redemptions in funds that have a product as captures arrive, and return the outbox."""
    path = create_scratch_folder(spark, "outbox")
    products = read_table(spark, data_dir, "product_registry")
    _replay_captured_lines(
        spark,
        data_dir,
        lambda feed: reports.alert_heavy_redemptions(feed, products, path, least_ratio),
    )
    return StoredTable(spark, path).read()


def stream_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the manifest in monthly batches and return the file versions table."""
    root = create_scratch_folder(spark, "file-versions")
    manifest = read_table(spark, data_dir, "file_manifest")
    observations_path = f"{root}/sightings"
    versions_path = f"{root}/versions"
    replay_rows(
        manifest,
        trunc("dt_captura", "month"),
        lambda feed: track_file_versions(feed, observations_path, versions_path),
    )
    return StoredTable(spark, versions_path).read()


def stream_unregistered_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the register snapshots as they arrive and return the outbox of opened and closed cases."""
    path = create_scratch_folder(spark, "outbox")
    products = read_table(spark, data_dir, "product_registry")
    register = read_table(spark, data_dir, "fund_register")
    replay_rows(
        register,
        "snapshot_date",
        lambda feed: report_unregistered_changes(feed, products, path),
    )
    return StoredTable(spark, path).read()


def _replay_captured_lines(
    spark: SparkSession, data_dir: str, job: StreamingJob
) -> None:
    replay_rows(read_table(spark, data_dir, "captured_reports"), "captured_at", job)
