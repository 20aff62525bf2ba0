"""Dataset readers and table copy helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from fundflow.plans.panel import deduplicate_reports
from fundflow.register.snapshots import is_active, get_latest_snapshot
from fundflow.sources.tables import read_table
from fundflow.storage.facts import FactTable
from fundflow.storage.table import StoredTable


def read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the monthly report files."""
    return read_table(spark, data_dir, "daily_reports")


def read_report_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reports, cleaned and deduplicated to one row per fund and date."""
    return deduplicate_reports(read_report_lines(spark, data_dir))


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest snapshot of the fund register."""
    return get_latest_snapshot(read_table(spark, data_dir, "fund_register"))


def read_active_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the active funds from the latest snapshot."""
    return read_latest_snapshot(spark, data_dir).filter(is_active())


def copy_fact_table(spark: SparkSession, data_dir: str, path: str) -> FactTable:
    """Copy the dataset's stored facts into a new fact table at ``path``."""
    return FactTable(spark, path).append(read_table(spark, data_dir, "stored_facts"))


def copy_manifest(spark: SparkSession, data_dir: str, path: str) -> StoredTable:
    """Copy the dataset's file manifest into a new table at ``path``."""
    return StoredTable(spark, path, monthly_by="dt_captura").append(
        read_table(spark, data_dir, "file_manifest")
    )
