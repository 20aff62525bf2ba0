"""Queries on the fund register and its reconciliation with products and reports."""

from pyspark.sql import DataFrame, SparkSession

from fundflow.queries.dataset import (
    read_active_funds,
    read_latest_snapshot,
    read_report_lines,
    read_report_panel,
)
from fundflow.register import matching, products, reporting, snapshots
from fundflow.sources.tables import read_table
from fundflow.storage.scratch import create_scratch_folder
from fundflow.storage.table import StoredTable


def register_product_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active funds to their products."""
    matches = products.join_products(
        read_active_funds(spark, data_dir), _read_product_registry(spark, data_dir)
    )
    return matches.select(
        "seq", "product_id", "co_prd", "denom_social", "admin", "product_name"
    )


def register_product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product registry's coverage of active funds per administrator."""
    return products.compute_product_coverage(
        read_active_funds(spark, data_dir), _read_product_registry(spark, data_dir)
    )


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one alert per administrator with unregistered funds to an outbox table and return it."""
    unregistered = products.find_funds_without_product(
        read_active_funds(spark, data_dir), _read_product_registry(spark, data_dir)
    )
    outbox = StoredTable(spark, create_scratch_folder(spark, "outbox"))
    return outbox.append(products.build_alert_messages(unregistered)).read()


def stale_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with no active fund in the latest snapshot."""
    return products.find_stale_products(
        read_latest_snapshot(spark, data_dir), _read_product_registry(spark, data_dir)
    )


def product_key_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose key may be a typo of an unregistered fund's key."""
    return matching.suggest_by_key(
        read_latest_snapshot(spark, data_dir), _read_product_registry(spark, data_dir)
    )


def product_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match products with a null or unknown key to unregistered funds by name."""
    return matching.suggest_by_name(
        read_latest_snapshot(spark, data_dir), _read_product_registry(spark, data_dir)
    )


def unregistered_fund_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest net assets and total redemptions of active funds that have no product."""
    snapshot = read_latest_snapshot(spark, data_dir)
    reports = read_report_panel(spark, data_dir)
    return reporting.get_unregistered_fund_assets(
        snapshot, _read_product_registry(spark, data_dir), reports
    )


def register_report_mismatches(
    spark: SparkSession, data_dir: str, silence_days: int = reporting.INACTIVITY_DAYS
) -> DataFrame:
    """Return active funds with no recent reports, and reporting funds that are not listed as active."""
    register = read_table(spark, data_dir, "fund_register")
    return reporting.find_status_mismatches(
        register, read_report_lines(spark, data_dir), silence_days
    )


def register_snapshot_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the two latest snapshots."""
    return snapshots.diff_latest_snapshots(read_table(spark, data_dir, "fund_register"))


def register_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each fund's name, status and administrator."""
    history = snapshots.build_validity_history(
        read_table(spark, data_dir, "fund_register")
    )
    return (
        StoredTable(spark, create_scratch_folder(spark, "register-history"))
        .overwrite(history)
        .read()
    )


def fund_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of tax ids linked by shared fund names."""
    return snapshots.find_identity_groups(read_table(spark, data_dir, "fund_register"))


def _read_product_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_registry")
