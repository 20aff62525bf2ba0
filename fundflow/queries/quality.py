"""Data quality checks on files, report lines and stored facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from fundflow.quality import files, lines, loads, ratios
from fundflow.queries.dataset import read_report_lines, read_report_panel
from fundflow.sources.date_formats import with_inferred_dates
from fundflow.sources.tables import read_table
from fundflow.storage.scratch import create_scratch_folder
from fundflow.storage.table import StoredTable


def report_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report file with its month, size, line count and whether it is valid UTF-8."""
    return files.build_file_inventory(read_table(spark, data_dir, "report_files"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report files with columns added, removed or reordered since the previous file."""
    return files.detect_header_drift(read_table(spark, data_dir, "report_files"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each report file from its values."""
    return files.column_types(read_table(spark, data_dir, "report_files"))


def infer_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report line's date using the format inferred from the values in its file."""
    return with_inferred_dates(
        read_report_lines(spark, data_dir).select("seq", "file_name", "dt_comptc")
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the row and date counts after each incremental load stage to an audit table and return them."""
    counts = loads.count_stages(read_report_lines(spark, data_dir))
    audit_table = StoredTable(spark, create_scratch_folder(spark, "audit"))
    return (
        audit_table.append(counts.withColumn("audited_at", current_timestamp()))
        .read()
        .select(counts.columns)
    )


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines rejected by the incremental load, with reasons, to a quarantine table and return it."""
    rejected_lines = loads.find_rejected_lines(read_report_lines(spark, data_dir))
    return (
        StoredTable(spark, create_scratch_folder(spark, "quarantine"))
        .append(rejected_lines)
        .read()
    )


def load_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the incremental load, the backfill and the export handle each line."""
    return loads.compare_rules(read_report_lines(spark, data_dir))


def backfill_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each monthly file would pass the backfill's date validation."""
    return loads.check_backfill_dates(read_report_lines(spark, data_dir))


def incremental_load_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the incremental load and return the stored facts that would be lost."""
    return loads.find_facts_at_risk(
        read_report_lines(spark, data_dir), read_table(spark, data_dir, "stored_facts")
    )


def cutoff_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return early-dated outlier reports that would make the incremental load overwrite days its files do not cover."""
    return loads.find_cutoff_outliers(
        read_report_lines(spark, data_dir), read_table(spark, data_dir, "stored_facts")
    )


def backfill_rerun_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines a backfill rerun would duplicate: those undated or dated outside the backfilled months."""
    return loads.find_facts_outside_backfilled_months(
        read_report_lines(spark, data_dir), read_table(spark, data_dir, "landed_files")
    )


def repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (fund, date) keys that have duplicate reports."""
    return lines.repeats(read_report_lines(spark, data_dir))


def sorted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's position in a stable sort by fund and date."""
    return lines.in_fund_order(read_report_lines(spark, data_dir))


def tax_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds whose tax ID is malformed or inconsistently formatted."""
    return lines.doubtful_tax_ids(read_report_lines(spark, data_dir))


def frequent_tax_ids(
    spark: SparkSession, data_dir: str, share: float = lines.FLOOD_SHARE
) -> DataFrame:
    """Return the funds that account for a disproportionate share of report lines (heavy hitters)."""
    return lines.flooding_funds(read_report_lines(spark, data_dir), share)


def approx_reporting_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting funds per day, per month and overall; a drop indicates an incomplete load."""
    return lines.reporting_fund_estimates(read_report_lines(spark, data_dir))


def stored_ratio_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ratios that no longer match the ratios recomputed from the stored amounts."""
    return ratios.find_stale_ratios(read_table(spark, data_dir, "stored_facts"))


def boundary_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each fund's first report in the files, taking the denominator from the stored facts."""
    return ratios.compute_first_report_ratios(
        read_report_lines(spark, data_dir), read_table(spark, data_dir, "stored_facts")
    )


def out_of_order_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports whose ratio denominator differs between arrival order and date order."""
    return ratios.find_out_of_order_reports(read_report_panel(spark, data_dir))


def net_asset_breaks(
    spark: SparkSession, data_dir: str, tolerance: float = ratios.BREAK_TOLERANCE
) -> DataFrame:
    """Return the reports whose net assets do not reconcile with the price change and the day's flows."""
    return ratios.find_net_asset_breaks(read_report_panel(spark, data_dir), tolerance)
