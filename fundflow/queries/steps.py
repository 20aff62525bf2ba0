"""Individual job steps, each applied to full tables.

Use these to debug a job by inspecting the output of one step in isolation.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, year

from fundflow.functions import dates, keys, urls
from fundflow.functions.numbers import divide
from fundflow.functions.text import alert_subject
from fundflow.operators import dedup, ordering, rows
from fundflow.plans import rules
from fundflow.plans.capture import is_due
from fundflow.plans.loads import load_lines
from fundflow.plans.panel import filter_complete_lines
from fundflow.queries.dataset import (
    read_active_funds,
    copy_fact_table,
    read_report_lines,
    read_report_panel,
)
from fundflow.queries.jobs import DEFAULT_ADMINISTRATOR, DEFAULT_FUND
from fundflow.register.products import find_funds_without_product, join_products
from fundflow.register.snapshots import is_active, is_administered_by
from fundflow.schemas import FACTS_SCHEMA, RATIO_INPUT_COLUMNS, REPORT_KEY
from fundflow.sources.exports import read_export, write_export
from fundflow.sources.listings import listing_entries, manifest_entries, page_links
from fundflow.sources.tables import read_table
from fundflow.storage.facts import FactTable
from fundflow.storage.scratch import create_scratch_folder

# Fund keys and report dates


def strip_tax_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation from each line's tax id to build the key used by the backfill and reconciliation."""
    return read_report_lines(spark, data_dir).select(
        "seq", keys.strip_tax_id("cnpj_fundo").alias("co_prd")
    )


def pad_tax_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad each line's fund key to 14 characters, as the incremental load and the export do."""
    return read_report_lines(spark, data_dir).select(
        "seq", keys.fund_key().alias("co_prd")
    )


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's date, returning null for malformed values."""
    return read_report_lines(spark, data_dir).select(
        "seq", dates.parse_date("dt_comptc").alias("dt_ref")
    )


def parse_date_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out malformed dates, then parse the rest with the backfill's strict parser."""
    valid_lines = read_report_lines(spark, data_dir).filter(
        ~dates.is_malformed_date("dt_comptc")
    )
    return valid_lines.select(
        "seq", dates.parse_date_strict("dt_comptc").alias("dt_ref")
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and month from each line's date."""
    lines = rules.with_report_key(read_report_lines(spark, data_dir))
    return lines.select(
        "seq",
        year("dt_ref").alias("report_year"),
        F.month("dt_ref").alias("report_month"),
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns needed for the redemption ratio, using the fact table's column names."""
    return rules.with_report_key(read_report_lines(spark, data_dir)).select(
        "seq", *REPORT_KEY, *RATIO_INPUT_COLUMNS
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines with a null tax id or date string."""
    return rows.drop_missing(
        read_report_lines(spark, data_dir), ["cnpj_fundo", "dt_comptc"]
    )


def filter_fund(
    spark: SparkSession, data_dir: str, key: str = DEFAULT_FUND
) -> DataFrame:
    """Return all lines for one fund, regardless of how its tax id is formatted."""
    return read_report_lines(spark, data_dir).filter(keys.fund_key() == key)


def filter_month(spark: SparkSession, data_dir: str, month: int = 202401) -> DataFrame:
    """Load all lines into a new fact table and read back only the partition for ``month`` (``YYYYMM``)."""
    path = create_scratch_folder(spark, "facts")
    load_lines(read_report_lines(spark, data_dir), path)
    return FactTable(spark, path).read_month(*divmod(month, 100))


def first_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` lines in arrival order."""
    return ordering.first_rows(read_report_lines(spark, data_dir), ["seq"], count)


def last_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the last ``count`` lines in arrival order."""
    return ordering.last_rows(read_report_lines(spark, data_dir), ["seq"], count)


# Deduplication and redemption ratios


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by fund and date, keeping the last line."""
    return read_report_panel(spark, data_dir).select(
        *REPORT_KEY, "seq", *RATIO_INPUT_COLUMNS
    )


def dedup_drop_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only lines whose (fund, date) key occurs exactly once."""
    lines = filter_complete_lines(read_report_lines(spark, data_dir))
    return dedup.keep_unique_keys(lines, REPORT_KEY).select(
        *REPORT_KEY, "seq", *RATIO_INPUT_COLUMNS
    )


def lag_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report with the net assets of the fund's previous report in date order."""
    return _get_previous_assets(read_report_lines(spark, data_dir), rules.INCREMENTAL)


def lag_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report with the net assets of the fund's previous report in arrival order."""
    return _get_previous_assets(
        read_report_lines(spark, data_dir), rules.LoadRules(previous_by="arrival")
    )


def _get_previous_assets(lines: DataFrame, load_rules: rules.LoadRules) -> DataFrame:
    return (
        rules.apply_load_rules(lines, load_rules)
        .filter("is_report")
        .select(*REPORT_KEY, "previous_assets")
    )


def float_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each line's redemptions by its same-day net assets; a fully redeemed fund yields infinity."""
    return read_report_lines(spark, data_dir).select(
        "seq", divide("resg_dia", "vl_patrim_liq").alias("same_day_ratio")
    )


def redemption_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's daily redemptions as a fraction of its previous net assets."""
    return rules.daily_facts(read_report_lines(spark, data_dir)).select(
        *REPORT_KEY, *RATIO_INPUT_COLUMNS, "pc_resg"
    )


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last dates in the incremental batch."""
    return rules.apply_load_rules(read_report_lines(spark, data_dir)).agg(
        *rules.date_range_aggregates(col("is_fact"))
    )


# Fact table


def append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after appending the batch without deleting existing rows."""
    table = copy_fact_table(spark, data_dir, create_scratch_folder(spark, "facts"))
    return table.append(
        rules.daily_facts(read_report_lines(spark, data_dir)).select(FACTS_SCHEMA.names)
    ).read()


def replace_from_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after an incremental load from the report lines table, bypassing the source files."""
    path = copy_fact_table(spark, data_dir, create_scratch_folder(spark, "facts")).path
    load_lines(read_report_lines(spark, data_dir), path)
    return FactTable(spark, path).read()


def replace_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after overwriting the landed files' months with the incremental batch."""
    landed_months = read_table(spark, data_dir, "landed_files").select(
        urls.file_month("file_name")
    )
    months = [month for (month,) in landed_months.distinct().collect() if month]
    table = copy_fact_table(spark, data_dir, create_scratch_folder(spark, "facts"))
    table.replace_months(
        rules.daily_facts(read_report_lines(spark, data_dir)).select(
            FACTS_SCHEMA.names
        ),
        months,
    )
    return table.read()


def filter_from_date(
    spark: SparkSession, data_dir: str, day: str = "2023-09-04"
) -> DataFrame:
    """Read the stored facts dated on or after ``day``, pruning the partitions of earlier months."""
    table = copy_fact_table(spark, data_dir, create_scratch_folder(spark, "facts"))
    return table.read_from(datetime.date.fromisoformat(day))


def sort_fund_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored facts by fund and date, with nulls last."""
    # The remaining columns break ties, which also lets range partitioning split a skewed (fund, date) key.
    return read_table(spark, data_dir, "stored_facts").orderBy(
        *map(asc_nulls_last, FACTS_SCHEMA.names)
    )


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored facts in the CSV export format and read them back."""
    path = create_scratch_folder(spark, "export")
    write_export(read_table(spark, data_dir, "stored_facts"), path)
    return read_export(spark, path)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the monthly file lines and the captured lines by column name, keeping the capture timestamp."""
    return rows.union_by_name(
        [
            read_report_lines(spark, data_dir),
            read_table(spark, data_dir, "captured_reports"),
        ]
    )


def symmetric_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (fund, date) keys found in either the fact table or the report files, but not both."""
    stored_keys = (
        read_table(spark, data_dir, "stored_facts").select(REPORT_KEY).distinct()
    )
    return dedup.symmetric_difference(
        stored_keys, read_report_panel(spark, data_dir).select(REPORT_KEY)
    )


# Reconciliation


def filter_active_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register rows for active funds."""
    return read_table(spark, data_dir, "fund_register").filter(is_active())


def filter_administrator(
    spark: SparkSession, data_dir: str, administrator: str = DEFAULT_ADMINISTRATOR
) -> DataFrame:
    """Return the register rows for one administrator."""
    return read_table(spark, data_dir, "fund_register").filter(
        is_administered_by(administrator)
    )


def rows_seen_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register rows that have no duplicate within their snapshot."""
    return dedup.keep_unique_rows(
        read_table(spark, data_dir, "fund_register"), ignoring=["seq"]
    )


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join all register snapshots to the product registry."""
    return join_products(*_read_register_and_products(spark, data_dir)).select(
        "seq", "co_prd", "product_id"
    )


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all register snapshots to the product registry, keeping rows with no product."""
    joined = join_products(
        *_read_register_and_products(spark, data_dir), keep_unmatched=True
    )
    return joined.select("seq", "co_prd", "product_id")


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the reconciliation anti join to all snapshots, without filtering by status or administrator."""
    return find_funds_without_product(
        *_read_register_and_products(spark, data_dir)
    ).select("seq", "co_prd", "denom_social")


def format_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subject line of each administrator's alert."""
    unregistered = find_funds_without_product(
        read_active_funds(spark, data_dir),
        read_table(spark, data_dir, "product_registry"),
    )
    return unregistered.groupBy("admin").agg(
        alert_subject(F.count("*")).alias("subject")
    )


def _read_register_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "fund_register"), read_table(
        spark, data_dir, "product_registry"
    )


# Capture


def absolute_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the absolute URL of each listing entry."""
    entries = listing_entries(read_table(spark, data_dir, "listing_pages"))
    return entries.select(
        "page_id", "row_no", urls.entry_url("page_url", "entry_name").alias("url")
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing entry's modification time, returning null for malformed values."""
    entries = listing_entries(read_table(spark, data_dir, "listing_pages"))
    return entries.select(
        "page_id", "row_no", dates.parse_minute("last_modified").alias("dt_modificacao")
    )


def stamp_capture_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's manifest rows, using the page's fetch time as the capture timestamp."""
    return manifest_entries(read_table(spark, data_dir, "listing_pages"))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicographically greatest CSV URL per monitored folder, across all its listing pages."""
    links = page_links(read_table(spark, data_dir, "listing_pages"))
    return (
        links.filter(urls.is_csv("url"))
        .groupBy("page_url")
        .agg(F.max("url").alias("url"))
    )


def filter_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the manifest to CSV files."""
    return _read_manifest(spark, data_dir).filter(urls.is_csv("url"))


def select_month_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the manifest to the files due for download in each run."""
    return _read_manifest(spark, data_dir).filter(
        is_due(urls.file_name_of("url"), "dt_captura")
    )


def url_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest with the file name extracted from each URL."""
    return _read_manifest(spark, data_dir).withColumn(
        "file_name", urls.file_name_of("url")
    )


def file_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest with the reference month parsed from each monthly report's file name."""
    return _read_manifest(spark, data_dir).withColumn(
        "ref_month", urls.file_month(urls.file_name_of("url"))
    )


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest with the date of each run."""
    return _read_manifest(spark, data_dir).withColumn(
        "run_date", dates.truncate_to_day("dt_captura")
    )


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest with the latest report date expected to be available to each run."""
    return _read_manifest(spark, data_dir).withColumn(
        "published_through", dates.published_through("dt_captura")
    )


def previous_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest with each run's reference date minus one month, which selects the older file to download."""
    previous_month_date = dates.previous_month(dates.published_through("dt_captura"))
    return _read_manifest(spark, data_dir).withColumn(
        "month_before", previous_month_date
    )


def format_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest with the ``YYYYMM`` period of the latest file each run looks for."""
    latest_period = dates.month_text(dates.published_through("dt_captura"))
    return _read_manifest(spark, data_dir).withColumn("period", latest_period)


def _read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_manifest")
