"""End-to-end batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from fundflow.functions.columns import matches
from fundflow.functions.dates import truncate_to_day, month_number
from fundflow.functions.numbers import is_finite, is_infinite
from fundflow.operators.joins import skew_join
from fundflow.operators.ordering import with_row_number
from fundflow.operators.rows import union_by_name
from fundflow.plans.capture import append_to_manifest, run_capture
from fundflow.plans.export import (
    HISTORY_REPORTS,
    export_lines,
    get_fund_history,
    preview_export,
    run_export,
)
from fundflow.plans.loads import (
    load_lines,
    run_backfill,
    run_delivery_load,
    run_incremental,
    run_upsert,
)
from fundflow.plans.reconcile import (
    choose_registers,
    reconcile_chosen,
    run_reconciliation,
)
from fundflow.plans.repair import run_repair
from fundflow.plans.run_log import RunLog
from fundflow.plans.scheduled import RunPaths, run_scheduled
from fundflow.queries.dataset import (
    copy_fact_table,
    copy_manifest,
    read_latest_snapshot,
    read_report_lines,
)
from fundflow.schemas import REGISTER_FILE_SCHEMA, REPORT_KEY
from fundflow.session import run_concurrently
from fundflow.sources.downloads import UTF_8, DownloadFolder, land_files
from fundflow.sources.exports import read_export
from fundflow.sources.listings import manifest_entries
from fundflow.sources.tables import read_table
from fundflow.storage.database import Database, given_or_embedded
from fundflow.storage.facts import FactTable
from fundflow.storage.scratch import materialize, create_scratch_folder
from fundflow.storage.sql_facts import SqlFactTable
from fundflow.storage.table import StoredTable

DEFAULT_ADMINISTRATOR = "ZORVANTE DTVM S.A."
DEFAULT_FUND = "00731942000160"
DEFAULT_FOLDER_URL = "http://data.example.com/daily/"

_PLAIN_FILE_NAME = r"[A-Za-z0-9][\w.\-]{0,199}"


def capture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture all fetched pages and return their manifest entries, flagging files to download as ``selected``."""
    paths = RunPaths.under(create_scratch_folder(spark, "capture"))
    copy_manifest(spark, data_dir, paths.manifest)
    return run_capture(
        read_table(spark, data_dir, "listing_pages"),
        paths.manifest,
        paths.download_list,
    ).entries


def append_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the listings of all fetched pages to the manifest and return the full manifest."""
    path = copy_manifest(spark, data_dir, create_scratch_folder(spark, "manifest")).path
    return append_to_manifest(
        manifest_entries(read_table(spark, data_dir, "listing_pages")), path
    ).read()


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the monthly files, load them incrementally into the stored facts and return the fact table."""
    paths = RunPaths.under(create_scratch_folder(spark, "incremental"))
    run_concurrently(
        spark,
        lambda: land_files(read_report_lines(spark, data_dir), paths.downloads),
        lambda: copy_fact_table(spark, data_dir, paths.facts),
    )
    run_incremental(spark, paths.downloads, paths.facts)
    return FactTable(spark, paths.facts).read()


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the download folder, backfill the months it covers and return the updated fact table."""
    root = create_scratch_folder(spark, "backfill")
    paths = RunPaths.under(root)
    run_concurrently(
        spark,
        lambda: _rebuild_downloads(spark, data_dir, paths.downloads),
        lambda: copy_fact_table(spark, data_dir, paths.facts),
    )
    run_backfill(
        spark, paths.downloads, paths.facts, quarantine_path=f"{root}/quarantine"
    )
    return FactTable(spark, paths.facts).read()


def report_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new fact table from the raw report files and return its ratios with their source file IDs."""
    root = create_scratch_folder(spark, "deliveries")
    run_delivery_load(
        read_table(spark, data_dir, "report_files"),
        f"{root}/facts",
        f"{root}/quarantine",
    )
    facts = FactTable(spark, f"{root}/facts").read()
    return facts.select(*REPORT_KEY, "file_id", "vl_patrim_liq", "resg_dia", "pc_resg")


def upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reports into the stored facts and return the fact table with each row's ``merge_action``."""
    fact_table = copy_fact_table(
        spark, data_dir, create_scratch_folder(spark, "upsert")
    )
    return run_upsert(read_report_lines(spark, data_dir), fact_table.path)


def repair_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize keys, deduplicate by fund and date, recompute ratios across loads and return the fact table."""
    root = create_scratch_folder(spark, "repair")
    run_repair(
        spark,
        copy_fact_table(spark, data_dir, f"{root}/facts").path,
        f"{root}/quarantine",
    )
    return FactTable(spark, f"{root}/facts").read()


def publish_facts_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str = "daily_facts",
) -> DataFrame:
    """Seed a SQL table with the stored facts, load the reports into it and return its monthly totals."""
    with given_or_embedded(spark, database) as db:
        fact_table = SqlFactTable(spark, db, table)
        fact_table.fill(read_table(spark, data_dir, "stored_facts"))
        load_lines(read_report_lines(spark, data_dir), fact_table)
        totals = (
            fact_table.read()
            .groupBy(month_number("dt_ref").alias("ref_month"))
            .agg(
                count("*").alias("fact_rows"),
                count_distinct("co_prd").alias("funds"),
                count_if(is_infinite("pc_resg")).alias("infinite_ratios"),
                F.sum("resg_dia").alias("total_resg"),
            )
        )
        return materialize(totals, "published-totals")


def export_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the monthly files, export their facts as CSV and read the export back."""
    root = create_scratch_folder(spark, "export")
    land_files(read_report_lines(spark, data_dir), f"{root}/downloads", UTF_8)
    run_export(spark, f"{root}/downloads", f"{root}/export")
    return read_export(spark, f"{root}/export")


def export_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows of the export for manual inspection."""
    return preview_export(read_report_lines(spark, data_dir))


def fund_history(
    spark: SparkSession,
    data_dir: str,
    key: str = DEFAULT_FUND,
    reports: int = HISTORY_REPORTS,
) -> DataFrame:
    """Export all funds, then look up one fund's latest reports in the exported files."""
    export_path = create_scratch_folder(spark, "export")
    export_lines(read_report_lines(spark, data_dir), export_path)
    return get_fund_history(spark, export_path, key, reports)


def unregistered_funds(
    spark: SparkSession, data_dir: str, administrator: str = DEFAULT_ADMINISTRATOR
) -> DataFrame:
    """Land the register snapshots, reconcile the latest and return the administrator's funds without a product."""
    paths = RunPaths.under(create_scratch_folder(spark, "reconcile"))
    snapshot = _land_and_read_snapshot(spark, data_dir, paths.downloads)
    products = read_table(spark, data_dir, "product_registry")
    return run_reconciliation(snapshot, products, administrator, paths.outbox).funds


def reconcile_published_register(
    spark: SparkSession,
    data_dir: str,
    folder_ending: str = "/register/",
    administrator: str = DEFAULT_ADMINISTRATOR,
) -> DataFrame:
    """Reconcile the latest register linked from each fetched page and return each page's status and counts."""
    paths = RunPaths.under(create_scratch_folder(spark, "published-register"))
    pages = read_table(spark, data_dir, "listing_pages").filter(
        col("page_url").endswith(folder_ending)
    )
    landed_files = read_table(spark, data_dir, "landed_files")
    registers = skew_join(
        read_table(spark, data_dir, "fund_register"),
        landed_files,
        ["file_name"],
        "left_semi",
    )
    _, (selected_registers, download_list) = run_concurrently(
        spark,
        lambda: land_files(registers, paths.downloads),
        lambda: choose_registers(pages, landed_files),
    )
    StoredTable(spark, paths.download_list).overwrite(download_list)
    products = read_table(spark, data_dir, "product_registry")
    statuses = reconcile_chosen(
        selected_registers, paths.downloads, products, administrator, paths.outbox
    )
    return StoredTable(spark, paths.run_log).append(statuses).read()


def standalone_run_log(
    spark: SparkSession, data_dir: str, administrator: str = DEFAULT_ADMINISTRATOR
) -> DataFrame:
    """Run backfill, incremental load, export and reconciliation sequentially and return their shared run log."""
    root = create_scratch_folder(spark, "standalone")
    paths = RunPaths.under(root)
    lines = read_report_lines(spark, data_dir)
    snapshot, *_ = run_concurrently(
        spark,
        lambda: _land_and_read_snapshot(spark, data_dir, f"{root}/register"),
        lambda: _rebuild_downloads(spark, data_dir, paths.downloads),
        lambda: land_files(lines, f"{root}/latin-1"),
        lambda: land_files(lines, f"{root}/utf-8", UTF_8),
        lambda: copy_fact_table(spark, data_dir, paths.facts),
    )
    run_log = RunLog(spark, paths.run_log)
    products = read_table(spark, data_dir, "product_registry")
    run_backfill(
        spark, paths.downloads, paths.facts, f"{root}/quarantine", run_log=run_log
    )
    run_incremental(spark, f"{root}/latin-1", paths.facts, run_log=run_log)
    # Disk usage peaks here because the export is written while all the files above are still on disk.
    run_export(
        spark, f"{root}/utf-8", f"{root}/export", run_log=run_log, spare_disk=True
    )
    run_reconciliation(snapshot, products, administrator, paths.outbox, run_log=run_log)
    return with_row_number(run_log.read(), ["finished_at", "run_id"], "run_no").select(
        col("run_no").cast("int"),
        col("step_name").alias("job_name"),
        "rows_in",
        "rows_out",
        "rows_stored",
    )


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    folder_url: str = DEFAULT_FOLDER_URL,
    administrator: str = DEFAULT_ADMINISTRATOR,
) -> DataFrame:
    """Run the scheduled capture, load and reconciliation once and return the run log."""
    paths = RunPaths.under(create_scratch_folder(spark, "scheduled"))
    run_concurrently(
        spark,
        lambda: copy_manifest(spark, data_dir, paths.manifest),
        lambda: copy_fact_table(spark, data_dir, paths.facts),
    )
    products = read_table(spark, data_dir, "product_registry")
    return _run_scheduled_job(
        spark, data_dir, paths, products, folder_url, administrator
    )


def scheduled_run_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    folder_url: str = DEFAULT_FOLDER_URL,
    administrator: str = DEFAULT_ADMINISTRATOR,
) -> DataFrame:
    """Run the scheduled job once with its manifest, facts, products and log in a SQL database.

    Return daily totals for the manifest and the fact table.
    """
    with given_or_embedded(spark, database) as db:
        paths = RunPaths.under(create_scratch_folder(spark, "scheduled")).in_database(
            spark, db
        )
        db.fill(read_table(spark, data_dir, "product_registry"), "products")
        db.fill(read_table(spark, data_dir, "file_manifest"), paths.manifest.name)
        paths.facts.fill(read_table(spark, data_dir, "stored_facts"))
        _run_scheduled_job(
            spark,
            data_dir,
            paths,
            db.read(spark, "products", "product_id"),
            folder_url,
            administrator,
        )

        manifest = paths.manifest.read().withColumns(
            {"table_name": lit("manifest"), "ref_day": truncate_to_day("dt_captura")}
        )
        facts = paths.facts.read().withColumns(
            {"table_name": lit("facts"), "ref_day": col("dt_ref")}
        )
        totals = [
            manifest.groupBy("table_name", "ref_day").agg(
                count("*").alias("row_count"),
                count_distinct("url").alias("distinct_keys"),
                F.max("dt_captura").alias("last_captured"),
                F.max("dt_modificacao").alias("last_modified"),
            ),
            facts.groupBy("table_name", "ref_day").agg(
                count("*").alias("row_count"),
                count_distinct("co_prd").alias("distinct_keys"),
                count_if(is_infinite("pc_resg")).alias("infinite_ratios"),
                F.max(when(is_finite("pc_resg"), col("pc_resg"))).alias("max_ratio"),
                F.sum("resg_dia").alias("total_resg"),
            ),
        ]
        return materialize(union_by_name(totals), "database-totals")


def _run_scheduled_job(
    spark: SparkSession,
    data_dir: str,
    paths: RunPaths,
    products: DataFrame,
    folder_url: str,
    administrator: str,
) -> DataFrame:
    def download(download_list: DataFrame, folder: str) -> None:
        land_files(
            skew_join(
                read_report_lines(spark, data_dir),
                download_list,
                ["file_name"],
                "left_semi",
            ),
            folder,
        )

    return run_scheduled(
        "trial",
        pages=read_table(spark, data_dir, "listing_pages"),
        folder_url=folder_url,
        snapshot=read_latest_snapshot(spark, data_dir),
        products=products,
        administrator=administrator,
        paths=paths,
        download=download,
    )


def _rebuild_downloads(spark: SparkSession, data_dir: str, folder: str) -> None:
    landed_files = read_table(spark, data_dir, "landed_files").select("file_name")
    file_names = {
        name
        for (name,) in landed_files.filter(
            matches("file_name", _PLAIN_FILE_NAME)
        ).collect()
    }
    land_files(
        read_report_lines(spark, data_dir).filter(col("file_name").isin(file_names)),
        folder,
        UTF_8,
    )
    # The remaining files have no report lines, but the backfill still needs to see them in the folder listing.
    downloads = DownloadFolder(spark, folder)
    for name in file_names.difference(downloads.names()):
        downloads.add_empty_report_file(name)


def _land_and_read_snapshot(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    land_files(read_table(spark, data_dir, "fund_register"), folder)
    downloads = DownloadFolder(spark, folder)
    return downloads.read(downloads.names()[-1:], REGISTER_FILE_SCHEMA)
