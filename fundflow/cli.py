"""Command-line interface. Each command is a function whose parameters become its options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fundflow.plans import loads
from fundflow.plans.capture import run_capture
from fundflow.plans.export import HISTORY_REPORTS, get_fund_history, run_export
from fundflow.plans.reconcile import run_reconciliation
from fundflow.plans.repair import run_repair
from fundflow.plans.run_log import RunLog
from fundflow.plans.scheduled import RunPaths, run_scheduled
from fundflow.queries.catalog import find_queries
from fundflow.session import build_session
from fundflow.sources.deliveries import read_deliveries
from fundflow.sources.downloads import REPORT_HEADER, DownloadFolder, schema_from_header
from fundflow.sources.listings import read_saved_page
from fundflow.storage.database import Database
from fundflow.storage.sql_facts import SqlFactTable
from fundflow.storage.table import StoredTable
from fundflow.streaming.feed import Feed
from fundflow.streaming.refresh import refresh_facts

_MAX_DISPLAY_ROWS = 50

_OPTION_HELP = {
    "administrator": "the administrator's name, exactly as the register writes it",
    "checkpoint": "folder in which the stream saves its progress",
    "connection": "JSON file with the url and properties of a SQL database",
    "data_dir": "folder with the dataset's Parquet tables",
    "download_list": "stored table that receives the URLs to download",
    "downloads": "folder with the downloaded CSV files",
    "export": "folder of the CSV export",
    "facts": "stored fact table, or the name of a SQL table where --connection is given",
    "fetched_at": "local time at which the page was fetched, if not now",
    "files": "folder tree of delivered files",
    "folder_url": "URL of the publisher's folder, ending in a slash",
    "fund": "the fund's 14-digit key",
    "header": "the header line that all files must have",
    "in_database": "keep the manifest, the facts and the run log in the database of --connection",
    "infer_dates": "recognise dates in other formats than year-month-day",
    "landing": "folder into which each capture is moved as a folder capture=<time>",
    "manifest": "stored table of all files ever listed",
    "outbox": "stored table that receives the alerts",
    "page": "saved HTML page of the publisher's folder",
    "poll_every": "keep running and look for new captures this often, such as '10 minutes'",
    "products": "Parquet product registry, or the name of a SQL table where --connection is given",
    "quarantine": "stored table that receives the lines set aside",
    "register_page": "saved HTML page of the register's folder, from which the newest register is chosen",
    "register_url": "URL of the register's folder, ending in a slash",
    "root": "folder that holds the downloads and all stored tables",
    "run_id": "name of this run, such as the time at which it was due",
    "run_log": "stored table that receives a row once the job has finished",
    "table": "path of the stored table",
}


def capture(
    spark: SparkSession,
    page: str,
    folder_url: str,
    manifest: str,
    download_list: str,
    fetched_at: str = "",
) -> None:
    """Add a saved directory listing to the manifest and list the files to download."""
    run_capture(
        read_saved_page(spark, page, folder_url, fetched_at), manifest, download_list
    )


def incremental(
    spark: SparkSession,
    downloads: str,
    facts: str,
    connection: str = "",
    run_log: str = "",
) -> None:
    """Load the downloaded report files, overwriting the fact table from their earliest date onward."""
    loads.run_incremental(
        spark,
        downloads,
        _resolve_facts(spark, facts, connection),
        run_log=_open_run_log(spark, run_log),
    )


def backfill(
    spark: SparkSession,
    downloads: str,
    facts: str,
    connection: str = "",
    quarantine: str = "",
    infer_dates: bool = False,
    run_log: str = "",
) -> None:
    """Fully reload each month that appears in the downloaded file names."""
    table = _resolve_facts(spark, facts, connection)
    loads.run_backfill(
        spark,
        downloads,
        table,
        quarantine,
        infer_dates=infer_dates,
        run_log=_open_run_log(spark, run_log),
    )


def upsert(spark: SparkSession, downloads: str, facts: str) -> None:
    """Upsert the downloaded report files into the fact table by fund and date."""
    loads.run_upsert(DownloadFolder(spark, downloads).read_reports(), facts)


def deliveries(spark: SparkSession, files: str, facts: str, quarantine: str) -> None:
    """Load a directory tree of report files in mixed layouts, quarantining malformed lines."""
    loads.run_delivery_load(read_deliveries(spark, files), facts, quarantine)


def repair(spark: SparkSession, facts: str, quarantine: str) -> None:
    """Normalise the fact table's keys, deduplicate by fund and date, and recompute the ratios."""
    run_repair(spark, facts, quarantine)


def export(spark: SparkSession, downloads: str, export: str, run_log: str = "") -> None:
    """Export the facts from the downloaded report files as CSV."""
    run_export(spark, downloads, export, run_log=_open_run_log(spark, run_log))


def lookup(
    spark: SparkSession, export: str, fund: str, reports: int = HISTORY_REPORTS
) -> DataFrame:
    """Show a fund's latest reports from the export."""
    return get_fund_history(spark, export, fund, reports)


def reconcile(
    spark: SparkSession,
    downloads: str,
    products: str,
    administrator: str,
    outbox: str,
    connection: str = "",
    run_log: str = "",
) -> DataFrame:
    """List an administrator's active funds in the latest register snapshot that have no matching product."""
    snapshot_df = DownloadFolder(spark, downloads).read_newest_register()
    products_df = _read_products(spark, products, connection)
    return run_reconciliation(
        snapshot_df,
        products_df,
        administrator,
        outbox,
        run_log=_open_run_log(spark, run_log),
    ).funds


def scheduled(
    spark: SparkSession,
    run_id: str,
    root: str,
    page: str,
    folder_url: str,
    products: str,
    administrator: str,
    connection: str = "",
    in_database: bool = False,
    register_page: str = "",
    register_url: str = "",
    fetched_at: str = "",
) -> DataFrame:
    """Run capture, load and reconciliation on the tables under a root folder. Reuse a run id to resume."""
    if bool(register_page) != bool(register_url):
        raise ValueError("--register-page and --register-url go together")
    if in_database and not connection:
        raise ValueError("--in-database needs --connection")
    paths = RunPaths.under(root)
    pages = read_saved_page(spark, page, folder_url, fetched_at)
    return run_scheduled(
        run_id,
        pages=(
            pages.union(read_saved_page(spark, register_page, register_url, fetched_at))
            if register_page
            else pages
        ),
        folder_url=folder_url,
        register_url=register_url,
        products=_read_products(spark, products, connection),
        administrator=administrator,
        paths=(
            paths.in_database(spark, _load_database(connection))
            if in_database
            else paths
        ),
    ).orderBy("step_no")


def refresh(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    facts: str,
    header: str = REPORT_HEADER,
    poll_every: str = "",
) -> None:
    """Apply new captures from a landing area to the fact table."""
    refresh_facts(
        Feed(spark, landing, checkpoint, poll_every), facts, schema_from_header(header)
    )


def show(spark: SparkSession, table: str) -> DataFrame:
    """Read a stored table, such as the facts, the manifest, a quarantine or an outbox."""
    return StoredTable(spark, table).read()


COMMANDS = [
    capture,
    incremental,
    backfill,
    upsert,
    deliveries,
    repair,
    export,
    lookup,
    reconcile,
]
COMMANDS += [scheduled, refresh, show]


def _load_database(connection: str) -> Database:
    """Load database connection settings from a JSON file, which keeps passwords off the command line."""
    return Database(**json.loads(Path(connection).read_text(encoding="utf-8")))


def _resolve_facts(spark: SparkSession, facts: str, connection: str) -> loads.Facts:
    return (
        SqlFactTable(spark, _load_database(connection), facts) if connection else facts
    )


def _open_run_log(spark: SparkSession, path: str) -> RunLog | None:
    return RunLog(spark, path) if path else None


def _read_products(spark: SparkSession, products: str, connection: str) -> DataFrame:
    return (
        _load_database(connection).read(spark, products)
        if connection
        else spark.read.parquet(products)
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job and one per query under ``query``."""
    parser = argparse.ArgumentParser(
        prog="fundflow", description="Load, check and analyse daily fund reports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_command(subparsers.add_parser, command)
    query_parser = subparsers.add_parser(
        "query", help="Run a job or an analysis over a dataset, without changing it."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for function in find_queries().values():
        _add_command(query_subparsers.add_parser, function)
    return parser


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], function: Callable
) -> None:
    docstring = inspect.getdoc(function)
    parser = add_parser(
        function.__name__, help=docstring.splitlines()[0], description=docstring
    )
    parser.set_defaults(function=function)
    signature = inspect.signature(function)
    for name, parameter in list(signature.parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        help_text = _OPTION_HELP.get(name, "")
        if default is parameter.empty:
            parser.add_argument(option, required=True, help=help_text)
        elif default is False:
            parser.add_argument(option, action="store_true", help=help_text)
        elif isinstance(default, tuple):
            parser.add_argument(
                option,
                type=type(default[0]),
                nargs="+",
                default=default,
                help=help_text,
            )
        elif default is not None:
            help_text += " (default: %(default)s)" if default else ""
            parser.add_argument(
                option, type=type(default), default=default, help=help_text
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of showing it",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    output = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fundflow").setLevel(logging.INFO)
    result = function(build_session(f"fundflow {function.__name__}"), **options)
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
