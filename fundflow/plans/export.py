"""The export job, plus fund history and preview queries."""

import logging
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fundflow.operators.ordering import first_rows, last_rows
from fundflow.operators.rows import union_by_name
from fundflow.plans.rules import (
    EXPORT,
    CountedBatch,
    LoadCounts,
    daily_facts,
    materialize_lines,
)
from fundflow.plans.run_log import Outcome, RunLog
from fundflow.sources.downloads import UTF_8, DownloadFolder
from fundflow.sources.exports import read_export, restore_keys_and_dates, write_export
from fundflow.storage.scratch import materialize

log = logging.getLogger(__name__)

HISTORY_REPORTS = 20
PREVIEW_ROWS = 5


def run_export(
    spark: SparkSession,
    downloads_path: str,
    export_path: str,
    *,
    run_log: RunLog | None = None,
    spare_disk: bool = False,
) -> LoadCounts:
    """Export facts from the UTF-8 report files in a download folder.

    The files are parsed once and materialized on executor disks. ``spare_disk`` re-parses them on each pass instead.
    """
    reports = (
        DownloadFolder(spark, downloads_path)
        .read_reports(encoding=UTF_8)
        .drop("file_name")
    )
    with (
        nullcontext(reports) if spare_disk else materialize_lines(reports, EXPORT)
    ) as lines:
        counts = export_lines(lines, export_path)
    if run_log:
        run_log.record("export_facts", Outcome(counts.rows_read, counts.rows_written))
    return counts


def export_lines(lines: DataFrame, export_path: str) -> LoadCounts:
    """Write facts as CSV, staying close to the source: dates remain strings and ratios follow arrival order."""
    batch = CountedBatch(lines, EXPORT)
    output_dir = write_export(batch.facts, export_path)
    counts = batch.counts()
    log.info("export to %s: %s", output_dir, counts)
    return counts


def get_fund_history(
    spark: SparkSession, export_path: str, fund_key: str, reports: int = HISTORY_REPORTS
) -> DataFrame:
    """Return a fund's last reports in the export, ordered by date string and numbered from 1."""
    # The pushed-down filter sees the key as stored, which may be missing some of its leading zeros.
    key_variants = [
        fund_key[offset:]
        for offset in range(len(fund_key) - len(fund_key.lstrip("0")) + 1)
    ]
    export_df = restore_keys_and_dates(
        read_export(spark, export_path).filter(col("co_prd").isin(key_variants))
    )
    return last_rows(
        export_df.filter(col("co_prd") == fund_key), ["dt_comptc"], reports
    ).select(
        "row_no",
        "co_prd",
        "dt_comptc",
        "dt_ref",
        "vl_patrim_liq",
        "resg_dia",
        "pc_resg",
    )


def preview_export(lines: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the ``head`` and ``tail`` of the rows that would be exported, in arrival order."""
    facts = materialize(
        daily_facts(lines, EXPORT).select("seq", "co_prd", "dt_ref", "pc_resg"),
        "preview",
    )
    selectors = {"head": first_rows, "tail": last_rows}
    return union_by_name(
        select_rows(facts, ["seq"], num_rows).select(
            lit(side).alias("side"), "row_no", *facts.columns
        )
        for side, select_rows in selectors.items()
    )
