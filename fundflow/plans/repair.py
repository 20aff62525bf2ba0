"""The repair job: restore a fact table's consistency after partial loads or loads that used different rules."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lag, when

from fundflow.functions.keys import pad_key
from fundflow.operators.dedup import keep_unique_keys
from fundflow.operators.joins import skew_join
from fundflow.operators.rows import drop_missing
from fundflow.plans.panel import fund_date_window, with_ratio
from fundflow.schemas import FACTS_SCHEMA, REPORT_KEY
from fundflow.storage.facts import FactTable
from fundflow.storage.table import StoredTable

log = logging.getLogger(__name__)


class RepairCounts(NamedTuple):
    """Counts of rows read, quarantined, removed as duplicates and written by a repair."""

    rows_read: int
    rows_set_aside: int
    rows_merged_away: int
    rows_written: int


def run_repair(
    spark: SparkSession, facts_path: str, quarantine_path: str
) -> RepairCounts:
    """Overwrite the table with the output of :func:`repair_facts` and quarantine rejected rows with a ``reason``.

    The quarantine is committed first and records the fact table's version, so rerunning after an interruption
    neither loses rows nor quarantines them twice.
    """
    table = FactTable(spark, facts_path)
    quarantine = StoredTable(spark, quarantine_path)
    facts = table.read()
    repaired_segment = table.stage(repair_facts(facts))
    rejected_segment = quarantine.stage(
        _find_rejected_facts(facts, table.read_segment(repaired_segment))
    )
    if quarantine.progress.get(table.path) != str(table.version):
        quarantine.commit(rejected_segment, progress={table.path: str(table.version)})
    table.commit(repaired_segment, replacing=table.months)

    num_read = facts.count()
    num_rejected = quarantine.read_segment(rejected_segment).count()
    num_written = table.count()
    counts = RepairCounts(
        num_read, num_rejected, num_read - num_rejected - num_written, num_written
    )
    log.info("repair: %d rows read, %d set aside, %d merged away, %d written", *counts)
    return counts


def repair_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate by padded fund key and date, and recompute the ratio across load boundaries.

    Rows with a null key or date are dropped, as are all rows for a key and date with conflicting values. Each fund's
    first row keeps its stored ratio, since the preceding report is not in the table.
    """
    dedup_cols = [name for name in FACTS_SCHEMA.names if name != "pc_resg"]
    extra_aggs = [
        first(name).alias(name)
        for name in facts.columns
        if name not in FACTS_SCHEMA.names
    ]
    keyed_df = drop_missing(facts, REPORT_KEY).withColumn("co_prd", pad_key("co_prd"))
    deduplicated_df = keyed_df.groupBy(*dedup_cols).agg(
        F.max("pc_resg").alias("_stored_ratio"), *extra_aggs
    )
    is_first = lag("dt_ref").over(fund_date_window()).isNull()
    ratio = when(is_first, col("_stored_ratio")).otherwise(col("pc_resg"))
    recomputed_df = with_ratio(
        keep_unique_keys(deduplicated_df, REPORT_KEY), infinite=True
    )
    return recomputed_df.withColumn("pc_resg", ratio).select(facts.columns)


def _find_rejected_facts(facts: DataFrame, repaired_facts: DataFrame) -> DataFrame:
    reason = (
        when(col("co_prd").isNull(), "missing_fund")
        .when(col("dt_ref").isNull(), "missing_date")
        .otherwise("conflicting_rows")
    )
    keyed_df = facts.withColumn("_key", pad_key("co_prd"))
    valid_keys = repaired_facts.select(col("co_prd").alias("_key"), "dt_ref")
    return skew_join(keyed_df, valid_keys, ["_key", "dt_ref"], "left_anti").select(
        *facts.columns, reason.alias("reason")
    )
