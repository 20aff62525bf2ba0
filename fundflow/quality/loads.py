"""Read-only load audits that apply the same rules as the loads themselves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from fundflow.functions.columns import sum_where
from fundflow.functions.dates import (
    is_malformed_date,
    month_number,
    month_text,
    parse_date,
)
from fundflow.functions.keys import fund_key
from fundflow.functions.urls import file_month
from fundflow.operators.joins import skew_join
from fundflow.operators.rows import union_by_name
from fundflow.plans.rules import (
    BACKFILL,
    EXPORT,
    INCREMENTAL,
    apply_load_rules,
    daily_facts,
    date_range_aggregates,
    with_report_key,
    prune_skewed_keys,
)
from fundflow.schemas import RATIO_INPUT_COLUMNS, REPORT_KEY
from fundflow.storage.scratch import materialize


def count_stages(lines: DataFrame) -> DataFrame:
    """Compute the row count and date range after each stage of the incremental load in a single pass.

    The first date of the last stage is the cutoff from which the load would overwrite stored facts.
    """
    has_date = col("dt_ref").isNotNull()
    stages = {
        "read": (lit(True), col("line_count")),
        "dated": (has_date, col("line_count")),
        "deduplicated": (has_date, lit(1)),
        "with_ratio": (col("is_fact"), lit(1)),
    }
    metrics = [
        struct(
            lit(stage).alias("stage"),
            sum_where(condition, weight).alias("row_count"),
            *date_range_aggregates(condition),
        )
        for stage, (condition, weight) in stages.items()
    ]
    return (
        apply_load_rules(lines)
        .agg(array(*metrics).alias("stages"))
        .select(inline("stages"))
    )


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return every line that the incremental load rejects, with the first ``reason`` that applies."""
    load_status = (
        when(col("is_fact"), "loaded")
        .when(col("is_first"), "first_report")
        .when(
            col("resg_dia").isNull() | col("previous_assets").isNull(), "missing_amount"
        )
        .otherwise("zero_over_zero")
    )
    reports = apply_load_rules(lines).select("seq", load_status.alias("verdict"))
    reason = (
        when(col("dt_comptc").isNull(), "missing_date")
        .when(col("dt_ref").isNull(), "bad_date")
        .when(col("co_prd").isNull(), "missing_fund")
        .otherwise(coalesce("verdict", lit("superseded")))
    )
    # Joining on the unique sequence number spreads a skewed fund's lines evenly across partitions.
    with_reason = (
        with_report_key(lines).join(reports, "seq", "left").withColumn("reason", reason)
    )
    return with_reason.filter(col("reason") != "loaded").select(
        "seq", "file_name", "co_prd", "dt_comptc", "reason"
    )


def compare_rules(lines: DataFrame) -> DataFrame:
    """Report for every line whether each of the three jobs keeps it, and the ratio that job computes.

    Once skewed keys are pruned, one shuffle by fund serves both deduplication and the ratios. The incremental
    load and the export use the same key and both require a fund and a date, so they share that shuffle.
    """
    pruned = prune_skewed_keys(
        lines.select("seq", "cnpj_fundo", "dt_comptc", *RATIO_INPUT_COLUMNS)
    )
    padded = pruned.filter(
        fund_key().isNotNull() & col("dt_comptc").isNotNull()
    ).repartition(fund_key())
    unpadded = pruned.filter(~is_malformed_date("dt_comptc")).repartition(
        fund_key(pad=False)
    )
    facts_by_job = {
        "incremental": daily_facts(padded, INCREMENTAL, ratios_only=True),
        "backfill": daily_facts(unpadded, BACKFILL, ratios_only=True),
        "export": daily_facts(padded, EXPORT, ratios_only=True),
    }
    tagged_facts, aggregates = [], []
    for job_index, (job, facts) in enumerate(facts_by_job.items()):
        tagged_facts.append(
            facts.select("seq", lit(job_index).alias("job_no"), "pc_resg")
        )
        is_job = col("job_no") == job_index
        aggregates += [
            F.max(is_job).alias(f"{job}_kept"),
            F.max(when(is_job, col("pc_resg"))).alias(f"{job}_ratio"),
        ]
    unioned = union_by_name([lines.select("seq"), *tagged_facts])
    # A line's rows come from different tasks, so map-side aggregation would not reduce them. The partial and final
    # aggregates both run after the shuffle instead, each with a hash table, so double the partitions to compensate.
    num_partitions = 2 * int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        unioned.repartition(num_partitions, "seq")
        .groupBy("seq")
        .agg(*aggregates)
        .fillna(False)
    )


def check_backfill_dates(lines: DataFrame) -> DataFrame:
    """Count, per file, the dates that would fail a backfill and those it would load outside the file's month."""
    date_counts = lines.groupBy("file_name", "dt_comptc").agg(
        count("*").alias("lines"), F.min("seq").alias("seq")
    )
    is_malformed = is_malformed_date("dt_comptc")
    is_outside_month = ~col("file_name").contains(month_text(parse_date("dt_comptc")))
    malformed_seq = when(is_malformed, col("seq"))
    return date_counts.groupBy("file_name").agg(
        F.sum("lines").alias("line_count"),
        sum_where(col("dt_comptc").isNull(), "lines").alias("missing_dates"),
        sum_where(is_malformed, "lines").alias("malformed_dates"),
        sum_where(is_outside_month, "lines").alias("stray_dates"),
        F.min(malformed_seq).alias("first_bad_seq"),
        min_by("dt_comptc", malformed_seq).alias("first_bad_text"),
        (count_if(is_malformed) == 0).alias("loadable"),
    )


def find_facts_at_risk(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored facts that an incremental load of the lines would delete without replacing."""
    batch_keys = materialize(daily_facts(lines).select(REPORT_KEY), "batch-keys")
    with_cutoff = stored.select(
        *REPORT_KEY,
        *RATIO_INPUT_COLUMNS,
        batch_keys.agg(F.min("dt_ref")).scalar().alias("cutoff"),
    )
    # Force a sort-merge join: sorted keys compress to under a byte each, so Spark would broadcast tens of millions.
    return skew_join(
        with_cutoff.filter(col("dt_ref") >= col("cutoff")),
        batch_keys.hint("merge"),
        REPORT_KEY,
        "left_anti",
    )


def find_cutoff_outliers(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the reports that predate the earliest monthly file's month and would move the load's cutoff earlier.

    The files barely cover those dates, yet the load would delete every fund's stored rows from the outlier's
    date onward. ``stored_rows_at_stake`` counts those rows up to the start of that month.
    """
    first_month = (
        lines.select("file_name")
        .distinct()
        .agg(F.min(file_month("file_name")))
        .scalar()
    )
    is_early = month_number("dt_ref") < first_month
    outliers = daily_facts(lines).filter(is_early).select("seq", *REPORT_KEY)
    outliers = materialize(outliers, "strays")

    # Aggregate to one row per date, which bounds the size of both the running total window and the broadcast.
    dates = union_by_name(
        [
            stored.filter(is_early).select("dt_ref", lit(1).alias("stored")),
            outliers.select("dt_ref"),
        ]
    )
    daily_counts = dates.groupBy("dt_ref").agg(count("stored").alias("rows"))
    running_total = (
        F.sum("rows").over(Window.orderBy(desc("dt_ref"))).alias("stored_rows_at_stake")
    )
    return outliers.join(
        broadcast(daily_counts.select("dt_ref", running_total)), "dt_ref"
    )


def find_facts_outside_backfilled_months(
    lines: DataFrame, landed_files: DataFrame
) -> DataFrame:
    """Return the facts that a backfill of ``landed_files`` appends but never deletes, so reruns duplicate them."""
    file_months = landed_files.select(
        "file_name", file_month("file_name").alias("month")
    ).filter(col("month").isNotNull())
    # There is one file name per month, so this is small enough to broadcast.
    file_months = broadcast(file_months.distinct())
    valid_lines = lines.join(file_months, "file_name", "left_semi").filter(
        ~is_malformed_date("dt_comptc")
    )
    facts = daily_facts(valid_lines, BACKFILL).select("seq", *REPORT_KEY)
    return facts.join(file_months, month_number("dt_ref") == col("month"), "left_anti")
