"""Streaming jobs over captured report lines, which arrive as Parquet with a ``captured_at`` timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct

from fundflow.operators.dedup import keep_last
from fundflow.plans.panel import filter_complete_lines
from fundflow.plans.rules import daily_facts, with_report_key
from fundflow.register.products import get_product_keys
from fundflow.schemas import RATIO_INPUT_COLUMNS, REPORT_KEY, TABLE_SCHEMAS
from fundflow.storage.facts import FactTable
from fundflow.storage.table import Month
from fundflow.streaming.feed import Feed

ALERT_RATIO = 0.05

_CAPTURED_REPORTS_SCHEMA = TABLE_SCHEMAS["captured_reports"]


def track_latest_reports(source: Feed, reports_path: str) -> None:
    """Maintain a table with the latest version of each report and when the report was first and last seen.

    The table is the job's only state, and each batch reads and rewrites only the affected month partitions.
    The upsert uses min and max aggregates, so it is idempotent and independent of arrival order.
    """
    sightings = _sightings(source)
    FactTable(source.spark, reports_path).create_if_absent(_latest(sightings).schema)
    source.for_each_batch(
        sightings, lambda batch_df: _upsert_latest_reports(batch_df, reports_path)
    )


def track_daily_totals(source: Feed, reports_path: str, totals_path: str) -> None:
    """Maintain market totals per report date, with corrections replacing earlier values.

    The job upserts the latest reports like :func:`track_latest_reports`, then recomputes totals for the affected
    months. Applying deltas instead would double-count replayed batches and accumulate rounding errors.
    """

    def process_batch(batch_df: DataFrame) -> None:
        months = _upsert_latest_reports(batch_df, reports_path)
        reports_df = FactTable(batch_df.sparkSession, reports_path).read(months)
        FactTable(batch_df.sparkSession, totals_path).overwrite(
            _compute_daily_totals(reports_df), months
        )

    sightings = _sightings(source)
    FactTable(source.spark, totals_path).create_if_absent(
        _compute_daily_totals(sightings).schema
    )
    source.for_each_batch(sightings, process_batch)


def append_new_versions(source: Feed, output_path: str) -> None:
    """Append each distinct report version to a table, deduplicating repeated downloads."""

    def process_batch(batch_df: DataFrame) -> None:
        output_table = FactTable(batch_df.sparkSession, output_path)
        output_table.append_new(
            batch_df.distinct(), batch_df.columns, output_table.months_of(batch_df)
        )

    versions_df = filter_complete_lines(source.read(_CAPTURED_REPORTS_SCHEMA)).select(
        *REPORT_KEY, *RATIO_INPUT_COLUMNS
    )
    FactTable(source.spark, output_path).create_if_absent(versions_df.schema)
    source.for_each_batch(versions_df, process_batch)


def alert_heavy_redemptions(
    source: Feed,
    products_df: DataFrame,
    outbox_path: str,
    min_ratio: float = ALERT_RATIO,
) -> None:
    """Append one alert per report, from the first capture in which its redemption ratio reaches ``min_ratio``.

    Only funds with a matching product are included, and ratios are computed within each capture. Alerts are
    deduplicated against the outbox, so corrections and replays do not trigger them again.
    """

    def build_alerts(lines_df: DataFrame) -> DataFrame:
        high_ratio_df = daily_facts(lines_df, within=["captured_at"]).filter(
            col("pc_resg") >= min_ratio
        )
        alerts_df = high_ratio_df.groupBy(*REPORT_KEY).agg(
            F.min("captured_at").alias("alerted_at"),
            *(
                min_by(name, "captured_at").alias(name)
                for name in ("resg_dia", "pc_resg")
            ),
        )
        return alerts_df.join(get_product_keys(products_df), "co_prd", "left_semi")

    def process_batch(batch_df: DataFrame) -> None:
        outbox = FactTable(batch_df.sparkSession, outbox_path)
        outbox.append_new(
            build_alerts(batch_df),
            REPORT_KEY,
            outbox.months_of(with_report_key(batch_df)),
        )

    stream_df = source.read(_CAPTURED_REPORTS_SCHEMA).select(
        "seq", "captured_at", "cnpj_fundo", "dt_comptc", *RATIO_INPUT_COLUMNS
    )
    FactTable(source.spark, outbox_path).create_if_absent(
        build_alerts(stream_df).schema
    )
    source.for_each_batch(stream_df, process_batch)


def _sightings(source: Feed) -> DataFrame:
    timestamp_cols = [
        col("captured_at").alias(name) for name in ("first_seen", "last_seen")
    ]
    return filter_complete_lines(source.read(_CAPTURED_REPORTS_SCHEMA)).select(
        *REPORT_KEY, *timestamp_cols, *RATIO_INPUT_COLUMNS, "seq"
    )


def _latest(sightings: DataFrame) -> DataFrame:
    min_first_seen = F.min("first_seen").alias("earliest")
    latest_df = keep_last(
        sightings,
        REPORT_KEY,
        struct("last_seen", "seq"),
        [min_first_seen],
        whole_rows=True,
    )
    return latest_df.withColumn("first_seen", col("earliest")).drop("earliest")


def _upsert_latest_reports(sightings: DataFrame, reports_path: str) -> set[Month]:
    return FactTable(sightings.sparkSession, reports_path).merge(sightings, _latest)


def _compute_daily_totals(reports_df: DataFrame) -> DataFrame:
    return reports_df.groupBy("dt_ref").agg(
        count("*").alias("funds"),
        count_if(col("resg_dia") > 0).alias("redeeming_funds"),
        F.sum("resg_dia").alias("total_resg"),
        F.sum("vl_patrim_liq").alias("total_assets"),
    )
