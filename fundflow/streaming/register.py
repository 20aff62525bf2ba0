"""Streaming reconciliation. Each arrival is a full register snapshot in Parquet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, get, lit, max_by, when
from pyspark.sql.types import StructType

from fundflow.functions.dates import date_literal
from fundflow.operators.rows import drop_missing
from fundflow.operators.sequences import detect_changes
from fundflow.register.products import get_product_keys, with_product_key
from fundflow.register.snapshots import is_active
from fundflow.schemas import TABLE_SCHEMAS
from fundflow.storage.table import StoredTable
from fundflow.streaming.feed import Feed, record_late_arrivals

EVENT_SCHEMA = (
    StructType()
    .add("co_prd", "string")
    .add("snapshot_date", "date")
    .add("event_type", "string")
)

_LAST_SNAPSHOT_KEY = "last snapshot"


def report_unregistered_changes(
    source: Feed, products_df: DataFrame, outbox_path: str
) -> None:
    """Track active funds with no matching product, appending an event when a case is ``opened`` or ``closed``.

    Each outbox commit records the last processed snapshot. Snapshots that are not newer are skipped and recorded
    in ``<outbox>/passed_over``, so each key's events alternate even when data is replayed.
    """

    def process_batch(register_df: DataFrame) -> None:
        outbox = StoredTable(register_df.sparkSession, outbox_path)
        last_snapshot = outbox.progress.get(_LAST_SNAPSHOT_KEY, "")
        batch_dates = sorted(
            str(day)
            for (day,) in register_df.select("snapshot_date").distinct().collect()
        )
        new_dates = [day for day in batch_dates if day > last_snapshot]
        if new_dates != batch_dates:
            late_df = register_df.filter(
                col("snapshot_date") <= date_literal(last_snapshot)
            )
            record_late_arrivals(outbox, late_df, "snapshot_date", last_snapshot)
        if new_dates:
            outbox.append(
                _compute_events(register_df, new_dates, products_df, outbox.read()),
                progress={_LAST_SNAPSHOT_KEY: new_dates[-1]},
            )

    StoredTable(source.spark, outbox_path).create_if_absent(EVENT_SCHEMA)
    source.for_each_batch(
        source.read(TABLE_SCHEMAS["fund_register"]).select(
            "snapshot_date", "cnpj_fundo", "sit"
        ),
        process_batch,
    )


def _compute_events(
    register_df: DataFrame,
    dates: list[str],
    products_df: DataFrame,
    previous_events_df: DataFrame,
) -> DataFrame:
    """Compute events for several snapshots in one pass.

    Snapshots are numbered from step 1; step 0 holds the cases that were already open.
    """
    date_array = array(*map(date_literal, dates))
    step = col("step")
    active_df = with_product_key(
        drop_missing(register_df, ["cnpj_fundo"]).filter(is_active())
    )
    unmatched_df = (
        active_df.select(
            "co_prd",
            array_position(date_array, col("snapshot_date")).cast("int").alias("step"),
        )
        .filter(step > 0)
        .distinct()
        .join(get_product_keys(products_df), "co_prd", "left_anti")
    )
    latest_events_df = previous_events_df.groupBy("co_prd").agg(
        max_by("event_type", "snapshot_date").alias("event_type")
    )
    already_open_df = latest_events_df.filter(col("event_type") == "opened").select(
        "co_prd", lit(0).alias("step")
    )

    cases_df = unmatched_df.unionByName(already_open_df).withColumns(
        {
            "previous_step": when(step > 0, step - 1),
            "next_step": when(step < len(dates), step + 1),
        }
    )
    return detect_changes(cases_df, ["co_prd"], "step", ["co_prd"]).select(
        "co_prd",
        get(date_array, step - 1).alias("snapshot_date"),
        when(col("new").isNull(), "closed").otherwise("opened").alias("event_type"),
    )
