"""A streaming file source over a landing area, with helpers for running a job against it.

An arrival is a folder that is added to the landing area atomically: it is written elsewhere and then moved in.
Each micro-batch reads all new arrivals, so an arrival is never split across batches.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from fundflow.storage.table import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A landing area and the checkpoint location of one job that reads it.

    By default the job processes all available data and stops, resuming from its checkpoint on the next run.
    Set ``poll_every`` to a trigger interval, such as ``"10 minutes"``, to keep it running.
    """

    spark: SparkSession
    landing_path: str
    checkpoint_path: str
    poll_every: str | None = None

    def reader(self, schema: StructType) -> DataStreamReader:
        """Return a stream reader that discovers the files of all arrivals recursively."""
        # By default Spark silently ignores files more than a week older than the newest file it has seen.
        return self.spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read Parquet arrivals as a streaming DataFrame."""
        return self.reader(schema).parquet(self.landing_path)

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> None:
        """Run the query from its checkpoint. After a restart, ``process_batch`` may receive the last batch again.

        Spark does not prune columns through ``foreachBatch``, so ``stream_df`` should select only those needed.
        """
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: process_batch(batch_df)
        )
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", self.checkpoint_path)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def record_late_arrivals(
    table: StoredTable, late_df: DataFrame, arrival_col: str, last_applied: str
) -> None:
    """Record skipped late arrivals and their row counts in the audit table ``<table>/passed_over``."""
    if late_df.isEmpty():
        return
    counts_df = late_df.groupBy(col(arrival_col).cast("string").alias("arrival")).agg(
        count("*").alias("row_count")
    )
    audit_df = counts_df.withColumns(
        {"newest_applied": lit(last_applied), "noted_at": current_timestamp()}
    )
    audit_table = StoredTable(table.spark, f"{table.path}/passed_over").append(audit_df)
    log.warning(
        "arrivals up to %s are passed over; see %s", last_applied, audit_table.path
    )
