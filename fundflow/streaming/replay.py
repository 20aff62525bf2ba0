"""Replay historical data through a streaming job, to backfill its table or to test a change.

The history is written as arrivals and moved into a new landing area in ``deliveries`` batches, oldest first.
The job runs after each batch and stops, so every subsequent run resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace

from fundflow.functions.columns import ColumnOrName, as_column
from fundflow.schemas import NUMBERED_REPORT_FILE_SCHEMA
from fundflow.sources.downloads import land_files
from fundflow.storage import folders
from fundflow.storage.scratch import create_scratch_folder
from fundflow.streaming.feed import Feed

DEFAULT_NUM_BATCHES = 3

StreamingJob = Callable[[Feed], None]


def replay_rows(
    df: DataFrame,
    arrival_col: ColumnOrName,
    job: StreamingJob,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay a DataFrame as Parquet arrivals, one per distinct date or timestamp in ``arrival_col``."""
    writer = df.withColumn(
        "arrival", _format_folder_name(arrival_col)
    ).write.partitionBy("arrival")
    _replay(df.sparkSession, writer.parquet, job, deliveries)


def replay_captures(
    lines_df: DataFrame, job: StreamingJob, deliveries: int = DEFAULT_NUM_BATCHES
) -> None:
    """Replay captured lines in their download format: one folder of Latin-1 monthly files per capture."""
    captures_df = lines_df.select(
        *NUMBERED_REPORT_FILE_SCHEMA.names,
        "file_name",
        _format_folder_name("captured_at").alias("capture"),
    )
    _replay(
        lines_df.sparkSession,
        lambda path: land_files(captures_df, path, under=["capture"]),
        job,
        deliveries,
    )


def _format_folder_name(time_col: ColumnOrName) -> Column:
    """Format a date or timestamp as a folder name that needs no escaping and sorts chronologically."""
    return replace(
        replace(as_column(time_col).cast("string"), lit(" "), lit("T")), lit(":")
    )


def _replay(
    spark: SparkSession,
    write_arrivals: Callable[[str], None],
    job: StreamingJob,
    deliveries: int,
) -> None:
    root = create_scratch_folder(spark, "replay")
    write_arrivals(f"{root}/pending")
    arrivals = folders.list_names(spark, f"{root}/pending")

    source = Feed(spark, f"{root}/landing", f"{root}/checkpoint")
    folders.create_folder(spark, source.landing_path)
    deliveries = max(1, min(deliveries, len(arrivals)))
    for batch_index in range(deliveries):
        for name in arrivals[
            len(arrivals)
            * batch_index
            // deliveries : len(arrivals)
            * (batch_index + 1)
            // deliveries
        ]:
            folders.move(
                spark, f"{root}/pending/{name}", f"{source.landing_path}/{name}"
            )
        job(source)
