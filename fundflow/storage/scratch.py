"""Temporary storage for intermediate results, on shared storage and on executor-local disks."""

import contextlib
import tempfile
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fundflow.storage import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that exists for the lifetime of the application."""
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        base_dir = tempfile.gettempdir()
    return folders.create_session_folder(spark, base_dir, f"fundflow-{label}")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a scratch folder as Parquet and read it back.

    Unlike caching, this survives executor loss, truncates the lineage and gives Spark accurate size
    statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return the values of ``aggregates``, observed during the write."""
    observation = Observation()
    metrics = [
        aggregate.alias(f"figure_{index}") for index, aggregate in enumerate(aggregates)
    ]
    return materialize(rows.observe(observation, *metrics), label), list(
        observation.get.values()
    )


@contextlib.contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame to disk for the duration of a ``with`` block.

    The data is stored on executor disks, like shuffle files, and takes no memory from tasks. Unlike with
    :func:`materialize`, the space is freed on exit. Partitions on a lost executor are recomputed.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
