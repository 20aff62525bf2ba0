"""Spark session setup tuned for the jobs, and a helper for running actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their generated code. These two settings let later jobs and streams reuse it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "fundflow", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster configuration."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle.

    Returns their results in order. If one fails, the others still finish before the error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
