"""Shared pytest fixtures, including the Spark session and test datasets."""

import contextlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from fundflow.session import build_session
from fundflow.storage.scratch import CHECKPOINT_DIR_KEY
from fundflow.storage.table import Segment, StoredTable
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tests",
        {
            # Retry failed tasks once to mimic task retries on a cluster.
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    if not SparkConf().contains(CHECKPOINT_DIR_KEY):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings: dict[str, str] = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_dataset(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"), {})


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def stop_before_commit() -> Callable[[str], contextlib.AbstractContextManager]:
    """Provide a context manager that injects and expects a crash between staging and committing to a table path."""
    original_commit = StoredTable.commit

    @contextlib.contextmanager
    def inject_crash(path: str) -> Iterator[None]:
        def commit_or_crash(
            table: StoredTable, segment: Segment, *args, **kwargs
        ) -> StoredTable:
            if table.path == path and segment.folders:
                raise SimulatedCrash("stopped before the commit")
            return original_commit(table, segment, *args, **kwargs)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped before the commit"
        ):
            patch.setattr(StoredTable, "commit", commit_or_crash)
            yield

    return inject_crash
