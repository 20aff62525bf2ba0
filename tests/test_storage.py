"""Tests for stored tables and scratch folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from fundflow.storage.facts import FactTable
from fundflow.storage.scratch import CHECKPOINT_DIR_KEY, create_scratch_folder
from fundflow.storage.table import ConcurrentChangeError, StoredTable
from tests import samples
from tests.compare import assert_rows_equal
from tests.samples import ONE, day


@pytest.fixture
def facts(spark, tmp_path):
    return FactTable(spark, samples.stored_facts(spark, tmp_path / "a table"))


def create_batch_df(spark, *dates):
    return spark.createDataFrame(
        [(ONE, day(date), "new") for date in dates],
        "co_prd string, dt_ref date, n string",
    )


def test_read_month_prunes_partitions(facts):
    january = facts.read_month(2020, 1)
    assert {Path(file).parent.name for file in january.inputFiles()} == {
        "ref_month=202001"
    }
    assert_rows_equal(january.select("n"), [("old 1",), ("old 2",)])
    assert facts.read_month(1999, 1).collect() == []


def test_replace_from_first_date_does_not_rewrite_earlier_partitions(spark, facts):
    december_files = facts.read_month(2019, 12).inputFiles()
    facts.replace_from_first_date(create_batch_df(spark, "2020-01-31"))
    assert samples.labels(spark, facts.path) == ["new", "old 0", "old 1", "old 5"]
    assert facts.read_month(2019, 12).inputFiles() == december_files


def test_batch_from_year_one_replaces_all_dated_rows(spark, facts):
    facts.replace_from_first_date(create_batch_df(spark, "0001-01-02"))
    assert samples.labels(spark, facts.path) == ["new", "old 5"]


def test_replace_with_empty_batch_is_noop(spark, facts):
    facts.replace_from_first_date(create_batch_df(spark))
    assert facts.read().count() == len(samples.STORED_FACT_KEYS)


def test_reads_have_snapshot_isolation(spark, facts):
    snapshot = facts.read()
    facts.overwrite(create_batch_df(spark, "2021-01-01"))
    assert (snapshot.count(), facts.read().count()) == (
        len(samples.STORED_FACT_KEYS),
        1,
    )


def test_staged_rows_are_not_visible_and_are_listed_as_unused(spark, facts):
    assert facts.unused_folders() == []
    facts.stage(create_batch_df(spark, "2021-01-01"))
    assert "new" not in samples.labels(spark, facts.path)
    assert [Path(folder).name for folder in facts.unused_folders()] == [
        "ref_month=202101"
    ]


def test_concurrent_write_is_rejected(spark, facts):
    FactTable(spark, facts.path).append(create_batch_df(spark, "2021-01-01"))
    with pytest.raises(ConcurrentChangeError):
        facts.overwrite(create_batch_df(spark))
    assert len(samples.labels(spark, facts.path)) == len(samples.STORED_FACT_KEYS) + 1


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, facts):
    facts.append(create_batch_df(spark, "2021-01-01").withColumn("note", lit("late")))
    assert facts.read().filter(col("note").isNull()).count() == len(
        samples.STORED_FACT_KEYS
    )
    with pytest.raises(TypeError, match="n is stored as string"):
        facts.append(create_batch_df(spark, "2021-01-01").withColumn("n", lit(1)))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_scratch_folders_are_unique_and_on_shared_storage(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second and first.startswith(checkpoint_dir)


def test_scratch_folder_requires_shared_storage_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
