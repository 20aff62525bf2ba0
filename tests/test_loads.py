"""End-to-end load and export tests, from source files to stored rows."""

import logging
import math
import socket
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from fundflow.plans.export import get_fund_history, run_export
from fundflow.plans.repair import run_repair
from fundflow.plans.rules import CountedBatch, LoadCounts
from fundflow.schemas import FACTS_SCHEMA, REPORT_FILE_SCHEMA
from fundflow.sources.downloads import DownloadFolder
from fundflow.sources.exports import get_current_version_path, read_export
from fundflow.storage.facts import FactTable
from fundflow.storage.table import StoredTable
from tests import samples
from tests.compare import assert_rows_equal
from tests.samples import HEADER, TWO, day, labels, write_files

BATCH_ROW_LABELS = ["10", "11", "3", "8", "9"]
STORED_ROW_LABELS = [f"old {index}" for index in range(6)]


@pytest.fixture
def downloads(tmp_path):
    return write_files(tmp_path / "downloads", samples.DOWNLOADS)


@pytest.fixture
def facts(spark, tmp_path):
    return samples.stored_facts(spark, tmp_path / "facts")


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


@pytest.fixture
def lines_parsed(spark, monkeypatch):
    """Return an accumulator that increments each time a line is read from a report file."""
    counter = spark.sparkContext.accumulator(0)
    read_reports = DownloadFolder.read_reports

    @udf("boolean")
    def count_line(_):
        counter.add(1)
        return True

    def read_and_count(*args, **kwargs):
        return read_reports(*args, **kwargs).filter(
            count_line.asNondeterministic()("seq")
        )

    monkeypatch.setattr(DownloadFolder, "read_reports", read_and_count)
    return counter


def test_task_retries_do_not_affect_rows_or_counts(spark, downloads, facts):
    @udf("string")
    def fail_first_attempt(label):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stands for a lost executor")
        return label

    batch = CountedBatch(
        DownloadFolder(spark, downloads)
        .read_reports()
        .withColumn("n", fail_first_attempt("n"))
    )
    FactTable(spark, facts).replace_from_first_date(
        batch.facts.withColumn("n", fail_first_attempt("n"))
    )
    assert (batch.counts().rows_read, batch.counts().rows_written) == (15, 5)
    assert labels(spark, facts) == [*BATCH_ROW_LABELS, "old 0", "old 1", "old 5"]


def test_lookup_reads_fund_history_from_export(spark, downloads, tmp_path):
    export_path = str(tmp_path / "export")
    run_export(spark, downloads, export_path)
    header = (
        next(Path(get_current_version_path(spark, export_path)).glob("*.csv"))
        .read_text()
        .splitlines()[0]
    )
    assert header.startswith("co_prd,dt_ref,cnpj_fundo,dt_comptc,")
    history_df = get_fund_history(spark, export_path, TWO, reports=3).select(
        "row_no", "co_prd", "pc_resg"
    )
    assert_rows_equal(history_df, [(1, TWO, math.inf), (2, TWO, 0.1), (3, TWO, None)])
    assert get_fund_history(spark, export_path, "0").collect() == []


def test_export_replaces_previous_version_only_on_success(spark, downloads, tmp_path):
    export_path = str(tmp_path / "export")
    run_export(spark, downloads, export_path)
    # Inject a non-numeric amount to make the second run fail.
    write_files(
        Path(downloads),
        {"inf_diario_fi_202002.csv": f"{HEADER}1;2020-02-03;R$ 5;0;x\n"},
    )
    with pytest.raises(Exception, match="not a number"):
        run_export(spark, downloads, export_path)
    assert read_export(spark, export_path).count() == 11
    write_files(Path(downloads), {"inf_diario_fi_202002.csv": HEADER})
    run_export(spark, downloads, export_path)
    assert_rows_equal(
        read_export(spark, export_path).select("n"), [("1",), ("3",), ("4",), ("5",)]
    )


def test_export_parses_files_once_unless_spare_disk_is_set(
    spark, tmp_path, lines_parsed
):
    # The bulk duplicates and malformed lines are synthetic.
    text = (
        HEADER
        + "1;2020-03-02;50;1;a\n" * 1500
        + "01;2020-03-02;20;1;b\n;2020-03-03;1;1;c\n1;;1;1;d\n;;;;\n"
    )
    text += "1;never;0;5;é\n1;2020-3-2;;5;f\n"
    files = {"inf_diario_fi_202003.csv": text, "inf_diario_fi_202004.csv": HEADER}
    input_dir = write_files(tmp_path / "spring", files, "UTF-8")
    export_path = str(tmp_path / "export")
    for options, expected_scans in [({}, 1), ({"spare_disk": True}, 3)]:
        lines_parsed.value = 0
        assert run_export(spark, input_dir, export_path, **options) == LoadCounts(
            1506, 1503, 3, 3
        )
        assert lines_parsed.value == expected_scans * 1506
        exported_df = read_export(spark, export_path)
        assert exported_df.columns == [
            "co_prd",
            "dt_ref",
            *REPORT_FILE_SCHEMA.names,
            "n",
            "pc_resg",
        ]
        assert_rows_equal(
            exported_df.select("n", "pc_resg"),
            [("b", None), ("é", 0.25), ("f", math.inf)],
        )


def test_repair_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, quarantine, stop_before_commit
):
    def make_fact(key, date, assets, ratio):
        return (
            key,
            date and day(f"2020-01-0{date}"),
            "x",
            1.0,
            assets,
            None,
            10.0,
            1,
            ratio,
        )

    rows = [
        make_fact("7", 1, 50.0, 0.3),
        make_fact("007", 1, 50.0, 0.4),
        make_fact("7", 2, 1.0, 0.1),
        make_fact("7", 2, 2.0, 0.1),
    ]
    rows += [
        make_fact("7", 3, 0.0, None),
        make_fact("7", 4, 5.0, 9.0),
        make_fact(None, 1, 1.0, 1.0),
        make_fact("7", None, 1.0, 1.0),
    ]
    path = (
        FactTable(spark, str(tmp_path / "mixed"))
        .append(spark.createDataFrame(rows, FACTS_SCHEMA))
        .path
    )
    with stop_before_commit(path):
        run_repair(spark, path, quarantine)

    key = "7".zfill(14)
    reasons = [
        (None, "missing_fund"),
        ("7", "missing_date"),
        ("7", "conflicting_rows"),
        ("7", "conflicting_rows"),
    ]
    for expected_counts in [(8, 4, 1, 3), (3, 0, 0, 3)]:
        assert run_repair(spark, path, quarantine) == expected_counts
        repaired = [
            make_fact(key, 1, 50.0, 0.4),
            make_fact(key, 3, 0.0, 0.2),
            make_fact(key, 4, 5.0, math.inf),
        ]
        assert_rows_equal(FactTable(spark, path).read(), repaired)
        assert_rows_equal(
            StoredTable(spark, quarantine).read().select("co_prd", "reason"), reasons
        )
