"""Tests for the streaming jobs under restarts, replays and out-of-order data."""

import dataclasses
import os
import time

import pytest
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from fundflow.queries import streams_sql
from fundflow.schemas import RATIO_INPUT_COLUMNS, REPORT_FILE_SCHEMA
from fundflow.sources.downloads import land_files
from fundflow.sources.tables import read_table
from fundflow.storage.table import StoredTable
from fundflow.streaming import reports
from fundflow.streaming.feed import Feed
from fundflow.streaming.manifest import track_file_versions
from fundflow.streaming.refresh import refresh_facts
from fundflow.streaming.register import report_unregistered_changes
from fundflow.streaming.replay import replay_rows
from tests import samples
from tests.compare import assert_matches_sql, assert_rows_equal

REPORT_SCHEMA = StructType(
    [
        REPORT_FILE_SCHEMA[name]
        for name in ("cnpj_fundo", "dt_comptc", *RATIO_INPUT_COLUMNS)
    ]
).add("n", "string")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def replay_roughly(output, stop_before_commit):
    """Replay rows through a job, interrupting it once per delivery, then rerun it with a new checkpoint."""

    def replay(df, arrival_col, job):
        sources = []

        def interrupt_and_restart(source):
            sources.append(source)
            with stop_before_commit(output):
                job(source)
            job(source)

        replay_rows(df, arrival_col, interrupt_and_restart, deliveries=2)
        job(
            dataclasses.replace(
                sources[0], checkpoint_path=f"{sources[0].checkpoint_path}-new"
            )
        )

    return replay


def hash_to_arrival_bucket(*columns):
    return pmod(xxhash64(*columns), lit(4))


def test_totals_and_latest_reports_are_unaffected_by_order_or_restarts(
    spark, awkward_data, output, replay_roughly
):
    reports_df = read_table(spark, awkward_data, "captured_reports")
    latest_path = f"{output}-latest"
    replay_roughly(
        reports_df,
        hash_to_arrival_bucket("seq"),
        lambda source: reports.track_daily_totals(source, latest_path, output),
    )
    assert_matches_sql(
        StoredTable(spark, output).read(), awkward_data, streams_sql.STREAM_DAILY_TOTALS
    )
    assert_matches_sql(
        StoredTable(spark, latest_path).read().drop("seq"),
        awkward_data,
        streams_sql.STREAM_LATEST_REPORTS,
    )


def test_file_versions_are_unaffected_by_order_or_restarts(
    spark, awkward_data, output, replay_roughly
):
    manifest_df = read_table(spark, awkward_data, "file_manifest")
    arrival_col = hash_to_arrival_bucket(monotonically_increasing_id())
    replay_roughly(
        manifest_df,
        arrival_col,
        lambda source: track_file_versions(source, f"{output}-sightings", output),
    )
    assert_matches_sql(
        StoredTable(spark, output).read(),
        awkward_data,
        streams_sql.STREAM_FILE_VERSIONS,
    )


def test_alerts_are_emitted_exactly_once(spark, awkward_data, output, replay_roughly):
    reports_df = read_table(spark, awkward_data, "captured_reports")
    products_df = read_table(spark, awkward_data, "product_registry")
    replay_roughly(
        reports_df,
        "captured_at",
        lambda source: reports.alert_heavy_redemptions(source, products_df, output),
    )
    assert_matches_sql(
        StoredTable(spark, output).read(),
        awkward_data,
        streams_sql.STREAM_REDEMPTION_ALERTS,
    )


def test_register_events_are_emitted_exactly_once(
    spark, awkward_data, output, replay_roughly
):
    register_df = read_table(spark, awkward_data, "fund_register")
    products_df = read_table(spark, awkward_data, "product_registry")
    replay_roughly(
        register_df,
        "snapshot_date",
        lambda source: report_unregistered_changes(source, products_df, output),
    )
    assert_matches_sql(
        StoredTable(spark, output).read(),
        awkward_data,
        streams_sql.STREAM_UNREGISTERED_FUNDS,
    )


def test_versions_are_appended_exactly_once_in_any_order(
    spark, awkward_data, output, replay_roughly
):
    reports_df = read_table(spark, awkward_data, "captured_reports")
    replay_roughly(
        reports_df,
        hash_to_arrival_bucket("seq"),
        lambda source: reports.append_new_versions(source, output),
    )
    assert_matches_sql(
        StoredTable(spark, output).read(),
        awkward_data,
        streams_sql.STREAM_DISTINCT_REPORTS,
    )


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    processed_values = []
    source = Feed(spark, str(landing_dir), str(tmp_path / "checkpoint"))
    for name, age_in_days in (("prompt", 0), ("delayed", 400)):
        samples.write_files(landing_dir, {f"{name}/file.txt": name})
        os.utime(
            landing_dir / name / "file.txt", (time.time() - age_in_days * 86_400,) * 2
        )
        stream_df = source.reader(StructType().add("value", "string")).text(
            source.landing_path
        )
        source.for_each_batch(
            stream_df,
            lambda batch_df: processed_values.extend(
                row.value for row in batch_df.collect()
            ),
        )
    assert processed_values == ["prompt", "delayed"]


class TestRefresh:
    @pytest.fixture
    def refresh(self, spark, tmp_path):
        """Write files to the landing directory, run the refresh job, and return the stored row labels."""
        facts_path = samples.stored_facts(spark, tmp_path / "facts")

        def land_and_run(files, checkpoint="checkpoint", layout=REPORT_SCHEMA):
            source = Feed(
                spark,
                samples.write_files(tmp_path / "landing", files),
                str(tmp_path / checkpoint),
            )
            refresh_facts(source, facts_path, layout)
            return samples.labels(spark, facts_path)

        return land_and_run

    def test_refresh_is_idempotent_and_skips_stale_captures(
        self, spark, tmp_path, refresh
    ):
        def build_capture_files(capture_id, february_csv):
            prefix = f"capture={capture_id}/inf_diario_fi"
            return {
                f"{prefix}_202001.csv": samples.JANUARY_CSV,
                f"{prefix}_202002.csv": february_csv,
            }

        retained_labels = ["old 0", "old 1", "old 5"]
        corrected_csv = f"{samples.HEADER}{samples.ONE};2020-01-31;4000;300;corrected\n"
        assert refresh(build_capture_files("2020-02-07", samples.FEBRUARY_CSV)) == [
            "10",
            "11",
            "3",
            "8",
            "9",
            *retained_labels,
        ]
        assert refresh(build_capture_files("2020-02-09", corrected_csv)) == [
            "corrected",
            *retained_labels,
        ]
        assert refresh(build_capture_files("2020-02-08", samples.FEBRUARY_CSV)) == [
            "corrected",
            *retained_labels,
        ]
        skipped_df = StoredTable(spark, str(tmp_path / "facts" / "passed_over")).read()
        assert_rows_equal(
            skipped_df.select("arrival", "row_count", "newest_applied"),
            [("2020-02-08", 15, "2020-02-09")],
        )
        assert refresh({}, checkpoint="lost") == ["corrected", *retained_labels]

    def test_reordered_columns_fail_the_job(self, refresh):
        reordered_csv = samples.JANUARY_CSV.replace(
            "VL_PATRIM_LIQ;RESG_DIA", "RESG_DIA;VL_PATRIM_LIQ"
        )
        with pytest.raises(Exception, match="header does not conform"):
            refresh({"capture=1/inf_diario_fi_202001.csv": reordered_csv})

    def test_ignores_temporary_and_unrelated_files(self, refresh):
        truncated_csv = f"{samples.HEADER}9;2019-12-02;100;0;x\n9;2019-12-03;100;1"
        files = {
            "capture=1/inf_diario_fi_201912.csv.tmp": truncated_csv,
            "capture=1/notes.csv": "no report",
        }
        assert refresh(files) == [f"old {i}" for i in range(6)]

    # The malformed lines are synthetic test data.
    @pytest.mark.parametrize(
        ("line", "complaint"),
        [("1,5;0;x", "not a number"), ("1;5;0;x", "more fields than")],
    )
    @pytest.mark.parametrize("numbered", [False, True])
    def test_malformed_line_fails_the_job(self, refresh, line, complaint, numbered):
        schema = (
            StructType([*StructType().add("seq", "long"), *REPORT_SCHEMA])
            if numbered
            else REPORT_SCHEMA
        )
        content = (
            f"{'SEQ;' * numbered}{samples.HEADER}{'7;' * numbered}1;2020-01-02;{line}\n"
        )
        with pytest.raises(Exception, match=complaint):
            refresh({"capture=1/inf_diario_fi_202001.csv": content}, layout=schema)


def test_refresh_reads_landed_part_files(spark, tmp_path, output):
    schema = StructType([*StructType().add("seq", "long"), *REPORT_SCHEMA])
    rows = [
        (1, "1", "2020-01-02", 100.0, 0.0, "a"),
        (2, "1", "2020-01-03", 75.0, 25.0, "b"),
    ]
    reports_df = spark.createDataFrame(rows, schema).withColumn(
        "file_name", lit("inf_diario_fi_202001.csv")
    )
    land_files(reports_df, str(tmp_path / "landing" / "capture=1"))
    refresh_facts(
        Feed(spark, str(tmp_path / "landing"), str(tmp_path / "progress")),
        output,
        schema,
    )
    assert_rows_equal(
        StoredTable(spark, output).read().select("n", "pc_resg"), [("b", 0.25)]
    )
