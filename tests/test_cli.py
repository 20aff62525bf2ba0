"""End-to-end CLI tests, from source files to results."""

import json

import pytest

from fundflow.cli import main
from tests import samples
from tests.compare import assert_rows_equal


@pytest.fixture
def downloads(spark, tmp_path):
    return samples.write_files(tmp_path / "downloads", samples.DOWNLOADS)


def run_cli(*command, **options):
    main(
        [
            *command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_scheduled_run_from_saved_page(spark, downloads, tmp_path):
    samples.write_files(tmp_path, {"page.html": samples.LISTING_HTML})
    samples.products(spark).write.parquet(str(tmp_path / "products"))
    run_cli(
        "scheduled",
        run_id="1",
        root=tmp_path,
        page=tmp_path / "page.html",
        folder_url=samples.FOLDER_URL,
        fetched_at="2020-03-02 10:00",
        products=tmp_path / "products",
        administrator="ADMIN A",
        output=tmp_path / "log",
    )
    expected = [
        (1, "capture", 4, 2, 4),
        (2, "load", 15, 5, 5),
        (3, "reconcile", 7, 1, None),
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "log")), expected)


@pytest.mark.parametrize(
    ("command", "rows"),
    [("backfill", 12), ("upsert", 5), ("deliveries", 5), ("refresh", 5)],
)
def test_load_commands_write_table_readable_by_show(spark, tmp_path, command, rows):
    reports = {
        name: text
        for name, text in samples.DOWNLOADS.items()
        if name.startswith("inf_")
    }
    input_dir = samples.write_files(tmp_path / "landing" / "capture=1", reports)
    options_by_command = {
        "backfill": {"downloads": input_dir, "quarantine": tmp_path / "quarantine"},
        "upsert": {"downloads": input_dir},
        "deliveries": {"files": input_dir, "quarantine": tmp_path / "quarantine"},
        "refresh": {
            "landing": tmp_path / "landing",
            "checkpoint": tmp_path / "progress",
            "header": samples.HEADER,
        },
    }
    run_cli(command, facts=tmp_path / "facts", **options_by_command[command])
    run_cli("show", table=tmp_path / "facts", output=tmp_path / "shown")
    assert spark.read.parquet(str(tmp_path / "shown")).count() == rows


def test_export_then_lookup(downloads, tmp_path, capsys):
    run_cli("export", downloads=downloads, export=tmp_path / "export")
    run_cli("lookup", export=tmp_path / "export", fund=samples.TWO, reports=3)
    stdout = capsys.readouterr().out
    assert stdout.count(samples.TWO) == 3 and "Infinity" in stdout


def test_query_accepts_parameters_as_options(spark, small_data, tmp_path):
    run_cli(
        "query",
        "top_daily_redemptions",
        data_dir=small_data,
        count=2,
        output=tmp_path / "top",
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "top")).select("place").distinct(),
        [(1,), (2,)],
    )


def test_help_describes_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "deepest fall" in capsys.readouterr().out
