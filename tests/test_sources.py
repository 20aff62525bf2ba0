"""Tests for reading published files and inferring their date formats. All file contents are synthetic."""

import random

import pytest

from fundflow.queries.quality import infer_date_formats
from fundflow.schemas import REGISTER_FILE_SCHEMA
from fundflow.sources.date_formats import with_inferred_dates
from fundflow.sources.downloads import LATIN_1, UTF_8, DownloadFolder, land_files
from fundflow.sources.exports import read_export, write_export
from tests.compare import assert_rows_equal
from tests.samples import HEADER, day, write_files


def generate_edge_case_texts():
    rng = random.Random(5)
    latin_1 = [chr(code) for code in range(256) if chr(code) not in "\r\n"]
    texts = [
        "".join(rng.choices('";,\\ \t#aé', k=rng.randrange(1, 6))) for _ in range(600)
    ]
    return [
        *texts,
        *latin_1,
        *(f'"{char};' for char in latin_1),
        "NA",
        "ï»¿x",
        "007",
        "ç" * 50_000,
        None,
    ]


def test_preserves_arrival_order_across_files_and_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    files = {
        f"inf_diario_fi_20200{month}.csv": HEADER
        + "".join(f"1;;;;{month * 10_000 + n}\n" for n in range(900 + month))
        for month in (3, 1, 2)
    }
    lines = DownloadFolder(spark, write_files(tmp_path, files)).read_reports()
    assert lines.rdd.getNumPartitions() > len(files)
    labels_by_seq = dict(lines.select("seq", "n").collect())
    assert len(labels_by_seq) == 2706
    assert [labels_by_seq[seq] for seq in sorted(labels_by_seq)] == sorted(
        labels_by_seq.values()
    )


def test_unions_files_with_different_headers(spark, tmp_path):
    files = {
        "inf_diario_fi_1.csv": "\nCNPJ_FUNDO;VL_PATRIM_LIQ;RESG_DIA\nNA;100;NaN\n",
        "inf_diario_fi_2 +%.csv": 'RESG_DIA;"VL_PATRIM_LIQ";CNPJ_FUNDO;Obs. 1;;FILE_NAME\r\n7;200;2;ação;x;y\r\n',
        "inf_diario_fi_3.csv": "",
    }
    lines = DownloadFolder(spark, write_files(tmp_path, files)).read_reports()
    expected = [
        ("inf_diario_fi_1.csv", None, 100.0, None, None, None),
        ("inf_diario_fi_2 +%.csv", "2", 200.0, 7.0, None, "ação"),
    ]
    assert_rows_equal(
        lines.select(
            "file_name", "cnpj_fundo", "vl_patrim_liq", "resg_dia", "nr_cotst", "obs_1"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "line",
    ["1;2020-01-03;1;50;100;x", "1;2020-01-03;1;50;100;", '1;2020-01-03;5;1;é"x;y"'],
)
def test_extra_field_fails_read_regardless_of_column_pruning(spark, tmp_path, line):
    lines = DownloadFolder(
        spark, write_files(tmp_path, {"inf_diario_fi_1.csv": HEADER + line})
    ).read_reports()
    for action in (lines.count, lines.select("resg_dia").collect):
        with pytest.raises(Exception, match="more fields than its header"):
            action()


def test_parses_short_lines_and_quoted_delimiters(spark, tmp_path):
    content = HEADER + '1;2020-01-02;5\n"2;"";;;;";2020-01-02\n3;;;;"a;b"\n'
    lines = DownloadFolder(
        spark, write_files(tmp_path, {"inf_diario_fi_1.csv": content})
    ).read_reports()
    expected = [("1", 5.0, None), ('2;";;;;', None, None), ("3", None, "a;b")]
    assert_rows_equal(lines.select("cnpj_fundo", "vl_patrim_liq", "n"), expected)


@pytest.mark.parametrize("encoding", [LATIN_1, UTF_8])
def test_landed_text_round_trips(spark, tmp_path, encoding):
    rows = [
        (text, seq, f"cadastro {seq % 2}:é.csv", text)
        for seq, text in enumerate(generate_edge_case_texts())
    ]
    register = spark.createDataFrame(
        rows, "denom_social string, seq long, file_name string, admin string"
    )
    land_files(register, str(tmp_path / "landed"), encoding)
    downloads = DownloadFolder(spark, str(tmp_path / "landed"))
    assert_rows_equal(
        downloads.read(downloads.names(), REGISTER_FILE_SCHEMA, encoding).select(
            register.columns
        ),
        rows,
    )


def test_landed_empty_string_is_read_as_null(spark, tmp_path):
    land_files(
        spark.sql("SELECT 1L AS seq, 'cadastro_fi_1.csv' AS file_name, '' AS admin"),
        str(tmp_path / "landed"),
    )
    assert_rows_equal(
        DownloadFolder(spark, str(tmp_path / "landed"))
        .read_newest_register()
        .select("admin"),
        [(None,)],
    )


def test_exported_values_round_trip(spark, tmp_path):
    amounts = [
        None,
        float("inf"),
        float("-inf"),
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
    ]
    rows = [
        (text, amounts[i % len(amounts)])
        for i, text in enumerate(generate_edge_case_texts())
    ] + [(None, None)]
    write_export(
        spark.createDataFrame(rows, "co_prd string, pc_resg double"), str(tmp_path)
    )
    assert_rows_equal(read_export(spark, str(tmp_path)), rows)


def test_infers_date_format_per_file(spark):
    cases = [
        ("inf_diario_fi_202403.csv", "03/04/2024", "M/d/yyyy", "2024-03-04"),
        ("inf_diario_fi_202404.csv", "03/04/2024", "d/M/yyyy", "2024-04-03"),
        ("inf_diario_fi_202404.csv", " 2024-4-5 00:00:00", "yyyy-M-d", "2024-04-05"),
        ("inf_diario_fi_202404.csv", "20240408", "yyyyMMdd", "2024-04-08"),
        ("inf_diario_fi_202404.csv", "9.4.2024", "d.M.yyyy", "2024-04-09"),
        ("unnamed.csv", "03/04/2024", "d/M/yyyy", "2024-04-03"),
        ("majority.csv", "03/04/2024", "M/d/yyyy", "2024-03-04"),
        ("majority.csv", "03/14/2024", "M/d/yyyy", "2024-03-14"),
        ("majority.csv", "03/14/2024", "M/d/yyyy", "2024-03-14"),
        ("majority.csv", "15/03/2024", None, None),
        ("majority.csv", "2024-02-30", None, None),
        ("majority.csv", None, None, None),
    ]
    lines = spark.createDataFrame(
        [case[:2] for case in cases], "file_name string, dt_comptc string"
    )
    assert_rows_equal(
        with_inferred_dates(lines),
        [(*case[:3], case[3] and day(case[3])) for case in cases],
    )


def test_infers_day_first_dates_in_dataset(spark, medium_data):
    slash_date_rows = (
        infer_date_formats(spark, medium_data)
        .filter("dt_comptc LIKE '__/__/____'")
        .collect()
    )
    assert slash_date_rows and all(
        f"{row.dt_ref:%d/%m/%Y}" == row.dt_comptc for row in slash_date_rows
    )
