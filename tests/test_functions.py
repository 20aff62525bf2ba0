"""Unit tests for column expressions. The malformed values are synthetic."""

import datetime
import math
import re
import sys
import unicodedata

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import DoubleType

from fundflow.functions import dates, keys, numbers, urls
from tests.samples import day


@pytest.fixture
def check(spark):
    """Return a function asserting that an expression on column ``x`` maps each input to its expected value."""

    def check_cases(expression, cases, input_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"x {input_type}")
        assert dict(df.select("x", expression).collect()) == cases

    return check_cases


def test_fund_key_pads_without_truncating_or_trimming(check):
    cases = {
        "02.222.222/0001-22": "02222222000122",
        "2.222.222/0001-22": "02222222000122",
        "102.222.222/0001-22": "102222222000122",
        "2.222.222/0001-22 ": "2222222000122 ",
        "./-": "00000000000000",
        None: None,
    }
    check(keys.fund_key("x"), cases)
    check(keys.fund_key("x", pad=False), {"2.222.222/0001-22": "2222222000122"})


def test_restores_leading_zeros_in_numeric_keys(check):
    check(
        keys.restore_leading_zeros("x"),
        {"2222222000122": "02222222000122", "1.5": "1.5", "١٢": "١٢", None: None},
    )
    check(
        keys.key_from_number("x"),
        {2.222222000122e12: "02222222000122", None: None},
        "double",
    )


def test_parse_date_accepts_only_well_formed_valid_dates(check):
    rejected = [
        "2023-02-29",
        "0000-01-01",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01",
        "+2024-01-05",
        "2024-001-05",
    ]
    cases = {
        "2024-02-29": day("2024-02-29"),
        "2024-1-5": day("2024-01-05"),
        "0001-01-01": datetime.date.min,
    }
    check(
        dates.parse_date("x"),
        cases | dict.fromkeys([*rejected, "٢٠٢٤-01-05", "", None]),
    )


def test_parse_date_strict_allows_null_but_raises_on_malformed_input(check):
    check(dates.parse_date_strict("x"), {"2024-1-5": day("2024-01-05"), None: None})
    with pytest.raises(PySparkException, match="malformed report date: 2024-02-30"):
        check(dates.parse_date_strict("x"), {"2024-02-30": None})


def test_listing_times_ignore_daylight_saving(check, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    rejected = [
        "2024-03-10 24:00",
        "2024-3-10 02:30",
        "2024-03-10 02:30:00",
        "2024-02-30 02:30",
        "-",
    ]
    dst_gap_case = {"2024-03-10 02:30": datetime.datetime(2024, 3, 10, 2, 30)}
    check(dates.parse_minute("x"), dst_gap_case | dict.fromkeys(rejected))


def test_refresh_window_lags_run_date_by_two_days(check):
    cases = {
        datetime.datetime(2020, 3, 2, 23, 59): day("2020-01-01"),
        datetime.datetime(2020, 3, 3): day("2020-02-01"),
        datetime.datetime(2020, 4, 2): day("2020-02-01"),
        datetime.datetime(2020, 1, 3): day("2019-12-01"),
    }
    check(dates.refresh_start("x"), cases, "timestamp_ntz")


def test_division_by_zero_preserves_dividend_sign(check):
    cases = {
        (1.0, 4.0): 0.25,
        (1.0, -0.0): math.inf,
        (-1.0, 0.0): -math.inf,
        (0.0, 0.0): None,
        (None, 0.0): None,
        (1.0, None): None,
    }
    check(numbers.divide("x.a", "x.b"), cases, "struct<a: double, b: double>")


def test_parse_number_strict_allows_missing_but_raises_on_malformed_input(check):
    parse_expr = numbers.parse_number_strict("x", DoubleType())
    check(parse_expr, {"1.5E8": 1.5e8, "NaN": None, "N/A": None, None: None})
    with pytest.raises(PySparkException, match="not a number: 1,5"):
        check(parse_expr, {"1,5": None})


def test_urls_split_at_last_slash(check):
    cases = {
        "http://h/a/b.csv": ("http://h/a/", "b.csv"),
        "http://h/a/": ("http://h/a/", ""),
        "b.csv": ("", "b.csv"),
    }
    check(struct(urls.folder_of("x"), urls.file_name_of("x")), cases)


def test_file_month_requires_exact_monthly_file_name(check):
    rejected = [
        "inf_diario_fi_202413.csv",
        "inf_diario_fi_202401.CSV",
        "inf_diario_fi_202401.csv\n",
        "x_202401.csv",
    ]
    check(
        urls.file_month("x"),
        {"inf_diario_fi_202401.csv": 202401} | dict.fromkeys(rejected),
    )


def test_link_resolution_matches_rfc_3986_examples(check):
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../../": "http://a/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "/../g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/../x": "http://a/b/c/g#s/../x",
        "g//h/../É%20": "http://a/b/c/g//É%20",
        "HTTPS://B/x/../y?": "HTTPS://B/y?",
    }
    check(
        urls.remove_dot_segments(urls.resolve_link(lit("http://a/b/c/d;p?q"), "x")),
        cases,
    )
    check(urls.resolve_link(lit("http://a"), "x"), {"g": "http://a/g"})
