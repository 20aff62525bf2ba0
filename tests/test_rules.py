"""Tests for the incremental, backfill and export load rules, using input on which their results differ."""

import dataclasses
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from fundflow.plans.rules import BACKFILL, EXPORT, INCREMENTAL, daily_facts
from fundflow.sources.downloads import DownloadFolder
from tests import samples
from tests.compare import assert_rows_equal


@pytest.fixture
def lines(spark, tmp_path):
    return DownloadFolder(
        spark, samples.write_files(tmp_path, samples.DOWNLOADS)
    ).read_reports()


def ratios(lines, rules):
    return {int(row.n): row.pc_resg for row in daily_facts(lines, rules).collect()}


def test_incremental_rules(lines):
    assert ratios(lines, INCREMENTAL) == {3: 0.2, 8: 0.1, 9: 0.1, 10: math.inf, 11: 0.1}


def test_backfill_rules(lines):
    expected = {8: 0.08, 9: 0.8, 10: math.inf, 12: 0.15, 14: 0.1} | dict.fromkeys(
        [1, 4, 5, 6, 7, 11, 13]
    )
    assert ratios(lines.filter("n != '15'"), BACKFILL) == expected
    with pytest.raises(PySparkException, match="not-a-date"):
        ratios(lines, BACKFILL)


def test_export_rules(lines):
    expected = {
        3: 0.2,
        8: 0.02,
        9: 0.8,
        10: math.inf,
        11: 0.1,
        15: 0.25,
    } | dict.fromkeys([1, 4, 5, 12, 13])
    assert ratios(lines, EXPORT) == expected


def test_rule_options_can_be_overridden(lines):
    assert 10 not in ratios(lines, dataclasses.replace(INCREMENTAL, on_zero="null"))
    actual = ratios(
        lines.filter("n < 14"),
        dataclasses.replace(BACKFILL, pad_key=True, previous_by="date"),
    )
    assert (actual[8], actual[9], actual[11]) == (0.1, 0.4, 0.1)


AMOUNT_STRATEGY = st.sampled_from([None, 0.0, -2.0, 5.0, 40.0])
LINES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([None, "1", "0.1", "2"]),
        st.integers(0, 5),
        AMOUNT_STRATEGY,
        AMOUNT_STRATEGY,
    ),
    max_size=40,
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(lines=LINES_STRATEGY, partitions=st.integers(1, 5))
def test_incremental_ratios_match_python_reference_for_any_partitioning(
    spark, lines, partitions
):
    reports = {
        (int(tax_id.replace(".", "")), day): (seq, assets, redeemed)
        for seq, (tax_id, day, assets, redeemed) in enumerate(lines)
        if tax_id and day
    }
    expected, assets_by_fund = [], {}
    for (fund, _), (seq, assets, redeemed) in sorted(reports.items()):
        prev_assets, assets_by_fund[fund] = assets_by_fund.get(fund), assets
        if None not in (prev_assets, redeemed) and (prev_assets or redeemed):
            expected.append(
                (
                    seq,
                    (
                        redeemed / prev_assets
                        if prev_assets
                        else math.copysign(math.inf, redeemed)
                    ),
                )
            )

    rows = [
        (seq, tax_id, f"2024-1-{day}", *amounts)
        for seq, (tax_id, day, *amounts) in enumerate(lines)
    ]
    schema = "seq long, cnpj_fundo string, dt_comptc string, vl_patrim_liq double, resg_dia double"
    facts = daily_facts(spark.createDataFrame(rows, schema).repartition(partitions))
    assert_rows_equal(facts.select("seq", "pc_resg"), expected)
