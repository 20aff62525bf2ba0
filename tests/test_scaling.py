"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    format_string,
    length,
    lit,
    when,
    xxhash64,
)

from fundflow.functions.dates import is_malformed_date
from fundflow.operators.joins import skew_join
from fundflow.operators.similarity import one_edit_pairs
from fundflow.plans.rules import (
    BACKFILL,
    EXPORT,
    INCREMENTAL,
    CountedBatch,
    daily_facts,
    with_report_key,
    prune_skewed_keys,
)
from fundflow.quality.loads import compare_rules, find_facts_at_risk
from fundflow.queries import analytics, jobs, monitoring, steps
from fundflow.sources.downloads import DownloadFolder, land_files
from fundflow.sources.tables import read_table
from fundflow.storage.facts import FactTable
from fundflow.streaming.replay import replay_rows
from tests.compare import assert_rows_equal

SMALL_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    "spark.sql.shuffle.partitions": 40,
}


def get_physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def generate_report_lines(spark, num_funds, num_days):
    """Generate one report per fund per day, starting on 2024-01-01."""
    return spark.range(num_funds * num_days, numPartitions=4).select(
        col("id").alias("seq"),
        lit("inf_diario_fi_202401.csv").alias("file_name"),
        format_string("%014d", col("id") % num_funds).alias("cnpj_fundo"),
        date_add(lit("2024-01-01"), (col("id") / num_funds).cast("int"))
        .cast("string")
        .alias("dt_comptc"),
        (col("id") + 100.0).alias("vl_patrim_liq"),
        lit(1.0).alias("resg_dia"),
    )


@pytest.mark.parametrize(
    "query",
    [
        steps.redemption_ratio,
        analytics.monthly_fund_summary,
        analytics.rolling_redemptions,
        analytics.redemption_spikes,
        analytics.outflow_streaks,
        analytics.net_asset_drawdown,
    ],
)
def test_deduplication_and_per_fund_windows_use_two_shuffles(spark, small_data, query):
    assert count_shuffles(query(spark, small_data)) == 2


def test_skewed_fund_is_partially_aggregated_before_first_shuffle(spark, small_data):
    plan = get_physical_plan(
        daily_facts(read_table(spark, small_data, "daily_reports"))
    )
    assert "partial_max_by" in plan[plan.rindex("Exchange ") :]


@pytest.mark.parametrize("rules", [INCREMENTAL, BACKFILL, EXPORT])
def test_load_shuffles_once_without_skew(spark, rules):
    assert (
        count_shuffles(CountedBatch(generate_report_lines(spark, 50, 20), rules).facts)
        == 1
    )


@pytest.mark.parametrize("rules", [INCREMENTAL, BACKFILL, EXPORT])
def test_load_preaggregates_skewed_keys_before_shuffling_by_fund(spark, rules):
    fund_idx = col("seq") % 300
    tax_id = (
        when(fund_idx < 70, "00.000.000/0002-99")
        .when(fund_idx < 140, "299")
        .when(fund_idx < 210, None)
    )
    lines = generate_report_lines(spark, 300, 20).withColumn(
        "cnpj_fundo", tax_id.otherwise(col("cnpj_fundo"))
    )
    batch = CountedBatch(lines, rules)
    single_pass_batch = CountedBatch(lines, rules, read_once=True)
    plan = get_physical_plan(batch.facts)
    assert "Union" in plan and "partial_max_by" in plan[plan.rindex("Exchange ") :]
    assert batch.facts.schema == single_pass_batch.facts.schema
    assert_rows_equal(
        batch.facts, [tuple(row) for row in single_pass_batch.facts.collect()]
    )
    assert (
        batch.counts() == single_pass_batch.counts()
        and batch.counts().rows_read == 6000
    )


def test_rule_sets_share_two_shuffles_by_fund(spark, small_data):
    comparison = compare_rules(read_table(spark, small_data, "daily_reports"))
    comparison.collect()
    reused_exchanges = get_physical_plan(comparison).count("ReusedExchange")
    assert (count_shuffles(comparison) - reused_exchanges, reused_exchanges) == (3, 1)


def test_pruning_skewed_keys_preserves_results_for_all_rule_sets(spark):
    # The skewed keys and malformed lines are synthetic.
    hot_keys = [
        ("1", "2024-01-02"),
        ("1", "never"),
        ("1", None),
        (None, "2024-01-02"),
    ] * 1100
    other_keys = [
        ("01", "2024-01-02"),
        ("1", "2024-1-3"),
        ("1.", "2024-01-03"),
        ("1", "2024-01-04"),
        ("1", "2024-01-01"),
    ]
    other_keys += [
        (None, None),
        (None, "2024-01-03"),
        ("", ""),
        ("2", None),
        ("2", "2024-01-05"),
        ("2", "2024-01-06"),
    ]
    rows = [
        (seq, *key, float(seq % 5), float(seq % 3))
        for seq, key in enumerate(hot_keys + other_keys)
    ]
    schema = "seq long, cnpj_fundo string, dt_comptc string, vl_patrim_liq double, resg_dia double"
    lines = spark.createDataFrame([*rows, rows[0], rows[-1]], schema)
    assert prune_skewed_keys(lines).count() == 4 * 2 + len(other_keys) + 1

    inputs = {
        INCREMENTAL: lines,
        BACKFILL: lines.filter(~is_malformed_date("dt_comptc")),
        EXPORT: lines,
    }
    ratio_maps = [
        dict(daily_facts(df, rules).select("seq", "pc_resg").collect())
        for rules, df in inputs.items()
    ]
    expected = [
        (
            seq,
            *(
                value
                for ratios in ratio_maps
                for value in (seq in ratios, ratios.get(seq))
            ),
        )
        for seq, *_ in rows
    ]
    assert_rows_equal(compare_rules(lines), expected)
    assert compare_rules(lines.limit(0)).collect() == []


def test_landed_files_compress_to_under_half_of_raw_size(spark, tmp_path):
    lines = generate_report_lines(spark, 300, 20)
    land_files(lines, str(tmp_path / "landed"))
    (text_bytes,) = lines.agg(
        F.sum(length(concat_ws(";", *lines.drop("file_name").columns)))
    ).first()
    assert (
        0
        < sum(part_file.stat().st_size for part_file in tmp_path.rglob("part-*"))
        < text_bytes / 2
    )
    actual = (
        DownloadFolder(spark, str(tmp_path / "landed"))
        .read_reports()
        .select(lines.columns)
    )
    assert_rows_equal(actual, [tuple(row) for row in lines.collect()])


def test_scans_use_column_pruning_and_predicate_pushdown(spark, configure, small_data):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(monitoring.reports_as_known_at(spark, small_data))
    assert "LessThanOrEqual(captured_at" in plan and "IsNotNull(cnpj_fundo)" in plan
    assert "vl_quota" not in plan


def test_lookup_pushes_down_key_filter(spark, configure, small_data):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    assert "PushedFilters: [In(co_prd" in get_physical_plan(
        jobs.fund_history(spark, small_data)
    )


def test_reporting_gaps_does_not_explode_date_ranges(spark, small_data):
    assert "Generate" not in get_physical_plan(
        analytics.reporting_gaps(spark, small_data)
    )


def test_month_filter_prunes_partitions(spark, small_data):
    assert {
        file.split("/")[-2]
        for file in steps.filter_month(spark, small_data).inputFiles()
    } == {"ref_month=202401"}


def test_parallel_write_produces_one_file_per_month(spark, small_data, tmp_path):
    facts = daily_facts(read_table(spark, small_data, "daily_reports"))
    table = FactTable(spark, str(tmp_path)).append(facts.repartition(32))
    assert (
        len(table.read().inputFiles()) == len(table.months)
        and table.count() == facts.count()
    )


def test_top_daily_redemptions_applies_group_limit_before_shuffle(spark, small_data):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(analytics.top_daily_redemptions(spark, small_data)),
    )


@pytest.mark.parametrize("query", [steps.stamp_capture_time])
def test_pages_are_parsed_once_without_python_udfs(spark, small_data, query):
    plan = get_physical_plan(query(spark, small_data))
    assert plan.count("regexp_replace(html") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["hot", None])
def test_skew_join_splits_hot_key_between_two_aggregations(
    spark, configure, how, hot_key
):
    configure(SMALL_PARTITION_CONF)
    key = when(col("id") % 3 == 0, hot_key).otherwise((col("id") % 5000).cast("string"))
    df = spark.range(60_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("payload")
    )
    joined = skew_join(
        df, df.groupBy("key").count(), ["key"], how, nulls_match=hot_key is None
    )
    result = joined.groupBy("key").agg(*map(F.max, joined.columns))
    result.collect()
    assert "skew=true" in get_physical_plan(result)


def test_signatures_are_never_broadcast(spark, small_data):
    products = read_table(spark, small_data, "product_registry")
    assert "Broadcast" not in get_physical_plan(
        one_edit_pairs(products, products, "co_prd", "product_name")
    )


def test_dry_run_keys_are_never_broadcast(spark):
    at_risk = find_facts_at_risk(
        generate_report_lines(spark, 50, 20),
        with_report_key(generate_report_lines(spark, 51, 20)),
    )
    assert sorted((int(row.co_prd), row.dt_ref.day) for row in at_risk.collect()) == [
        (50, day) for day in range(2, 21)
    ]
    assert "Broadcast" not in get_physical_plan(at_risk)


def test_micro_batches_use_adaptive_execution(spark, small_data):
    holidays = read_table(spark, small_data, "bank_holidays")
    plans = []

    def capture_plans(feed):
        feed.for_each_batch(
            feed.read(holidays.schema),
            lambda batch: plans.append(get_physical_plan(batch.distinct())),
        )

    replay_rows(holidays, lit(1), capture_plans)
    assert len(plans) == 1 and "AdaptiveSparkPlan" in plans[0]
