"""Check that queries expressible in SQL match their reference SQL on typical, edge-case and empty data."""

import importlib
import importlib.util

import pytest

from fundflow.queries.catalog import find_queries
from tests.compare import assert_matches_sql

QUERIES = find_queries()

# These queries are tested separately, against a brute-force implementation or an accuracy threshold.
QUERIES_WITHOUT_SQL = {
    "approx_ratio_quantiles",
    "approx_reporting_funds",
    "fund_segments",
    "heavy_redemption_risk",
    "infer_date_formats",
    "latest_snapshot",
    "reconcile_published_register",
    "redemption_forecast",
    "report_anomaly_scores",
}

# These queries make data-dependent decisions before their final step, or return rows even for empty input.
SENSITIVE_TO_EMPTY_INPUT = [
    "backfill_load",
    "clipped_ratio_limits",
    "export_facts",
    "fund_identity_groups",
    "liquidity_horizons",
    "market_daily_redemptions",
    "mirror_lag",
    "product_peer_rank",
    "publish_facts_database",
    "repair_stored_facts",
    "scheduled_run",
    "scheduled_run_database",
    "sorted_reports",
    "stage_counts",
    "standalone_run_log",
    "unregistered_funds",
    "upsert_facts",
    *(name for name in QUERIES if name.startswith("stream_")),
]


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", SENSITIVE_TO_EMPTY_INPUT)
def test_query_matches_reference_sql_on_empty_input(spark, empty_data, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_data), empty_data, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_no_rows_on_empty_input(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "capture_plan",
        "missed_captures",
        "mirror_lag",
        "report_corrections",
        "load_rule_comparison",
    ],
)
def test_results_do_not_depend_on_session_settings(
    spark, configure, awkward_data, name
):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": False,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 3,
        }
    )
    assert_matches_sql(
        QUERIES[name](spark, awkward_data), awkward_data, get_reference_sql(name)
    )
