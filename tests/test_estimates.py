"""Tests that sketch-based estimates stay within their stated error bounds."""

import bisect

import pytest
from fundflow.queries.analytics import approx_ratio_quantiles
from fundflow.queries.dataset_sql import LINES, REPORTS, month_of
from fundflow.queries.quality import approx_reporting_funds
from tests.compare import fetch_sql_rows

EXACT_FUND_COUNTS_SQL = f"""WITH {LINES}
SELECT CASE WHEN dt_ref IS NOT NULL THEN 'day' WHEN start IS NOT NULL THEN 'month' ELSE 'all' END,
       coalesce(dt_ref, start), count(*), count(DISTINCT co_prd)
FROM (SELECT *, date_trunc('month', dt_ref)::DATE AS start FROM lines)
WHERE co_prd IS NOT NULL AND dt_ref IS NOT NULL GROUP BY ROLLUP (start, dt_ref)"""

SORTED_RATIOS_SQL = f"""WITH {REPORTS}
SELECT {month_of("dt_ref")}, list_sort(list(finite_ratio)) FROM rated WHERE finite_ratio IS NOT NULL GROUP BY 1"""


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_fund_counts(spark, data_dir):
    exact_counts = {
        (grain, start): counts
        for grain, start, *counts in fetch_sql_rows(data_dir, EXACT_FUND_COUNTS_SQL)
    }
    for row in approx_reporting_funds(spark, data_dir).collect():
        line_count, fund_count = exact_counts.pop((row.grain, row.period_start))
        assert row.line_count == line_count
        assert abs(row.funds_estimate - fund_count) <= max(2, 0.05 * fund_count)
    assert not exact_counts


def test_ratio_quantiles(spark, data_dir):
    ratios_by_month = dict(fetch_sql_rows(data_dir, SORTED_RATIOS_SQL))
    for row in approx_ratio_quantiles(spark, data_dir).collect():
        ratios = ratios_by_month.pop(row.ref_month)
        assert row.ratio_count == len(ratios) and row.p75 <= row.p90 <= row.p99
        for quantile, estimate in ((0.75, row.p75), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect.bisect_left(ratios, estimate) + 1
            max_rank = bisect.bisect_right(ratios, estimate)
            tolerance = 0.001 * len(ratios) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(ratios)
                <= max_rank + tolerance
            )
    assert not ratios_by_month
