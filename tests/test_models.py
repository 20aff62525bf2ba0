"""Tests for the models on held-out data and on insufficient training data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from fundflow.models.anomalies import (
    fit_baselines,
    report_signals,
    score_reports,
    score_signals,
)
from fundflow.models.forecast import forecast_month
from fundflow.models.risk import score_heavy_redemptions
from fundflow.models.segments import FEATURES, segment_funds
from fundflow.queries.dataset import read_report_panel
from fundflow.queries.dataset_sql import REPORTS
from fundflow.queries.models import fund_segments
from tests.compare import assert_matches_sql, assert_rows_equal

ACTUAL_MEANS_SQL = f"""WITH {REPORTS}
SELECT co_prd, avg(finite_ratio) FILTER (dt_ref BETWEEN '2024-03-01' AND '2024-03-31') AS actual
FROM rated WHERE finite_ratio BETWEEN 0 AND 1 GROUP BY 1 HAVING min(dt_ref) < '2024-03-01'"""

OUTCOMES_SQL = f"""WITH {REPORTS}
SELECT co_prd, dt_ref, finite_ratio >= 0.01 AS heavy FROM rated
WHERE finite_ratio IS NOT NULL AND dt_ref >= '2024-02-01'"""

PROFILES_SQL = """
SELECT co_prd, avg((pc_resg > 0)::INTEGER) AS redeeming_share, avg(pc_resg) AS mean_ratio,
       ln(avg(vl_patrim_liq)) AS log_assets
FROM stored_facts WHERE co_prd IS NOT NULL AND vl_patrim_liq > 0 AND pc_resg BETWEEN 0 AND 1 GROUP BY 1"""


@pytest.fixture
def reports(spark, medium_data):
    return read_report_panel(spark, medium_data)


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def overwrite_redemptions_since(reports, start_date):
    return reports.withColumn(
        "resg_dia", when(col("dt_ref") >= start_date, 1234.5).otherwise(col("resg_dia"))
    )


class TestForecast:
    def test_ranks_funds_and_reports_correct_metrics(self, reports, medium_data):
        result = forecast_month(reports, 202403)
        assert_matches_sql(result.funds.drop("forecast"), medium_data, ACTUAL_MEANS_SQL)
        funds = to_pandas(result.funds)
        assert funds.forecast.between(0, 1).all()
        labeled = funds.dropna()
        assert result.rank_correlation == pytest.approx(
            labeled.forecast.rank().corr(labeled.actual.rank())
        )
        assert result.mean_absolute_error == pytest.approx(
            (labeled.forecast - labeled.actual).abs().mean()
        )
        assert result.rank_correlation >= 0.4

    def test_no_leakage_from_target_month(self, reports):
        altered = forecast_month(
            overwrite_redemptions_since(reports, "2024-02-01"), 202402
        )
        assert_rows_equal(
            altered.funds.drop("actual"),
            forecast_month(reports, 202402).funds.drop("actual").collect(),
        )

    def test_fits_small_training_set_and_logs_fallback(self, spark, caplog):
        def get_forecasts(months):
            # Each fund's February redemption ratio is four times its January ratio.
            rows = [(str(n), date(2024, 1, 1), 1.0, 0.0) for n in range(1, 14)]
            rows += [
                (str(n), date(2024, m, 2), 1.0, n * 4**m / 10**4)
                for n in range(1, 14)
                for m in months
            ]
            reports = spark.createDataFrame(
                rows,
                "co_prd string, dt_ref date, vl_patrim_liq double, resg_dia double",
            )
            return dict(forecast_month(reports, 202403).funds.drop("actual").collect())

        assert (
            get_forecasts([1, 2])["13"] > 13 * 16 / 10**4
            and "no model" not in caplog.text
        )
        assert (
            get_forecasts([2])["13"] == pytest.approx(13 * 16 / 10**4)
            and "no model" in caplog.text
        )

    def test_handles_insufficient_training_data(self, spark, awkward_data):
        funds = forecast_month(read_report_panel(spark, awkward_data), 202403).funds
        assert_matches_sql(
            funds.where("forecast BETWEEN 0 AND 1").drop("forecast"),
            awkward_data,
            ACTUAL_MEANS_SQL,
        )


class TestRisk:
    def test_separates_holdout_classes_and_reports_correct_auc(
        self, reports, medium_data
    ):
        result = score_heavy_redemptions(reports, "2024-02-01")
        assert_matches_sql(
            result.reports.where("risk BETWEEN 0 AND 1").drop("risk"),
            medium_data,
            OUTCOMES_SQL,
        )
        scored = to_pandas(result.reports)
        num_positives = scored.heavy.sum()
        auc = (scored.risk.rank()[scored.heavy].mean() - (num_positives + 1) / 2) / (
            len(scored) - num_positives
        )
        assert result.area_under_curve == pytest.approx(auc, abs=1e-9)
        assert auc >= 0.7

    def test_report_does_not_leak_into_its_own_score(self, reports):
        def score_first_day(df):
            scored = score_heavy_redemptions(df, "2024-02-01").reports
            return dict(
                scored.where("dt_ref = '2024-02-01'").select("co_prd", "risk").collect()
            )

        baseline = score_first_day(reports)
        altered = score_first_day(overwrite_redemptions_since(reports, "2024-02-01"))
        assert baseline and {fund: altered[fund] for fund in baseline} == pytest.approx(
            baseline
        )

    def test_risk_defaults_to_half_without_training_data(self, reports):
        assert_rows_equal(
            score_heavy_redemptions(reports, "2000-01-01")
            .reports.select("risk")
            .distinct(),
            [(0.5,)],
        )


class TestSegments:
    @pytest.mark.parametrize("dataset", ["small_data", "medium_data", "awkward_data"])
    def test_assigns_funds_to_nearest_centroid(self, spark, request, dataset):
        data_dir = request.getfixturevalue(dataset)
        result = fund_segments(spark, data_dir)
        assert_matches_sql(result.drop("segment"), data_dir, PROFILES_SQL)
        self.assert_settled(to_pandas(result), FEATURES)

    def test_converges_with_extreme_outlier(self, spark):
        rows = [(str(i), 1 + (i / 1000) ** 3 / 1000, 0.0) for i in range(1000)] + [
            ("giant", 1e30, 0.0)
        ]
        funds = segment_funds(
            spark.createDataFrame(
                rows, "co_prd string, vl_patrim_liq double, pc_resg double"
            )
        )
        self.assert_settled(to_pandas(funds), ["log_assets"])

    def test_raises_when_clustering_does_not_converge(
        self, spark, small_data, monkeypatch
    ):
        monkeypatch.setattr("fundflow.models.segments._MOST_ITERATIONS", 1)
        monkeypatch.setattr("fundflow.models.segments._MOST_MISPLACED", -1)
        with pytest.raises(RuntimeError, match="did not settle"):
            fund_segments(spark, small_data)

    @staticmethod
    def assert_settled(funds, features):
        assert set(funds.segment) == {0, 1, 2, 3}
        points = funds[features] / funds[features].std()
        centroid_offsets = (
            points.to_numpy()[:, None] - points.groupby(funds.segment).mean().to_numpy()
        )
        assert (
            np.linalg.norm(centroid_offsets, axis=2).argmin(axis=1) == funds.segment
        ).mean() >= 0.95

    @pytest.mark.parametrize(
        "sizes", [[5.0], [5.0, 7.0, 9.0], [1.0, 1.00001, 1.00002, 1e30]]
    )
    def test_up_to_k_distinct_profiles_get_separate_segments(self, spark, sizes):
        rows = [(str(i), size, 0.1) for i, size in enumerate(sizes + sizes[:1] * 200)]
        funds = segment_funds(
            spark.createDataFrame(
                rows, "co_prd string, vl_patrim_liq double, pc_resg double"
            )
        )
        profiles = funds.select("log_assets", "segment").distinct().collect()
        assert sorted(profile.segment for profile in profiles) == list(
            range(len(sizes))
        )


class TestAnomalies:
    @pytest.mark.parametrize("flow", ["resg_dia", "captc_dia"])
    def test_flags_flows_inflated_100x(self, reports, flow):
        labeled = reports.withColumn(
            "planted", ((pmod(xxhash64("seq"), lit(100)) == 0) & (col(flow) > 0))
        )
        altered = labeled.withColumn(
            flow, col(flow) * when(col("planted"), 100).otherwise(1)
        )
        scores = to_pandas(
            score_reports(altered).join(
                labeled.select("seq", "planted").fillna(False), "seq"
            )
        )
        assert (scores.suspect & (scores.main_amount == flow))[
            scores.planted
        ].mean() > 0.9
        assert scores.suspect[~scores.planted].mean() < 0.03

    @pytest.mark.parametrize(
        ("amount", "factor"),
        [("vl_patrim_liq", 100), ("vl_quota", 0.1), ("nr_cotst", 1000)],
    )
    def test_detects_injected_errors_in_holdout_batch(self, reports, amount, factor):
        is_injected = pmod(xxhash64("seq"), lit(100)) == 0
        baselines = fit_baselines(
            report_signals(reports.where("dt_ref < '2024-01-01'"))
        )
        holdout = reports.where("dt_ref >= '2024-01-01'")
        holdout = holdout.withColumn(
            amount, col(amount) * when(is_injected, factor).otherwise(1)
        )
        scores = to_pandas(
            score_signals(report_signals(holdout), baselines).withColumn(
                "planted", is_injected
            )
        )
        is_detected = scores.suspect & (scores.main_amount == amount)
        assert is_detected[scores.planted].mean() > 0.9
        assert scores.suspect[~scores.planted].mean() < 0.03

    def test_scores_every_report(self, spark, awkward_data):
        reports = read_report_panel(spark, awkward_data)
        scores = score_reports(reports)
        assert scores.where("score BETWEEN 0 AND 1").count() == reports.count()
        negative = scores.join(reports.where("vl_patrim_liq < 0"), "seq", "left_semi")
        assert_rows_equal(
            negative.select("score", "main_amount", "suspect").distinct(),
            [(1.0, "vl_patrim_liq", True)],
        )
