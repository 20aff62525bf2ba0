"""Probability that a fund's next report shows a heavy redemption.

Uses logistic regression on the fund's historical redemption frequency and size, and its recent activity. Every
feature window ends at the previous report to prevent target leakage.
"""

import datetime
import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, exp, least, lit, when

from fundflow.functions.dates import date_literal
from fundflow.models.linear import fit_linear_score
from fundflow.operators.rows import drop_missing
from fundflow.plans.panel import fund_date_window, with_ratio
from fundflow.schemas import REPORT_KEY
from fundflow.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

HEAVY_RATIO = 0.01
RECENT_REPORTS = 5
FEATURES = ["heavy_odds", "redeeming_odds", "typical_size", "recent_heavy_odds"]


@dataclass(frozen=True)
class RiskScores:
    """The ``heavy`` label and predicted ``risk`` for each report on or after the split date, and their ROC AUC."""

    reports: DataFrame
    area_under_curve: float | None


def score_heavy_redemptions(
    reports: DataFrame,
    split_date: datetime.date | str,
    heavy_ratio: float = HEAVY_RATIO,
) -> RiskScores:
    """Train on the reports dated before ``split_date`` and score those dated on or after it."""
    is_train = col("dt_ref") < date_literal(split_date)
    is_heavy = col("heavy")
    class_counts = [
        count_if(split & outcome)
        for split in (is_train, ~is_train)
        for outcome in (is_heavy, ~is_heavy)
    ]
    examples, (train_positives, train_negatives, test_positives, test_negatives) = (
        materialize_with_metrics(
            _build_examples(reports, heavy_ratio), "risk-features", *class_counts
        )
    )

    label = is_heavy.cast("double")
    if train_positives and train_negatives:
        estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
        risk = 1 / (
            1
            + exp(
                -fit_linear_score(estimator, examples.filter(is_train), FEATURES, label)
            )
        )
    else:
        # Training needs both classes, so fall back to the smoothed base rate.
        risk = lit((train_positives + 1) / (train_positives + train_negatives + 2))
    scored = examples.filter(~is_train).withColumns({"risk": risk, "label": label})

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = evaluator.evaluate(scored) if test_positives and test_negatives else None
    log.info(
        "heavy redemptions from %s on: area under the ROC curve %s", split_date, auc
    )
    return RiskScores(scored.select(*REPORT_KEY, "heavy", "risk"), auc)


def _build_examples(reports: DataFrame, heavy_ratio: float) -> DataFrame:
    history_window = fund_date_window().rowsBetween(Window.unboundedPreceding, -1)
    recent_window = fund_date_window().rowsBetween(-RECENT_REPORTS, -1)
    ratio = col("pc_resg")
    is_heavy = ratio >= heavy_ratio
    is_redeeming = ratio > 0
    # Log redemption size relative to the heavy threshold. The +1 below shrinks short histories towards the threshold.
    size = when(is_redeeming, F.log(least(ratio, lit(1.0)) / heavy_ratio))
    typical_size = coalesce(F.sum(size).over(history_window), lit(0.0)) / (
        count_if(is_redeeming).over(history_window) + 1
    )
    return drop_missing(with_ratio(reports), ["pc_resg"]).select(
        *REPORT_KEY,
        is_heavy.alias("heavy"),
        _log_odds(is_heavy, history_window).alias("heavy_odds"),
        _log_odds(is_redeeming, history_window).alias("redeeming_odds"),
        typical_size.alias("typical_size"),
        _log_odds(is_heavy, recent_window).alias("recent_heavy_odds"),
    )


def _log_odds(event: Column, window: WindowSpec) -> Column:
    """Return the log odds of the event over the window, smoothed so that an empty window gives even odds."""
    event_count = count_if(event).over(window)
    return F.log((event_count + 0.5) / (count("*").over(window) - event_count + 0.5))
