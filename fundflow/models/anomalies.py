"""Unsupervised anomaly scoring to detect erroneous amounts in reports.

Signals are derived from each amount. Net assets, share price and shareholder count are compared with the fund's
neighbouring reports. Daily flows are compared with net assets and with the balance discrepancy. Each signal's
baseline is estimated from its quantiles over all reports, which are robust to the errors themselves. A report's
score is that of its most anomalous signal.
"""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    get,
    greatest,
    lead,
    least,
    lit,
    log1p,
    percentile_approx,
    shiftright,
    sort_array,
    try_divide,
    when,
)

from fundflow.plans.panel import expected_assets, fund_date_window
from fundflow.schemas import REPORT_KEY
from fundflow.storage.scratch import materialize

log = logging.getLogger(__name__)

# Smoothing constant per level column, so that going from one shareholder to two does not count as a doubling.
LEVELS = {"vl_patrim_liq": 0.0, "vl_quota": 0.0, "nr_cotst": 50.0}
FLOWS = ["resg_dia", "captc_dia"]
# Maps each signal to the amount column its anomalies are attributed to.
SIGNALS = {name: name for name in (*LEVELS, *FLOWS)} | {
    f"{name}_unbooked": name for name in FLOWS
}
SUSPECT_SCORE = 0.9

_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
_HIGH_QUANTILE = 0.98
# Lower bound on the spread, so that rounding noise in a near-constant signal is not flagged as an error.
_MIN_SPREAD = 0.01
# Balance discrepancy that share price rounding can cause, as a fraction of net assets.
_ROUNDING_TOLERANCE = 1e-4


class Baseline(NamedTuple):
    """A signal's median and spread (the distance from the median to the high quantile)."""

    median: float
    spread: float


def score_reports(reports: DataFrame, threshold: float = SUSPECT_SCORE) -> DataFrame:
    """Return each report's anomaly ``score`` (0 to 1), the ``main_amount`` driving it, and a ``suspect`` flag.

    A signal at its high quantile scores 0.5, and one nine times as far from the median scores 0.9. An invalid
    amount, such as a negative one, scores 1. Null amounts are not scored but are counted in ``missing_amounts``.
    """
    signals = materialize(report_signals(reports), "anomaly-signals")
    baselines = fit_baselines(signals)
    log.info("normal signals: %s", baselines)
    return score_signals(signals, baselines, threshold)


def report_signals(reports: DataFrame) -> DataFrame:
    """Compute each report's signals, with the name of its first invalid amount in ``impossible``."""
    range_checks = {
        "vl_patrim_liq": col("vl_patrim_liq") > 0,
        "vl_quota": col("vl_quota") > 0,
    }
    range_checks |= {name: col(name) >= 0 for name in (*FLOWS, "nr_cotst")}
    first_invalid = coalesce(
        *(when(~is_valid, name) for name, is_valid in range_checks.items())
    )
    surplus = col("vl_patrim_liq") - expected_assets()
    signals = reports.select(
        *REPORT_KEY,
        "seq",
        first_invalid.alias("impossible"),
        sum(col(name).isNull().cast("int") for name in range_checks).alias(
            "missing_amounts"
        ),
        *(
            F.log(col(name) + smoothing).alias(name)
            for name, smoothing in LEVELS.items()
        ),
        *(log1p(try_divide(name, "vl_patrim_liq")).alias(name) for name in FLOWS),
        _unbooked("resg_dia", surplus).alias("resg_dia_unbooked"),
        _unbooked("captc_dia", -surplus).alias("captc_dia_unbooked"),
    )
    return signals.withColumns(
        {name: _distance_from_neighbours(name) for name in LEVELS}
    )


def _unbooked(flow: str, imbalance: Column) -> Column:
    """Score near 1 if the balance reconciles without the flow. Imbalances of a different size or sign score low."""
    denominator = greatest(imbalance, col(flow)) + _ROUNDING_TOLERANCE * F.abs(
        "vl_patrim_liq"
    )
    return when(
        (imbalance > 0) & (col(flow) > 0), least(imbalance, col(flow)) / denominator
    ).otherwise(0.0)


def _distance_from_neighbours(level: str) -> Column:
    # Use the lower median distance so that an erroneous neighbour or a level shift does not flag this report.
    distances = [
        F.abs(col(level) - lead(level, offset).over(fund_date_window()))
        for offset in _NEIGHBOUR_OFFSETS
    ]
    non_null_count = sum(distance.isNotNull().cast("int") for distance in distances)
    return get(sort_array(array(*distances), asc=False), shiftright(non_null_count, 1))


def fit_baselines(signals: DataFrame) -> dict[str, Baseline]:
    """Estimate a baseline for each signal that has non-null values."""
    signal_quantiles = signals.agg(
        *(percentile_approx(name, [0.5, _HIGH_QUANTILE], 1000) for name in SIGNALS)
    ).first()
    return {
        name: Baseline(quantiles[0], max(quantiles[1] - quantiles[0], _MIN_SPREAD))
        for name, quantiles in zip(SIGNALS, signal_quantiles)
        if quantiles
    }


def score_signals(
    signals: DataFrame,
    baselines: Mapping[str, Baseline],
    threshold: float = SUSPECT_SCORE,
) -> DataFrame:
    """Score signals against baselines, which may have been fitted on an earlier batch."""
    deviations = {
        name: greatest((col(name) - baseline.median) / baseline.spread, lit(0.0))
        for name, baseline in baselines.items()
    }
    max_dev = col("excess")
    attributions = [
        when((max_dev > 0) & (dev == max_dev), SIGNALS[name])
        for name, dev in deviations.items()
    ]
    main_amount = coalesce("impossible", *attributions)
    score = when(col("impossible").isNotNull(), 1.0).otherwise(max_dev / (max_dev + 1))
    return signals.withColumn(
        "excess", array_max(array(lit(0.0), *deviations.values()))
    ).select(
        *REPORT_KEY,
        "seq",
        score.alias("score"),
        main_amount.alias("main_amount"),
        (score >= threshold).alias("suspect"),
        "missing_amounts",
    )
