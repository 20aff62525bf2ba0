"""Forecasting of each fund's mean daily redemption ratio for a target month.

Each earlier fund-month is a training example: the features as of month end, labelled with the mean ratio
of the fund's next month. Monthly means are dominated by a few large redemptions, so the linear model uses
a square-root transform.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lead,
    least,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from fundflow.functions.dates import month_number
from fundflow.models.linear import fit_linear_score
from fundflow.operators.rows import drop_missing
from fundflow.plans.panel import with_ratio
from fundflow.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

FEATURES = ["level_to_date", "level_last_month", "typical_day", "redeeming_share"]
# The ridge penalty, in standard deviations of the label. The features are highly collinear, so without
# strong regularisation a few outliers produce large coefficients of opposite sign.
_SHRINKAGE = 0.5


@dataclass(frozen=True)
class Forecast:
    """``co_prd``, ``forecast`` and ``actual`` per fund, with evaluation metrics when actuals are available."""

    funds: DataFrame
    mean_absolute_error: float | None
    rank_correlation: float | None


def forecast_month(reports: DataFrame, target_month: int) -> Forecast:
    """Forecast the month ``YYYYMM`` from the reports dated before it. Ratios outside 0 to 1 are ignored."""
    is_train = coalesce(col("next_month") < target_month, lit(False))
    label = when(is_train, sqrt("next_mean"))
    features_df, (train_count, label_sd) = materialize_with_metrics(
        _build_monthly_features(reports, target_month),
        "forecast-features",
        F.count(label),
        stddev_pop(label),
    )
    train_df = features_df.filter(is_train)
    latest_df = features_df.filter(~is_train)

    if label_sd:
        sqrt_forecast = fit_linear_score(
            LinearRegression(regParam=_SHRINKAGE * label_sd), train_df, FEATURES, label
        )
    else:
        log.warning(
            "no model fits %d examples of one outcome; forecasting each fund's mean to date",
            train_count,
        )
        sqrt_forecast = col("level_to_date")
    forecast = least(greatest(sqrt_forecast, lit(0.0)), lit(1.0)) ** 2
    predictions = latest_df.select(
        "co_prd", forecast.alias("forecast"), col("next_mean").alias("actual")
    )

    result = Forecast(
        predictions, *_evaluate_forecast(drop_missing(predictions, ["actual"]))
    )
    log.info(
        "forecast for %d: mean absolute error %s, rank correlation %s",
        target_month,
        result.mean_absolute_error,
        result.rank_correlation,
    )
    return result


def _build_monthly_features(reports: DataFrame, target_month: int) -> DataFrame:
    """Build month-end features and the next month's mean ratio for each fund and month before the target."""
    month = month_number("dt_ref")
    monthly = (
        with_ratio(reports)
        .filter(col("pc_resg").between(0, 1) & (month <= target_month))
        .groupBy("co_prd", month.alias("month"))
        .agg(
            F.count("*").alias("days"),
            F.sum("pc_resg").alias("total"),
            F.sum(sqrt("pc_resg")).alias("total_of_roots"),
            count_if(col("pc_resg") > 0).alias("redeeming_days"),
        )
    )
    fund_window = Window.partitionBy("co_prd").orderBy("month")
    mean = col("total") / col("days")
    days_to_date = F.sum("days").over(fund_window)
    return monthly.select(
        "co_prd",
        "month",
        sqrt(F.sum("total").over(fund_window) / days_to_date).alias("level_to_date"),
        sqrt(mean).alias("level_last_month"),
        (F.sum("total_of_roots").over(fund_window) / days_to_date).alias("typical_day"),
        (F.sum("redeeming_days").over(fund_window) / days_to_date).alias(
            "redeeming_share"
        ),
        lead("month").over(fund_window).alias("next_month"),
        lead(mean).over(fund_window).alias("next_mean"),
    ).filter(col("month") < target_month)


def _evaluate_forecast(predictions: DataFrame) -> tuple[float | None, float | None]:
    count, mae = predictions.agg(
        F.count("*"), avg(F.abs(col("forecast") - col("actual")))
    ).first()
    if count < 2:
        return mae, None
    pairs = predictions.select(
        array_to_vector(array("forecast", "actual")).alias("pair")
    )
    correlation = float(Correlation.corr(pairs, "pair", "spearman").first()[0][0, 1])
    return mae, None if math.isnan(correlation) else correlation
