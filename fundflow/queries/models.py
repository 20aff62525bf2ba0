"""Model training and scoring queries."""

from pyspark.sql import DataFrame, SparkSession

from fundflow.models.anomalies import score_reports
from fundflow.models.forecast import forecast_month
from fundflow.models.risk import HEAVY_RATIO, score_heavy_redemptions
from fundflow.models.segments import SEGMENTS, segment_funds
from fundflow.queries.dataset import read_report_panel
from fundflow.sources.tables import read_table


def redemption_forecast(
    spark: SparkSession, data_dir: str, target_month: int = 202403
) -> DataFrame:
    """Return each fund's forecast and actual mean ratio for ``target_month`` and log the forecast accuracy."""
    return forecast_month(read_report_panel(spark, data_dir), target_month).funds


def heavy_redemption_risk(
    spark: SparkSession,
    data_dir: str,
    split_date: str = "2024-02-01",
    heavy_ratio: float = HEAVY_RATIO,
) -> DataFrame:
    """Score the risk of a heavy redemption for each report on or after ``split_date`` and log the ROC AUC."""
    return score_heavy_redemptions(
        read_report_panel(spark, data_dir), split_date, heavy_ratio
    ).reports


def fund_segments(
    spark: SparkSession, data_dir: str, segments: int = SEGMENTS
) -> DataFrame:
    """Segment the funds in the stored facts by size and redemption behaviour."""
    return segment_funds(read_table(spark, data_dir, "stored_facts"), segments)


def report_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report with an anomaly score indicating how likely it is to contain an incorrect amount."""
    return score_reports(read_report_panel(spark, data_dir))
