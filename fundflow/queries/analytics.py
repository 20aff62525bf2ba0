"""Fund-level and market-wide redemption analytics."""

from pyspark.sql import DataFrame, SparkSession

from fundflow.analytics import business_days, funds, liquidity, market
from fundflow.plans.export import HISTORY_REPORTS
from fundflow.queries.dataset import read_report_panel
from fundflow.sources.tables import read_table


def monthly_fund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each fund's redemptions, ratios and closing net assets by month."""
    return funds.monthly_summary(read_report_panel(spark, data_dir))


def rolling_redemptions(
    spark: SparkSession, data_dir: str, days: int = funds.ROLLING_DAYS
) -> DataFrame:
    """Aggregate each fund's redemptions and ratios over a rolling window of ``days`` days ending at each report."""
    return funds.rolling_summary(read_report_panel(spark, data_dir), days)


def redemption_spikes(
    spark: SparkSession,
    data_dir: str,
    history: int = funds.SPIKE_HISTORY,
    least_history: int = funds.SPIKE_MIN_HISTORY,
    deviations: float = funds.OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Find days when a fund's ratio is more than ``deviations`` standard deviations above its trailing mean."""
    return funds.detect_spikes(
        read_report_panel(spark, data_dir), history, least_history, deviations
    )


def outflow_streaks(
    spark: SparkSession, data_dir: str, least_reports: int = funds.MIN_STREAK_LENGTH
) -> DataFrame:
    """Find runs of consecutive reports in which a fund has net outflows."""
    return funds.find_outflow_streaks(read_report_panel(spark, data_dir), least_reports)


def net_asset_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's maximum drawdown in net assets."""
    return funds.compute_max_drawdowns(read_report_panel(spark, data_dir))


def product_histories(
    spark: SparkSession, data_dir: str, reports: int = HISTORY_REPORTS
) -> DataFrame:
    """Return the latest reports for each product's fund."""
    products = read_table(spark, data_dir, "product_registry")
    return funds.recent_reports_per_product(
        read_report_panel(spark, data_dir), products, reports
    )


def clipped_ratio_limits(
    spark: SparkSession, data_dir: str, deviations: float = funds.OUTLIER_DEVIATIONS
) -> DataFrame:
    """Compute each fund's upper limit for a normal ratio by sigma-clipping its stored ratios."""
    return funds.normal_ratio_limits(
        read_table(spark, data_dir, "stored_facts"), deviations
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive business days on which a fund did not report."""
    return business_days.find_reporting_gaps(
        read_report_panel(spark, data_dir), read_table(spark, data_dir, "bank_holidays")
    )


def business_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a panel with one row per fund and business day, forward-filling net assets."""
    return business_days.build_filled_panel(
        read_report_panel(spark, data_dir), read_table(spark, data_dir, "bank_holidays")
    )


def market_daily_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily market-wide redemption ratio and the distribution of ratios across funds."""
    return market.daily_market(read_report_panel(spark, data_dir))


def administrator_daily_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily redemption ratio for each administrator."""
    return market.daily_by_administrator(
        read_report_panel(spark, data_dir), read_table(spark, data_dir, "fund_register")
    )


def redemption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored redemptions by month, fund class and administrator, with subtotals."""
    stored, register = (
        read_table(spark, data_dir, name) for name in ("stored_facts", "fund_register")
    )
    return market.monthly_rollup(stored, register)


def top_daily_redemptions(
    spark: SparkSession, data_dir: str, count: int = market.TOP_FUNDS
) -> DataFrame:
    """Return the top ``count`` funds by redemption ratio for each day."""
    return market.top_funds_per_day(
        read_report_panel(spark, data_dir),
        read_table(spark, data_dir, "fund_register"),
        count,
    )


def product_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each fund in the product registry by daily ratio among all funds of its class."""
    table_names = ("stored_facts", "fund_register", "product_registry")
    return market.peer_ranks(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def market_sensitivity(
    spark: SparkSession, data_dir: str, least_reports: int = market.MIN_REPORTS_FOR_FIT
) -> DataFrame:
    """Regress each fund's redemption ratio on the market-wide ratio."""
    return market.compute_market_sensitivities(
        read_report_panel(spark, data_dir), least_reports
    )


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate upper quantiles of the redemption ratio by month."""
    return market.monthly_thresholds(read_report_panel(spark, data_dir))


def liquidity_horizons(
    spark: SparkSession, data_dir: str, horizons: tuple[int, ...] = liquidity.HORIZONS
) -> DataFrame:
    """Compute the mean and upper quantiles of the share of net assets redeemed, by class and business-day horizon."""
    register, holidays = (
        read_table(spark, data_dir, name) for name in ("fund_register", "bank_holidays")
    )
    return liquidity.redeemed_shares(
        read_report_panel(spark, data_dir), register, holidays, horizons
    )
