"""Reconcile the register with the funds' daily reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    when,
)

from fundflow.plans.panel import filter_complete_lines
from fundflow.register.products import get_product_keys
from fundflow.register.snapshots import (
    is_active,
    with_fund_key,
    latest_entries,
    get_latest_snapshot,
)

INACTIVITY_DAYS = 30


def get_unregistered_fund_assets(
    snapshot: DataFrame, products: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return active funds without a product, with their latest net assets so the largest can be registered first."""
    active_funds = latest_entries(snapshot.filter(is_active())).select(
        "co_prd", "admin"
    )
    report_stats = reports.groupBy("co_prd").agg(
        count("*").alias("report_count"),
        F.max("dt_ref").alias("last_date"),
        max_by("vl_patrim_liq", "dt_ref").alias("last_assets"),
        F.sum("resg_dia").alias("total_resg"),
    )
    unregistered_funds = active_funds.join(
        get_product_keys(products), "co_prd", "left_anti"
    )
    return unregistered_funds.join(report_stats, "co_prd", "left").fillna(
        {"report_count": 0}
    )


def find_status_mismatches(
    register: DataFrame, lines: DataFrame, inactivity_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Return funds whose reporting activity contradicts the latest snapshot, as of the snapshot date.

    The ``finding`` is ``silent`` for an active fund with no report in the last ``inactivity_days`` days, and
    ``not_active`` or ``not_listed`` for a reporting fund that is inactive in or missing from the snapshot.
    """
    as_of = register.agg(F.max("snapshot_date")).scalar()
    statuses = with_fund_key(get_latest_snapshot(register, by="snapshot_date"))
    statuses = statuses.groupBy("co_prd").agg(
        (count_if(is_active()) > 0).alias("active")
    )
    last_reports = filter_complete_lines(lines).filter(col("dt_ref") <= as_of)
    last_reports = last_reports.groupBy("co_prd").agg(
        F.max("dt_ref").alias("last_date")
    )

    is_reporting = coalesce(datediff(as_of, "last_date") < inactivity_days, lit(False))
    finding = (
        when(col("active") & ~is_reporting, "silent")
        .when(is_reporting & ~col("active"), "not_active")
        .when(is_reporting & col("active").isNull(), "not_listed")
    )
    funds = statuses.join(last_reports, "co_prd", "full").select(
        "co_prd", finding.alias("finding"), "last_date"
    )
    return funds.filter(col("finding").isNotNull())
