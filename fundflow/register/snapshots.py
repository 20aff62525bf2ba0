"""Operations on register snapshots. Each snapshot is a full list of funds, named after its date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lead

from fundflow.functions.keys import fund_key
from fundflow.operators.components import connected_components
from fundflow.operators.dedup import keep_last, symmetric_difference
from fundflow.operators.joins import skew_join
from fundflow.operators.rows import drop_missing
from fundflow.operators.sequences import detect_changes, build_timeline
from fundflow.schemas import REGISTER_FILE_SCHEMA

# The status of a fund that is operating normally.
ACTIVE_STATUS = "EM FUNCIONAMENTO NORMAL"

TRACKED_COLUMNS = ["denom_social", "sit", "admin"]


def is_active() -> Column:
    """Return whether a register row's status exactly matches the active status."""
    return col("sit") == ACTIVE_STATUS


def is_administered_by(administrator: str) -> Column:
    """Return whether a register row's ``admin`` exactly matches the given administrator."""
    return col("admin") == administrator


def get_latest_snapshot(register: DataFrame, by: str = "file_name") -> DataFrame:
    """Return the rows with the maximum value in the ``by`` column."""
    return register.filter(col(by) == _max_subquery(register, by))


def _max_subquery(register: DataFrame, column: str) -> Column:
    return register.agg(F.max(column)).scalar()


def with_fund_key(register: DataFrame) -> DataFrame:
    """Drop rows without a tax id and add the padded ``co_prd`` that reports are keyed by."""
    return drop_missing(register, ["cnpj_fundo"]).withColumn("co_prd", fund_key())


def latest_entries(register: DataFrame) -> DataFrame:
    """Return the latest row for each fund across all snapshots."""
    return keep_last(with_fund_key(register), ["co_prd"])


def deduplicate_snapshots(register: DataFrame) -> DataFrame:
    """Keep the last row for each fund and snapshot date."""
    return keep_last(with_fund_key(register), ["co_prd", "snapshot_date"])


def diff_latest_snapshots(register: DataFrame) -> DataFrame:
    """Return the rows whose content occurs exactly once across the two latest snapshots.

    A changed fund yields both its old and its new row.
    """
    snapshots = register.select("seq", "file_name", *REGISTER_FILE_SCHEMA.names)
    older = snapshots.filter(col("file_name") < _max_subquery(snapshots, "file_name"))
    return symmetric_difference(
        get_latest_snapshot(snapshots),
        get_latest_snapshot(older),
        ignoring=["seq", "file_name"],
    )


def build_validity_history(register: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each fund's name, status and administrator.

    ``valid_to`` is the first snapshot date on which a value changes or the fund is missing; null for current rows.
    """
    # The timeline has only one row per snapshot date, so it is safe to broadcast.
    snapshots = deduplicate_snapshots(register).join(
        broadcast(build_timeline(register, "snapshot_date")), "snapshot_date"
    )
    changes = detect_changes(
        snapshots, ["co_prd"], "snapshot_date", TRACKED_COLUMNS, include_first=True
    )
    valid_to = lead("snapshot_date").over(
        Window.partitionBy("co_prd").orderBy("snapshot_date")
    )
    return (
        changes.withColumn("valid_to", valid_to)
        .filter(col("new").isNotNull())
        .select("co_prd", col("snapshot_date").alias("valid_from"), "valid_to", "new.*")
    )


def find_identity_groups(register: DataFrame) -> DataFrame:
    """Group fund keys into connected components, linking keys that have ever had the same name.

    A group with multiple keys suggests a fund that was re-registered under a new tax id. Each key gets an edge
    to the minimum key for each of its names, which yields the same components as linking all pairs.
    """
    funds = with_fund_key(register)
    names = (
        drop_missing(funds, ["denom_social"])
        .select("co_prd", "denom_social")
        .distinct()
    )
    name_stats = names.groupBy("denom_social").agg(
        F.min("co_prd").alias("anchor"), count("*").alias("keys")
    )
    edges = skew_join(names, name_stats.filter(col("keys") > 1), ["denom_social"])
    members = connected_components(edges, "co_prd", "anchor").toDF(
        "co_prd", "group_key"
    )

    sizes = members.groupBy("group_key").agg((count("*") + 1).alias("group_size"))
    groups = skew_join(members, sizes, ["group_key"]).unionByName(
        sizes.withColumn("co_prd", col("group_key"))
    )
    return (
        funds.select("co_prd")
        .distinct()
        .join(groups, "co_prd", "left")
        .withColumn("group_key", coalesce("group_key", "co_prd"))
        .fillna({"group_size": 1})
    )
