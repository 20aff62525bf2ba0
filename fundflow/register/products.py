"""Reconcile a register snapshot with the administrator's product registry.

Keys are compared without normalization, except that punctuation is stripped from the register's tax id,
and null keys match each other. Unless the joined pairs themselves are needed, one side is first reduced to
one row per key, so that duplicate keys do not cause join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from fundflow.functions.columns import sum_where
from fundflow.functions.keys import fund_key
from fundflow.functions.text import alert_subject
from fundflow.operators.dedup import keep_unique_rows
from fundflow.operators.joins import skew_join
from fundflow.operators.rows import union_by_name
from fundflow.register.snapshots import is_active

# A three-digit fund key prefix yields 1,000 chunks.
_CHUNK_PREFIX_LENGTH = 3


def with_product_key(register: DataFrame, *, pad_key: bool = False) -> DataFrame:
    """Add ``co_prd``, the join key between the register and the product registry."""
    return register.withColumn("co_prd", fund_key(pad=pad_key))


def get_product_keys(products: DataFrame) -> DataFrame:
    """Return the distinct keys in the product registry."""
    return products.select("co_prd").distinct()


def join_products(
    funds: DataFrame, products: DataFrame, *, keep_unmatched: bool = False
) -> DataFrame:
    """Join register rows to products on ``co_prd``, suffixing overlapping columns with ``_x`` and ``_y``."""
    funds = with_product_key(funds)
    overlapping_cols = (set(funds.columns) & set(products.columns)) - {"co_prd"}
    funds = funds.withColumnsRenamed({name: f"{name}_x" for name in overlapping_cols})
    products = products.withColumnsRenamed(
        {name: f"{name}_y" for name in overlapping_cols}
    )
    return skew_join(
        funds,
        products,
        ["co_prd"],
        "left" if keep_unmatched else "inner",
        nulls_match=True,
    )


def find_funds_without_product(
    funds: DataFrame,
    products: DataFrame,
    *,
    drop_repeated: bool = True,
    pad_key: bool = False,
) -> DataFrame:
    """Return the register rows with no matching product.

    All copies of an exact duplicate row are dropped and go unreported, unless ``drop_repeated`` is false.
    """
    if drop_repeated:
        funds = keep_unique_rows(funds, ignoring=["seq"])
    keyed_funds = with_product_key(funds, pad_key=pad_key)
    return skew_join(
        keyed_funds,
        get_product_keys(products),
        ["co_prd"],
        "left_anti",
        nulls_match=True,
    )


def build_alert_rows(unregistered_funds: DataFrame, run_id: str) -> DataFrame:
    """Build one alert per register file and administrator, with a row per fund so it scales to any size.

    The row with ``kind`` set to ``alert`` holds the ``fund_count`` and ``subject``. Each ``fund`` row with the
    same ``alert_id`` holds one fund's key and name.
    """
    alert_id = concat_ws("/", lit(run_id), "file_name", "admin").alias("alert_id")
    funds = unregistered_funds.select(alert_id, "admin", "co_prd", "denom_social")
    alerts = funds.groupBy("alert_id", "admin").agg(
        lit("alert").alias("kind"),
        count("*").alias("fund_count"),
        alert_subject(count("*")).alias("subject"),
    )
    return union_by_name([alerts, funds.withColumn("kind", lit("fund"))])


def build_alert_messages(unregistered_funds: DataFrame) -> DataFrame:
    """Build one digest per administrator: ``fund_count``, ``subject`` and a sorted ``body`` with a line per fund.

    Lines are chunked by prefix and sorted per chunk, which distributes the work for large administrators and
    leaves the final aggregation to concatenate the chunks. Each body must still fit in a single string;
    :func:`build_alert_rows` has no such limit.
    """
    line = concat_ws(
        " ", coalesce("co_prd", lit("")), coalesce("denom_social", lit(""))
    )
    chunks = unregistered_funds.groupBy(
        "admin", line.substr(1, _CHUNK_PREFIX_LENGTH).alias("prefix")
    ).agg(
        count("*").alias("lines"),
        array_join(sort_array(collect_list(line)), "\n").alias("text"),
    )
    sorted_chunks = sort_array(collect_list(struct("prefix", "text")))
    return chunks.groupBy("admin").agg(
        F.sum("lines").alias("fund_count"),
        alert_subject(F.sum("lines")).alias("subject"),
        array_join(sorted_chunks["text"], "\n").alias("body"),
    )


def compute_product_coverage(funds: DataFrame, products: DataFrame) -> DataFrame:
    """Compute product coverage per administrator, counting register rows with no match or multiple matches."""
    fund_counts = (
        with_product_key(funds).groupBy("admin", "co_prd").agg(count("*").alias("rows"))
    )
    product_counts = products.groupBy("co_prd").agg(count("*").alias("products"))
    joined = skew_join(
        fund_counts, product_counts, ["co_prd"], "left", nulls_match=True
    ).fillna({"products": 0})
    row_count = col("rows")
    match_count = col("products")
    return joined.groupBy("admin").agg(
        F.sum(row_count).alias("register_rows"),
        sum_where(match_count == 0, row_count).alias("without_product"),
        sum_where(match_count > 1, row_count).alias("with_several"),
        F.sum(row_count * greatest(match_count, lit(1))).alias("paired_rows"),
        (sum_where(match_count > 0, row_count) / F.sum(row_count)).alias("coverage"),
    )


def find_stale_products(snapshot: DataFrame, products: DataFrame) -> DataFrame:
    """Return stale products with a ``reason``: ``no_key``, an ``unknown`` key or an ``inactive`` fund."""
    active_counts = (
        with_product_key(snapshot)
        .groupBy("co_prd")
        .agg(count_if(is_active()).alias("active_rows"))
    )
    reason = (
        when(col("co_prd").isNull(), "no_key")
        .when(col("active_rows").isNull(), "unknown")
        .when(col("active_rows") == 0, "inactive")
    )
    flagged = skew_join(products, active_counts, ["co_prd"], "left").select(
        *products.columns, reason.alias("reason")
    )
    return flagged.filter(col("reason").isNotNull())
