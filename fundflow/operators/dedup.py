"""Deduplication operators.

These use aggregations rather than window functions. Partial aggregation reduces each key to one row
per task before the shuffle, which limits the cost of heavily skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, first, max_by, struct

from fundflow.functions.columns import ColumnOrName
from fundflow.operators.rows import union_by_name


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName = "seq",
    also: Sequence[Column] = (),
    *,
    whole_rows: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order``, which must be unique within a key.

    Null keys compare equal. ``also`` adds aggregates over all rows of the key. Columns are aggregated
    individually so that Spark can prune unused ones; ``whole_rows`` is faster when all are needed.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if not whole_rows:
        return df.groupBy(*keys).agg(
            *(max_by(name, order).alias(name) for name in value_cols), *also
        )
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), order).alias("_row"), *also
    )
    return latest_df.select(
        ["_row.*" if name == "_row" else name for name in latest_df.columns]
    )


def keep_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once. Null keys compare equal."""
    value_aggs = [first(name).alias(name) for name in df.columns if name not in keys]
    counts_df = df.groupBy(*keys).agg(count("*").alias("_copies"), *value_aggs)
    return counts_df.filter(col("_copies") == 1).select(df.columns)


def keep_unique_rows(df: DataFrame, ignoring: Sequence[str] = ()) -> DataFrame:
    """Return the rows that have no duplicate, comparing all columns except those in ``ignoring``."""
    return keep_unique_keys(df, [name for name in df.columns if name not in ignoring])


def symmetric_difference(
    left: DataFrame, right: DataFrame, ignoring: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that occur exactly once across both inputs. Rows duplicated within one input are also dropped."""
    return keep_unique_rows(union_by_name([left, right]), ignoring)
