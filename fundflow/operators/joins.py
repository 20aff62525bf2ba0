"""Skew-tolerant joins and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct, xxhash64

from fundflow.operators.rows import drop_missing, union_by_name


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False
) -> DataFrame:
    """Equi-join two DataFrames so that skewed keys can be split across tasks.

    Spark broadcasts a side that it knows to be small. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if both sides come directly from the join's own shuffle and nothing
    downstream relies on its partitioning. An input that was just aggregated by the join key silently
    disables this. Adding the key's hash to the join condition forces the required shuffle on both sides.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Output key columns come from the left side.
    """
    prefix = "_right_"
    while any(
        name.lower().startswith(prefix) for name in (*left.columns, *right.columns)
    ):
        prefix += "_"
    right_keys = [prefix + key for key in keys]
    right = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    # Equal numbers of different types hash differently, so cast both sides to their common type first.
    types = [
        field.dataType
        for field in left.select(*keys).union(right.select(*right_keys)).schema
    ]
    left_hash, right_hash = (
        xxhash64(*(col(name).cast(dtype) for name, dtype in zip(names, types)))
        for names in (keys, right_keys)
    )
    condition = left_hash == right_hash
    for left_key, right_key in zip(map(col, keys), map(col, right_keys)):
        condition &= (
            left_key.eqNullSafe(right_key) if nulls_match else left_key == right_key
        )
    return left.join(right, condition, how).drop(*right_keys)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key_col: str,
    left_time_col: str,
    right_time_col: str,
    *,
    strict: bool = False
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    ``strict`` excludes equal times. Unmatched left rows get nulls. The inputs are unioned and sorted in one
    window partition per key, which avoids a many-to-many join. Reduce both to one row per key and date first,
    so that the partition size is bounded by the number of dates even for skewed keys.
    """
    value_cols = [name for name in right.columns if name != key_col]
    is_left = col("_match").isNull()
    combined_df = union_by_name(
        [
            left.withColumn("_time", col(left_time_col)),
            drop_missing(right, [key_col, right_time_col]).select(
                key_col,
                col(right_time_col).alias("_time"),
                struct(*value_cols).alias("_match"),
            ),
        ]
    )
    as_of_window = (
        Window.partitionBy(key_col)
        .orderBy("_time", ~is_left if strict else is_left)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_df = combined_df.withColumn(
        "_latest", last("_match", ignorenulls=True).over(as_of_window)
    )
    return matched_df.filter(is_left).select(*left.columns, "_latest.*")
