"""Iterative clipping of high outliers per group."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from fundflow.operators.joins import skew_join
from fundflow.operators.rows import union_by_name
from fundflow.storage.scratch import materialize, materialize_with_metrics

MAX_VALUES_PER_ROW = 200_000

# Well above the relative error of summing doubles, regardless of summation order.
_ROUNDING_TOLERANCE = 1e-10


def clip_high_outliers(
    df: DataFrame,
    key_col: str,
    value_col: str,
    num_stddevs: float,
    max_array_size: int = MAX_VALUES_PER_ROW,
) -> DataFrame:
    """Iteratively drop values more than ``num_stddevs`` standard deviations above the group mean until convergence.

    Returns one row per key with ``value_count``, ``kept_count``, ``passes`` (iterations that dropped a value),
    ``kept_mean`` and ``upper_limit``. Keys must not be null and values must be finite.

    Group sizes are computed first. Groups with at most ``max_array_size`` values are collected into an array
    and clipped within a single row. Larger groups are never collected and run one distributed aggregation per
    iteration. Both paths use the same comparison, which keeps values on the limit regardless of rounding error.
    """
    if num_stddevs < 0:
        raise ValueError("deviations must not be negative")
    values_df = df.select(key_col, col(value_col).alias("value"))
    large_groups = values_df.groupBy(key_col).agg(F.count("*").alias("value_count"))
    large_groups = large_groups.filter(col("value_count") > max_array_size)
    large_groups, (num_large_groups,) = materialize_with_metrics(
        large_groups, "large-groups", F.count("*")
    )
    if not num_large_groups:
        return _clip_in_arrays(values_df, key_col, num_stddevs)
    small_group_values = skew_join(values_df, large_groups, [key_col], "left_anti")
    large_group_values = materialize(
        skew_join(values_df, large_groups, [key_col], "left_semi"), "large-groups"
    )
    return _clip_in_arrays(small_group_values, key_col, num_stddevs).unionByName(
        _clip_distributed(large_group_values, large_groups, key_col, num_stddevs)
    )


def _exceeds(value: Column, limit: Column) -> Column:
    return coalesce(value - limit > _ROUNDING_TOLERANCE * F.abs(value), lit(False))


def _clip_in_arrays(
    values_df: DataFrame, key_col: str, num_stddevs: float
) -> DataFrame:
    # The retained values are always a prefix of the sorted array, so the state tracks the prefix length.
    def compute_stats(count: Column, passes: Column) -> Column:
        retained = F.slice("values", 1, count)
        min_value = get("values", 0)

        def build_state(mean: Column) -> Column:
            sum_of_squares = aggregate(
                retained, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
            )
            limit = mean + num_stddevs * sqrt(try_divide(sum_of_squares, count - 1))
            return struct(
                count.alias("kept_count"),
                passes.alias("passes"),
                mean.alias("kept_mean"),
                limit.alias("upper_limit"),
            )

        # Sum offsets from the minimum so that the mean is exact when all values are equal.
        return aggregate(
            retained,
            lit(0.0),
            lambda acc, x: acc + (x - min_value),
            lambda acc: build_state(min_value + acc / count),
        )

    def clip_once(state: Column, _: Column) -> Column:
        has_outlier = _exceeds(
            get("values", state["kept_count"] - 1), state["upper_limit"]
        )
        retained_count = array(
            size(F.filter("values", lambda x: ~_exceeds(x, state["upper_limit"])))
        )
        next_state = transform(
            retained_count, lambda count: compute_stats(count, state["passes"] + 1)
        )[0]
        return when(has_outlier, next_state).otherwise(state)

    arrays_df = values_df.groupBy(key_col).agg(
        sort_array(collect_list("value")).alias("values")
    )
    # Every iteration except the last drops a value, so one iteration per value guarantees convergence.
    final_state = aggregate("values", compute_stats(size("values"), lit(0)), clip_once)
    return arrays_df.select(
        key_col,
        size("values").cast("long").alias("value_count"),
        inline(array(final_state)),
    ).withColumn("kept_count", col("kept_count").cast("long"))


def _clip_distributed(
    values_df: DataFrame, group_counts: DataFrame, key_col: str, num_stddevs: float
) -> DataFrame:
    active_groups = group_counts.withColumn("upper_limit", lit(math.inf))
    converged_dfs: list[DataFrame] = []
    while True:
        retained = skew_join(values_df, active_groups, [key_col]).filter(
            ~_exceeds(col("value"), col("upper_limit"))
        )
        mean = when(F.min("value") == F.max("value"), F.min("value")).otherwise(
            avg("value")
        )
        limit = mean + num_stddevs * stddev_samp("value")
        stats_df = retained.groupBy(key_col, "value_count").agg(
            F.count("*").alias("kept_count"),
            lit(len(converged_dfs)).alias("passes"),
            mean.alias("kept_mean"),
            limit.alias("upper_limit"),
            _exceeds(F.max("value"), limit).alias("has_outlier"),
        )
        stats_df, (has_outliers,) = materialize_with_metrics(
            stats_df, "clipping", bool_or("has_outlier")
        )
        converged_dfs.append(stats_df.filter(~col("has_outlier")).drop("has_outlier"))
        if not has_outliers:
            return union_by_name(converged_dfs)
        active_groups = stats_df.filter("has_outlier").select(
            key_col, "value_count", "upper_limit"
        )
