"""Row numbers, ranks and quantiles for groups too large for a single task."""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    desc,
    desc_nulls_first,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    rank,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from fundflow.operators.joins import skew_join
from fundflow.storage.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

_BANDS_PER_TASK = 2
_MAX_BANDS = 4_000
_SKETCH_ACCURACY = 10_000


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def first_rows(rows: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows (ascending, nulls last) with a 1-based ``row_no``, avoiding a full sort."""
    return _numbered(rows.orderBy(*map(asc_nulls_last, order)).limit(count), order)


def last_rows(rows: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Return the last ``count`` rows (ascending, nulls last) with a 1-based ``row_no`` in that order."""
    return _numbered(rows.orderBy(*map(desc_nulls_first, order)).limit(count), order)


def _numbered(limited_df: DataFrame, order: Sequence[str]) -> DataFrame:
    # An unpartitioned window is safe here because the input has already been limited.
    return limited_df.withColumn(
        "row_no", row_number().over(Window.orderBy(*map(asc_nulls_last, order)))
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    count: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``output_col``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    ranked_df = rows.withColumn(
        output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(output_col) <= count)


def with_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Add a global 1-based row number in ascending order, nulls last. ``order`` must uniquely identify each row.

    The sort range-partitions the rows, splitting a skewed leading key on the remaining sort columns.
    Rows are numbered within each partition, and only the partition sizes are collected to compute offsets.
    """
    sorted_df = rows.orderBy(*map(asc_nulls_last, order)).withColumns(
        {"_slice": spark_partition_id(), "_index": row_index_in_partition()}
    )
    sorted_df = materialize(sorted_df, "sorted")
    sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = itertools.accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    return sorted_df.select(
        *rows.columns,
        (get(lit(list(offsets)), "_slice") + col("_index")).alias(output_col),
    )


def with_descending_rank(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a greater value. Values must be finite.

    Values are bucketed into quantile bands that each fit in one task. A row's rank is its rank within its
    band plus its group's row count in higher bands. A value frequent enough to be a band boundary gets its
    own band, which can be salted because all its rows are tied.

    The input is scanned three times, so it should be materialized or cheap to recompute.
    """
    num_bands = min(
        _BANDS_PER_TASK
        * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_BANDS,
    )
    # Adding zero normalizes -0.0 to 0.0; a binary search would otherwise treat them as different values.
    values_df = rows.withColumn("_value", col(value_col) + 0.0)
    bounds = values_df.approxQuantile(
        "_value", [i / num_bands for i in range(1, num_bands)], 0.25 / num_bands
    ) or [0.0]
    splits = sorted(
        {
            -math.inf,
            *bounds,
            *(math.nextafter(bound, math.inf) for bound in bounds),
            math.inf,
        }
    )
    banded = Bucketizer(splits=splits, inputCol="_value", outputCol="_band").transform(
        values_df
    )

    band_keys = [*keys, "_band"]
    salt = when(
        col("_value").isin(bounds), pmod(xxhash64(*rows.columns), lit(num_bands))
    )
    ranked = banded.withColumn(
        "_rank",
        rank().over(Window.partitionBy(*band_keys, salt).orderBy(desc("_value"))),
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(desc("_band"))
    )
    offsets = (
        banded.groupBy(*band_keys)
        .count()
        .select(*band_keys, (running_count - col("count")).alias("_higher"))
    )
    joined = skew_join(ranked, offsets, band_keys, nulls_match=True)
    return joined.select(
        *rows.columns, (col("_higher") + col("_rank")).alias(output_col)
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    also: Sequence[Column] = (),
    accuracy: int = _SKETCH_ACCURACY,
) -> DataFrame:
    """Return one row per group with its exact, linearly interpolated quantiles and the aggregates in ``also``.

    Spark's ``percentile`` holds all values of a group in one task's memory. To avoid that, a first pass uses
    approximate percentiles to find a lower and an upper bound for each quantile. A second pass clamps values
    to those bounds, which does not change the quantile, and counts each distinct value. A single task then
    only sorts the values within the bounds: about ``8 / accuracy`` of the group.

    ``quantiles`` maps output column names to probabilities. Values must not be null.
    """
    margin = 3 / accuracy
    bound_probs = [
        min(max(p + sign * margin, 0.0), 1.0)
        for p in quantiles.values()
        for sign in (-1, 1)
    ]
    summary = rows.groupBy(*keys).agg(
        F.count("*").alias("_size"),
        percentile_approx(value_col, bound_probs, accuracy).alias("_ends"),
        *also,
    )
    summary = materialize(summary, "brackets")

    # Only in large groups does the margin cover both the approximation error and the interpolation neighbour.
    is_large_group = col("_size") >= accuracy
    clamped = [
        when(
            is_large_group,
            least(greatest(value_col, col("_ends")[2 * i]), col("_ends")[2 * i + 1]),
        ).otherwise(col(value_col))
        for i in range(len(quantiles))
    ]
    value_counts = (
        skew_join(
            rows.select(*keys, value_col),
            summary.select(*keys, "_size", "_ends"),
            keys,
            nulls_match=True,
        )
        .select(
            *keys, "_size", posexplode(array(*clamped)).alias("_quantile", "_value")
        )
        .groupBy(*keys, "_size", "_quantile", "_value")
        .count()
    )
    value_window = Window.partitionBy(*keys, "_quantile").orderBy("_value")
    quantiles_df = (
        value_counts.withColumn("_through", F.sum("count").over(value_window))
        .groupBy(*keys, "_size")
        .agg(
            *(
                _interpolate_quantile(i, p).alias(name)
                for i, (name, p) in enumerate(quantiles.items())
            )
        )
    )
    return skew_join(
        summary.drop("_size", "_ends"),
        quantiles_df.drop("_size"),
        keys,
        nulls_match=True,
    )


def _interpolate_quantile(quantile_index: int, probability: float) -> Column:
    position = (col("_size") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.min(
            when(
                (col("_quantile") == quantile_index) & (col("_through") > index),
                col("_value"),
            )
        )

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return when(lower == upper, lower).otherwise(
        lower + (position - floor(position)) * (upper - lower)
    )
