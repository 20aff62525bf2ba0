"""Previous-row lookups and change detection between consecutive snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from fundflow.functions.columns import ColumnOrName


def build_timeline(
    df: DataFrame, step_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct values of a time column, each with its ``previous_step`` and ``next_step``.

    Intended for run or snapshot times, whose cardinality depends on the schedule rather than the data
    volume. ``within`` builds a separate timeline per group.
    """
    if within:
        window = Window.partitionBy(*within).orderBy(step_col)
        neighbours = {
            "previous_step": lag(step_col).over(window),
            "next_step": lead(step_col).over(window),
        }
        return df.select(*within, step_col).distinct().withColumns(neighbours)
    steps_df = (
        df.select(step_col)
        .distinct()
        .agg(sort_array(collect_list(step_col)).alias("_steps"))
    )
    with_neighbours = transform(
        "_steps",
        lambda value, index: struct(
            value.alias(step_col),
            get("_steps", index - 1).alias("previous_step"),
            get("_steps", index + 1).alias("next_step"),
        ),
    )
    return steps_df.select(inline(with_neighbours))


def detect_changes(
    snapshots: DataFrame,
    keys: Sequence[str],
    step_col: str,
    value_cols: Sequence[str],
    *,
    include_first: bool = False
) -> DataFrame:
    """Detect inserts, updates and deletes between consecutive steps of a timeline.

    ``snapshots`` has one row per key and step at which the key exists, joined with its :func:`build_timeline`
    output. The result has the keys, the step at which the change is observed, and the structs ``old`` and ``new``,
    each null where the key is absent. The first step has no baseline and is skipped unless ``include_first`` is set.
    """
    key_window = Window.partitionBy(*keys).orderBy(step_col)
    was_present = lag(step_col).over(key_window) == col("previous_step")
    compared_df = snapshots.withColumn("_state", struct(*value_cols)).withColumns(
        {
            "_before": when(was_present, lag("_state").over(key_window)),
            "_vanishes": ~lead(step_col).over(key_window).eqNullSafe(col("next_step")),
        }
    )
    has_changed = ~col("_before").eqNullSafe(col("_state"))
    if not include_first:
        has_changed &= col("previous_step").isNotNull()

    # Each row emits up to two changes: an insert or update at its own step, and a delete at the next step.
    is_delete = col("_leaving")
    return (
        compared_df.filter(has_changed | col("_vanishes"))
        .withColumn("_leaving", explode(lit([False, True])))
        .filter(when(is_delete, col("_vanishes")).otherwise(has_changed))
        .select(
            *keys,
            when(is_delete, col("next_step")).otherwise(col(step_col)).alias(step_col),
            when(is_delete, col("_state")).otherwise(col("_before")).alias("old"),
            when(~is_delete, col("_state")).alias("new"),
        )
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_cols: Sequence[ColumnOrName],
) -> DataFrame:
    """Add a ``previous`` struct holding the preceding row in the group. Scales to groups of any size.

    ``block_cols`` must split each group into contiguous ranges of the sort order. Most rows find their predecessor
    within their block. Only the first and last row of each block go through a second, group-wide window.
    """
    row = struct(*df.columns)
    block_window = Window.partitionBy(*keys, *block_cols).orderBy(*order)
    is_interior = (
        lag(order[-1]).over(block_window).isNotNull()
        & lead(order[-1]).over(block_window).isNotNull()
    )
    flagged_df = df.withColumns(
        {"previous": lag(row).over(block_window), "_inside": is_interior}
    )
    cross_block_lag = lag(row).over(Window.partitionBy(*keys).orderBy(*order))
    boundary_df = flagged_df.filter(~col("_inside")).withColumn(
        "previous", coalesce("previous", cross_block_lag)
    )
    return flagged_df.filter("_inside").unionByName(boundary_df).drop("_inside")
