"""Narrow transformations that do not require a shuffle."""

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return df.filter(
        functools.reduce(operator.and_, (col(name).isNotNull() for name in columns))
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated once per row, even if a downstream filter references them.

    Predicate pushdown inlines projected expressions into the filter, which re-evaluates every regular
    expression. Wrapping the columns in a generator prevents the pushdown.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields))))
