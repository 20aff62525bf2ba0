"""Assertions that compare a DataFrame with expected rows or with a DuckDB query over the same dataset."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fundflow.schemas import TABLE_SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the dataset and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} instead of {expected_dtypes}"
        assert_rows_equal(actual, expected.fetchall())


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates.

    Floats are compared with a tolerance to allow for differences in summation order.
    """
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} instead of {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-13)
    return value == other


def _sort_key(row: tuple) -> list:
    return [
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    ]
