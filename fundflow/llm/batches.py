"""Helpers for running NumPy and Arrow code over a DataFrame's text column in slices of a few megabytes."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def utf8(name: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(column(name).cast("string"), lit("")).cast("binary")


def columns_except(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return all columns except those in ``names`` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing = {col_name.lower() for col_name in df.columns}
    while name in existing:
        name += "_"
    return name


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_slices(
    batches: Iterable[Sequence[pa.Array]], max_bytes: int = SLICE_BYTES
) -> Iterator[list[list]]:
    """Yield row slices of each batch as one list per column, with at most ``max_bytes`` in the first column.

    A row that exceeds the limit is yielded as its own slice.
    """
    for columns in batches:
        offsets = sizes_to_offsets(pc.binary_length(columns[0]).to_numpy())
        start = 0
        while start < len(columns[0]):
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield [values[start:end].to_pylist() for values in columns]
            start = end
            # Python workers are reused across tasks, and both allocators would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def release_memory() -> None:
    """Return unused memory to the OS. The Arrow and NumPy allocators otherwise retain their peak memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def find_indices(keys: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each key in ``vocabulary``, or -1 if missing. Neither array may contain duplicates."""
    # Arrow rebuilds a hash table of the second argument on every call, so pass the slice's keys (the smaller side).
    key_indices = pc.index_in(vocabulary, keys).fill_null(-1).to_numpy()
    positions = np.full(len(keys), -1)
    positions[key_indices[key_indices >= 0]] = np.flatnonzero(key_indices >= 0)
    return positions


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Mapping[str, Any]],
    inputs: Sequence[Column],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` using an Arrow UDF, replacing any of the same name.

    ``compute`` receives one list per input, the first containing the texts as bytes, and returns one value per row
    for each output field. Only the input columns are serialized to Python.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for input_lists in iter_slices(
            (batch.flatten() for batch in batches), slice_bytes
        ):
            values = compute(*input_lists)
            columns = [
                pa.array(values[field.name], field.type) for field in arrow_fields
            ]
            yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    result = arrow_udf(compute_batches, schema)(
        struct(*(col.alias(f"_{i}") for i, col in enumerate(inputs)))
    )
    # Wrap the UDF in a generator expression so it is evaluated once, even if a downstream filter uses its result.
    return df.select(*columns_except(df, schema.names), inline(array(result)))


class _PickleByValue:
    """Wrapper that serializes a value and its class definitions with cloudpickle, and unpickles as that value."""

    def __init__(self, value: Any):
        self.content = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.content,)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
