"""Sequence packing using shortest-pack-first histogram packing (Krell et al. 2021).

The packing plan is built from the length histogram alone, so its size depends on the capacity, not the corpus.
Chunks are assigned to slots in the plan by their rank when sorted by length.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    monotonically_increasing_id,
    raise_error,
    when,
)

from fundflow.llm.batches import column, columns_except, unique_column_name
from fundflow.operators.ordering import with_row_number
from fundflow.storage.scratch import materialize

SEQUENCE_TOKENS = 2048

#: The ``(length, repeat count)`` pairs in a pack, longest first.
Pattern = tuple[tuple[int, int], ...]

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    *,
    length: str = "length",
    order: Sequence[str] = (),
) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` columns. Both are 0-based and leave no gaps.

    Chunks of equal length are assigned to slots sorted by the ``order`` columns. Duplicate rows each get a slot,
    and empty input returns no rows. A length that is null, below 1 or above the capacity raises an error.
    """
    row_id_col = unique_column_name(chunks, "row")
    size = column(length).cast("long")
    validated_length = when(size.between(1, capacity), size).otherwise(
        raise_error(f"lengths must be from 1 to {capacity}")
    )
    passthrough_cols = columns_except(chunks, ["sequence_id", "offset"])
    chunks = materialize(
        chunks.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )

    tiebreakers = [
        column(name).alias(f"tie_{index}") for index, name in enumerate(order)
    ]
    lengths = chunks.select(validated_length.alias("length"), *tiebreakers, row_id_col)
    patterns = shortest_pack_first(
        dict(lengths.groupBy("length").count().collect()), capacity
    )
    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    slots = pa.Table.from_pylist(
        [dict(zip(_SLOT_COLUMNS, slot)) for slot in _iter_slots(patterns)], schema
    )

    rank_in_slot = col("rank") - col("first_rank")
    assignments = (
        with_row_number(lengths, lengths.columns, "rank")
        .join(broadcast(chunks.sparkSession.createDataFrame(slots)), "length")
        .filter((rank_in_slot >= 0) & (col("rank") < col("end_rank")))
        .select(
            row_id_col,
            (
                col("first_sequence")
                + call_function("div", rank_in_slot, col("repeats"))
            ).alias("sequence_id"),
            (col("first_offset") + rank_in_slot % col("repeats") * col("length")).alias(
                "offset"
            ),
        )
    )
    # Build the hash join on the narrow side to avoid sorting the chunks, which may include their tokens.
    return (
        chunks.select(*passthrough_cols, row_id_col)
        .join(assignments.hint("shuffle_hash"), row_id_col)
        .drop(row_id_col)
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return ``(pattern, pack count)`` pairs, assigning each length, longest first, to the shortest packs it fits.

    Each length adds at most two patterns, so there are at most ``2 * capacity`` patterns.
    """
    packs: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= capacity:
            pack_length, pattern, count = heapq.heappop(packs)
            assigned = min(count, remaining)
            heapq.heappush(
                packs,
                (pack_length + length, _extend_pattern(pattern, length), assigned),
            )
            if count > assigned:
                heapq.heappush(packs, (pack_length, pattern, count - assigned))
            remaining -= assigned
        # A new pack remains the shortest for as long as this length still fits in it.
        full_packs, remainder = divmod(remaining, capacity // length)
        for repeats, count in ((capacity // length, full_packs), (remainder, 1)):
            if repeats and count:
                heapq.heappush(packs, (repeats * length, ((length, repeats),), count))
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def _extend_pattern(pattern: Pattern, length: int) -> Pattern:
    last_length, repeats = pattern[-1]
    return (
        (*pattern[:-1], (length, repeats + 1))
        if last_length == length
        else (*pattern, (length, 1))
    )


def _iter_slots(patterns: list[tuple[Pattern, int]]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per length in each pattern, with its rank range and its starting sequence and offset."""
    slots_by_length = defaultdict(list)
    sequence_id = 0
    for pattern, count in patterns:
        offset = 0
        for length, repeats in pattern:
            slots_by_length[length].append((count, repeats, sequence_id, offset))
            offset += length * repeats
        sequence_id += count
    rank = 1
    for length, slots in sorted(slots_by_length.items()):
        for count, repeats, sequence_id, offset in slots:
            yield length, rank, rank + count * repeats, repeats, sequence_id, offset
            rank += count * repeats
