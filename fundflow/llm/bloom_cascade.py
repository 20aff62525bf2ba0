"""Exact set membership using a Bloom filter cascade (Larisch et al. 2017), as a native column expression.

The first filter contains the member keys. The second contains the first filter's false positives from the universe,
the third contains the members that pass the second, and so on until a filter has no false positives. A key is a member
if it passes an odd number of filters. Size grows with the member count, and only logarithmically with the universe.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    split,
    xxhash64,
)

from fundflow.storage.scratch import materialize_with_metrics

# Inverse false positive rate after the first level. Each level triggers Spark jobs, so prefer a few selective filters.
STRICTNESS = 64
_WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level: its index (the hash seed), the number of hashes per key, and its bitset as 64-bit words."""

    level: int
    hashes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, level: int, inverse_fpp: float
    ) -> "BloomFilter":
        """Build a filter from ``num_keys`` values in column ``key``, with false positive rate ``1 / inverse_fpp``."""
        num_hashes = max(1, math.ceil(math.log2(inverse_fpp)))
        size = math.ceil(num_keys * num_hashes / math.log(2) / _WORD_BITS)
        bits_df = keys_df.select(
            explode(array(*_bit_positions(col("key"), level, num_hashes, size))).alias(
                "bit"
            )
        )
        word = bit_or(
            call_function("shiftleft", lit(1).cast("long"), _bit_offset(col("bit")))
        )
        words_by_index = dict(
            bits_df.groupBy(_word_index(col("bit"))).agg(word).collect()
        )
        return cls(
            level, num_hashes, tuple(words_by_index.get(i, 0) for i in range(size))
        )

    def passes(self, key: Column) -> Column:
        """Return whether all of the key's bits are set."""
        # A single string literal takes one JVM call and is constant-folded into an array during query planning.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")
        bits = array(*_bit_positions(key, self.level, self.hashes, len(self.words)))
        return forall(
            bits, lambda bit: getbit(words[_word_index(bit)], _bit_offset(bit)) == 1
        )


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade. Exact within the universe it was built from; other keys may be false positives."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member. Null keys evaluate to false."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return key.isNotNull() & is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, inverse_fpp: float = STRICTNESS
) -> Cascade:
    """Build a cascade from the ``key`` columns of two possibly empty DataFrames, ignoring nulls and duplicates.

    The universe is scanned twice, and only the few keys that pass the first filter are shuffled.
    """
    included_df, count = _materialize_keys(members_df.select("key").dropna().distinct())
    if not count:
        return Cascade(())
    universe_df = universe_df.select("key").dropna()
    universe_size = universe_df.agg(approx_count_distinct("key")).first()[0]
    # Size the first filter to produce about as many false positives as there are members.
    levels = [BloomFilter.of(included_df, count, 0, universe_size / count + 1)]
    fp_df, count = _materialize_keys(
        universe_df.filter(levels[0].passes(col("key")))
        .distinct()
        .exceptAll(included_df)
    )
    while count:
        levels.append(BloomFilter.of(fp_df, count, len(levels), inverse_fpp))
        included_df, (fp_df, count) = fp_df, _materialize_keys(
            included_df.filter(levels[-1].passes(col("key")))
        )
    return Cascade(tuple(levels))


def _materialize_keys(keys_df: DataFrame) -> tuple[DataFrame, int]:
    keys_df, (count,) = materialize_with_metrics(keys_df, "cascade", F.count("*"))
    return keys_df, count


def _bit_positions(
    key: Column, level: int, num_hashes: int, num_words: int
) -> list[Column]:
    return [
        pmod(xxhash64(lit(level), lit(i), key), lit(num_words * _WORD_BITS))
        for i in range(num_hashes)
    ]


def _word_index(bit: Column) -> Column:
    return shiftright(bit, 6).cast("int")


def _bit_offset(bit: Column) -> Column:
    return (bit % _WORD_BITS).cast("int")
