"""Count the keys in a corpus and sum their values per text, for vocabularies too large for one machine.

A key is the unit a model tokenizes text into, such as a word or a byte with its context. A fixed number of the most
frequent keys are broadcast for a map-side lookup. Only the remaining occurrences are joined to the table, which keeps
the sums exact and the hot keys out of the join.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from fundflow.llm.batches import (
    column,
    iter_slices,
    find_indices,
    share,
    utf8,
    with_computed_columns,
)
from fundflow.llm.words import Keys
from fundflow.operators.joins import skew_join
from fundflow.operators.rows import union_by_name
from fundflow.storage.scratch import materialize

Split = Callable[[list[bytes]], Keys]

BROADCAST_KEYS = 400_000
_BROADCAST_KEY_BYTES = 64
_MOST_PENDING_COUNTS = 1_200_000


@dataclass(frozen=True)
class Lexicon:
    """A tokenizer and a lookup table with ``key``, its occurrence count ``seen``, and numeric columns to sum.

    ``split`` must produce at least one key per text.
    """

    split: Split
    table: DataFrame

    @property
    def values(self) -> list[str]:
        """The names of the columns to sum."""
        return [name for name in self.table.columns if name not in ("key", "seen")]

    def most_frequent(self, max_keys: int) -> pa.Table:
        """Collect up to ``max_keys`` short keys with their values, using the lowest frequency cutoff that fits."""
        # Bucket frequencies on a log scale to limit the histogram to a few hundred rows.
        bucket = floor(8 * log2("seen"))
        histogram = sorted(self.table.groupBy(bucket).count().collect(), reverse=True)
        num_buckets = int(
            np.searchsorted(
                np.cumsum([num_keys for _, num_keys in histogram]), max_keys, "right"
            )
        )
        is_frequent = (
            bucket >= histogram[num_buckets - 1][0] if num_buckets else lit(False)
        )
        is_short = octet_length(col("key").cast("string")) <= _BROADCAST_KEY_BYTES
        return self.table.filter(is_frequent & is_short).drop("seen").toArrow()


def count_keys(
    df: DataFrame, text: str, is_training: Column, tokenize: Split, key_type: str
) -> DataFrame:
    """Count the occurrences of each ``key`` in all texts (``seen``) and in the training texts (``trained``)."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        by_key = pa.concat_tables(tables).group_by("key", use_threads=False)
        sums = by_key.aggregate([("seen", "sum"), ("trained", "sum")])
        return pa.table(
            {
                "key": sums["key"],
                "seen": sums["seen_sum"],
                "trained": sums["trained_sum"],
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for texts, training_flags in iter_slices(batch.columns for batch in batches):
            keys = tokenize(texts)
            held_out = np.repeat(np.logical_not(training_flags), keys.sizes())
            total_counts = np.bincount(keys.codes, minlength=len(keys.distinct))
            training_counts = total_counts - np.bincount(
                keys.codes[held_out], minlength=len(total_counts)
            )
            pending.append(
                pa.table(
                    {
                        "key": keys.distinct,
                        "seen": total_counts,
                        "trained": training_counts,
                    }
                )
            )
            if sum(map(len, pending)) > _MOST_PENDING_COUNTS:
                pending = [merge_counts(pending)]
                if len(pending[0]) > _MOST_PENDING_COUNTS // 2:
                    yield from pending.pop().to_batches(2**16)
        if pending:
            yield from merge_counts(pending).to_batches(2**16)

    flagged_df = df.select(
        utf8(text).alias("text"), coalesce(is_training, lit(False)).alias("training")
    )
    partial_counts_df = flagged_df.mapInArrow(
        count_partition, f"key {key_type}, seen long, trained long"
    )
    # Each task has already pre-aggregated its counts, so repartition first to skip Spark's map-side aggregation.
    by_key = partial_counts_df.repartition("key").groupBy("key")
    return materialize(
        by_key.agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained")),
        "counts",
    )


def sum_per_text(
    df: DataFrame,
    lexicons: Sequence[Lexicon],
    *,
    id_column: str = "doc_id",
    text: str = "text",
    broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Return each row's id with every lexicon value column summed over the keys in its text.

    The lexicons must have been built from these texts. Rows with a null or duplicate id are summed separately.
    ``broadcast_keys`` only affects performance.
    """
    value_types = {
        name: dict(lexicon.table.dtypes)[name]
        for lexicon in lexicons
        for name in lexicon.values
    }
    hot_keys_broadcast = share(
        df.sparkSession,
        [
            (lexicon.split, lexicon.most_frequent(broadcast_keys))
            for lexicon in lexicons
        ],
    )

    def look_up_hot_keys(texts: list[bytes]) -> dict:
        result = {}
        for index, (tokenize, hot_table) in enumerate(hot_keys_broadcast.value):
            keys = tokenize(texts)
            hot_indices = find_indices(keys.distinct, hot_table["key"].combine_chunks())
            for name in hot_table.column_names[1:]:
                values = np.append(hot_table[name].to_numpy(), 0)[hot_indices]
                result[name] = np.add.reduceat(values[keys.codes], keys.offsets[:-1])
            rare_positions = np.flatnonzero((hot_indices < 0)[keys.codes])
            rare_keys = keys.distinct.take(keys.codes[rare_positions])
            result[f"rare_{index}"] = pa.ListArray.from_arrays(
                np.searchsorted(rare_positions, keys.offsets), rare_keys
            )
        return result

    fields = [f"{name} {dtype}" for name, dtype in value_types.items()]
    fields += [
        f"rare_{index} array<{dict(lexicon.table.dtypes)['key']}>"
        for index, lexicon in enumerate(lexicons)
    ]
    texts_df = df.select(column(id_column).alias("id"), utf8(text).alias("text"))
    partial_df = with_computed_columns(
        texts_df, look_up_hot_keys, [col("text")], ", ".join(fields)
    ).drop("text")
    partial_df = materialize(
        partial_df.withColumn("row", monotonically_increasing_id()), "sums"
    )

    contribution_dfs = [partial_df.select("row", "id", *value_types)]
    for index, lexicon in enumerate(lexicons):
        rare_keys_df = partial_df.select("row", explode(f"rare_{index}").alias("key"))
        contribution_dfs.append(
            skew_join(rare_keys_df, lexicon.table, ["key"]).select(
                "row", *lexicon.values
            )
        )
    sum_exprs = [F.sum(name).alias(name) for name in value_types]
    totals_df = (
        union_by_name(contribution_dfs)
        .groupBy("row")
        .agg(F.max("id").alias("id"), *sum_exprs)
    )
    return totals_df.select(col("id").alias(id_column), *value_types)
