"""Inner-product nearest neighbour search using randomly rotated one-bit codes (RaBitQ; Gao and Long 2024).

Each vector is centred on the corpus mean, randomly rotated and quantized to its sign bits. With two scalars, these
bits give an unbiased estimate of any inner product and an error bound. A vector is reranked exactly only if its
estimate plus that bound reaches the lowest score in the current top k.

Queries and vectors are hash-partitioned by id into blocks of bounded size, so duplicate vectors are distributed
evenly. A *cell* searches one block of vectors for one block of queries.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from fundflow.llm.batches import column, share
from fundflow.operators.ordering import top_per_group
from fundflow.storage.scratch import materialize

_QUERY_BATCH_SIZE = 64
_MAX_PRODUCTS_PER_BATCH = 2**20


@dataclass(frozen=True)
class QuantizationSettings:
    """Vector quantization settings. An index must be searched with the settings it was built with."""

    #: Minimum code length; shorter vectors are projected up to it. Error shrinks with the square root of the bit count.
    least_bits: int = 256
    #: The error bound, in standard deviations of the estimate.
    confidence: float = 2.5
    seed: int = 0

    def rotation(self, dimensions: int) -> np.ndarray:
        """Return a matrix that maps row vectors into the code space while preserving inner products."""
        num_bits = 8 * math.ceil(max(dimensions, self.least_bits) / 8)
        q, r = np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(num_bits, dimensions))
        )
        return (q * np.sign(np.diag(r))).T


def build_index(
    vectors: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Build the quantized index and return it with the mean vector for each dimensionality.

    Each row has ``id``, ``vector``, the packed ``bits``, and the ``scale`` and ``error`` correction factors.
    Vectors that are null, empty or zero, contain null or non-finite components, or have a null id are dropped.
    Rows are deduplicated by id, keeping the lexicographically greatest vector. Other columns are ignored.
    """
    valid_vectors = _clean_vectors(vectors, id_column, vector)
    components = valid_vectors.select(
        F.size("vector").alias("dimensions"), posexplode("vector")
    )
    means: dict[int, np.ndarray] = {}
    for dimensions, position, mean in (
        components.groupBy("dimensions", "pos").avg("col").collect()
    ):
        means.setdefault(dimensions, np.zeros(dimensions))[position] = mean
    transforms = share(
        vectors.sparkSession,
        {size: (mean, settings.rotation(size)) for size, mean in means.items()},
    )

    def encode(batch: pa.Array) -> pa.Array:
        sizes = batch.value_lengths().to_numpy()
        parts = [
            _encode(_to_matrix(batch.filter(sizes == size)), *transforms.value[size])
            for size in np.unique(sizes)
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(sizes, kind="stable"))
        )

    code = arrow_udf(encode, "bits binary, scale double, error double")("vector")
    return (
        materialize(valid_vectors.select("id", "vector", inline(array(code))), "codes"),
        means,
    )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: QuantizationSettings = QuantizationSettings(),
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    block_components: int = 2**20,
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product, or all vectors if there are fewer.

    Returns ``query_id``, a 1-based ``rank``, the neighbour's id and ``score``, the exact inner product in double
    precision. Ids are integers, and ties go to the smaller id. A query never matches its own id or a vector of another
    dimensionality. Both inputs are cleaned as in :func:`build_index`; if either is empty, so is the result.
    """
    index, means = build_index(vectors, settings, id_column=id_column, vector=vector)
    queries = materialize(_clean_vectors(queries, id_column, vector), "queries")
    transforms = share(
        vectors.sparkSession,
        {size: (mean, settings.rotation(size)) for size, mean in means.items()},
    )
    block_rows = max(1, block_components // max(means, default=1))
    query_blocks, vector_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, index)
    )

    def search_cell(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(query_table) and len(index_table):
            block = _IndexBlock(
                index_table,
                *transforms.value[len(index_table["vector"][0])],
                settings.confidence,
            )
            results += [
                block.search(batch, k)
                for batch in query_table.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
            ]
        return pa.table(
            [np.concatenate(values) for values in zip(*results)],
            ["query_id", "id", "score"],
        )

    grouped_queries = _group_by_cell(
        queries, _hash_block(query_blocks), _explode_blocks(vector_blocks)
    )
    grouped_index = _group_by_cell(
        index, _explode_blocks(query_blocks), _hash_block(vector_blocks)
    )
    candidates = grouped_queries.cogroup(grouped_index).applyInArrow(
        search_cell, "query_id long, id long, score double"
    )
    top_k = top_per_group(
        candidates, ["query_id"], [desc("score"), asc("id")], k, "rank"
    )
    return top_k.select("query_id", "rank", col("id").alias(id_column), "score")


def _clean_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    df = df.select(
        column(id_column).cast("long").alias("id"), column(vector).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    valid_vectors = df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _hash_block(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(num_blocks)).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _group_by_cell(df: DataFrame, query_block: Column, vector_block: Column):
    cell_keys = {
        "dimensions": F.size("vector"),
        "query_block": query_block,
        "vector_block": vector_block,
    }
    return df.withColumns(cell_keys).groupBy(*cell_keys)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _encode(
    vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray
) -> pa.StructArray:
    rotated = (vectors - mean) @ rotation
    num_bits = rotated.shape[1]
    norm = np.linalg.norm(rotated, axis=1)
    # Cosine similarity between each residual and its code. A vector equal to the mean has zero residual and no error.
    cosine = np.divide(
        np.abs(rotated).sum(axis=1) / math.sqrt(num_bits),
        norm,
        out=np.ones_like(norm),
        where=norm > 0,
    )
    scale = norm / cosine / math.sqrt(num_bits)
    error = norm * np.sqrt(np.maximum(1 / cosine**2 - 1, 0) / (num_bits - 1))
    packed = pa.array([row.tobytes() for row in np.packbits(rotated > 0, axis=1)])
    return pa.StructArray.from_arrays(
        [packed, scale, error], ["bits", "scale", "error"]
    )


class _IndexBlock:
    """One block of the index, with its bits unpacked so that estimates can be computed as a matrix product."""

    def __init__(
        self,
        index_table: pa.Table,
        mean: np.ndarray,
        rotation: np.ndarray,
        confidence: float,
    ):
        self.ids = index_table["id"].to_numpy()
        self.vectors = _to_matrix(index_table["vector"].combine_chunks())
        packed = np.frombuffer(
            b"".join(index_table["bits"].to_pylist()), np.uint8
        ).reshape(len(index_table), -1)
        self.signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
        self.scale = index_table["scale"].to_numpy()
        self.bound = confidence * index_table["error"].to_numpy()
        self.mean, self.rotation = mean, rotation

    def search(
        self, query_batch: pa.RecordBatch, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, neighbour ids and scores of each query's top ``k`` matches in this block."""
        query_ids = query_batch["id"].to_numpy()
        queries = _to_matrix(query_batch["vector"])
        norms = np.hypot.reduce(np.abs(queries), axis=1, keepdims=True)
        # Estimate the inner product of each normalized query with each mean-centred vector.
        estimates = (
            (queries / norms @ self.rotation).astype(np.float32) @ self.signs.T
        ) * self.scale

        # Take one extra candidate, since the query itself may be among them.
        shortlist_size = min(k + 1, len(self.ids))
        rows = np.repeat(np.arange(len(query_ids)), shortlist_size)
        columns = np.argpartition(estimates, -shortlist_size, axis=1)[
            :, -shortlist_size:
        ].ravel()
        cutoff = (
            self._exact(queries, rows, columns).reshape(-1, shortlist_size).min(axis=1)
            - queries @ self.mean
        )
        rerank_mask = estimates + self.bound >= cutoff[
            :, None
        ] / norms - 1e-9 * np.linalg.norm(self.mean)
        rerank_mask[rows, columns] = True

        rows, columns = np.nonzero(rerank_mask & (query_ids[:, None] != self.ids))
        scores = self._exact(queries, rows, columns)
        order = np.lexsort((self.ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        return query_ids[rows[top_k]], self.ids[columns[top_k]], scores[top_k]

    def _exact(
        self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(rows))
        batch_size = max(1, _MAX_PRODUCTS_PER_BATCH // queries.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            # Sum sequentially so that identical vectors get identical scores on every machine.
            scores[batch] = np.cumsum(
                queries[rows[batch]] * self.vectors[columns[batch]], axis=1
            )[:, -1]
        return scores
