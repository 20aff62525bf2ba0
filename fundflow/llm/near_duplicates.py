"""Jaccard similarity self-join on word shingles, using an LSH forest and exact verification.

Candidate pairs are never materialized as rows:

1. Identical texts are deduplicated into one *node* with a copy count.
2. The forest's tries are split into subtrees at the shortest prefix that the target recall can require.
3. Nodes that share subtrees are assigned the same *home* bucket, which is split into blocks of bounded size.
4. A *tile* compares two blocks, or one block with itself. A node is replicated only to the tiles of buckets that
   share a subtree with it. Each pair belongs to exactly one tile, so a large near-duplicate cluster is spread over
   many tasks without double counting.
5. Each tile traverses its part of the tries, verifies the candidate pairs, and returns one row per node with its
   link count and the smallest node id in its connected component within the tile.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    unhex,
    xxhash64,
)

from fundflow.llm.batches import (
    column,
    columns_except,
    unique_column_name,
    utf8,
    with_computed_columns,
)
from fundflow.llm.forest import DIGIT_BYTES, LSHForest, count_shared_shingles, shingle
from fundflow.operators.components import connected_components
from fundflow.operators.joins import skew_join
from fundflow.operators.ordering import top_per_group
from fundflow.storage.scratch import materialize

# Small enough for a slice's shingles to stay in the CPU cache while they are permuted.
_LABEL_SLICE_BYTES = 2**19
_MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and search settings for the near-duplicate join."""

    shingle_words: int = 5
    threshold: float = 0.8
    #: Minimum probability of finding a pair exactly at the threshold. Recall is higher for more similar pairs.
    recall: float = 0.999999
    forest: LSHForest = LSHForest()
    #: Approximate maximum number of texts and shingles per block. Neither affects the result.
    block_texts: int = 1024
    block_shingles: int = 2**20


def cluster_near_duplicates(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning each row's id, ``class_id``, ``class_size`` and ``n_links``.

    Two rows are linked if the Jaccard similarity of their shingle sets meets the threshold. A cluster is a connected
    component, identified by its smallest id. ``n_links`` counts directly linked rows, including exact duplicates.

    A text shorter than one shingle counts as a single shingle. Null text is treated as empty, and all texts without
    words match each other. Repeated rows count as exact duplicates. Rows with a null id are clustered, but nulls are
    ignored when choosing the cluster id. Other columns are ignored, and empty input returns no rows.
    """
    rows = _with_digest(documents, id_column, text)
    return skew_join(
        rows.drop("text"), _cluster_texts(rows, settings), ["digest"], "left"
    ).select(
        col("id").alias(id_column),
        coalesce("class_id", "id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by :func:`cluster_near_duplicates`.

    The row with the smallest id is kept, nulls last. Ties on id are broken by row content.
    """
    digest_col, min_id_col, rank_col = (
        unique_column_name(documents, name) for name in ("digest", "first", "place")
    )
    clustered = _cluster_texts(_with_digest(documents, id_column, text), settings)
    representatives = clustered.filter("leads").select(
        col("digest").alias(digest_col), col("class_id").alias(min_id_col)
    )

    rows = documents.withColumn(digest_col, _digest(utf8(text)))
    singletons = _join_lookup(
        rows, clustered.select(col("digest").alias(digest_col)), digest_col, "left_anti"
    )
    candidates = _join_lookup(rows, representatives, digest_col, "inner").filter(
        column(id_column).eqNullSafe(col(min_id_col))
    )
    tiebreaker = struct(*columns_except(documents, [text])).cast("string")
    deduplicated = top_per_group(
        candidates, [digest_col], [tiebreaker], 1, rank_col
    ).drop(min_id_col, rank_col)
    return singletons.union(deduplicated).drop(digest_col)


def _digest(content: Column) -> Column:
    return unhex(md5(content))


def _with_digest(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    rows = documents.select(column(id_column).alias("id"), utf8(text).alias("text"))
    return rows.withColumn("digest", _digest(col("text")))


def _join_lookup(texts: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join to a materialized lookup of fixed-width rows, broadcasting it if small to avoid shuffling the texts."""
    return skew_join(
        texts,
        broadcast(lookup) if lookup.count() <= _MAX_BROADCAST_ROWS else lookup,
        [key],
        how,
    )


def _cluster_texts(rows: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``digest``, cluster and link count per text with exact or near duplicates; ``leads`` flags representatives."""

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, settings)

    nodes = _build_nodes(rows, settings)
    tiles = _build_tiles(rows, nodes, settings).groupBy("tile")
    tile_links = materialize(
        tiles.applyInArrow(verify, "node long, root long, links long"), "links"
    )
    roots = connected_components(tile_links, "node", "root")
    members = (
        nodes.drop("labels")
        .join(
            tile_links.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter(col("n_links") > 0)
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    clusters = members.groupBy("root").agg(
        F.min(struct(isnull("first_id"), "first_id", "digest")).alias("leader"),
        F.sum("copies").alias("class_size"),
    )
    clustered = skew_join(members, clusters, ["root"]).select(
        "digest",
        col("leader.first_id").alias("class_id"),
        "class_size",
        "n_links",
        (col("digest") == col("leader.digest")).alias("leads"),
    )
    return materialize(clustered, "classes")


def _build_nodes(rows: DataFrame, settings: JoinSettings) -> DataFrame:
    """Build one row per distinct text, with a node id, its LSH labels and the fraction of a block it occupies."""

    def compute_labels(texts: list[bytes]) -> dict:
        shingles, offsets = shingle(texts, settings.shingle_words)
        load = np.maximum(
            np.diff(offsets) / settings.block_shingles, 1 / settings.block_texts
        )
        return {
            "labels": settings.forest.label(shingles, offsets),
            "load": np.minimum(load, 1),
        }

    labelled = with_computed_columns(
        rows,
        compute_labels,
        [col("text")],
        "labels binary, load double",
        _LABEL_SLICE_BYTES,
    )
    by_text = labelled.groupBy("digest", "labels", "load")
    nodes = by_text.agg(F.min("id").alias("first_id"), count("*").alias("copies"))
    return materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "forest"
    )


def _shared_subtrees(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per node and multi-node subtree, with the subtree's smallest node id as ``least``."""
    forest = settings.forest
    prefix_bytes = (
        forest.shortest_prefix(settings.threshold, settings.recall) * DIGIT_BYTES
    )
    subtrees = [
        xxhash64(
            lit(tree),
            substring("labels", 1 + tree * forest.depth * DIGIT_BYTES, prefix_bytes),
        )
        for tree in range(forest.trees)
    ]
    leaves = nodes.select("node", "load", explode(array(*subtrees)).alias("subtree"))
    subtree_stats = leaves.groupBy("subtree").agg(
        F.min("node").alias("least"), count("*").alias("leaves")
    )
    shared = subtree_stats.filter(col("leaves") > 1).drop("leaves")
    return materialize(
        skew_join(leaves, shared.hint("shuffle_hash"), ["subtree"]), "subtrees"
    )


def _build_tiles(
    rows: DataFrame, nodes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Replicate each node that has candidate matches, with its shingles, to every tile it belongs to."""
    leaves = _shared_subtrees(nodes, settings)
    assignments = leaves.groupBy("node").agg(
        F.min("least").alias("home"), F.max("load").alias("load")
    )
    buckets = assignments.groupBy("home").agg(ceil(F.sum("load")).alias("blocks"))
    assignments = skew_join(assignments, buckets, ["home"]).select(
        "node", struct("home", "blocks").alias("own")
    )
    assignments = materialize(
        assignments.join(nodes.select("node", "digest"), "node"), "homes"
    )

    leaves = leaves.join(assignments, "node").select("node", "subtree", "own")
    subtree_buckets = leaves.select("subtree", col("own").alias("other")).distinct()
    other_buckets = (
        skew_join(leaves, subtree_buckets, ["subtree"])
        .filter(col("own") != col("other"))
        .select("node", "other")
    )
    target_buckets = other_buckets.distinct().union(assignments.select("node", "own"))

    def compute_shingle_sets(texts: list[bytes]) -> dict:
        shingles, offsets = shingle(texts, settings.shingle_words)
        return {
            "shingles": [
                np.unique(doc_shingles).tobytes()
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ]
        }

    texts = _join_lookup(
        rows.select("digest", "text"),
        assignments.select("digest"),
        "digest",
        "left_semi",
    ).distinct()
    shingle_sets = with_computed_columns(
        texts, compute_shingle_sets, [col("text")], "shingles binary"
    ).drop("text")
    candidates = _join_lookup(nodes, assignments.drop("node"), "digest", "inner").join(
        shingle_sets, "digest"
    )

    def block_key(bucket_col: str, block_index: Column) -> Column:
        return struct(col(f"{bucket_col}.home"), block_index.alias("number"))

    own_block = block_key("own", pmod(xxhash64("digest"), col("own.blocks")))
    other_block = block_key("other", col("number"))
    return (
        skew_join(candidates, target_buckets, ["node"])
        .withColumn("number", explode(sequence(lit(0), col("other.blocks") - 1)))
        .select(
            struct(
                least(own_block, other_block).alias("low"),
                greatest(own_block, other_block).alias("high"),
            ).alias("tile"),
            (own_block <= other_block).alias("low"),
            (own_block >= other_block).alias("high"),
            "node",
            "copies",
            "labels",
            "shingles",
        )
    )


def _verify_tile(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    node_ids, copies, in_low, in_high = (
        tile[name].to_numpy() for name in ("node", "copies", "low", "high")
    )
    shingle_sets = tile["shingles"].to_pylist()
    sizes = np.array([len(packed) // 8 for packed in shingle_sets], np.int32)
    # Skip pairs whose sizes differ too much to match. In a two-block tile, same-block pairs belong to another tile.
    candidate_mask = (
        np.minimum.outer(sizes, sizes) / np.maximum.outer(sizes, sizes)
        >= settings.threshold
    )
    candidate_mask &= np.triu(np.outer(in_low, in_high) | np.outer(in_high, in_low), 1)

    adjacency = settings.forest.match(
        tile["labels"].to_pylist(), candidate_mask, settings.threshold, settings.recall
    )
    if adjacency.any():
        shared = count_shared_shingles(
            np.frombuffer(b"".join(shingle_sets), np.uint64),
            np.append(0, np.cumsum(sizes)),
        )
        adjacency &= (
            shared / (np.add.outer(sizes, sizes) - shared) >= settings.threshold
        )
        adjacency |= adjacency.T
    link_counts = np.array([copies[neighbours].sum() for neighbours in adjacency])
    return pa.table(
        {
            "node": node_ids,
            "root": _find_component_roots(node_ids, adjacency),
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _find_component_roots(node_ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    roots = node_ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(node_ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = node_ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
