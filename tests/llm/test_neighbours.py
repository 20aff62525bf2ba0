"""Tests for one-bit quantization and nearest neighbour search, checked against exact inner products."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fundflow.llm.neighbours import (
    QuantizationSettings,
    build_index,
    nearest_neighbours,
)
from tests.compare import assert_rows_equal


def create_vectors_df(spark, rows):
    rows = [
        (
            vec_id,
            (
                None
                if vector is None
                else [None if x is None else float(x) for x in vector]
            ),
        )
        for vec_id, vector in rows
    ]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(
        2
    )


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], np.float64)).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        )


def recall(actual, expected):
    expected_scores = {
        (query_id, neighbour_id): score for query_id, _, neighbour_id, score in expected
    }
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected_scores]
    assert len(actual) == len(expected_scores) and all(
        math.isclose(row.score, expected_scores[row.query_id, row.vec_id])
        for row in hits
    )
    return len(hits) / len(expected_scores)


def test_estimates_are_unbiased_with_calibrated_standard_errors(spark):
    rng = np.random.default_rng(0)
    settings = QuantizationSettings()
    matrix = rng.normal(3, 1, (2000, 300)).astype(np.float32)
    query = rng.normal(size=300)
    query /= np.linalg.norm(query)
    index_df, means = build_index(create_vectors_df(spark, enumerate(matrix)), settings)
    rotated_query = query @ settings.rotation(300)
    z_scores = []
    for row in index_df.collect():
        signs = np.unpackbits(np.frombuffer(row.bits, np.uint8)) * 2.0 - 1
        z_scores.append(
            (signs @ rotated_query * row.scale - (matrix[row.id] - means[300]) @ query)
            / row.error
        )
    assert abs(np.mean(z_scores)) < 0.1 and np.std(z_scores) == pytest.approx(
        1, abs=0.1
    )


@pytest.mark.parametrize("block_components", [2**20, 48 * 60])
def test_recall_on_vectors_with_varying_norms(spark, block_components):
    rng = np.random.default_rng(1)
    matrix = rng.normal(0.2, 1, (3000, 48)) * rng.uniform(0.5, 2, (3000, 1))
    vectors = dict(enumerate(matrix.astype(np.float32)))
    vectors_df = create_vectors_df(spark, vectors.items())
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        20,
        block_components=block_components,
    )
    assert (
        recall(
            result_df.collect(), brute_force_neighbours(vectors, range(0, 3000, 20), 20)
        )
        >= 0.99
    )


def test_ties_between_duplicate_vectors_break_by_lowest_id(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).normal(size=(600, 16)).astype(np.float32))
    )
    vectors |= dict.fromkeys(range(0, 600, 3), vectors[0] * 4)
    vectors_df = create_vectors_df(spark, vectors.items())
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id in (0, 300)"),
        vectors_df,
        5,
        block_components=16 * 200,
    )
    assert_rows_equal(result_df, brute_force_neighbours(vectors, [0, 300], 5))


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_vectors = {1: [1, 0], 2: [1, 1], -3: [-1, 0]}
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [1, -math.inf],
        [1, 2, 3],
    ]
    vectors_df = create_vectors_df(
        spark,
        [
            *valid_vectors.items(),
            (1, [1, 0]),
            (2, [0, 5]),
            (None, [9, 9]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    vectors_df = vectors_df.withColumns(
        {name: lit("x") for name in ("id", "vector", "score", "rank")}
    )
    assert_rows_equal(
        nearest_neighbours(vectors_df, vectors_df, 20),
        brute_force_neighbours(valid_vectors, valid_vectors, 20),
    )


def test_handles_identical_vectors_and_empty_inputs(spark):
    identical_df = create_vectors_df(
        spark, [(vec_id, [0.1, 0.3]) for vec_id in range(6)]
    )
    empty_df = create_vectors_df(spark, [])
    assert_rows_equal(
        nearest_neighbours(identical_df.filter("vec_id = 1"), identical_df, 2).select(
            "rank", "vec_id"
        ),
        [(1, 0), (2, 2)],
    )
    assert (
        nearest_neighbours(identical_df, empty_df, 3).collect()
        == nearest_neighbours(empty_df, identical_df, 3).collect()
        == []
    )
