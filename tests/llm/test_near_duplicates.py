"""Tests for the near-duplicate similarity join, checked against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fundflow.llm.forest import LSHForest, shingle
from fundflow.llm.near_duplicates import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_on_whitespace,
)


def mutate_text(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"new{seed}x{i}"
    return " ".join(words)


def brute_force_near_duplicates(rows, threshold=0.8):
    def meets_jaccard_threshold(left, right):
        intersection_size = len(left & right)
        return (
            intersection_size / (len(left) + len(right) - intersection_size)
            >= threshold
        )

    tokenized_texts = [split_on_whitespace(text) for _, text in rows]
    shingle_sets = [
        {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in tokenized_texts
    ]
    adjacency = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if i != j and meets_jaccard_threshold(left, right)
        }
        for i, left in enumerate(shingle_sets)
    ]
    expected = []
    for start, (doc_id, _) in enumerate(rows):
        component, frontier = set(), {start}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        expected.append(
            (doc_id, min(ids, default=None), len(component), len(adjacency[start]))
        )
    return expected


def generate_edge_case_rows():
    chain = [generate_text(1, 200)]
    for step in range(8):
        chain.append(mutate_text(chain[-1], step, 3))
    cluster = [mutate_text(generate_text(2, 150), seed, seed % 4) for seed in range(60)]
    # Sharing 80 of 100 shingles is exactly at the Jaccard threshold; 79 is just below it.
    boundary_texts = [
        generate_text(3, 104),
        generate_text(3, 84),
        generate_text(4, 104),
        generate_text(4, 83),
    ]
    long_texts = [
        generate_text(5, 30_000),
        mutate_text(generate_text(5, 30_000), 1, 40),
        generate_text(5, 3000) + " " + generate_text(6, 27_000),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "a b",
        "A  b",
        *chain,
        *cluster,
        *boundary_texts,
        *long_texts,
        *(generate_text(seed, 50) for seed in range(10, 40)),
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        (7, texts[7]),
        (7, generate_text(77, 30)),
        (None, chain[0]),
        (None, generate_text(78, 30)),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(block_texts=8, block_shingles=5000),
        JoinSettings(threshold=0.6),
    ],
)
def test_clusters_and_edge_counts_match_brute_force(spark, settings):
    rows = generate_edge_case_rows()
    docs_df = documents(spark, rows).withColumns(
        {"digest": lit(1), "class_id": lit(2), "id": lit(3)}
    )
    assert_rows_equal(
        cluster_near_duplicates(docs_df, settings),
        brute_force_near_duplicates(rows, settings.threshold),
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    base_text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, base_text),
        (3, mutate_text(base_text, 1, 1)),
        (3, mutate_text(base_text, 1, 1)),
        (None, base_text),
        (3, other_text),
        (8, None),
        (9, ""),
    ]
    rows += [(None, generate_text(3, 50))] * 2
    docs_df = documents(spark, rows).withColumns(
        {"_right_digest": lit(1), "Place": lit(2), "a.b": lit(3)}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df,
        [(*row, 1, 2, 3) for row in (rows[1], rows[4], rows[5], rows[7])],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("recall", [0.5, 0.9, 0.99])
def test_prefix_length_meets_target_recall_for_pairs_at_threshold(recall):
    forest = LSHForest(trees=6, depth=12)
    num_pairs = 500
    texts = [
        generate_text(seed, num_words, 10**6).encode()
        for seed in range(num_pairs)
        for num_words in (104, 84)
    ]
    pair_mask = np.zeros((len(texts), len(texts)), bool)
    pair_mask[range(0, len(texts), 2), range(1, len(texts), 2)] = True
    actual_recall = (
        forest.match(forest.label(*shingle(texts, 5)), pair_mask, 0.8, recall).sum()
        / num_pairs
    )
    expected_recall = forest.recall(0.8, forest.shortest_prefix(0.8, recall))
    assert expected_recall >= recall and actual_recall == pytest.approx(
        expected_recall,
        abs=3.5 * (expected_recall * (1 - expected_recall) / num_pairs) ** 0.5,
    )


def test_unachievable_recall_raises():
    with pytest.raises(ValueError, match="too few"):
        LSHForest(trees=2).shortest_prefix(0.3, 0.99)
