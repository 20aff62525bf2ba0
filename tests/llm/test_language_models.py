"""Tests for the prediction by partial matching (PPM) and unigram models, checked against reference implementations."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from fundflow.llm.lexicon import sum_per_text
from fundflow.llm.ppm import BOUNDARY, code_lengths, fit_ppm
from fundflow.llm.unigram import fit_unigram
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_on_whitespace,
)

ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(seed, 30, 40) for seed in range(12)),
            "abracadabra",
            "cadabra abra",
            "zq",
        ]
    ),
    (3, "x"),
    (3, "another text under a repeated id"),
    (None, "no id"),
    (50, generate_text(99, 20_000)),
    (51, generate_text(98, 3_000)),
]
TRAINING_TEXTS = [text for doc_id, text in ROWS if doc_id is not None and doc_id % 3]


def steps(text, order):
    padded = BOUNDARY * order + (text or "").encode() + BOUNDARY
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def build_reference_ppm(training_texts, order):
    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        step for text in training_texts for step in steps(text, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][symbol] += 1

    def probability(context, symbol):
        excluded, escape_prob = set(), 1.0
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count
                for seen_symbol, count in counts.items()
                if seen_symbol not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return probability


def test_reference_ppm_probabilities_sum_to_one():
    probability = build_reference_ppm(TRAINING_TEXTS, 3)
    for context in (b"abr", b"w1 ", b"???", b"?ra"):
        assert math.isclose(
            sum(probability(context, symbol) for symbol in range(256)), 1
        )


@pytest.mark.parametrize(
    ("order", "broadcast_keys"), [(0, 1000), (2, 0), (4, 50), (6, 10**6)]
)
def test_ppm_scores_match_reference_for_any_broadcast_limit(
    spark, order, broadcast_keys
):
    docs_df = documents(spark, ROWS)
    probability = build_reference_ppm(TRAINING_TEXTS, order)
    model = fit_ppm(docs_df, col("doc_id") % 3 != 0, order=order)
    expected = [
        (doc_id, sum(math.log10(probability(*step)) for step in steps(text, order)))
        for doc_id, text in ROWS
    ]
    assert len(model.most_frequent(broadcast_keys)) <= broadcast_keys
    assert_rows_equal(
        sum_per_text(docs_df, [model], broadcast_keys=broadcast_keys), expected
    )


@pytest.mark.parametrize("broadcast_keys", [0, 30, 10**6])
def test_unigram_model_counts_every_token(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr("fundflow.llm.lexicon._MOST_PENDING_COUNTS", 100)
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*split_on_whitespace(text), None]
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in ROWS:
        token_counts = [counts[token] for token in [*split_on_whitespace(text), None]]
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                sum(math.log10((c + 0.5) / denominator) for c in token_counts),
            )
        )

    docs_df = documents(spark, ROWS)
    model, total_tokens = fit_unigram(docs_df, col("doc_id") % 3 != 0)
    assert total_tokens == counts.total()
    assert_rows_equal(
        sum_per_text(docs_df, [model], broadcast_keys=broadcast_keys), expected
    )


def test_untrained_ppm_uses_eight_bits_per_byte_despite_column_name_collisions(spark):
    conflicting_columns = {
        name: lit("x") for name in ("score", "key", "row", "id", "training", "a.b")
    }
    docs_df = documents(spark, [(1, "né"), (2, None)]).withColumns(conflicting_columns)
    assert_rows_equal(
        code_lengths(docs_df, lit(False), order=1).select("doc_id", "bits"),
        [(1, 32.0), (2, 8.0)],
    )


def test_empty_input_returns_no_scores(spark):
    assert code_lengths(documents(spark, []), lit(True), order=1).collect() == []
