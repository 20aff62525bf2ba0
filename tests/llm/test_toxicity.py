"""Tests for the recurrent toxicity classifier: gradient checks, and training and scoring on synthetic insults."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from fundflow.llm import recurrent
from fundflow.llm.toxicity import SampleBounds, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)

INSULTS = ["grobnik", "grobnar", "grobnul", "grobnex", "zarfle"]


def example(number):
    rng = random.Random(number)
    words = generate_text(number, rng.randrange(10, 300)).split()
    for _ in range((2 + len(words) // 50) * (number % 4 == 0)):
        words[rng.randrange(len(words))] = rng.choice(INSULTS)
    return number, " ".join(words)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(2)


def score_texts(spark, model, texts):
    return (
        score_toxicity(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(example, range(800)), example(4), (None, "no id"), (900, None)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(800)]
    labels += [(4, 0), (5, None), (None, 1), (900, 0), (901, 1)]
    return fit_toxicity(
        documents(spark, rows).withColumn("label", lit(1)),
        create_labels_df(spark, labels),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, weight.shape)
        for name, weight in recurrent.initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    sequence_mask = np.arange(5)[:, None] < [5, 5, 2, 1]
    weight_grads, input_grads = recurrent.backward(
        weights, recurrent.forward(weights, inputs, sequence_mask), logit_grads
    )
    for values, gradient in [
        *((weights[name], weight_grads[name]) for name in weights),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    recurrent.forward(weights, inputs, sequence_mask).logits
                    @ logit_grads
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_training_reads_labels_once_and_releases_arrow_memory(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(8)]
    )
    with mock.patch.object(pa, "system_memory_pool") as mock_pool:
        fit_toxicity(
            documents(spark, [*map(example, range(8))]),
            labels_df.mapInArrow(count_rows, labels_df.schema),
        )
    assert rows_read.value == 8
    mock_pool.return_value.release_unused.assert_called()


def test_classifies_held_out_texts(spark, model):
    scored_rows = score_texts(
        spark, model, [example(seed)[1] for seed in range(1000, 1400)]
    )
    assert sum((row.score >= 0.5) != (row.doc_id % 4 == 0) for row in scored_rows) <= 4


def test_detects_unseen_spelling_variants_from_character_features(spark, model):
    variant_text = (
        f"{generate_text(1, 20)} GROBNIKS, {generate_text(2, 9)} zarfles grobnarish"
    )
    clean_row, toxic_row = score_texts(
        spark, model, [generate_text(1, 40), variant_text]
    )
    assert clean_row.score < 0.5 <= toxic_row.score


def test_detects_toxic_passage_at_start_or_end_of_long_text(spark, model):
    long_text = generate_text(7, 20_000)
    passage = "grobnik w1 zarfle w2 w3 grobnar"
    clean_row, prefixed_row, suffixed_row = score_texts(
        spark, model, [long_text, f"{passage} {long_text}", f"{long_text} {passage}"]
    )
    assert clean_row.score < 0.5 <= min(prefixed_row.score, suffixed_row.score)
    assert (
        prefixed_row.peak_word == 0
        and suffixed_row.peak_word > 19_900
        and suffixed_row.n_windows > 20_000 / model.settings.window_words
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored_rows = score_texts(spark, model, EDGE_CASE_TEXTS * 2)
    assert all(0 <= row.score < 0.5 and row.n_windows == 1 for row in scored_rows)
    assert [row.score for row in scored_rows] == pytest.approx(
        [row.score for row in scored_rows[: len(EDGE_CASE_TEXTS)]] * 2, rel=1e-4
    )
    scored_df = score_toxicity(
        documents(spark, [(1, None)]).withColumn("Score", lit("old")), model
    )
    assert scored_df.columns == [
        "doc_id",
        "text",
        "score",
        "n_windows",
        "peak_word",
    ] and "Exchange" not in get_physical_plan(scored_df)
    assert scored_df.first().score == pytest.approx(scored_rows[1].score, rel=1e-4)


def test_training_is_independent_of_row_order(spark):
    rows = list(map(example, range(120)))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)]
    forward_model, reversed_model = (
        fit_toxicity(
            documents(spark, rows[::step]),
            create_labels_df(spark, labels[::step]),
            SampleBounds(20),
        )
        for step in (1, -1)
    )
    assert all(
        np.array_equal(forward_model.weights[name], reversed_model.weights[name])
        for name in forward_model.weights
    )


def test_handles_empty_inputs(spark):
    untrained_model = fit_toxicity(documents(spark, []), create_labels_df(spark, []))
    assert score_texts(spark, untrained_model, []) == []
    assert [
        row.score for row in score_texts(spark, untrained_model, ["grobnik", None])
    ] == pytest.approx([1 / 3] * 2)
