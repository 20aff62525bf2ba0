"""Tests for the suffix automaton and benchmark decontamination, checked against brute-force window search."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fundflow.llm.decontamination import OverlapThresholds, decontaminate
from fundflow.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_words,
    get_physical_plan,
    generate_text,
)


def create_items_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


def compute_longest_match_lengths(sequences, stream):
    substrings = {
        tuple(seq[start:end])
        for seq in sequences
        for end in range(len(seq) + 1)
        for start in range(end)
    }
    lengths = [0]
    for end in range(1, len(stream) + 1):
        lengths.append(
            max(
                (
                    n
                    for n in range(1, lengths[-1] + 2)
                    if tuple(stream[end - n : end]) in substrings
                ),
                default=0,
            )
        )
    return lengths[1:]


def brute_force_contamination(text, items, window_size):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize_words(item))
        for item_id, item in items
        if tokenize_words(item)
    ):
        length = min(window_size, len(item))
        windows = {
            tuple(item[start : start + length])
            for start in range(len(item) - length + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + length]) in windows
        ):
            hit_positions.update(range(start, start + length))
            matched_ids.add(item_id)
    longest_match = max(
        compute_longest_match_lengths(
            [tokenize_words(item) for _, item in items], words
        ),
        default=0,
    )
    return (
        len(words),
        len(hit_positions),
        longest_match,
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=5),
    st.lists(st.integers(-1, 3), max_size=150),
)
def test_automaton_finds_longest_match_at_every_position(sequences, stream):
    _, lengths = SuffixAutomaton(sequences).match(np.array(stream, np.int64))
    assert lengths.tolist() == compute_longest_match_lengths(sequences, stream)


def test_match_can_span_multiple_lanes():
    _, lengths = SuffixAutomaton([range(500)]).match(
        np.array([7, *range(500), *range(300)])
    )
    assert lengths.tolist() == [1, *range(1, 501), *range(1, 301)]


@pytest.mark.parametrize(
    ("window", "automaton_bytes"), [(13, 2**20), (4, 2**20), (4, 300)]
)
def test_contamination_matches_brute_force(spark, window, automaton_bytes):
    rng = random.Random(window)
    items = [
        (item_id, generate_text(item_id, rng.choice([2, 3, 4, 5, 12, 13, 14, 30]), 5))
        for item_id in range(16)
    ]
    items += [
        items[0],
        (0, "École"),
        (20, items[1][1]),
        (None, "x"),
        (21, None),
        (22, "?!"),
    ]
    quoting_texts = [
        f"{generate_text(seed, 200)} {item.upper().replace(' ', ', ')}"
        for seed, (_, item) in enumerate(items[:16])
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *quoting_texts,
        *(generate_text(seed, 40, 6) for seed in range(100, 130)),
        generate_text(1, 30_000) + " x",
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, texts[10])]

    docs_df = documents(spark, rows)
    thresholds = OverlapThresholds(window_words=window)
    result_df = decontaminate(
        docs_df,
        create_items_df(spark, items),
        thresholds,
        automaton_bytes=automaton_bytes,
    )
    assert_rows_equal(
        result_df.select(
            "doc_id", "n_words", "n_hit", "longest_match", "items", "contaminated"
        ),
        [
            (doc_id, *brute_force_contamination(text, items, window))
            for doc_id, text in rows
        ],
    )


def test_removes_spans_reaching_length_or_coverage_threshold(spark):
    items_df = create_items_df(spark, [(1, "a b c d e"), (2, "né ici")])
    cases = [
        (
            "1 2 «» A, b c-d 3 4 5 6 7 8 9 10 11 12 13 14",
            "1 2 «»  3 4 5 6 7 8 9 10 11 12 13 14",
            False,
        ),
        ("1 2 3 né ici 4 5 6 7", "1 2 3 né ici 4 5 6 7", False),
        ("1 2 3 né ici. 4 5 6", "1 2 3 . 4 5 6", True),
        ("a b", "a b", False),
        ("c d e", "", True),
        (None, None, False),
    ]
    docs_df = documents(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)], 1
    )
    result_df = decontaminate(
        docs_df,
        items_df,
        OverlapThresholds(window_words=3, span_words=4, coverage=Fraction(1, 4)),
    )
    assert_rows_equal(result_df.select("text", "clean_text", "contaminated"), cases)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df.filter("contaminated")).count("ArrowEvalPython")
        == 1
    )


def test_handles_empty_inputs_and_column_name_collisions(spark):
    docs_df = documents(spark, [(1, "a b")]).withColumns(
        {"N_HIT": lit("old"), "a.b": lit(7), "item_id": lit(8)}
    )
    result_df = decontaminate(docs_df, create_items_df(spark, []))
    assert_rows_equal(
        result_df.select("`a.b`", "item_id", "n_words", "n_hit", "clean_text"),
        [(7, 8, 2, 0, "a b")],
    )
    rerun_df = decontaminate(
        result_df, create_items_df(spark, [(1, "c")]), text="clean_text"
    )
    assert (
        rerun_df.columns == result_df.columns and rerun_df.first().clean_text == "a b"
    )
    assert (
        decontaminate(
            documents(spark, []), create_items_df(spark, [(1, "a")])
        ).collect()
        == []
    )
