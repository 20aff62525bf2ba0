"""Tests for the tokenize/chunk/pack round trip, and for the histogram packing plan against per-piece greedy packing."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from fundflow.llm.packing import pack, shortest_pack_first
from fundflow.llm.tokens import load_tokenizer, token_pieces
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def get_validated_sequence_lengths(pieces, capacity):
    """Return the token count of each packed sequence, asserting that its pieces have no overlaps or gaps."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 30)))
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_lengths.sort()
        pack_lengths.append(
            pack_lengths.pop(0) + length
            if pack_lengths and pack_lengths[0] + length <= 32
            else length
        )

    plan = shortest_pack_first(histogram, 32)
    planned_packs = [
        list(Counter(dict(pattern)).elements())
        for pattern, count in plan
        for _ in range(count)
    ]
    assert sorted(map(sum, planned_packs)) == sorted(pack_lengths)
    assert (
        Counter(length for lengths in planned_packs for length in lengths) == histogram
    )
    assert len(plan) <= 2 * len(histogram)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_tokenizer_output(spark, configure, monkeypatch, name):
    monkeypatch.setattr("fundflow.llm.tokens._REMEMBERED_BYTES", 500)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    tokenizer_edge_cases = [
        "It's ΟΔΟΣ İ e\u0301 \u0301x",
        "a<|endoftext|>b <|startoftext|>",
        "\xa0 \u2003a\u0085b 123 ...'s",
    ]
    tokenizer_edge_cases += [
        "J\u030c Ja\u030c. A. AB, a.. a,. 1. é. we'll. 'S. <|ENDOFTEXT|>. Ab<|endoftext|>c. [a @a {."
    ]
    tokenizer_edge_cases += [
        f"a{space}  b{space} {space}é  \n c "
        for space in filter(str.isspace, map(chr, range(0x3001)))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tokenizer_edge_cases,
        generate_text(0, 9000),
        *(generate_text(n, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "y")]
    tokenizer, expected = load_tokenizer(name), []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces_by_start = {
            start: ids[start : start + 64] for start in range(0, len(ids), 64)
        }
        expected += [
            (doc_id, len(ids), start, len(piece), piece.tobytes())
            for start, piece in pieces_by_start.items()
        ]

    packed_df = pack(
        token_pieces(
            documents(spark, rows).withColumn("start", lit("x")), tokenizer, 1, 64
        ),
        64,
    )
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = get_validated_sequence_lengths(packed_df.collect(), 64)
    assert sum(sequence_lengths) > 0.99 * 64 * len(sequence_lengths)


def test_packing_skewed_lengths_is_efficient_and_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).withColumns(
        {"length": when(col("id") < 2900, 10).otherwise(col("id") % 97 + 1)}
    )
    pieces_df = pieces_df.withColumns(
        {"offset": lit("old"), "row": lit(1), "rank": lit(2), "repeats": lit(3)}
    )
    packed_df = pack(pieces_df, 100, order=["id"])
    sequence_lengths = get_validated_sequence_lengths(packed_df.collect(), 100)
    assert packed_df.columns == [
        "id",
        "length",
        "row",
        "rank",
        "repeats",
        "sequence_id",
        "offset",
    ]
    assert len(sequence_lengths) <= sum(sequence_lengths) // 100 + 2
    assert_rows_equal(
        pack(pieces_df.repartition(5), 100, order=["id"]), packed_df.collect()
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="lengths must be from 1 to 8"):
        pack(spark.createDataFrame([(length,)], "length int"), 8)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack(
            token_pieces(
                documents(spark, []), load_tokenizer("word_bpe_49k.json"), 1, 64
            )
        ).collect()
        == []
    )
