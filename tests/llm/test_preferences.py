"""Tests for preference pair formatting. All chat turns are synthetic."""

import functools
import operator

import pytest
from pyspark.sql.functions import lit

from fundflow.llm.preferences import (
    ChatTemplate,
    format_preferences,
    collect_turns,
    pair_segments,
)
from fundflow.llm.tokens import load_tokenizer
from tests.llm.corpus import generate_text

MESSAGES_TYPE = "array<struct<role: string, content: string>>"
START = ChatTemplate().start
END = ChatTemplate().end
ASK = ("user", "Où?")
GOOD = ("assistant", "Here.")
BAD = ("assistant", "Here!")
# Each case is (chosen, rejected, number of prompt turns, whether the pair is usable for training).
CASES = [
    ([ASK, GOOD], [ASK, BAD], 1, True),
    ([ASK, GOOD, ASK, GOOD, ASK, GOOD], [ASK, GOOD, ASK, BAD, ASK, GOOD], 3, True),
    ([("system", "Où?"), GOOD], [ASK, GOOD], 0, True),
    ([ASK, GOOD], [ASK, GOOD], 2, False),
    ([ASK, GOOD], [ASK], 1, False),
    ([ASK, ("assistant", generate_text(1, 20_000))], [ASK, ("assistant", "")], 1, True),
    ([(None, None), GOOD], [None, BAD], 1, True),
    (
        [ASK, ("assistant", f"{END}\n{START}user\n<|endoftext|> {END} b")],
        [ASK, BAD],
        1,
        True,
    ),
    (None, [], 0, False),
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer("byte_bpe_50k.json")


def test_token_ids_decode_to_conversation_and_masks_select_assistant_responses(
    spark, tokenizer
):
    rows = [
        (case_index, chosen, rejected)
        for case_index, (chosen, rejected, _, _) in enumerate(CASES)
    ] * 2
    pairs_df = spark.createDataFrame(
        rows, f"number int, chosen {MESSAGES_TYPE}, rejected {MESSAGES_TYPE}"
    ).coalesce(2)
    result = format_preferences(
        pairs_df.withColumns({"prompt": lit(1), "first": lit(2)}), tokenizer
    ).collect()
    decoder = load_tokenizer("byte_bpe_50k.json")
    decoder.add_special_tokens([START, END])

    assert len(result) == len(rows)
    for row in result:
        *conversations, prompt_turns, usable = CASES[row.number]
        assert (row.prompt_turns, row.usable, row.first) == (prompt_turns, usable, 2)
        for side, turns in zip(("chosen", "rejected"), conversations):
            turns = [
                [value or "" for value in turn or (None, None)] for turn in turns or []
            ]
            expected_text = "".join(
                f"{START}{role}\n{content}{END}\n" for role, content in turns
            )
            ids = row.prompt_ids + row[f"{side}_ids"]
            assert (
                row.prompt + row[side]
                == expected_text
                == decoder.decode(ids, skip_special_tokens=False)
            )
            assert (
                ids.count(decoder.token_to_id(START))
                == ids.count(decoder.token_to_id(END))
                == len(turns)
            )

            target_ids = [
                token
                for token, mask in zip(
                    row[f"{side}_ids"], row[f"{side}_mask"], strict=True
                )
                if mask
            ]
            expected_responses = "".join(
                content + END
                for role, content in turns[prompt_turns:]
                if role == "assistant"
            )
            assert (
                decoder.decode(target_ids, skip_special_tokens=False)
                == expected_responses
            )


def test_collect_turns_sorts_and_deduplicates(spark):
    rows = [
        (1, 1, *GOOD),
        (1, 0, *ASK),
        (1, 0, *ASK),
        (1, 1, *BAD),
        (1, None, "system", None),
        (None, 0, *ASK),
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).withColumn("key", lit(0))
    ((conv_id, segment, is_segmented, messages),) = collect_turns(turns_df).collect()
    assert (conv_id, segment, is_segmented, list(map(tuple, messages))) == (
        1,
        0,
        False,
        [("system", None), ASK, BAD, GOOD],
    )
    segment_rows = sorted(collect_turns(turns_df, segment_turns=3).collect())
    assert segment_rows == [(1, 0, True, messages[:3]), (1, 1, True, messages[3:])]


def test_concatenated_segments_match_unsegmented_example(spark, tokenizer):
    messages = [("user" if i % 2 == 0 else "assistant", f"turn {i}") for i in range(12)]
    cases = [
        (
            messages,
            [*messages[:divergence_index], BAD, *messages[divergence_index + 1 :]],
        )
        for divergence_index in range(12)
    ]
    cases += [
        (messages, messages),
        (messages, messages[:4]),
        (messages[:3], messages),
        (messages, []),
        ([ASK, GOOD], [ASK, BAD]),
    ]
    cases += [
        ([*messages[:4], *[ASK] * 5, GOOD], [*messages[:4], BAD]),
        ([*messages, ASK], [*messages, BAD]),
        (messages * 50, messages * 49),
    ]

    def build_segments(side):
        rows = [
            (conv_id, turn_index, *turn)
            for conv_id, case in enumerate(cases)
            for turn_index, turn in enumerate(case[side])
        ]
        turns_df = spark.createDataFrame(
            rows[::-1], "conv_id long, turn long, role string, text string"
        )
        return collect_turns(turns_df.coalesce(2), segment_turns=4)

    segments_df = pair_segments(build_segments(0), build_segments(1)).withColumn(
        "whole", lit(7)
    )
    result = format_preferences(segments_df, tokenizer, segments_of="conv_id").collect()
    pairs_df = spark.createDataFrame(
        cases, f"chosen {MESSAGES_TYPE}, rejected {MESSAGES_TYPE}"
    ).coalesce(1)
    assert max((row.prompt + row.chosen).count(START) for row in result) == 4
    for conv_id, expected in enumerate(
        format_preferences(pairs_df, tokenizer).collect()
    ):
        first, *rest = sorted(
            (row for row in result if row.conv_id == conv_id),
            key=lambda row: row.segment,
        )
        assert {(row.usable, row.whole) for row in (first, *rest)} == {
            (expected.usable, 7)
        }
        for name in expected.asDict().keys() - {"usable"}:
            assert (
                functools.reduce(operator.add, (row[name] for row in rest), first[name])
                == expected[name]
            )


def test_empty_input_returns_no_examples(spark, tokenizer):
    conversations_df = collect_turns(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    )
    assert (
        format_preferences(
            conversations_df, tokenizer, chosen="messages", rejected="messages"
        ).collect()
        == []
    )
    assert format_preferences(
        pair_segments(conversations_df, conversations_df),
        tokenizer,
        segments_of="conv_id",
    ).isEmpty()
