"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is the prompt, which is rendered and tokenized once. The remaining turns
of each form its completion, with a loss mask that selects the assistant's tokens.

To bound row size, turns are grouped into *segments* of limited length. A typical conversation fits in one segment;
for longer ones, the common prefix is tracked across segment boundaries.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_max,
    array_position,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from tokenizers import Tokenizer

from fundflow.llm.batches import (
    column,
    sizes_to_offsets,
    columns_except,
    share,
    unique_column_name,
    with_computed_columns,
)
from fundflow.llm.tokens import Encoder
from fundflow.operators.joins import skew_join
from fundflow.operators.ordering import with_row_number
from fundflow.storage.scratch import materialize

SEGMENT_TURNS = 512

_PARTS = ("prompt", "chosen", "rejected")
_RUNS_PER_TURN = 5


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as: start token, role, newline, content, end token, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, messages: Column) -> Column:
        """Render an array of messages as a single string."""

        def render_turn(message: Column) -> Column:
            return concat(
                lit(self.start),
                message["role"],
                lit("\n"),
                message["content"],
                lit(f"{self.end}\n"),
            )

        return array_join(transform(messages, render_turn), "")


def collect_turns(
    turns: DataFrame,
    *,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Group each conversation's turns into segments of at most ``segment_turns`` turns.

    Returns one row per segment with the key, a zero-based ``segment`` and its ``messages``. ``divided`` flags
    conversations with more input rows than fit in one segment. Only those are assigned row numbers, using a
    range-partitioned sort so that a skewed key is spread across many tasks.

    Turns with a null key are dropped and duplicate rows are removed. Ties on turn number are broken by role and
    text, and null turn numbers sort first. Other columns are ignored.
    """
    fields = [
        column(order).alias("number"),
        column(role).alias("role"),
        column(text).alias("content"),
    ]
    keyed = turns.select(
        column(key).alias("key"), struct(*fields).alias("turn")
    ).filter(col("key").isNotNull())
    long_keys = materialize(
        keyed.groupBy("key").count().filter(col("count") > segment_turns).drop("count"),
        "keys",
    )
    short_df = skew_join(keyed, long_keys, ["key"], "left_anti")
    long_df = with_row_number(
        skew_join(keyed, long_keys, ["key"], "left_semi").distinct(), ["key", "turn"]
    )
    long_df = skew_join(
        long_df, long_df.groupBy("key").agg(F.min("row_no").alias("first_row")), ["key"]
    )

    segment = call_function("div", col("row_no") - col("first_row"), lit(segment_turns))
    segmented = long_df.select(
        "key", "turn", segment.alias("segment"), lit(True).alias("divided")
    )
    segmented = segmented.union(short_df.select("key", "turn", lit(0), lit(False)))
    messages = transform(
        sort_array(collect_set("turn")), lambda turn: turn.dropFields("number")
    )
    return segmented.groupBy(col("key").alias(key), "segment", "divided").agg(
        messages.alias("messages")
    )


def pair_segments(
    chosen: DataFrame, rejected: DataFrame, *, key: str = "conv_id"
) -> DataFrame:
    """Full outer join two :func:`collect_turns` results on key and segment.

    The messages become the ``chosen`` and ``rejected`` columns, which are null where that side has no such segment.
    """
    chosen_df, rejected_df = (
        df.select(column(key), "segment", "divided", "messages").toDF(
            "key", "segment", f"{side}_divided", side
        )
        for side, df in zip(_PARTS[1:], (chosen, rejected))
    )
    divided = greatest("chosen_divided", "rejected_divided").alias("divided")
    joined = chosen_df.join(rejected_df, ["key", "segment"], "full")
    return joined.select(
        col("key").alias(key), "segment", divided, "chosen", "rejected"
    )


def format_preferences(
    pairs: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    *,
    chosen: str = "chosen",
    rejected: str = "rejected",
    segments_of: str | None = None,
) -> DataFrame:
    """Render and tokenize two message columns, each an array of ``role`` and ``content`` structs.

    Adds or replaces these columns:

    - ``prompt_turns``: the length of the longest common prefix, comparing both role and content.
    - ``prompt``, ``chosen`` and ``rejected``: the rendered texts. The prompt plus a completion is a full conversation.
    - ``prompt_ids``, ``chosen_ids`` and ``rejected_ids``: the token ids. The template's delimiters are special tokens,
      added to the vocabulary if missing. Inside a message they are encoded as plain text, so they cannot inject a turn.
    - ``chosen_mask`` and ``rejected_mask``: 1 for the content and end token of assistant turns, otherwise 0.
    - ``usable``: whether both completions have at least one token to train on. False for identical conversations.

    A null conversation, message, role or content is treated as empty. Nothing is truncated. Each input row, including
    duplicates, produces one output row, and empty input produces empty output.

    If the rows are segments, as returned by :func:`pair_segments`, set ``segments_of`` to the key column. A
    conversation's texts, ids and masks are then the concatenation of its rows in ``segment`` order, and ``usable``
    applies to the whole conversation.
    """
    left, right, parts, summary = (
        unique_column_name(pairs, name)
        for name in ("first", "second", "parts", "whole")
    )
    pairs = pairs.withColumns(
        {
            left: _fill_null_messages(column(chosen)),
            right: _fill_null_messages(column(rejected)),
        }
    )
    turn_matches = array_append(
        zip_with(left, right, lambda x, y: x.eqNullSafe(y)), False
    )
    prefix_len = (array_position(turn_matches, False) - 1).cast("int")
    usable = array_contains("chosen_mask", 1) & array_contains("rejected_mask", 1)
    if segments_of:
        segments = pairs.filter("divided").select(
            column(segments_of), "segment", prefix_len, left, right
        )
        divergences = _find_divergence_points(
            segments.toDF("key", "segment", "common", *_PARTS[1:]),
            template.trained_role,
        )
        pairs = skew_join(
            pairs, divergences.toDF(segments_of, summary), [segments_of], "left"
        )
        prefix_len = when(col("segment") > col(summary)["fork_segment"], 0).otherwise(
            prefix_len
        )
        usable = coalesce(col(summary)["usable"], usable)
    pairs = pairs.select(
        *columns_except(pairs, ["prompt_turns", *_PARTS]),
        prefix_len.alias("prompt_turns"),
    )

    prompt_len = col("prompt_turns")
    slices = [
        F.slice(left, 1, prompt_len),
        *(F.slice(side, prompt_len + 1, size(side)) for side in (left, right)),
    ]
    pairs = pairs.withColumns(
        {parts: array(*slices)} | dict(zip(_PARTS, map(template.render, slices)))
    )

    encoder = share(pairs.sparkSession, _TurnEncoder(tokenizer, template))
    fields = [f"{part}_ids array<int>" for part in _PARTS] + [
        f"{part}_mask array<tinyint>" for part in _PARTS[1:]
    ]
    inputs = [concat(*_PARTS).cast("binary"), col(parts)]
    encoded = with_computed_columns(
        pairs, lambda _, rows: encoder.value.encode(rows), inputs, ", ".join(fields)
    )
    return encoded.withColumn("usable", usable).drop(left, right, parts, summary)


def _find_divergence_points(segments: DataFrame, trained_role: str) -> DataFrame:
    """Find each key's first diverging segment, and whether both completions have a ``trained_role`` turn."""

    def position(index: Column) -> Column:
        return when(index.isNotNull(), array("segment", index))

    def last_trained(side: str) -> Column:
        indices = transform(
            side, lambda message, index: when(message["role"] == trained_role, index)
        )
        return F.max(position(array_max(indices)))

    divergence = F.min(when(col("chosen") != col("rejected"), position(col("common"))))
    usable = coalesce(
        (last_trained("chosen") >= divergence)
        & (last_trained("rejected") >= divergence),
        lit(False),
    )
    summary = struct(divergence[0].alias("fork_segment"), usable.alias("usable"))
    return materialize(segments.groupBy("key").agg(summary.alias("whole")), "forks")


def _fill_null_messages(messages: Column) -> Column:
    def fill_nulls(message: Column) -> Column:
        return struct(
            *(
                coalesce(message[name], lit("")).alias(name)
                for name in ("role", "content")
            )
        )

    return coalesce(transform(messages, fill_nulls), array())


class _TurnEncoder:
    """Tokenizes each turn's header and content separately so that no token crosses a loss mask boundary."""

    def __init__(self, tokenizer: Tokenizer, template: ChatTemplate):
        tokenizer = Tokenizer.from_str(tokenizer.to_str())
        tokenizer.add_special_tokens([template.start, template.end])
        tokenizer.encode_special_tokens = True
        self.start, self.end = (
            [tokenizer.token_to_id(token)] for token in (template.start, template.end)
        )
        self.encoder = Encoder(tokenizer)
        self.trained_role = template.trained_role
        self.line_break = self.encoder.encode([b"\n"])[0]

    def encode(self, rows: list[list[list[dict]]]) -> dict:
        """Return the token ids and loss masks for each row's prompt, chosen and rejected turns."""
        result = {}
        for part, conversations in zip(_PARTS, zip(*rows)):
            result[f"{part}_ids"], result[f"{part}_mask"] = self._conversations(
                conversations
            )
        return result

    def _conversations(
        self, conversations: tuple[list[dict], ...]
    ) -> tuple[pa.ListArray, pa.ListArray]:
        turns = [turn for conversation in conversations for turn in conversation]
        headers = self._each([turn["role"] + "\n" for turn in turns])
        bodies = self._each([turn["content"] for turn in turns])
        spans, span_masks = [], []
        for turn, header, body in zip(turns, headers, bodies):
            spans.append([self.start, header, body, self.end, self.line_break])
            span_masks.append(
                [False, False, *[turn["role"] == self.trained_role] * 2, False]
            )

        sizes = np.array(
            [list(map(len, turn_spans)) for turn_spans in spans], np.int64
        ).reshape(-1, _RUNS_PER_TURN)
        ids = np.concatenate(
            [np.empty(0, np.int32), *itertools.chain.from_iterable(spans)]
        )
        mask = np.repeat(np.array(span_masks, np.int8), sizes.ravel())
        offsets = sizes_to_offsets(sizes.sum(axis=1))[
            sizes_to_offsets([len(conversation) for conversation in conversations])
        ]
        return pa.ListArray.from_arrays(
            offsets, ids.astype(np.int32)
        ), pa.ListArray.from_arrays(offsets, mask)

    def _each(self, texts: list[str]) -> list[np.ndarray]:
        ids, offsets = self.encoder.encode([text.encode() for text in texts])
        return [ids[start:end] for start, end in itertools.pairwise(offsets)]
