"""Detect and remove test set contamination in training texts, using a suffix automaton of the test items.

Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A *window* is a fixed-length
word n-gram of an item; a shorter item forms a single window. Documents are scanned against the broadcast automaton
without a shuffle, so passages shared by many documents do not cause skew.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from fundflow.llm.batches import (
    column,
    find_indices,
    share,
    unique_column_name,
    utf8,
    with_computed_columns,
)
from fundflow.llm.suffix_automaton import SuffixAutomaton
from fundflow.llm.words import NOT_ALPHANUMERIC, Words, split_words
from fundflow.storage.scratch import materialize

AUTOMATON_BYTES = 4 * 2**20

_FIELDS = (
    "n_words long, n_hit long, longest_match long, items array<string>, spans array<struct<start: long, end: long>>, "
    "contaminated boolean, clean_text binary"
)


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for treating overlap with test items as contamination."""

    window_words: int = 13
    #: Matched spans of at least this many words are removed.
    span_words: int = 13
    #: If at least this fraction of its words match, a text is flagged as contaminated and all its spans are removed.
    coverage: Fraction = Fraction(1, 20)


def decontaminate(
    df: DataFrame,
    items: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the test items, replacing any of the same name.

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window.
    - ``longest_match``: the length of the longest contiguous word sequence shared with an item.
    - ``items``: the distinct ids of the items with a matching window, as sorted strings.
    - ``spans``: the runs of matched words, as zero-based, end-exclusive word ranges.
    - ``contaminated`` and ``clean_text``: the contamination flag and the text minus spans that meet the thresholds.

    Null and empty texts have no words and are left unchanged; null and empty items have no windows. An item with a
    null id still matches but is omitted from ``items``. Duplicate documents get identical results, items are
    deduplicated, and either DataFrame may be empty. If the items exceed ``automaton_bytes`` in total, they are
    hash-partitioned across several automata, one pass each, with the same result.
    """
    items = items.select(
        column(item_id).cast("string").alias("id"), utf8(item_text).alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.length("text") + coalesce(F.length("id"), lit(0)))).first()[0]
        or 1
    )
    num_passes = math.ceil(total_bytes / automaton_bytes)
    source_col = unique_column_name(df, "source_text")
    df = df.withColumn(source_col, column(text))
    inputs = [utf8(source_col)]
    for pass_idx in range(num_passes):
        if pass_idx:
            df = materialize(df, "decontamination")
        pass_items = items.filter(
            pmod(xxhash64("id", "text"), lit(num_passes)) == pass_idx
        ).collect()
        index = share(df.sparkSession, _ItemIndex(pass_items, thresholds))
        df = with_computed_columns(
            df, lambda *args, index=index: index.value.scan(*args), inputs, _FIELDS
        )
        inputs = [utf8(source_col), struct("longest_match", "items", "spans")]
    return df.withColumn(
        "clean_text", coalesce(col("clean_text").cast("string"), source_col)
    ).drop(source_col)


class _ItemIndex:
    """A suffix automaton over a set of test items, with the windows that end in each state."""

    def __init__(
        self, items: list[tuple[str | None, bytes]], thresholds: OverlapThresholds
    ):
        self.limits = thresholds
        words = split_words([bytes(text) for _, text in items], NOT_ALPHANUMERIC)
        self.vocabulary = words.distinct
        self.automaton = SuffixAutomaton(
            codes.tolist() for codes in np.split(words.codes, words.offsets[1:-1])
        )

        states, lengths = self._match(words)
        window_sizes = np.repeat(
            np.minimum(words.sizes(), thresholds.window_words), words.sizes()
        )
        ends = np.flatnonzero(lengths >= window_sizes)
        self.windows: dict[int, list[tuple[int, str | None]]] = {}
        window_entries = np.column_stack(
            [*self._last_window(states[ends], lengths[ends]), words.owners(ends)]
        )
        for state, size, item_idx in np.unique(window_entries, axis=0).tolist():
            self.windows.setdefault(state, []).append((size, items[item_idx][0]))

        # Per state, the minimum length at which a match ends in a window. Parents are processed before their children.
        self.shortest = np.full(len(self.automaton.lengths), np.iinfo(np.int64).max)
        for state in np.argsort(self.automaton.lengths)[1:].tolist():
            sizes = (size for size, _ in self.windows.get(state, ()))
            self.shortest[state] = min(
                [self.shortest[self.automaton.links[state]], *sizes]
            )

    def scan(self, texts: list[bytes], previous_results: list[dict] = ()) -> dict:
        """Compute the output columns for a batch of texts, merging in the results of previous passes."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        states, lengths = self._match(words)
        longest = np.where(
            words.sizes() > 0,
            np.maximum.reduceat(np.append(lengths, 0), words.offsets[:-1]),
            0,
        )
        ranges, item_ids = self._occurrences(words, states, lengths)
        for doc_idx, previous in enumerate(previous_results):
            longest[doc_idx] = max(longest[doc_idx], previous["longest_match"])
            item_ids[doc_idx].update(previous["items"])
            ranges[doc_idx] += [
                (span["start"], span["end"]) for span in previous["spans"]
            ]

        spans = [_merged(ranges[doc_idx]) for doc_idx in range(len(texts))]
        n_hit = np.array(
            [sum(end - start for start, end in doc_spans) for doc_spans in spans]
        )
        coverage = self.limits.coverage
        contaminated = (n_hit > 0) & (
            n_hit * coverage.denominator >= words.sizes() * coverage.numerator
        )
        spans_to_remove = [
            [
                (start, end)
                for start, end in doc_spans
                if is_contaminated or end - start >= self.limits.span_words
            ]
            for doc_spans, is_contaminated in zip(spans, contaminated)
        ]
        return {
            "n_words": words.sizes(),
            "n_hit": n_hit,
            "longest_match": longest,
            "items": [
                sorted(item_ids[doc_idx] - {None}) for doc_idx in range(len(texts))
            ],
            "spans": spans,
            "contaminated": contaminated,
            # Return null for unchanged texts to avoid serializing them back to the JVM.
            "clean_text": [
                _remove_spans(texts[i], words, i, s) if s else None
                for i, s in enumerate(spans_to_remove)
            ],
        }

    def _match(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        # Insert an out-of-vocabulary separator after each text so matches cannot cross text boundaries.
        stream = np.insert(
            find_indices(words.distinct, self.vocabulary)[words.codes],
            words.offsets[1:],
            -1,
        )
        separator_indices = words.offsets[1:] + np.arange(len(words.offsets) - 1)
        states, lengths = self.automaton.match(stream)
        return np.delete(states, separator_indices), np.delete(
            lengths, separator_indices
        )

    def _last_window(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Truncate each match to its last ``window_words`` words."""
        size = self.limits.window_words
        states = states.copy()
        states[lengths > size] = self.automaton.shorten(states[lengths > size], size)
        return states, np.minimum(lengths, size)

    def _occurrences(
        self, words: Words, states: np.ndarray, lengths: np.ndarray
    ) -> tuple[dict, dict]:
        """Return the word ranges and item ids of the matching windows, each keyed by document index."""
        ends = np.flatnonzero(lengths >= self.shortest[states])
        doc_indices = words.owners(ends)
        matches = zip(
            *(
                values.tolist()
                for values in self._last_window(states[ends], lengths[ends])
            )
        )
        ranges = defaultdict(list)
        item_ids = defaultdict(set)
        cache = {}
        for doc_idx, end, match in zip(
            doc_indices.tolist(),
            (ends + 1 - words.offsets[doc_indices]).tolist(),
            matches,
        ):
            if match not in cache:
                cache[match] = self._windows_ending(*match)
            size, ids = cache[match]
            ranges[doc_idx].append((end - size, end))
            item_ids[doc_idx] |= ids
        return ranges, item_ids

    def _windows_ending(self, state: int, length: int) -> tuple[int, set]:
        """Return the maximum size and the item ids of all windows that are suffixes of the match."""
        windows = []
        while self.shortest[state] <= length:
            windows += [
                window for window in self.windows.get(state, ()) if window[0] <= length
            ]
            state = int(self.automaton.links[state])
        return max(size for size, _ in windows), {item_id for _, item_id in windows}


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    text: bytes, words: Words, doc_idx: int, spans: list[tuple[int, int]]
) -> bytes:
    word_offset = words.offsets[doc_idx]
    byte_offset = words.origins[doc_idx]
    span_starts = [
        words.starts[word_offset + start] - byte_offset for start, _ in spans
    ]
    span_ends = [words.ends[word_offset + end - 1] - byte_offset for _, end in spans]
    return b"".join(
        text[start:stop]
        for start, stop in zip([0, *span_ends], [*span_starts, len(text)])
    )
