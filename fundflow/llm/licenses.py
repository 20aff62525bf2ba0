"""Detect licence texts and notices using the Dice coefficient of their word bigrams.

A notice is only a small part of its document, so templates are compared with every window of consecutive lines. Two
sets can only reach a coefficient ``t`` if neither is more than ``(2 - t) / t`` times the other's size. This size
bound prunes the candidate templates and stops extending a window once it is too large to match any of them.
"""

import bisect
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace

from fundflow.llm.batches import (
    sizes_to_offsets,
    find_indices,
    share,
    utf8,
    with_computed_columns,
)
from fundflow.llm.license_templates import standard_templates
from fundflow.llm.words import NOT_ALPHANUMERIC, Words, split_words

DICE_THRESHOLD = 0.85
MAX_TEMPLATE_BYTES = 16 * 2**20

# Spelling variants normalized to the same word, and typographic characters treated as punctuation.
_SPELLING_VARIANTS = {
    b"licence": b"license",
    b"licenced": b"licensed",
    b"sublicence": b"sublicense",
    b"https": b"http",
}
_TYPOGRAPHY = r"[\x{A0}\x{A9}\x{2010}-\x{2027}]"


class Match(NamedTuple):
    """A licence match spanning ``first_line`` to ``last_line`` (1-based, inclusive)."""

    license: str
    dice: float
    first_line: int
    last_line: int


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    threshold: float = DICE_THRESHOLD,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``matches`` (all detected licences with line ranges) and the ``license`` and ``dice`` of the best match.

    Matching ignores case, punctuation, comment markers and line wrapping. Among overlapping matches, the one with
    the highest count of shared minus differing bigrams is kept; ties are broken by first line, then licence name.
    Texts with no match, including null or empty ones, get an empty array and nulls. Duplicate rows get the same
    result, existing columns with these three names are replaced, and empty input returns no rows.
    """
    templates = standard_templates() if templates is None else templates
    matcher = share(documents.sparkSession, _Matcher(templates, threshold))

    def scan_batch(texts: list[bytes]) -> dict:
        matches = matcher.value.scan(texts)
        best = [
            max(doc_matches, key=lambda match: match.dice, default=(None, None))
            for doc_matches in matches
        ]
        return {
            "license": [match[0] for match in best],
            "dice": [match[1] for match in best],
            "matches": matches,
        }

    normalized = regexp_replace(utf8(text).cast("string"), _TYPOGRAPHY, " ").cast(
        "binary"
    )
    match_type = (
        "struct<license: string, dice: double, first_line: long, last_line: long>"
    )
    return with_computed_columns(
        documents,
        scan_batch,
        [normalized],
        f"license string, dice double, matches array<{match_type}>",
    )


class _Matcher:
    """Matches texts against templates stored as sets of encoded bigrams, sorted by set size."""

    def __init__(self, templates: Mapping[str, Sequence[str]], threshold: float):
        named_texts = [
            (name, text.encode())
            for name, variants in templates.items()
            for text in variants
        ]
        if sum(len(text) for _, text in named_texts) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"scan for at most {MAX_TEMPLATE_BYTES} bytes of templates at a time"
            )
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        # A small tolerance prevents rounding error from pruning a pair exactly at the threshold.
        self.threshold = threshold
        self.least_ratio = threshold / (2 - threshold) * (1 - 1e-9)

        words = split_words([text for _, text in named_texts], NOT_ALPHANUMERIC)
        spellings = dict.fromkeys(
            [
                *words.distinct.to_pylist(),
                *_SPELLING_VARIANTS,
                *_SPELLING_VARIANTS.values(),
            ]
        )
        word_to_id = {word: word_id for word_id, word in enumerate(spellings)}
        self.vocabulary = pa.array(list(spellings))
        self.numbers = np.array(
            [word_to_id[_SPELLING_VARIANTS.get(word, word)] for word in spellings]
        )

        bigram_sets = [
            set(_bigrams(ids).tolist())
            for ids in np.split(self._numbered(words), words.offsets[1:-1])
        ]
        self.templates = sorted(
            (len(bigrams), name, bigrams)
            for (name, _), bigrams in zip(named_texts, bigram_sets)
            if bigrams
        )
        self.sizes = [size for size, _, _ in self.templates]
        self.known = set().union(*bigram_sets)
        # Repeated lines add no new bigrams, so the size bound also caps the word count of multi-line windows.
        self.most_words = words.sizes().max(initial=0) / self.least_ratio

    def scan(self, texts: list[bytes]) -> list[list[Match]]:
        """Return the matches for each text, ordered by line number."""
        words = split_words(b"\n".join(texts).split(b"\n"), NOT_ALPHANUMERIC)
        line_offsets = sizes_to_offsets([text.count(b"\n") + 1 for text in texts])
        bigrams = _bigrams(self._numbered(words))
        # Only start windows on lines where a template bigram starts; other leading lines cannot improve a match.
        starts = np.unique(
            words.owners(
                np.flatnonzero(np.isin(bigrams, np.fromiter(self.known, np.int64)))
            )
        )
        candidates: list[list] = [[] for _ in texts]
        for line, doc_index in zip(
            starts.tolist(),
            (np.searchsorted(line_offsets, starts, "right") - 1).tolist(),
        ):
            word_offsets = words.offsets[line : line_offsets[doc_index + 1] + 1]
            candidates[doc_index] += self._runs(
                bigrams, word_offsets, line - int(line_offsets[doc_index]) + 1
            )
        return [
            _drop_overlapping_matches(doc_candidates) for doc_candidates in candidates
        ]

    def _numbered(self, words: Words) -> np.ndarray:
        indices = find_indices(words.distinct, self.vocabulary)
        return np.where(
            indices >= 0,
            self.numbers[indices],
            len(self.numbers) + np.arange(len(indices)),
        )[words.codes]

    def _runs(
        self, bigrams: np.ndarray, word_offsets: np.ndarray, first_line: int
    ) -> Iterator[tuple[int, Match]]:
        """Yield ``(score, match)`` for windows starting at ``first_line``, scored as shared minus differing bigrams."""
        window: set[int] = set()
        unknown_count = 0
        for last_line, (start, end) in enumerate(
            zip(word_offsets, word_offsets[1:]), first_line
        ):
            if start == end:
                continue
            if last_line > first_line and end - word_offsets[0] > self.most_words:
                return
            new_bigrams = (
                set(bigrams[max(start - 1, word_offsets[0]) : end - 1].tolist())
                - window
            )
            window |= new_bigrams
            unknown_count += len(new_bigrams - self.known)
            # Bigrams that appear in no template can only lower the coefficient.
            if self.sizes[-1] < self.least_ratio * max(
                len(window), self.sizes[-1] + unknown_count
            ):
                return
            if len(window) - unknown_count < self.least_ratio * len(window):
                continue
            lower = bisect.bisect_left(self.sizes, len(window) * self.least_ratio)
            upper = bisect.bisect_right(self.sizes, len(window) / self.least_ratio)
            for size, name, template in self.templates[lower:upper]:
                shared = len(window & template)
                total_size = len(window) + size
                if 2 * shared / total_size >= self.threshold:
                    yield shared - (total_size - 2 * shared), Match(
                        name, 2 * shared / total_size, first_line, last_line
                    )


def _bigrams(word_ids: np.ndarray) -> np.ndarray:
    return word_ids[:-1] << 32 | word_ids[1:]


def _drop_overlapping_matches(candidates: list[tuple[int, Match]]) -> list[Match]:
    def sort_key(candidate: tuple[int, Match]) -> tuple:
        score, match = candidate
        return -score, match.first_line, match.license, -match.last_line

    selected, covered_lines = [], set()
    for _, match in sorted(candidates, key=sort_key):
        lines = range(match.first_line, match.last_line + 1)
        if covered_lines.isdisjoint(lines):
            selected.append(match)
            covered_lines.update(lines)
    return sorted(selected, key=lambda match: match.first_line)
