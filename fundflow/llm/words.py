"""Vectorised tokenisation of text batches, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fundflow.llm.batches import sizes_to_offsets, concat_ranges

# The two sets of word separators. Non-ASCII bytes are always part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_CASE_BIT = 0x20


@dataclass
class Keys:
    """Dictionary-encoded key sequences: the keys of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of keys in each text."""
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


@dataclass
class Words(Keys):
    """Words and their byte ranges in a concatenated buffer, where text ``i`` starts at ``origins[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across processes."""
        return pd.util.hash_array(
            self.distinct.to_numpy(zero_copy_only=False), categorize=False
        )


def split_words(texts: list[bytes], separators: bytes, *, lower: bool = True) -> Words:
    """Split texts into words on ``separators``, which must include the space. ``lower`` affects ASCII only."""
    table = bytes.maketrans(separators, b" " * len(separators))
    joined = b" ".join([b"", *texts, b""]).translate(table.lower() if lower else table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    distinct, codes = _numbered(
        joined.translate(None, b" "), sizes_to_offsets(ends - starts)
    )
    text_offsets = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    return Words(
        distinct,
        codes,
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
        text_offsets,
    )


def split_uncased(texts: list[bytes]) -> Keys:
    """Split on whitespace, lowercase each word's first letter, and split off a trailing period or comma.

    Both changes shrink the vocabulary. They apply only next to another ASCII letter, where they cannot affect
    Unicode normalisation.
    """
    words = split_words(texts, WHITE_SPACE, lower=False)
    offsets = sizes_to_offsets(pc.binary_length(words.distinct).to_numpy())
    content = np.frombuffer(words.distinct.buffers()[2] or b"", np.uint8)[
        : offsets[-1]
    ].copy()
    is_letter = ((content | _CASE_BIT) >= ord("a")) & (
        (content | _CASE_BIT) <= ord("z")
    )
    multibyte_words = np.flatnonzero(np.diff(offsets) > 1)
    first = offsets[multibyte_words]
    last = offsets[multibyte_words + 1] - 1
    content[first[is_letter[first] & is_letter[first + 1]]] |= _CASE_BIT
    has_trailing_punct = np.isin(content[last], list(b".,")) & is_letter[last - 1]

    distinct, codes = _numbered(
        content.tobytes(), np.sort(np.concatenate([offsets, last[has_trailing_punct]]))
    )
    token_counts = np.ones(len(words.distinct), np.int64)
    token_counts[multibyte_words[has_trailing_punct]] = 2
    sizes = token_counts[words.codes]
    return Keys(
        distinct,
        codes[concat_ranges(sizes_to_offsets(token_counts)[words.codes], sizes)],
        sizes_to_offsets(sizes)[words.offsets],
    )


def split_before_spaces(texts: list[bytes]) -> Keys:
    """Split texts losslessly into words with their leading spaces. Runs of whitespace are never split."""
    joined = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    content = np.frombuffer(b"   " + joined, np.uint8)
    spaces = np.flatnonzero(content[3:] == ord(" "))
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    third_last, second_last, last = (content[spaces + shift] for shift in range(3))
    after_word = (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[text_offsets] = is_boundary[spaces[after_word]] = True
    boundaries = np.flatnonzero(is_boundary)
    return Keys(
        *_numbered(joined, boundaries), np.searchsorted(boundaries, text_offsets)
    )


def _numbered(content: bytes, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the slices between ``offsets``, returning the dictionary and each slice's index in it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def byte_grams(content: bytes, size: int) -> np.ndarray:
    """Return the byte n-gram at each position as a big-endian integer. ``size`` must be at most seven."""
    windows = np.ndarray(len(content), ">u8", content + bytes(8), strides=1)
    return (windows >> np.uint64(64 - 8 * size)).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
