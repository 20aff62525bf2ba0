"""Encode texts as token ids with a pretrained tokenizer."""

import os
import unicodedata
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline
from tokenizers import Tokenizer

from fundflow.llm.batches import column, share, utf8, with_computed_columns
from fundflow.llm.words import (
    WHITE_SPACE,
    Keys,
    split_before_spaces,
    split_uncased,
    split_words,
)

_REMEMBERED_BYTES = 48 * 2**20
_WORDS_PER_CALL = 1024
_IDS = pa.list_(pa.uint32())
_PLAIN_LETTERS = "".join(
    letter for letter in map(chr, range(256)) if unicodedata.category(letter) == "Ll"
)
# Sample text for checking whether word-by-word encoding gives the same ids as encoding the full text.
_PROBE = b" It's  one\ttest,\n\nof 12 (caf\xc3\xa9)\x0bWords. \r\n"


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a file on the driver. A bare file name is resolved against ``TOKENIZER_DIR``."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], path))
        if Path(path).name == path
        else path
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_pieces(
    documents: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    max_tokens: int,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the ids into chunks of at most ``max_tokens``.

    Returns one row per chunk with the document id, ``doc_tokens``, ``start`` (the token offset in the document),
    ``length`` and ``ids`` (packed as little-endian uint32). A null or empty text yields only ``eos_id``. Duplicate rows
    and null ids are processed like any other row, extra columns are ignored, and empty input produces empty output.
    """
    encoder = share(documents.sparkSession, Encoder(tokenizer))

    def tokenize_and_chunk(texts: list[bytes]) -> dict:
        ids, offsets = encoder.value.encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
        sizes = np.diff(offsets) + 1
        chunks = [
            [
                (start, tokens[start : start + max_tokens].tobytes())
                for start in range(0, len(tokens), max_tokens)
            ]
            for tokens in np.split(ids, np.cumsum(sizes)[:-1])
        ]
        return {"doc_tokens": sizes, "pieces": chunks}

    texts = documents.select(column(id_column).alias("id"), utf8(text).alias("text"))
    fields = "doc_tokens long, pieces array<struct<start: long, ids: binary>>"
    tokenized = with_computed_columns(texts, tokenize_and_chunk, [col("text")], fields)
    chunks = tokenized.select("id", "doc_tokens", inline("pieces"))
    length = (F.length("ids") / 4).cast("long")
    return chunks.select(
        col("id").alias(id_column), "doc_tokens", "start", length.alias("length"), "ids"
    )


class Encoder:
    """Encodes texts, caching token ids per word if the tokenizer encodes words independently, as most do."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.plain_specials = tokenizer.encode_special_tokens
        self.letters = _model_letters(tokenizer)
        self.memory = pa.schema({"word": pa.binary(), "ids": _IDS}).empty_table()
        probe = [
            _PROBE
            + b"".join(
                f"a {token} b".encode()
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        ]
        expected, _ = self._by_text(probe)
        splitters = (
            split_uncased,
            partial(split_words, separators=WHITE_SPACE, lower=False),
            split_before_spaces,
        )
        self.split = next(
            (
                fn
                for fn in splitters
                if np.array_equal(self._by_word(fn(probe))[0], expected)
            ),
            None,
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        # This flag is not serialized with the tokenizer, so restore it before use.
        self.tokenizer.encode_special_tokens = self.plain_specials
        return self._by_word(self.split(texts)) if self.split else self._by_text(texts)

    def _by_text(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self.tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            for text in texts
        )
        ids = pa.array([encoding.ids for encoding in encodings], _IDS)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _by_word(self, words: Keys) -> tuple[np.ndarray, np.ndarray]:
        indices = pc.index_in(self.memory["word"], words.distinct)
        cache_hits = indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words.distinct)), cache_hits)
        new_words = words.distinct.take(cache_misses)
        new_ids = [
            self._ask(new_words.slice(i, _WORDS_PER_CALL))
            for i in range(0, len(cache_misses), _WORDS_PER_CALL)
        ]
        ids = pa.chunked_array(
            [*self.memory["ids"].filter(indices.is_valid()).chunks, *new_ids], _IDS
        ).combine_chunks()
        # Frequent words tend to be seen early, so a full cache needs no eviction.
        if new_ids and self.memory.nbytes < _REMEMBERED_BYTES:
            new_entries = pa.table(
                {"word": new_words, "ids": pa.concat_arrays(new_ids)}
            )
            self.memory = pa.concat_tables([self.memory, new_entries])
        ids = ids.take(
            np.argsort(np.concatenate([cache_hits, cache_misses]))[words.codes]
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets]

    def _ask(self, words: pa.Array) -> pa.ListArray:
        """Tokenize each word. Words of lowercase Latin-1 letters go directly to the model, which is 3x as fast."""
        decoded = [word.decode(errors="replace") for word in words.to_pylist()]
        tokenize = self.tokenizer.model.tokenize
        ids = []
        fallback = []
        for index, word in enumerate(decoded):
            if self.letters and not word.strip(_PLAIN_LETTERS):
                ids.append(
                    [token.id for token in tokenize(word.translate(self.letters))]
                )
            else:
                ids.append([])
                fallback.append(index)
        encoding = self.tokenizer.encode(
            [decoded[i] for i in fallback],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        for token, word_index in zip(encoding.ids, encoding.word_ids):
            ids[fallback[word_index]].append(token)
        return pa.array(ids, _IDS)


def _model_letters(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a translation table from lowercase Latin-1 letters to their normalized, pre-tokenized form.

    Returns None unless words of these letters reach the tokenizer's model unsplit and mapped character by character.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.content.isalpha() for token in added_tokens
    ):
        return None
    char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in _PLAIN_LETTERS}
    return (
        char_map
        if pre_tokenize(_PLAIN_LETTERS) == [_PLAIN_LETTERS.translate(char_map)]
        else None
    )
