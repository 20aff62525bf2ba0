"""Unigram model with additive smoothing, used as the baseline for language model scores."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from fundflow.llm.lexicon import Lexicon, count_keys
from fundflow.llm.words import WHITE_SPACE, Keys, split_words

_PSEUDOCOUNT = 0.5
# Words are never empty, so the empty key is safe to use as the end-of-text token.
_END_TOKEN = b""


def fit_unigram(
    documents: DataFrame, is_training: Column, *, text: str = "text"
) -> tuple[Lexicon, int]:
    """Fit a unigram model and return it with the number of training tokens.

    Each text is split on whitespace, ASCII-lowercased and terminated with an end token. Summed per text, the model
    gives ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (log10 probability of all tokens).
    """
    counts = count_keys(documents, text, is_training, _split_tokens, "binary")
    in_vocab = col("trained") > 0
    token_count, vocab_size = counts.agg(
        coalesce(F.sum("trained"), lit(0)), count_if(in_vocab)
    ).first()
    probability = (col("trained") + _PSEUDOCOUNT) / (
        token_count + _PSEUDOCOUNT * (vocab_size + 1)
    )
    columns = {
        "n_tokens": lit(1).cast("long"),
        "n_known": in_vocab.cast("long"),
        "base_score": log10(probability),
    }
    return (
        Lexicon(_split_tokens, counts.withColumns(columns).drop("trained")),
        token_count,
    )


def _split_tokens(texts: list[bytes]) -> Keys:
    words = split_words(texts, WHITE_SPACE)
    return Keys(
        pa.concat_arrays([words.distinct, pa.array([_END_TOKEN])]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(texts) + 1),
    )
