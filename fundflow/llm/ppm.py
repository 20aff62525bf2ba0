"""Compute code lengths using prediction by partial matching (Cleary and Witten 1984) with Moffat's escape method C.

Each byte is predicted from the longest context it followed in training. Backing off from a longer context incurs
an escape cost and excludes the bytes that context predicted from the shorter ones.

The trie is stored as one table per depth. Each row is an n-gram: the context bytes followed by the predicted byte,
packed into one integer. Dropping the most significant byte gives the parent. A node has at most 256 bytes and 256
children, so no window or join over the trie has a hot key, regardless of corpus size.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, shiftright, when

from fundflow.llm.batches import sizes_to_offsets, concat_ranges
from fundflow.llm.lexicon import Lexicon, count_keys, sum_per_text
from fundflow.llm.words import Keys, byte_grams
from fundflow.storage.scratch import materialize

ORDER = 4
_MAX_ORDER = 6
_ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It pads the context before a text and is predicted as the end-of-text marker.
BOUNDARY = b"\xff"


def code_lengths(
    documents: DataFrame,
    is_training: Column,
    *,
    order: int = ORDER,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``score`` (log10 probability of the text and its end marker) and code length in ``bits``.

    The model is pretrained on all rows where ``is_training`` is true. Null text is treated as empty, and its end
    marker is still scored. Duplicate rows are each counted and scored, even with a null id. Without training rows,
    every byte costs eight bits. Other columns are ignored, and empty input returns no rows.
    """
    model = fit_ppm(documents, is_training, order=order, text=text)
    scored = sum_per_text(documents, [model], id_column=id_column, text=text)
    return scored.withColumn("bits", log10_prob_to_bits(col("score")))


def log10_prob_to_bits(log10_probability: Column) -> Column:
    """Convert a log10 probability to a code length in bits."""
    return -log10_probability / math.log10(2)


def fit_ppm(
    documents: DataFrame, is_training: Column, *, order: int = ORDER, text: str = "text"
) -> Lexicon:
    """Fit PPM on the training rows and return the log10 probability (``score``) of every n-gram in the documents."""
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {_MAX_ORDER}")
    tokenize = partial(_split_grams, order=order)
    levels = [count_keys(documents, text, is_training, tokenize, "long")]
    for depth in reversed(range(order)):
        by_suffix = levels[0].groupBy(_suffix(depth).alias("key"))
        levels.insert(
            0,
            by_suffix.agg(
                F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
            ),
        )

    # The root context backs off to a uniform distribution over bytes.
    uniform = {
        "parent_count": 1,
        "parent_total": _ALPHABET_SIZE,
        "parent_score": -math.log10(_ALPHABET_SIZE),
    }
    scored = _score_grams(
        levels[0].withColumns({name: lit(value) for name, value in uniform.items()})
    )
    for depth, level in enumerate(levels[1:]):
        parents = scored.select("key", "trained", "total", "score").toDF(
            "parent", *uniform
        )
        scored = _score_grams(level.join(parents, _suffix(depth) == col("parent")))
    return Lexicon(tokenize, materialize(scored.select("key", "seen", "score"), "ppm"))


def _suffix(depth: int) -> Column:
    """Truncate the n-gram's context to its last ``depth`` bytes."""
    return col("key").bitwiseAND(_ALPHABET_SIZE ** (depth + 1) - 1)


def _score_grams(level: DataFrame) -> DataFrame:
    """Add each n-gram's ``score`` and ``total``, the count for its context including escapes."""
    context_window = Window.partitionBy(shiftright("key", 8))
    seen_in_training = col("trained") > 0
    nodes = level.withColumns(
        {
            "escapes": count_if(seen_in_training).over(context_window),
            "total": F.sum(col("trained") + seen_in_training.cast("long")).over(
                context_window
            ),
            "excluded": F.sum(when(seen_in_training, col("parent_count"))).over(
                context_window
            ),
        }
    )
    escape_prob = col("escapes") / col("total")
    exclusion_factor = col("parent_total") / (col("parent_total") - col("excluded"))
    score = (
        when(seen_in_training, log10(col("trained") / col("total")))
        .when(
            col("total") > 0,
            log10(escape_prob * exclusion_factor) + col("parent_score"),
        )
        .otherwise(col("parent_score"))
    )
    return nodes.withColumn("score", score)


def _split_grams(texts: list[bytes], order: int) -> Keys:
    sizes = np.array([len(text) + 1 for text in texts])
    ngrams = byte_grams(
        b"".join(BOUNDARY * order + text + BOUNDARY for text in texts), order + 1
    )
    cross_text_indices = concat_ranges(
        sizes_to_offsets(sizes + order)[1:] - order, np.full(len(texts), order)
    )
    encoded = pa.array(np.delete(ngrams, cross_text_indices)).dictionary_encode()
    return Keys(encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(sizes))
