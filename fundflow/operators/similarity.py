"""Exact similarity joins that avoid all-pairs comparison.

Both joins generate a few signatures per distinct value, such that any two similar values share at least one.
An equi-join on signatures yields candidate pairs, which are verified with the exact metric. Nothing is capped
or sampled.

Spark's size estimate ignores the fan-out from rows to signatures, so a merge hint prevents a broadcast join.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    substr,
    to_json,
    unhex,
    when,
    xxhash64,
)

from fundflow.operators.joins import skew_join
from fundflow.session import run_concurrently
from fundflow.storage.scratch import materialize

# Rank only this many of the most frequent words, to bound the size of the broadcast.
_MAX_RANKED_WORDS = 50_000
# Maximum set size for word-pair signatures, since the number of pairs grows quadratically.
_MAX_WORDS_FOR_PAIRS = 32
# Skip counts at or above this value share one signature.
_MAX_DISTINCT_SKIPS = 3


def one_edit_pairs(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Return the distinct pairs of strings with a Levenshtein distance of exactly 1.

    Such strings share the prefix before the edit and the suffix after it. Each signature hashes the prefix and
    suffix around one possible edit position, either on a character or between characters. A signature matches
    at most one string per character of the alphabet.
    """
    candidates = _edit_signatures(left, left_col).join(
        _edit_signatures(right, right_col).hint("merge"), "signature"
    )
    return (
        candidates.drop("signature")
        .filter(levenshtein(left_col, right_col, 1) == 1)
        .distinct()
    )


def _edit_signatures(rows: DataFrame, text_col: str) -> DataFrame:
    # "hole" is the edit position: even values fall between characters, odd values on a character.
    edits_df = (
        rows.select(text_col)
        .distinct()
        .withColumn("hole", explode(sequence(lit(0), 2 * length(text_col))))
    )
    prefix = F.left(text_col, shiftright("hole", 1))
    suffix = substr(text_col, shiftright(col("hole") + 1, 1) + 1)
    return edits_df.select(text_col, xxhash64(prefix, suffix).alias("signature"))


def similar_word_sets(
    left: DataFrame, right: DataFrame, words: str, threshold: Fraction
) -> DataFrame:
    """Join rows whose word sets have a Jaccard ``similarity`` of at least ``threshold``.

    Both sides must have a sorted array of distinct words in the column ``words``; their other column names must
    not overlap. Identical sets are deduplicated before comparison, and empty sets never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    left, right = run_concurrently(
        left.sparkSession,
        *(partial(_with_set_ids, rows, words) for rows in (left, right)),
    )
    combined_df = left.select("set_id", words, lit(True).alias("is_left")).unionByName(
        right.select("set_id", words, lit(False).alias("is_left"))
    )
    word_sets = materialize(
        _sort_words_by_frequency(combined_df.distinct(), words), "word-order"
    )
    left_sets = word_sets.filter("is_left")
    right_sets = word_sets.filter(~col("is_left"))

    candidates = skew_join(
        _prefix_signatures(left_sets, threshold, "left_id", is_left=True),
        _prefix_signatures(right_sets, threshold, "right_id", is_left=False).hint(
            "merge"
        ),
        ["signature"],
    )
    pairs = candidates.drop("signature").distinct()
    for side, side_sets in (("left", left_sets), ("right", right_sets)):
        aliased_sets = side_sets.select(
            col("set_id").alias(f"{side}_id"), col("words").alias(f"{side}_words")
        )
        pairs = skew_join(pairs, aliased_sets, [f"{side}_id"])
    intersection_size = F.size(array_intersect("left_words", "right_words")).cast(
        "long"
    )
    union_size = F.size("left_words") + F.size("right_words") - intersection_size
    pairs = pairs.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    ).select(
        "left_id", "right_id", (intersection_size / union_size).alias("similarity")
    )
    for id_col, rows in (("left_id", left), ("right_id", right)):
        pairs = skew_join(
            rows.drop(words).withColumnRenamed("set_id", id_col), pairs, [id_col]
        ).drop(id_col)
    return pairs


def _with_set_ids(rows: DataFrame, words: str) -> DataFrame:
    return materialize(
        rows.withColumn("set_id", unhex(sha2(to_json(words), 256))), "word-sets"
    )


def _sort_words_by_frequency(word_sets: DataFrame, words: str) -> DataFrame:
    """Return each non-empty set with its ``words`` sorted by global frequency, rarest first."""
    occurrences = word_sets.select("set_id", "is_left", explode(words).alias("word"))
    top_words = (
        occurrences.groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .limit(_MAX_RANKED_WORDS)
    )
    with_counts = occurrences.join(broadcast(top_words), "word", "left")
    sorted_words = sort_array(collect_list(struct("count", "word")))
    return with_counts.groupBy("set_id", "is_left").agg(
        sorted_words["word"].alias("words")
    )


def _prefix_signatures(
    word_sets: DataFrame, threshold: Fraction, id_col: str, *, is_left: bool
) -> DataFrame:
    """Generate prefix-filter signatures from the first words that each set could share with a similar set.

    If a set of ``n`` words skips ``own`` unshared words to reach them and the other set skips ``other``,
    their similarity is at most ``(n - own) / (n + other)``, so few combinations can meet the threshold.
    Both skip counts are part of the signature. A frequent word, which sorts late, therefore only matches
    sets in which it appears early, rather than every set that contains it.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = F.size("words").cast("long")
    # Word pairs are far more selective than single words, but similar sets are only guaranteed to share a pair
    # if their union has more than 1 / threshold words. Sets near a size cutoff get both kinds of signature.
    use_word_pairs = (size >= 2) & (
        size * numerator <= _MAX_WORDS_FOR_PAIRS * denominator
    )
    use_single_words = (size * numerator <= denominator) | (size > _MAX_WORDS_FOR_PAIRS)

    skip_budget = size * (denominator - numerator)
    own_skips = col("own")
    other_skips = col("other")
    max_other_skips = least(
        floor((skip_budget - own_skips * denominator) / numerator),
        lit(_MAX_DISTINCT_SKIPS),
    )
    prefixes_df = (
        word_sets.withColumn(
            "own",
            explode(sequence(lit(0), floor(skip_budget / denominator).cast("int"))),
        )
        .withColumn("other", explode(sequence(lit(0), max_other_skips.cast("int"))))
        .withColumn(
            "first",
            explode(sequence(lit(-1), when(use_word_pairs, own_skips).otherwise(-1))),
        )
    )
    is_single_word = col("first") == -1
    last_word = get("words", when(is_single_word, own_skips).otherwise(own_skips + 1))
    skips = [least(own_skips, lit(_MAX_DISTINCT_SKIPS)), other_skips]
    signature = xxhash64(
        get("words", "first"), last_word, *(skips if is_left else reversed(skips))
    )
    return prefixes_df.filter(
        last_word.isNotNull() & (use_single_words | ~is_single_word)
    ).select(col("set_id").alias(id_col), signature.alias("signature"))
