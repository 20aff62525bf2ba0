"""Fuzzy matching of unregistered funds to products whose key is mistyped or missing."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fundflow.functions.text import name_words
from fundflow.operators.joins import skew_join
from fundflow.operators.rows import drop_missing
from fundflow.operators.similarity import one_edit_pairs, similar_word_sets
from fundflow.register.products import find_funds_without_product, with_product_key
from fundflow.register.snapshots import is_active
from fundflow.storage.scratch import materialize

NAME_SIMILARITY_THRESHOLD = Fraction(4, 5)


def suggest_by_key(snapshot: DataFrame, products: DataFrame) -> DataFrame:
    """Match unregistered fund keys to orphaned products whose key is at Levenshtein distance 1."""
    orphans = _find_orphaned_products(snapshot, products).select(
        "product_id", col("co_prd").alias("product_key")
    )
    orphans = materialize(orphans, "orphans")
    key_matches = one_edit_pairs(
        _find_unregistered_funds(snapshot, products), orphans, "co_prd", "product_key"
    )
    return skew_join(orphans, key_matches, ["product_key"]).select(
        "co_prd", "product_id", "product_key"
    )


def suggest_by_name(
    snapshot: DataFrame,
    products: DataFrame,
    threshold: Fraction = NAME_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Match unregistered fund rows to orphaned products by the Jaccard similarity of their name tokens."""
    funds = _find_unregistered_funds(snapshot, products).select(
        "seq", "co_prd", name_words("denom_social").alias("words")
    )
    orphans = _find_orphaned_products(snapshot, products).select(
        "product_id", name_words("product_name").alias("words")
    )
    return similar_word_sets(funds, orphans, "words", threshold).select(
        "seq", "product_id", "co_prd", "similarity"
    )


def _find_unregistered_funds(snapshot: DataFrame, products: DataFrame) -> DataFrame:
    """Return active register rows with a non-null key that matches no product."""
    active_funds = drop_missing(snapshot, ["cnpj_fundo"]).filter(is_active())
    return find_funds_without_product(active_funds, products, drop_repeated=False)


def _find_orphaned_products(snapshot: DataFrame, products: DataFrame) -> DataFrame:
    """Return products whose key is null or absent from the snapshot."""
    return skew_join(
        products,
        with_product_key(snapshot).select("co_prd").distinct(),
        ["co_prd"],
        "left_anti",
    )
