"""URL filtering by host and path rules, using Bloom filter cascades instead of a join. All rows stay in the JVM.

A rule's *key* is its host concatenated with its path, and its *shape* is its host label count and path length. A URL
has one candidate key per shape, built from the corresponding host suffix and path prefix. The cascade is built over
the candidate keys of all URLs, so membership tests on those keys are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    max_by,
    regexp_extract,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from fundflow.llm.batches import column, columns_except, unique_column_name
from fundflow.llm.bloom_cascade import build_cascade
from fundflow.operators.joins import skew_join
from fundflow.storage.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
#: Cascades are embedded in the query plan, at up to six bytes per rule. Larger rule sets fall back to a join.
MAX_CASCADE_RULES = 2_000_000

_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    url: str = "url",
    most_cascade_rules: int = MAX_CASCADE_RULES,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` (the key of the best matching rule, if any) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest key takes precedence, then the longest host. Unmatched URLs get ``default``.

    The host is parsed after the first ``://`` and ASCII-lowercased. A null URL, or one without ``://``, has an empty
    host and path. A rule with a null path matches every path. Rules with no host or an invalid verdict are ignored,
    and conflicting verdicts resolve to block. Duplicate pages get the same verdict, and either input may be empty.
    """
    url_col = coalesce(column(url).cast("string"), lit(""))
    pages = pages.select(
        *columns_except(pages, ["host", "path", "rule", "verdict"]),
        _lower(regexp_extract(url_col, _AFTER_SCHEME, 1)).alias("host"),
        regexp_extract(url_col, _AFTER_SCHEME, 2).alias("path"),
    )
    rules, (count, shapes) = materialize_with_metrics(
        _aggregate_rules_by_key(rules), "rules", F.count("*"), collect_set("shape")
    )
    result = (_match_by_cascade if count <= most_cascade_rules else _match_by_join)(
        pages, rules, _candidate_keys(sorted(shapes))
    )
    return result.withColumn("verdict", coalesce("verdict", lit(default)))


def _lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _aggregate_rules_by_key(rules: DataFrame) -> DataFrame:
    host = _lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & ((path == "") | path.startswith("/"))
        & col("verdict").isin(ALLOW, BLOCK)
    )
    shape = struct(
        F.size(split(host, r"\.")).alias("labels"), length(path).alias("characters")
    )
    grouped = rules.filter(is_valid).groupBy(
        concat(host, path).alias("key"), shape.alias("shape")
    )
    return grouped.agg(
        when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict")
    )


def _candidate_keys(shapes: list[tuple[int, int]]) -> Column:
    keys = [
        concat(substring_index("host", ".", -labels), substring("path", 1, size))
        for labels, size in shapes
    ]
    return array(*keys).cast("array<string>")


def _precedence(key: Column) -> Column:
    return struct(length(key), length(substring_index(key, "/", 1)), key.alias("key"))


def _match_by_cascade(
    pages: DataFrame, rules: DataFrame, candidates: Column
) -> DataFrame:
    rule_cascade = build_cascade(rules, pages.select(explode(candidates).alias("key")))
    block_cascade = build_cascade(rules.filter(col("verdict") == BLOCK), rules)
    best_match = array_max(
        transform(F.filter(candidates, rule_cascade.contains), _precedence)
    )["key"]
    verdict = when(block_cascade.contains(col("rule")), BLOCK).when(
        col("rule").isNotNull(), ALLOW
    )
    return pages.withColumn("rule", best_match).withColumn("verdict", verdict)


def _match_by_join(pages: DataFrame, rules: DataFrame, candidates: Column) -> DataFrame:
    keys_col = unique_column_name(pages, "candidates")
    pages = pages.withColumn(keys_col, candidates)
    matches = skew_join(
        pages.select(keys_col).distinct().withColumn("key", explode(keys_col)),
        rules,
        ["key"],
    )
    best_match = max_by(
        struct(col("key").alias("rule"), "verdict"), _precedence(col("key"))
    )
    best_matches = (
        matches.groupBy(keys_col)
        .agg(best_match.alias("winner"))
        .select(keys_col, "winner.*")
    )
    return skew_join(pages, best_matches, [keys_col], "left").drop(keys_col)
