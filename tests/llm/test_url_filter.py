"""Tests for the Bloom filter cascade and for URL rules, compared with a brute-force reference."""

import itertools
import re

import pytest
from pyspark.sql.functions import col, lit

from fundflow.llm.bloom_cascade import build_cascade
from fundflow.llm.queries import URL_RULES
from fundflow.llm.url_filter import MAX_CASCADE_RULES, apply_url_rules
from tests.compare import assert_rows_equal
from tests.llm.corpus import ascii_lower, get_physical_plan

RULES = [
    *URL_RULES,
    ("a.org", "", "block"),
    ("org", "/en/x", "allow"),
    ("b.a.org", "/", "block"),
]
HOSTS = "com example.com WWW.Example.COM m.www.example.com notexample.com example.com:80".split()
HOSTS += "É.net .net net. b.a.org x.org".split()
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/x?u=http://y.net/es/",
    "/es/1#top",
    "/fr/",
    "?/en/",
    "#/es/",
]
URLS = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
URLS += [None, "", "example.com/en/", "://", "a://b://net/es/", "x://a\n.net/es/\n"]
URLS += [f"http://{'a.' * 20_000}net/fr/", URLS[13]]


def create_rules_df(spark, rules):
    return spark.createDataFrame(
        rules, "host string, path string, verdict string"
    ).coalesce(1)


def create_pages_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(2)


def by_each_rule(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = ascii_lower(host)
    matching_rules = [
        rule
        for rule in RULES
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0])),
        default=None,
    )
    return (
        (url, host, path, best[0] + best[1], best[2])
        if best
        else (url, host, path, None, "allow")
    )


@pytest.mark.parametrize("strictness", [4, 64])
def test_cascade_is_exact_over_universe_despite_first_level_false_positives(
    spark, strictness
):
    universe_df = spark.range(0, 100_000, 1, 2).withColumn(
        "key", col("id").cast("string")
    )
    is_member = col("id") % 50 == 0
    cascade = build_cascade(universe_df.filter(is_member), universe_df, strictness)
    assert (
        len(cascade.levels) >= 3
        and sum(len(level.words) for level in cascade.levels) * 8 < 2000 * 3
    )
    assert not universe_df.filter(
        cascade.levels[0].passes(col("key")) != is_member
    ).isEmpty()
    assert universe_df.filter(
        ~cascade.contains(col("key")).eqNullSafe(is_member)
    ).isEmpty()


@pytest.mark.parametrize("most_cascade_rules", [MAX_CASCADE_RULES, 0])
def test_verdicts_match_brute_force_reference(spark, most_cascade_rules):
    dirty_rules = [
        ("A.org", None, "allow"),
        RULES[0],
        (None, "/", "block"),
        ("x.org", "/", None),
        ("x.o", "rg/", "block"),
    ]
    pages_df = create_pages_df(spark, URLS).withColumns(
        {name: lit(1) for name in ("Host", "rule", "key", "candidates")}
    )
    result_df = apply_url_rules(
        pages_df,
        create_rules_df(spark, RULES + dirty_rules),
        most_cascade_rules=most_cascade_rules,
    )
    assert result_df.columns == [
        "url",
        "key",
        "candidates",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert_rows_equal(result_df.drop("key", "candidates"), map(by_each_rule, URLS))


def test_plan_has_no_join_shuffle_or_python_udf(spark):
    plan = get_physical_plan(
        apply_url_rules(create_pages_df(spark, URLS), create_rules_df(spark, RULES))
    )
    assert not re.search("Join|Exchange|Python|Arrow", plan)


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            create_pages_df(spark, []), create_rules_df(spark, RULES)
        ).collect()
        == []
    )
    result_df = apply_url_rules(
        create_pages_df(spark, ["x://net/es/"]), create_rules_df(spark, []), "block"
    )
    assert_rows_equal(result_df, [("x://net/es/", "net", "/es/", None, "block")])
