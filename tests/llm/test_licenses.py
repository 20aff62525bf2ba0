"""Tests for license matching, checked against brute-force comparison of every line span with every template."""

import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from fundflow.llm.license_templates import standard_templates
from fundflow.llm.licenses import scan_licenses
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, tokenize_words, generate_text


def matches(spark, texts, *scan_args):
    rows = (
        scan_licenses(documents(spark, list(enumerate(texts))), *scan_args)
        .orderBy("doc_id")
        .collect()
    )
    return [list(map(tuple, row.matches)) for row in rows]


def extract_bigrams(text):
    words = tokenize_words(text)
    return set(zip(words, words[1:]))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_size_bound_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(1)
    templates = {
        f"L{i}": [generate_text(i, rng.randrange(3, 25), 30)] for i in range(25)
    }
    lines = []
    for _ in range(300):
        words = rng.choice(list(templates.values()))[0].split()
        extra_words = generate_text(rng.random(), rng.randrange(4) ** 2, 30).split()
        lines.append(" ".join(words[rng.randrange(3) :] + extra_words))
    template_bigrams = {
        name: extract_bigrams(text) for name, (text,) in templates.items()
    }

    for line, line_matches in zip(lines, matches(spark, lines, templates, threshold)):
        line_bigrams = extract_bigrams(line)
        dice = {
            name: 2 * len(line_bigrams & bigrams) / (len(line_bigrams) + len(bigrams))
            for name, bigrams in template_bigrams.items()
        }
        assert len(line_matches) == (max(dice.values()) >= threshold)
        assert all(
            score == dice[name] >= threshold for name, score, _, _ in line_matches
        )


def test_detects_every_standard_template_in_embedded_wrapped_comment(spark):
    named_templates = [
        (name, template)
        for name, variants in standard_templates().items()
        for template in variants
    ]
    comments = [
        textwrap.wrap(template.upper(), 30, break_long_words=False)
        for _, template in named_templates
    ]
    texts = [
        "\n".join(
            [
                generate_text(1, 30),
                *(f" * {line}" for line in lines),
                "",
                generate_text(2, 30),
            ]
        )
        for lines in comments
    ]
    assert matches(spark, texts) == [
        [(name, 1.0, 2, 1 + len(lines))]
        for (name, _), lines in zip(named_templates, comments)
    ]


def test_detects_modified_wording_spelling_variants_and_multiple_licenses(spark):
    # The company name is fictional.
    modified_text = standard_templates()["BSD-3-Clause"][0].replace(
        "the copyright holder", "Quillfarrow Ltd"
    )
    multi_license_text = f"Released under the “MIT Licence”.\n{generate_text(1, 50_000)}\n© All rights reserved\nAll rights reserved."
    (fuzzy_match,), multi_license_matches, mention_matches = matches(
        spark,
        [
            modified_text,
            multi_license_text,
            "We asked whether the MIT License would suit us.",
        ],
    )
    assert fuzzy_match[0] == "BSD-3-Clause" and 0.9 < fuzzy_match[1] < 1
    assert [
        (name.removeprefix("LicenseRef-"), line)
        for name, _, line, _ in multi_license_matches
    ] == [
        ("MIT", 1),
        ("All-Rights-Reserved", 3),
        ("All-Rights-Reserved", 4),
    ]
    assert mention_matches == []


def test_repetitive_text_is_fully_scanned(spark):
    notice = "Licensed under the Apache License, Version 2.0. "
    results = matches(spark, [notice * 5000, "of the\n" * 500 + notice])
    assert [
        [(name, line) for name, _, line, _ in doc_matches] for doc_matches in results
    ] == [[("Apache-2.0", 1)], [("Apache-2.0", 501)]]


def test_ties_break_by_name_and_matches_do_not_span_documents(spark):
    templates = {"B": ["one two three"], "A": ["one two three"], "C": [""]}
    assert matches(spark, ["one two", "three", "One, two, three!"], templates) == [
        [],
        [],
        [("A", 1.0, 1, 1)],
    ]


def test_handles_edge_case_rows_empty_inputs_and_column_name_collisions(spark):
    assert matches(spark, EDGE_CASE_TEXTS) == [[]] * len(EDGE_CASE_TEXTS)
    assert matches(spark, []) == [] and matches(
        spark, ["All rights reserved."], {}
    ) == [[]]
    docs_df = documents(spark, [(None, "Licensed under CC BY-NC 4.0.")] * 2).withColumn(
        "license", lit(1)
    )
    assert_rows_equal(
        scan_licenses(docs_df).select("doc_id", "license", "dice"),
        [(None, "CC-BY-NC-4.0", 1.0)] * 2,
    )
