"""Tests for the minimum cut, checked against exhaustive search, and main text extraction from synthetic pages."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fundflow.llm.html_blocks import parse_blocks
from fundflow.llm.main_text import BlockModel, extract_main_text, fit_block_model
from fundflow.llm.min_cut import find_source_side
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text

FIRST, SECOND, OTHER = (generate_text(seed, 40) + "." for seed in range(3))
ARTICLE = f"A title\n{FIRST}\nYes\n{SECOND}"
BODY = f"<h1>A title</h1><p>{FIRST}</p><p>Yes</p><p>{SECOND}</p>"
LINKS = "<ul>" + '<li><a href="/x?a>b">Section</a>' * 5 + "</ul>"
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><aside>{OTHER}</aside><footer>{OTHER}",
    f'<body class=sidebar><div id=topMenu>{LINKS}</div><div class="post has-comments">{BODY}</div><p class=ad>{OTHER}',
    f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}<div>&copy; 2020 Site</div></div>",
    f"<div><p>{OTHER}</div><div><div>{BODY}</div><div><h3>Replies</h3>{f'<div><b>Someone</b><p>{OTHER}</div>' * 9}",
    f"<body><h1>Site</h1><div class=post>{BODY.replace('h1', 'h2')}</div><p>{OTHER}",
    f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}</table>",
    f"<main><article>{BODY}<section id=comments><h2>3 comments</h2><article><p class=content>{OTHER}</article></main>",
    f"<main><article>{BODY}{LINKS}</article><div><article><h2>Read on</h2><p>{OTHER}</article></div></main>",
    f"<article><h1>A title</h1><p>{FIRST}<div class=advert>{OTHER}</div><p>Yes<form><p>{OTHER}</form><p>{SECOND}",
    f"<article><header><h1>A title</h1><nav>{LINKS}</nav></header>{FIRST}<br>Yes<br/>{SECOND}</article><p>{OTHER}",
    f"<div><section><h2>A title</h2><p>{FIRST}</section><section><h2>Yes</h2><p>{SECOND}</section></div><div>{LINKS}",
    f"<main><h2>A title</h2><div>{FIRST}</div><ul><li>Yes<li>{SECOND}</ul></main><div>{LINKS}",
    f'<body><form><div class="cookie-notice">{OTHER}<button>OK</button></div><div id="content">{BODY}</div></form>',
    f'<ARTICLE>{BODY}<p hidden>{OTHER}<p style="display: none">{OTHER}</ARTICLE><script>"</p><p>{OTHER}"</script>',
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 5)), max_size=14
    ),
)
def test_min_cut_minimizes_cost_then_source_side_size(node_weights, edges):
    def compute_cost_and_size(labels):
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return cut_capacity - sum(itertools.compress(node_weights, labels)), sum(labels)

    assert tuple(find_source_side(node_weights, edges)) == min(
        itertools.product([False, True], repeat=7), key=compute_cost_and_size
    )


@pytest.mark.parametrize("page", LAYOUTS)
def test_extracts_article_from_every_layout(page):
    assert BlockModel().main_text(page) == ARTICLE


def test_zero_smoothness_drops_short_line_from_unmarked_article():
    assert BlockModel(smoothness=0).main_text(LAYOUTS[2]) == ARTICLE.replace(
        "Yes\n", ""
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c <i>d </p><p> <p>e", ["a bc d", "e"]),
        (
            "1 < 2 &amp;amp; &lt;p&gt; &#x1F642;&nbsp;&eacute &bogus;",
            ["1 < 2 &amp; <p> 🙂 é &bogus;"],
        ),
        ("a<!-- <p>b --><?pi?><!DOCTYPE x>c<!-- never closed <p>d", ["ac"]),
        (
            "<title>t</title><STYLE>p{}</style >a<svg><title>i</title><path/></svg>b<script src=x />c",
            ["abc"],
        ),
        (
            "</b></div>a<p title='<p>' x=\"\">b<select><option>c</select>d<p",
            ["a", "bd"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in parse_blocks(html)] == blocks


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' xx&",
                *"<p> </p> <li> <a> <form> <h1> <svg> <article> <!--".split(),
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line == " ".join(line.split())
        for line in BlockModel().main_text("".join(fragments)).split("\n")
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<li><div>", "<a x='", "<", "<li><ul>"]
)
def test_pathological_nesting_parses_in_linear_time(opening):
    assert (
        BlockModel().main_text(f"<article>{BODY}</article><nav>" + opening * 50_000)
        == ARTICLE
    )


def test_fitted_model_handles_full_pages_and_edge_case_rows(spark):
    lines = [generate_text(seed, 12) for seed in range(20_000)]
    cases = [(page, ARTICLE) for page in LAYOUTS * 2] + [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
    ]
    cases.append(("<article><p>" + "<p>".join(lines), "\n".join(lines)))
    pages_df = (
        spark.createDataFrame([case[:1] for case in cases], "html string")
        .withColumn("text", lit(1))
        .coalesce(2)
    )
    model = fit_block_model(pages_df)
    assert model != BlockModel() and model == fit_block_model(pages_df.distinct())
    assert_rows_equal(extract_main_text(pages_df, model), cases)


def test_empty_input_returns_default_model_and_no_rows(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert (
        fit_block_model(pages_df) == BlockModel()
        and extract_main_text(pages_df).collect() == []
    )
