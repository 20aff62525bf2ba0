"""Tests for the corpus queries on a full dataset, checked against reference SQL, brute force or held-out labels."""

import html
import re
import zlib

import duckdb
import pytest

from fundflow.llm import queries, queries_sql
from fundflow.llm.__main__ import main
from fundflow.llm.tokens import load_tokenizer
from tests.compare import SPARK_TYPES, assert_rows_equal
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_neighbours import brute_force_neighbours, recall
from tests.llm.test_packing import get_validated_sequence_lengths


@pytest.fixture(scope="module")
def sql(medium_data):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "pages", "embeddings"):
            connection.read_parquet(f"{medium_data}/{name}.parquet").create_view(name)
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        yield connection.sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.language_model_scores,
            queries_sql.WORD_MODEL_SCORES,
            id="word model",
        ),
        pytest.param(
            queries.benchmark_overlap, queries_sql.WINDOW_HITS, id="benchmark"
        ),
        pytest.param(queries.url_verdicts, queries_sql.URL_VERDICTS, id="urls"),
    ],
)
def test_query_matches_reference_sql(spark, medium_data, sql, query, statement):
    result_df = query(spark, medium_data)
    expected = sql(statement)
    expected_dtypes = [
        (name, SPARK_TYPES[str(duckdb_type)])
        for name, duckdb_type in zip(expected.columns, expected.types)
    ]
    assert result_df.dtypes[: len(expected_dtypes)] == expected_dtypes
    assert_rows_equal(result_df.select(expected.columns), expected.fetchall())


def test_detects_licenses_in_exactly_the_documents_with_notices(
    spark, medium_data, sql, tmp_path
):
    expected_ids = sql(
        "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)license|rights reserved')"
    ).fetchall()
    main(["license_matches", f"--data-dir={medium_data}", f"--output={tmp_path}/found"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/found")
        .filter("n_matches > 0")
        .select("doc_id"),
        expected_ids,
    )


def test_predicts_held_out_toxicity_labels(spark, medium_data, sql):
    labels = dict(
        sql(
            "SELECT doc_id, toxic FROM labels WHERE crc32(doc_id::VARCHAR) % 5 = 0"
        ).fetchall()
    )
    scored_df = queries.toxicity_scores(spark, medium_data).filter("held_out")
    predictions = dict(scored_df.select("doc_id", "predicted").collect())
    assert (
        sum(predictions[doc_id] != label for doc_id, label in labels.items())
        <= sum(labels.values()) / 2
    )


def test_packs_all_tokens_with_low_padding_overhead(spark, medium_data, sql):
    tokenizer = load_tokenizer(queries.PACKING_TOKENIZER)
    expected = []
    for doc_id, text in sql("SELECT doc_id, text FROM documents").fetchall():
        ids = [
            token.to_bytes(4, "little")
            for token in [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        ]
        pieces_by_start = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, len(piece), zlib.crc32(b"".join(piece)), len(ids))
            for start, piece in pieces_by_start.items()
        ]
    packed_df = queries.packed_sequences(spark, medium_data)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = get_validated_sequence_lengths(packed_df.collect(), 2048)
    assert sum(sequence_lengths) > 0.99 * 2048 * len(sequence_lengths)


def test_main_text_matches_article_element(spark, medium_data, sql):
    expected = []
    for page_id, url, page in sql("SELECT page_id, url, html FROM pages").fetchall():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_main_texts(spark, medium_data), expected)


def test_embedding_neighbours_meet_target_recall(spark, medium_data, sql):
    vectors = dict(sql("SELECT vec_id, embedding FROM embeddings").fetchall())
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        recall(queries.embedding_neighbours(spark, medium_data).collect(), expected)
        >= 0.99
    )


def test_near_duplicate_clusters_match_brute_force(spark, medium_data, sql):
    expected = brute_force_near_duplicates(
        sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert_rows_equal(queries.near_duplicate_classes(spark, medium_data), expected)
