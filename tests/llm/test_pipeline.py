"""Tests for the corpus pipeline on documents with injected test cases. All data, including insults, is synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from fundflow.llm.queries import PACKING_TOKENIZER
from fundflow.llm.tokens import load_tokenizer
from fundflow.storage.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, generate_text, with_failing_tasks
from tests.llm.test_toxicity import example

ITEM = generate_text(5000, 20)
LONG = generate_text(5001, 20_000)
LABELLED_DOCS = dict(map(example, range(400)))
CLEAN_DOCS = {doc_id: text for doc_id, text in LABELLED_DOCS.items() if doc_id % 4} | {
    500: None,
    None: "no id",
}
TOXIC_DOCS = {
    doc_id: text for doc_id, text in LABELLED_DOCS.items() if not doc_id % 4
} | dict([example(1000)])
DUPLICATE_DOCS = [
    (501, ""),
    (502, LONG + " " + ITEM + " more"),
    (503, LABELLED_DOCS[1]),
    (2, LABELLED_DOCS[2]),
]
CONTAMINATED_DOCS = {504: f"{generate_text(5002, 100)} {ITEM}"}
BENCHMARK_QUOTING_DOCS = {499: f"{LONG} {ITEM}"}
CONFLICTING_COLUMNS = [
    "score",
    "document",
    "digest",
    "clean_text",
    "contaminated",
    "start",
    "offset",
    "a.b",
]


def with_extra_columns(df):
    return df.withColumns(
        {
            "n_chars": length("text").cast("long"),
            **{name: lit(name) for name in CONFLICTING_COLUMNS},
        }
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": with_extra_columns(
            documents(
                spark,
                [
                    *(
                        CLEAN_DOCS
                        | TOXIC_DOCS
                        | CONTAMINATED_DOCS
                        | BENCHMARK_QUOTING_DOCS
                    ).items(),
                    *DUPLICATE_DOCS,
                ],
            )
        ),
        "labels": spark.createDataFrame(
            [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in LABELLED_DOCS],
            "doc_id long, toxic int",
        ),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content_despite_task_failures(
    spark, data_dir
):
    expected_rows_by_stage = [
        [
            *(CLEAN_DOCS | CONTAMINATED_DOCS | BENCHMARK_QUOTING_DOCS).items(),
            *DUPLICATE_DOCS,
        ],
        [*(CLEAN_DOCS | CONTAMINATED_DOCS | BENCHMARK_QUOTING_DOCS).items()],
        [*(CLEAN_DOCS | {499: f"{LONG} "}).items()],
    ]
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected_rows_by_stage):
        docs_df = materialize(stage(spark, with_failing_tasks(docs_df), data_dir), name)
        expected_df = with_extra_columns(documents(spark, rows))
        assert docs_df.dtypes == expected_df.dtypes
        assert_rows_equal(docs_df, expected_df.collect())


def test_packed_token_ids_match_retained_documents(spark, data_dir):
    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = load_tokenizer(PACKING_TOKENIZER)
    retained_docs = CLEAN_DOCS | {499: LONG}
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 1]
        for doc_id, text in retained_docs.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name, stage):
    assert stage(spark, documents(spark, []), data_dir).collect() == []
