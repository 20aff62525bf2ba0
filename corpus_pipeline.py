"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input schema. Null text is
treated as empty, duplicate rows are allowed, extra columns pass through regardless of their names, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when

from fundflow.llm.decontamination import decontaminate
from fundflow.llm.near_duplicates import drop_near_duplicates
from fundflow.llm.packing import pack
from fundflow.llm.queries import (
    TOXIC_SCORE,
    document_pieces,
    read_corpus_table,
    train_toxicity_model,
)
from fundflow.llm.toxicity import score_toxicity
from fundflow.storage.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on their labels. Keep all if there are no labels."""
    scored_df = score_toxicity(
        _wrap_rows(docs), train_toxicity_model(spark, docs, sf_dir)
    )
    return scored_df.filter(col("score") < TOXIC_SCORE).select("document.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest-id row per cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from the rest. Clean documents are unchanged."""
    checked_df = decontaminate(
        _wrap_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    document = col("document").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        updated_length = when(col("clean_text") != col("text"), length("clean_text"))
        document = document.withField(
            "n_chars", coalesce(updated_length, "document.n_chars")
        )
    return (
        checked_df.filter(~col("contaminated"))
        .select(document.alias("document"))
        .select("document.*")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, sequence and offset of each document chunk. An empty text yields one token."""
    return pack(document_pieces(docs), order=["doc_id", "start", "ids_crc32"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the text and nest the full row in a struct, so output columns cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))
