"""Queries that run the corpus operators over full dataset tables with production settings.

A dataset is a directory with ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    struct,
)

from fundflow.llm.decontamination import decontaminate
from fundflow.llm.lexicon import sum_per_text
from fundflow.llm.licenses import scan_licenses
from fundflow.llm.main_text import extract_main_text, fit_block_model
from fundflow.llm.near_duplicates import cluster_near_duplicates
from fundflow.llm.neighbours import nearest_neighbours
from fundflow.llm.packing import SEQUENCE_TOKENS, pack
from fundflow.llm.ppm import fit_ppm, log10_prob_to_bits
from fundflow.llm.text_classifier import TextClassifier
from fundflow.llm.tokens import load_tokenizer, token_pieces
from fundflow.llm.toxicity import fit_toxicity, score_toxicity
from fundflow.llm.unigram import fit_unigram
from fundflow.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from fundflow.session import run_concurrently
from fundflow.storage import folders

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXIC_SCORE = 0.5
NEIGHBOURS = 20
QUERY_ID_STEP = 20
# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

_BYTES_PER_CORE = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table. Text tables too small for Spark to split are repartitioned to use all cores."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        name in ("documents", "pages")
        and folders.size_in_bytes(spark, path) < parallelism * _BYTES_PER_CORE
    ):
        return df.repartition(parallelism)
    return df


def in_fold(fold: int) -> Column:
    """Return whether a document hashes to the given fold out of five. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under byte-level PPM and word unigram models fitted on four of five folds."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1)
    ppm, (unigram, train_tokens) = run_concurrently(
        spark,
        lambda: fit_ppm(documents, ~held_out),
        lambda: fit_unigram(documents, ~held_out),
    )
    return sum_per_text(documents, [ppm, unigram]).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        log10_prob_to_bits(col("score")).alias("bits"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license grants and rights reservations, and the license its text best matches."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        "dice",
        size("matches").cast("long").alias("n_matches"),
        array_join(array_sort(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document overlaps the benchmark, and which test items it matches."""
    documents, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(documents, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> TextClassifier:
    """Train the toxicity classifier on ``documents`` using the dataset's labels, excluding the held-out fold."""
    return fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~in_fold(0))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels of ``held_out`` documents are not used in training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(
        documents, train_toxicity_model(spark, documents, data_dir)
    ).select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        (col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "n_windows",
        "peak_word",
    )


def document_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit in a training sequence, each with a checksum of its token ids."""
    chunks = token_pieces(
        documents,
        load_tokenizer(PACKING_TOKENIZER),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into training sequences and return each chunk's position."""
    chunks = document_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack(chunks.drop("ids"), order=["doc_id", "start", "ids_crc32"])


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_model(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rules_array).toDF("host", "path", "verdict")
    pages = read_corpus_table(spark, data_dir, "pages")
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours by inner product for every twentieth vector id, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors, NEIGHBOURS
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents with similarity >= 0.8 to it."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
