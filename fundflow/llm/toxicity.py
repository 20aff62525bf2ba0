"""Document-level toxicity scoring with a recurrent network trained on a sample of labelled documents."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, length, xxhash64

from fundflow.llm.batches import (
    column,
    release_memory,
    share,
    utf8,
    with_computed_columns,
)
from fundflow.llm.forest import shingle
from fundflow.llm.text_classifier import NetworkSettings, TextClassifier
from fundflow.storage.scratch import materialize

_COPY_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class SampleBounds:
    """Size limits for the training sample. They do not apply to scoring, which reads every text in full."""

    texts_per_label: int = 3000
    #: Longer texts are excluded from training, since the document label is too weak a signal for any single window.
    text_bytes: int = 12_000


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    settings: NetworkSettings = NetworkSettings(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> TextClassifier:
    """Train a classifier on documents labelled 0 or 1. Sampling is hash-based and independent of row order.

    Null ids, other label values and labels with no matching document are ignored. An id with both labels is treated
    as toxic. Exact duplicates and most near-duplicates are removed. With no training examples, every text scores 1/3.
    """
    raw_labels = labels.select(
        column(id_column).alias("id"), column(label).try_cast("int").alias("label")
    )
    valid_labels = (
        raw_labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = documents.select(column(id_column).alias("id"), utf8(text).alias("text"))
    valid_labels = materialize(
        valid_labels.join(texts.select("id").distinct(), "id", "left_semi"), "labels"
    )
    model = _fit_sample(texts, valid_labels, bounds, settings)
    # Training uses several times the sample size in memory, so release it before the rest of the job runs.
    release_memory()
    return model


def _fit_sample(
    texts: DataFrame, labels: DataFrame, bounds: SampleBounds, settings: NetworkSettings
) -> TextClassifier:
    non_toxic, toxic = (
        labels.filter(col("label") == value)
        .orderBy(xxhash64("id"))
        .limit(bounds.texts_per_label)
        for value in (0, 1)
    )
    sample = (
        texts.join(broadcast(non_toxic.union(toxic)), "id")
        .filter(length("text") <= bounds.text_bytes)
        .select(xxhash64("id", "text").alias("turn"), "text", "label")
        .distinct()
        .orderBy("turn")
        .limit(2 * bounds.texts_per_label)
        .collect()
    )
    # Deduplicate by MinHash so the model does not overfit to rare words in heavily duplicated texts.
    examples = {
        shingle([bytes(row.text)], _COPY_SHINGLE_WORDS)[0].min(): row for row in sample
    }.values()

    class_counts = labels.agg(
        *(count_if(col("label") == value) for value in (0, 1))
    ).first()
    non_toxic_downsampling, toxic_downsampling = (
        max(1, count / bounds.texts_per_label) for count in class_counts
    )
    return TextClassifier(
        [bytes(row.text) for row in examples],
        np.array([row.label for row in examples], np.int64),
        settings,
        log_prior_ratio=math.log(toxic_downsampling / non_toxic_downsampling),
    )


def score_toxicity(
    documents: DataFrame, model: TextClassifier, *, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_windows`` and ``peak_word`` (the start of the most toxic window).

    Existing columns with these names are replaced. The score depends only on the text, so duplicate rows get the
    same score. A null or empty text is treated as one empty window, and an empty input returns no rows. If windows
    tie, the first is reported.
    """
    shared_model = share(documents.sparkSession, model)
    output_schema = "score double, n_windows long, peak_word long"
    return with_computed_columns(
        documents,
        lambda texts: shared_model.value.score(texts),
        [utf8(text)],
        output_schema,
    )
