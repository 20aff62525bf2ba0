"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "ÉCOLE École école",
    "a\x00b\x0bc\x1cd\xa0e",
    "...",
    "🙂 🙂",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    """Generate a text of ``num_words`` random synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def with_failing_tasks(df: DataFrame) -> DataFrame:
    """Return the same rows, but make every task that reads ``text`` fail on its first attempt."""

    @udf("string")
    def fail_on_first_attempt(text):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stands for a lost executor")
        return text

    return df.withColumn("text", fail_on_first_attempt("text"))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
