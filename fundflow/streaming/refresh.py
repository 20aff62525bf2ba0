"""Streaming incremental load that updates the fact table as captures arrive.

A capture is a ``capture=<name>`` folder of Latin-1 monthly files. Names must sort chronologically, for
example ``capture=2024-02-01T092007``.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    raise_error,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from fundflow.functions.urls import file_month
from fundflow.plans.rules import CountedBatch
from fundflow.schemas import REPORT_FILE_SCHEMA
from fundflow.sources.downloads import (
    LATIN_1,
    REPORT_FILE_GLOB,
    TEXT_OPTIONS,
    generate_seq,
    parse_published_fields,
    fail_on_extra_fields,
    build_text_schema,
)
from fundflow.storage.facts import FactTable
from fundflow.streaming.feed import Feed, record_late_arrivals

log = logging.getLogger(__name__)

_LAST_CAPTURE_KEY = "last capture"
_CAPTURE_PARTITION_PREFIX = "/capture="


def refresh_facts(
    source: Feed, facts_path: str, schema: StructType = REPORT_FILE_SCHEMA
) -> None:
    """Load each new capture's report files into the fact table atomically, oldest capture first.

    ``schema`` declares the files' columns. A mismatched header, a line with extra fields or an unparseable
    number fails the job. If the schema has no ``seq`` column, lines are ordered by their file's month and
    their position in the file.

    Each commit records the last applied capture. A replayed or late capture that is not newer would overwrite
    current values with stale ones, so it is skipped and recorded in ``<facts>/passed_over``.
    """
    has_seq = "seq" in schema.names
    # Files exported from a table are folders of part files and already include line sequence numbers.
    file_glob = (
        f"{{{REPORT_FILE_GLOB},part-*.csv,part-*.csv.gz}}"
        if has_seq
        else REPORT_FILE_GLOB
    )
    reader = source.reader(build_text_schema(schema)).options(
        encoding=LATIN_1, enforceSchema=False, **TEXT_OPTIONS
    )
    metadata_cols = {"capture": _extract_capture_name(col("_metadata.file_path"))}
    columns = ["capture", *parse_published_fields(schema, keep_text=has_seq)]
    if not has_seq:
        # Lines can only be numbered inside a micro-batch, where file metadata is no longer available.
        metadata_cols["month"] = coalesce(file_month("_metadata.file_name"), lit(0))
        metadata_cols["split_start"] = col("_metadata.file_block_start")
        columns.append(generate_seq(col("month"), col("split_start")).alias("seq"))

    raw_df = reader.csv(source.landing_path, pathGlobFilter=file_glob).withColumns(
        metadata_cols
    )
    source.for_each_batch(
        raw_df,
        lambda batch_df: _load_captures(
            fail_on_extra_fields(batch_df, schema).select(columns), facts_path
        ),
    )


def _extract_capture_name(path: Column) -> Column:
    name = substring_index(substring_index(path, _CAPTURE_PARTITION_PREFIX, -1), "/", 1)
    error_expr = raise_error(concat(lit("file outside any capture: "), path))
    return when(path.contains(_CAPTURE_PARTITION_PREFIX), name).otherwise(error_expr)


def _load_captures(lines_df: DataFrame, facts_path: str) -> None:
    """Compute the facts for all new captures in a single pass, then commit each capture separately."""
    table = FactTable(lines_df.sparkSession, facts_path)
    observation = Observation()
    last_capture = table.progress.get(_LAST_CAPTURE_KEY, "")
    is_new = col("capture") > last_capture
    new_lines_df = lines_df.observe(
        observation, count_if(~is_new).alias("late")
    ).filter(is_new)
    batch = CountedBatch(new_lines_df, within=["capture"], read_once=True)
    staged = table.stage_each(batch.facts, "capture")
    if not staged or observation.get["late"]:
        record_late_arrivals(table, lines_df.filter(~is_new), "capture", last_capture)
    for capture, facts in sorted(staged.items()):
        table.replace_from_first_date(facts, progress={_LAST_CAPTURE_KEY: capture})
    log.info(
        "refresh up to capture %s: %s",
        table.progress.get(_LAST_CAPTURE_KEY),
        batch.counts(),
    )
