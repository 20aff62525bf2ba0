"""Transform report lines into daily facts.

The only business metric is the redemption ratio ``pc_resg``: a day's redemptions divided by the net assets in
the same fund's previous report. The incremental load, the backfill and the export all compute it, each with
its own cleaning rules. :class:`LoadRules` defines the differences.

The plan has two shuffles. The first deduplicates to one row per fund and date, with partial aggregation doing
most of the work map-side. The second partitions by fund for the ratio window. A skewed fund therefore enters
that window with at most one row per report date.

Jobs that persist their facts carry full rows, which makes two shuffles expensive. They first count the lines
to detect skewed funds. Only those funds go through both shuffles; the rest are shuffled once, by fund.
"""

import datetime
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from fundflow.functions.columns import sum_where
from fundflow.functions.dates import parse_date, parse_date_strict
from fundflow.functions.keys import fund_key
from fundflow.functions.numbers import divide
from fundflow.operators.dedup import keep_last
from fundflow.operators.ordering import top_per_group
from fundflow.schemas import RATIO_INPUT_COLUMNS, REPORT_KEY
from fundflow.storage.scratch import kept_on_disk

_DATE_PARSERS = {"lenient": parse_date, "strict": parse_date_strict, "text": col}
_DIVIDE_FUNCTIONS = {"infinity": divide, "null": try_divide}
_HELPER_COLUMNS = [
    "line_count",
    "is_complete",
    "is_report",
    "is_first",
    "previous_assets",
    "is_fact",
]

# Count lines per hash bucket of the fund key, so the collected counts stay small at any fund cardinality.
_NUM_FUND_BUCKETS = 4096
BUCKET_COLUMN = "_fund_bucket"
# A bucket is skewed if it exceeds this multiple of the mean line count; the threshold is clamped to the bounds below.
_SKEW_FACTOR = 8
_LEAST_FLOOD_LINES = 1_000
_MOST_FLOOD_LINES = 1_000_000


@dataclass(frozen=True)
class LoadRules:
    """A job's cleaning rules for report lines. Use ``dataclasses.replace`` to customize one of the presets below.

    Attributes:
        pad_key: Zero-pad the fund key to 14 characters, so an id missing its leading zero maps to the same fund.
        dates: A malformed date is treated as null (``lenient``), fails the job (``strict``), or is kept
            because dates are left unparsed (``text``).
        keep_incomplete: Keep lines with a missing fund or date.
        repeats: Deduplication strategy for lines with the same fund and date: ``keep_last`` or ``drop_all``.
        previous_by: Whether the previous report is determined by ``date`` or by ``arrival`` order.
        keep_null_ratio: Keep reports with a null ratio, such as each fund's first report.
        on_zero: The result of dividing redemptions by zero net assets.
    """

    pad_key: bool = True
    dates: Literal["lenient", "strict", "text"] = "lenient"
    keep_incomplete: bool = False
    repeats: Literal["keep_last", "drop_all"] = "keep_last"
    previous_by: Literal["date", "arrival"] = "date"
    keep_null_ratio: bool = False
    on_zero: Literal["infinity", "null"] = "infinity"


INCREMENTAL = LoadRules()
BACKFILL = LoadRules(
    pad_key=False,
    dates="strict",
    keep_incomplete=True,
    repeats="drop_all",
    previous_by="arrival",
    keep_null_ratio=True,
)
EXPORT = LoadRules(dates="text", previous_by="arrival", keep_null_ratio=True)


def with_report_key(lines: DataFrame, rules: LoadRules = INCREMENTAL) -> DataFrame:
    """Add the fund key ``co_prd`` and the report date ``dt_ref`` to every line."""
    return lines.withColumns(
        {
            "co_prd": fund_key(pad=rules.pad_key),
            "dt_ref": _DATE_PARSERS[rules.dates]("dt_comptc"),
        }
    )


def prune_skewed_keys(lines: DataFrame) -> DataFrame:
    """Prune skewed tax ids to their last two lines per raw date string. Skew detection triggers an eager scan.

    The facts are unchanged under any rules: only the last line can be kept, and the other marks the key as duplicated.
    """
    bucket = _hash_bucket(col("cnpj_fundo"))
    if not (skewed_buckets := _find_skewed_buckets(lines, bucket)):
        return lines
    is_skewed = bucket.isin(skewed_buckets)
    keyed = with_report_key(
        lines.filter(is_skewed), LoadRules(pad_key=False, dates="text")
    )
    last_two = top_per_group(keyed, REPORT_KEY, [desc("seq")], 2, "_place")
    return lines.filter(~is_skewed).unionByName(last_two.select(lines.columns))


def apply_load_rules(
    lines: DataFrame,
    rules: LoadRules = INCREMENTAL,
    within: Sequence[str] = (),
    *,
    ratios_only: bool = False,
) -> DataFrame:
    """Return the latest line per fund and date, with its ratio and flags for the rules it passes.

    No rows are filtered out, so loads and audits derive their rows and counts from the same plan:

    - ``line_count``: the number of input lines with this key;
    - ``is_complete``: the row has a fund and date, if the rules require them;
    - ``is_report``: it also survives deduplication, so it is used to compute ratios;
    - ``is_first`` and ``previous_assets``: whether it is the fund's first report, and the previous net assets;
    - ``is_fact``: the row is loaded.

    ``within`` lists columns that split the lines into independently processed batches. ``ratios_only`` selects
    only the columns needed for the ratio and deduplicates them as whole rows, which uses less memory if the
    lines are already partitioned by fund.
    """
    keyed = with_report_key(lines, rules)
    if ratios_only:
        keyed = keyed.select(*within, *REPORT_KEY, "seq", *RATIO_INPUT_COLUMNS)
    return _with_ratio_and_flags(
        _deduplicate_lines(keyed, within, whole_rows=ratios_only), rules, within
    )


def _deduplicate_lines(
    keyed: DataFrame, within: Sequence[str], *, whole_rows: bool = True
) -> DataFrame:
    return keep_last(
        keyed,
        [*within, *REPORT_KEY],
        also=[count("*").alias("line_count")],
        whole_rows=whole_rows,
    )


def _deduplicate_partitioned_by_fund(
    keyed: DataFrame, rules: LoadRules, within: Sequence[str]
) -> DataFrame:
    """Return the same rows as :func:`_deduplicate_lines`, partitioned by fund."""
    rows = keyed.withColumn("line_count", lit(1))
    bucket = (
        col(BUCKET_COLUMN)
        if BUCKET_COLUMN in keyed.columns
        else _hash_bucket(col("co_prd"))
    )
    if skewed_buckets := _find_skewed_buckets(keyed, bucket):
        is_skewed = bucket.isin(skewed_buckets)
        rows = rows.filter(~is_skewed).unionByName(
            _deduplicate_lines(keyed.filter(is_skewed), within)
        )
    # The key is derived from the tax id, so recompute it afterwards to reduce shuffle size.
    partition_key = fund_key(pad=rules.pad_key)
    partitioned = (
        rows.drop("co_prd", BUCKET_COLUMN)
        .repartition(partition_key)
        .withColumn("co_prd", partition_key)
    )
    key_columns = [*within, *REPORT_KEY]
    deduplicated = keep_last(
        partitioned,
        key_columns,
        also=[F.sum("line_count").alias("_lines")],
        whole_rows=True,
    )
    return deduplicated.drop("line_count").withColumnRenamed("_lines", "line_count")


def _hash_bucket(key: Column) -> Column:
    return pmod(xxhash64(key), lit(_NUM_FUND_BUCKETS)).cast("short")


def _find_skewed_buckets(lines: DataFrame, bucket: Column) -> list[int]:
    sizes = dict(lines.groupBy(bucket).count().collect())
    threshold = min(
        max(_SKEW_FACTOR * sum(sizes.values()) / _NUM_FUND_BUCKETS, _LEAST_FLOOD_LINES),
        _MOST_FLOOD_LINES,
    )
    return sorted(bucket_id for bucket_id, size in sizes.items() if size > threshold)


def _with_ratio_and_flags(
    deduplicated: DataFrame, rules: LoadRules, within: Sequence[str]
) -> DataFrame:
    has_fund = col("co_prd").isNotNull()
    is_complete = (
        lit(True) if rules.keep_incomplete else has_fund & col("dt_ref").isNotNull()
    )
    is_report = {
        "keep_last": is_complete,
        "drop_all": is_complete & (col("line_count") == 1),
    }[rules.repeats]

    order_column = {"date": "dt_ref", "arrival": "seq"}[rules.previous_by]
    fund_window = Window.partitionBy("co_prd", *within, "is_report").orderBy(
        order_column
    )
    lag_columns = {
        "is_first": lag(order_column).over(fund_window).isNull(),
        "previous_assets": when(
            has_fund & col("is_report"), lag("vl_patrim_liq").over(fund_window)
        ),
    }
    return (
        deduplicated.withColumns({"is_complete": is_complete, "is_report": is_report})
        .withColumns(lag_columns)
        .withColumn(
            "pc_resg", _DIVIDE_FUNCTIONS[rules.on_zero]("resg_dia", "previous_assets")
        )
        .withColumn(
            "is_fact",
            col("is_report") if rules.keep_null_ratio else col("pc_resg").isNotNull(),
        )
    )


def daily_facts(
    lines: DataFrame,
    rules: LoadRules = INCREMENTAL,
    within: Sequence[str] = (),
    *,
    ratios_only: bool = False,
) -> DataFrame:
    """Return the lines that pass the rules, with ``co_prd``, ``dt_ref`` and ``pc_resg`` added.

    Other columns pass through, unless ``ratios_only`` is set; see :func:`apply_load_rules`.
    """
    return (
        apply_load_rules(lines, rules, within, ratios_only=ratios_only)
        .filter("is_fact")
        .drop(*_HELPER_COLUMNS)
    )


def date_range_aggregates(condition: Column) -> list[Column]:
    """Build ``first_date`` and ``last_date`` aggregates over the rows that match the condition."""
    matching_date = when(condition, col("dt_ref"))
    return [
        F.min(matching_date).alias("first_date"),
        F.max(matching_date).alias("last_date"),
    ]


@dataclass(frozen=True)
class LoadCounts:
    """Load metrics. ``rows_complete`` and ``rows_deduplicated`` are the row counts before and after deduplication."""

    rows_read: int = 0
    rows_complete: int = 0
    rows_deduplicated: int = 0
    rows_written: int = 0
    first_date: datetime.date | None = None
    last_date: datetime.date | None = None

    def __str__(self) -> str:
        date_range = (
            f", dated {self.first_date} to {self.last_date}" if self.first_date else ""
        )
        return (
            f"{self.rows_read} rows read, {self.rows_complete} before and {self.rows_deduplicated} after "
            f"deduplication, {self.rows_written} written{date_range}"
        )


def materialize_lines(
    lines: DataFrame, rules: LoadRules
) -> AbstractContextManager[DataFrame]:
    """Materialize CSV lines on disk until the context exits, for repeated scans by a :class:`CountedBatch`.

    Each line's hash bucket is stored in ``BUCKET_COLUMN``, so skew detection does not have to recompute the key.
    """
    return kept_on_disk(
        lines.withColumn(BUCKET_COLUMN, _hash_bucket(fund_key(pad=rules.pad_key)))
    )


class CountedBatch:
    """A batch of daily facts that collects load metrics through an ``Observation`` as it is written.

    Metrics are observed in the final stage. This needs no extra scan and avoids double counting when earlier
    stages are retried after an executor is lost.

    Skew detection eagerly scans the tax ids, and pre-aggregating any skewed keys scans the lines again.
    ``read_once`` uses a second shuffle instead, for inputs that are expensive to compute or are being observed.
    """

    def __init__(
        self,
        lines: DataFrame,
        rules: LoadRules = INCREMENTAL,
        within: Sequence[str] = (),
        *,
        read_once: bool = False,
    ):
        self._seen = Observation()
        metrics = [
            sum_where(lit(True), "line_count").alias("rows_read"),
            sum_where(col("is_complete"), "line_count").alias("rows_complete"),
            count_if("is_report").alias("rows_deduplicated"),
            count_if("is_fact").alias("rows_written"),
        ]
        keyed = with_report_key(lines, rules).drop("file_name")
        if rules.dates != "text":
            metrics += date_range_aggregates(col("is_fact"))
            keyed = keyed.drop("dt_comptc")
        deduplicated = (
            _deduplicate_lines(keyed, within)
            if read_once
            else _deduplicate_partitioned_by_fund(keyed, rules, within)
        )
        flagged = _with_ratio_and_flags(deduplicated, rules, within).observe(
            self._seen, *metrics
        )
        self.facts = flagged.filter("is_fact").drop("seq", *_HELPER_COLUMNS)

    def counts(self) -> LoadCounts:
        """Return the load metrics. Call only after ``facts`` has been written."""
        return LoadCounts(**self._seen.get)
