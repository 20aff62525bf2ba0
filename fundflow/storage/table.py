"""A versioned Parquet table with atomic commits.

Spark's overwrite modes delete old files before the new ones are in place, so a crash in between loses
data. Here every write goes to a new folder, and a small version file then lists the folders that make up
the table::

    <table>/data/<write id>/ref_month=202401/part-*.parquet
    <table>/versions/0000000007.json

An interrupted job leaves only unreferenced folders behind. Nothing is ever deleted, so readers are isolated
from concurrent loads; :meth:`StoredTable.unused_folders` lists what the storage retention job can delete.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fundflow.functions.dates import month_number
from fundflow.operators.joins import skew_join
from fundflow.storage import folders

# A month as the integer YYYYMM. None is used for rows with a null date and for all rows of an unpartitioned table.
Month = int | None
# Progress markers that a writer commits atomically with its data. A value of None removes the marker.
Progress = Mapping[str, str | None] | None

_MONTH_COLUMN = "ref_month"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Average file size is only checked for compaction when a write produces more than this many files.
_MAX_SMALL_FILES = 100
_SMALL_FILE_BYTES = 4 * 2**20


class ConcurrentChangeError(RuntimeError):
    """Raised when another writer has committed to the table since it was opened."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema, which Spark optimizes out of unions and joins."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


@dataclass(frozen=True)
class Segment:
    """Written data: its schema and a mapping from each folder, relative to the table root, to its month."""

    schema: StructType
    folders: Mapping[str, Month]

    @property
    def months(self) -> set[Month]:
        """The month partitions that contain data."""
        return set(self.folders.values())

    def only(self, months: Collection[Month]) -> "Segment":
        """Return a segment restricted to the given months."""
        return Segment(
            self.schema,
            {name: month for name, month in self.folders.items() if month in months},
        )

    def plus(self, other: "Segment") -> "Segment":
        """Combine two segments and merge their schemas. Columns missing from either segment read as null."""
        fields = {field.name: field for field in self.schema}
        for field in other.schema:
            existing_type = fields.setdefault(field.name, field).dataType.simpleString()
            if existing_type != field.dataType.simpleString():
                raise TypeError(
                    f"{field.name} is stored as {existing_type}, not as {field.dataType.simpleString()}"
                )
        return Segment(
            StructType(list(fields.values())), {**self.folders, **other.folders}
        )


class StoredTable:
    """A snapshot of the table at ``path`` when it was opened, plus any commits made through this instance.

    ``monthly_by`` is the date column used to partition the data by month. ``progress`` holds markers that
    writers commit atomically with their data, so they know where to resume after a restart.
    """

    def __init__(self, spark: SparkSession, path: str, monthly_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.monthly_by = monthly_by
        self.progress: dict[str, str] = {}
        self._content = Segment(StructType(), {})
        version_files = folders.list_names(spark, f"{self.path}/versions")
        self.version = (
            int(version_files[-1].removesuffix(".json")) if version_files else 0
        )
        if self.exists:
            metadata = self._saved(self.version)
            self._content = Segment(
                StructType.fromJson(metadata["schema"]), metadata["folders"]
            )
            self.progress = metadata["progress"]
            if monthly_by not in (None, metadata["monthly_by"]):
                raise ValueError(
                    f"{self.path} is not divided by the month of {monthly_by}"
                )
            self.monthly_by = metadata["monthly_by"]

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version > 0

    @property
    def months(self) -> set[Month]:
        """The month partitions that contain data."""
        return self._content.months

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read the whole table or only the given months. Other partitions are pruned before file listing."""
        if not self.exists:
            raise FileNotFoundError(f"no stored table at {self.path}")
        return self.read_segment(
            self._content if months is None else self._content.only(months)
        )

    def count(self) -> int:
        """Return the number of rows."""
        return self.read().count()

    def read_added_since(self, version: int) -> DataFrame:
        """Read the rows that were written after ``version`` and are still part of the table."""
        previous_folders = self._saved(version)["folders"] if version else {}
        added_folders = {
            name: month
            for name, month in self._content.folders.items()
            if name not in previous_folders
        }
        return self.read_segment(Segment(self._content.schema, added_folders))

    def read_segment(self, segment: Segment) -> DataFrame:
        """Read a staged or committed segment."""
        if not segment.folders:
            return create_empty_df(self.spark, segment.schema)
        paths = [f"{self.path}/{folder}" for folder in segment.folders]
        return self.spark.read.schema(segment.schema).parquet(*paths)

    def create_if_absent(self, schema: StructType) -> Self:
        """Create an empty table if none exists, so it can be read before the first write."""
        return self if self.exists else self.commit(Segment(schema, {}))

    def append(self, df: DataFrame, progress: Progress = None) -> Self:
        """Append rows, creating the table if it does not exist."""
        return self.commit(self.stage(df), progress=progress)

    def overwrite(self, df: DataFrame, months: Collection[Month] | None = None) -> Self:
        """Overwrite the whole table or only the given months. ``df`` may safely read from this table."""
        return self.commit(
            self.stage(df), replacing=self.months if months is None else months
        )

    def months_of(self, df: DataFrame) -> set[Month]:
        """Return the month partitions that ``df`` would be written to. Triggers a scan of ``df``."""
        return {
            month
            for (month,) in df.select(month_number(self.monthly_by))
            .distinct()
            .collect()
        }

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Progress = None,
    ) -> set[Month]:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their new and existing rows.

        Returns the affected months.
        """
        months = self.months_of(df)
        existing_df = self.create_if_absent(df.schema).read(months)
        self.commit(self.stage(merge_fn(df.unionByName(existing_df))), months, progress)
        return months

    def append_new(
        self, df: DataFrame, keys: Sequence[str], months: Collection[Month]
    ) -> None:
        """Append rows whose key does not already exist in the given months. Key comparison is null-safe."""
        existing_df = self.create_if_absent(df.schema).read(months)
        self.append(skew_join(df, existing_df, keys, "left_anti", nulls_match=True))

    def stage(self, df: DataFrame) -> Segment:
        """Write data files without committing them to the table."""
        return Segment(df.schema, self._folders_in(self._write(df)))

    def commit(
        self,
        segment: Segment,
        replacing: Collection[Month] = (),
        progress: Progress = None,
    ) -> Self:
        """Atomically drop the months in ``replacing``, add a staged segment and update the progress markers."""
        content = self._content.only(self.months - set(replacing)).plus(segment)
        progress = {
            key: value
            for key, value in {**self.progress, **(progress or {})}.items()
            if value is not None
        }
        metadata = {
            "schema": content.schema.jsonValue(),
            "monthly_by": self.monthly_by,
            "folders": content.folders,
            "progress": progress,
        }
        try:
            folders.create_file(
                self.spark,
                self._version_file(self.version + 1),
                json.dumps(metadata).encode(),
            )
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"{self.path} changed after version {self.version}"
            ) from error
        self.version, self._content, self.progress = self.version + 1, content, progress
        return self

    def unused_folders(self) -> list[str]:
        """List the folders this version does not reference: overwritten data and uncommitted writes."""
        write_ids = folders.list_names(self.spark, f"{self.path}/data")
        data_folders = (
            folder
            for write_id in write_ids
            for folder in self._folders_in(f"data/{write_id}")
        )
        return [
            f"{self.path}/{folder}"
            for folder in data_folders
            if folder not in self._content.folders
        ]

    def _write(self, df: DataFrame, *partition_cols: str) -> str:
        """Write to a new folder, compacting into a second one if the write produces too many small files.

        When the input is partitioned by fund, each task writes to every month. Repartitioning by month first
        would avoid the small files, but would also add a shuffle to large loads that do not need it.
        """
        if self.monthly_by:
            df = df.withColumn(_MONTH_COLUMN, month_number(self.monthly_by))
            partition_cols = (*partition_cols, _MONTH_COLUMN)
        folder = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}", partitionBy=list(partition_cols))
        if not partition_cols or not self._is_scattered(folder):
            return folder
        uncompacted_df = self.spark.read.schema(df.schema).parquet(
            f"{self.path}/{folder}"
        )
        uncompacted_df.hint("rebalance", *partition_cols).write.parquet(
            f"{self.path}/{folder}-merged", partitionBy=list(partition_cols)
        )
        return f"{folder}-merged"

    def _is_scattered(self, folder: str) -> bool:
        file_count, total_bytes = folders.count_files_and_bytes(
            self.spark, f"{self.path}/{folder}"
        )
        return (
            file_count > _MAX_SMALL_FILES
            and total_bytes < file_count * _SMALL_FILE_BYTES
        )

    def _folders_in(self, folder: str) -> dict[str, Month]:
        """Map each leaf data folder at or below ``folder`` to its month."""
        column, _, value = folder.rpartition("/")[2].partition("=")
        if column == _MONTH_COLUMN:
            return {folder: None if value == _NULL_PARTITION else int(value)}
        if not self.monthly_by:
            return {folder: None}
        month_by_folder: dict[str, Month] = {}
        for name in folders.list_names(self.spark, f"{self.path}/{folder}"):
            month_by_folder |= self._folders_in(f"{folder}/{name}")
        return month_by_folder

    def _saved(self, version: int) -> dict:
        return json.loads(folders.first_line(self.spark, self._version_file(version)))

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"
