"""The fact table and its three load strategies: replace from a date, replace months and upsert.

Each strategy stages the whole batch first, then updates the table in a single commit. Only the monthly
partitions affected by a batch are read or rewritten, so the cost of a load does not grow with the stored history.
"""

import datetime
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fundflow.functions.dates import date_literal, month_number_of
from fundflow.operators.joins import skew_join
from fundflow.schemas import REPORT_KEY
from fundflow.storage import folders
from fundflow.storage.table import Progress, Segment, StoredTable


class FactTable(StoredTable):
    """A stored table of rows per fund and date, partitioned by the month of ``dt_ref``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, monthly_by="dt_ref")

    def read_month(self, year: int, month: int) -> DataFrame:
        """Read the rows for one calendar month."""
        return self.read([month_number_of(datetime.date(year, month, 1))])

    def read_from(self, start_date: datetime.date) -> DataFrame:
        """Read the rows dated on or after ``start_date``."""
        return self.read(self._months_from(start_date)).filter(
            col("dt_ref") >= date_literal(start_date)
        )

    def stage_each(self, df: DataFrame, batch_col: str) -> dict[str, Segment]:
        """Stage multiple batches in one pass, returning a segment per value of the string column ``batch_col``."""
        staged_dir = self._write(df, batch_col)
        schema = df.drop(batch_col).schema
        return {
            unquote(name.partition("=")[2]): Segment(
                schema, self._folders_in(f"{staged_dir}/{name}")
            )
            for name in folders.list_names(self.spark, f"{self.path}/{staged_dir}")
        }

    def replace_from_first_date(
        self, batch: DataFrame | Segment, progress: Progress = None
    ) -> None:
        """Replace all funds' rows on or after the batch's earliest date with the batch, which may already be staged.

        Rows with a null date are retained. An empty batch has no earliest date and deletes nothing.
        """
        segment = batch if isinstance(batch, Segment) else self.stage(batch)
        replaced_months: set[int] = set()
        if batch_months := segment.months - {None}:
            first_month = {min(batch_months)}
            (cutoff,) = (
                self.read_segment(segment.only(first_month))
                .agg(F.min("dt_ref"))
                .first()
            )
            replaced_months = self._months_from(cutoff)
            if cutoff.day > 1 and first_month <= replaced_months:
                rows_before_cutoff = self.read(first_month).filter(
                    col("dt_ref") < date_literal(cutoff)
                )
                segment = segment.plus(self.stage(rows_before_cutoff))
        self.commit(segment, replacing=replaced_months, progress=progress)

    def replace_months(self, batch: DataFrame, months: Collection[int]) -> None:
        """Delete the rows in the given months and append the whole batch, regardless of its dates."""
        self.overwrite(batch, months)

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Upsert the batch by fund and date, replacing matching rows and retaining all others.

        Returns the merged table with a ``merge_action`` of ``updated``, ``inserted`` or ``kept``.
        """
        batch_segment = self.stage(batch)
        batch = self.read_segment(batch_segment)
        existing = self.create_if_absent(batch.schema).read(batch_segment.months)
        retained_segment = self.stage(
            skew_join(existing, batch.select(REPORT_KEY), REPORT_KEY, "left_anti")
        )
        unaffected_months = self.months - batch_segment.months
        self.commit(
            batch_segment.plus(retained_segment), replacing=batch_segment.months
        )

        existing_keys = (
            existing.select(REPORT_KEY)
            .distinct()
            .withColumn("merge_action", lit("updated"))
        )
        upserted = batch.join(existing_keys, REPORT_KEY, "left").fillna(
            {"merge_action": "inserted"}
        )
        unchanged = self.read(unaffected_months).unionByName(
            self.read_segment(retained_segment), allowMissingColumns=True
        )
        return unchanged.withColumn("merge_action", lit("kept")).unionByName(
            upserted, allowMissingColumns=True
        )

    def _months_from(self, start_date: datetime.date) -> set[int]:
        return {
            month
            for month in self.months
            if month is not None and month >= month_number_of(start_date)
        }
