"""Monitoring queries over the manifest, which records every file listed in each run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, min_by, when

from fundflow.functions.dates import month_number, refresh_start
from fundflow.functions.urls import file_month, file_name_of, folder_of, is_csv
from fundflow.operators.joins import skew_join
from fundflow.operators.sequences import detect_changes, build_timeline

RUN_PERIOD_SECONDS = 24_000


def filter_csv_entries(manifest: DataFrame) -> DataFrame:
    """Filter the manifest to CSV files."""
    return manifest.filter(is_csv("url"))


def pending_downloads(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the published CSV files with no matching file name in ``landed``."""
    files = (
        filter_csv_entries(manifest)
        .groupBy("url")
        .agg(
            file_name_of("url").alias("file_name"),
            F.max("dt_modificacao").alias("dt_modificacao"),
            F.min("dt_captura").alias("first_listed"),
        )
    )
    return skew_join(files, landed.select("file_name"), ["file_name"], "left_anti")


def file_changes(manifest: DataFrame) -> DataFrame:
    """Return the CSV files ``added``, ``removed`` or ``modified`` between consecutive runs of each folder."""
    entries = filter_csv_entries(manifest)
    listings = entries.groupBy("url", "dt_captura").agg(
        F.max("dt_modificacao").alias("modified")
    )
    listings = skew_join(
        listings.withColumn("folder", folder_of("url")),
        _runs(entries),
        ["folder", "dt_captura"],
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("modified")
    )
    return detect_changes(listings, ["url"], "dt_captura", ["modified"]).select(
        "url",
        "dt_captura",
        change_type.alias("change_type"),
        col("old.modified").alias("old_modified"),
        col("new.modified").alias("new_modified"),
    )


def late_republications(manifest: DataFrame) -> DataFrame:
    """Return the monthly files that changed after leaving the scheduled load's refresh window.

    Their corrections reach the fact table only through a backfill.
    """
    versions = (
        filter_csv_entries(manifest)
        .filter(col("url").contains("/"))
        .groupBy("url", "dt_modificacao")
        .agg(F.min("dt_captura").alias("first_seen"))
        .withColumn("ref_month", file_month(file_name_of("url")))
    )
    is_late = col("ref_month") < month_number(refresh_start("first_seen"))
    # A file's first version does not count as a correction, even if it arrived late.
    first_is_late = min_by(is_late, "dt_modificacao").cast("long")
    files = versions.groupBy("url", "ref_month").agg(
        (count_if(is_late) - first_is_late).alias("missed_versions"),
        F.max(when(is_late, col("dt_modificacao"))).alias("last_modified"),
    )
    return files.filter(col("missed_versions") > 0)


def capture_outages(
    manifest: DataFrame, period_seconds: int = RUN_PERIOD_SECONDS
) -> DataFrame:
    """Return the gaps between a folder's runs with at least one missed run, rounding to the nearest period."""
    gaps = _runs(filter_csv_entries(manifest)).select(
        "folder",
        col("dt_captura").alias("previous_run"),
        col("next_step").alias("next_run"),
        (col("next_step") - col("dt_captura")).cast("long").alias("gap_seconds"),
    )
    missed_runs = floor(col("gap_seconds") / period_seconds + 0.5) - 1
    return gaps.withColumn("missed_runs", missed_runs).filter(col("missed_runs") > 0)


def _runs(entries: DataFrame) -> DataFrame:
    return build_timeline(
        entries.withColumn("folder", folder_of("url")), "dt_captura", within=["folder"]
    )
