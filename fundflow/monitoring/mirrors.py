"""Replication lag between the publisher's main folders and their mirrors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    trunc,
    when,
)

from fundflow.functions.urls import file_name_of, folder_of
from fundflow.monitoring.manifest import filter_csv_entries
from fundflow.operators.joins import skew_join
from fundflow.operators.rows import union_by_name
from fundflow.storage.scratch import materialize

_VERSION_KEY = ["folder", "file_name", "dt_modificacao"]


def mirror_lags(manifest: DataFrame, main_folders: Sequence[str]) -> DataFrame:
    """Compute the lag until each new CSV file version, or a later one, appeared on each mirror monitored at the time.

    A mirror is any other folder with the same last path segment as a main folder. Versions listed in a main folder's
    first run do not count as new. Manifest entries are pre-aggregated to one row per folder and version, and the
    only window is partitioned by folder and file, so each partition holds just the versions of one file.
    """
    versions = (
        filter_csv_entries(manifest)
        .groupBy("url", "dt_modificacao")
        .agg(
            F.min("dt_captura").alias("first_seen"),
            F.max("dt_captura").alias("last_seen"),
        )
    )
    parsed = versions.withColumns(
        {"folder": folder_of("url"), "file_name": file_name_of("url")}
    )
    versions = materialize(parsed.drop("url"), "file-versions")
    monitored = versions.groupBy("folder").agg(
        F.min("first_seen").alias("since"), F.max("last_seen").alias("until")
    )

    published = skew_join(
        versions.filter(col("folder").isin(*main_folders)), monitored, ["folder"]
    )
    updates = published.filter(col("first_seen") > col("since")).select(
        col("folder").alias("main"),
        trunc("first_seen", "week").alias("week"),
        col("first_seen").alias("main_seen"),
        *_VERSION_KEY[1:],
    )
    # Adding the week to the join key reduces skew from the few main folders and limits each mirror to its active weeks.
    weeks = sequence(
        trunc("since", "week"), trunc("until", "week"), make_dt_interval(lit(7))
    )
    mirrors = monitored.filter(~col("folder").isin(*main_folders))
    mirrors = mirrors.withColumns(
        {"main": _source_folder(main_folders), "week": explode(weeks)}
    )
    expected = skew_join(mirrors, updates, ["main", "week"]).filter(
        col("main_seen").between(col("since"), col("until"))
    )

    same_or_newer_window = Window.partitionBy("folder", "file_name").orderBy(
        desc("dt_modificacao")
    )
    combined = union_by_name(
        [
            expected.select(*_VERSION_KEY, "main_seen"),
            versions.select(*_VERSION_KEY, "first_seen"),
        ]
    )
    arrivals = combined.withColumn(
        "mirror_seen", F.min("first_seen").over(same_or_newer_window)
    ).drop("first_seen")
    lag = floor((col("mirror_seen") - col("main_seen")).cast("decimal(18, 6)")).cast(
        "long"
    )
    lags = arrivals.filter(col("main_seen").isNotNull()).withColumn("lag_seconds", lag)
    return lags.withColumnRenamed("folder", "mirror_folder")


def _source_folder(main_folders: Sequence[str]) -> Column:
    suffixes = {
        main: f"/{main.rstrip('/').rpartition('/')[2]}/" for main in main_folders
    }
    return coalesce(
        *(
            when(col("folder").endswith(suffix), main)
            for main, suffix in suffixes.items()
        )
    )
