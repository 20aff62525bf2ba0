"""K-means segmentation of funds by size and redemption behaviour."""

import functools
import operator
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from fundflow.storage.scratch import materialize_with_metrics

SEGMENTS = 4
FEATURES = ["redeeming_share", "mean_ratio", "log_assets"]

_MOST_ITERATIONS = 100
# Fitting stops once no centre moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005
# Maximum fraction of funds that may be closer to another segment's mean than to their own.
_MOST_MISPLACED = 0.02
_SEED = 7

Centre = tuple[float, ...]


def segment_funds(reports: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Cluster the funds and return each fund's features and zero-based ``segment``.

    Segments are never empty. Fewer than ``num_segments`` are returned only if there are too few distinct feature
    vectors.
    """
    metrics = [
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURES
    ]
    funds, feature_stats = materialize_with_metrics(
        _build_fund_features(reports), "fund-profiles", *metrics
    )
    scaled = [
        (col(name) - mean) / sd
        for name, (mean, sd, varies) in zip(FEATURES, feature_stats)
        if varies and sd
    ]
    if not scaled or num_segments == 1:
        return funds.withColumn("segment", lit(0))

    points = funds.withColumn("point", array(*scaled))
    k_means = KMeans(
        k=num_segments, maxIter=_MOST_ITERATIONS, tol=_CONVERGENCE_TOLERANCE, seed=_SEED
    )
    model = k_means.fit(points.select(array_to_vector("point").alias("features")))
    centres = _refine_centres(
        points,
        sorted(tuple(centre.tolist()) for centre in model.clusterCenters()),
        num_segments,
    )
    return points.select(
        *funds.columns, _nearest_centre(centres)["segment"].alias("segment")
    )


def _build_fund_features(reports: DataFrame) -> DataFrame:
    valid_df = reports.filter(
        col("co_prd").isNotNull()
        & (col("vl_patrim_liq") > 0)
        & col("pc_resg").between(0, 1)
    )
    return valid_df.groupBy("co_prd").agg(
        (count_if(col("pc_resg") > 0) / count("*")).alias("redeeming_share"),
        avg("pc_resg").alias("mean_ratio"),
        log(avg("vl_patrim_liq")).alias("log_assets"),
    )


def _nearest_centre(centres: Sequence[Centre]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and that centre's index as ``segment``."""

    def squared_distance(centre: Centre) -> Column:
        return functools.reduce(
            operator.add,
            ((col("point")[dim] - coord) ** 2 for dim, coord in enumerate(centre)),
        )

    candidates = [
        struct(squared_distance(centre).alias("distance"), lit(index).alias("segment"))
        for index, centre in enumerate(centres)
    ]
    return array_min(array(*candidates))


def _refine_centres(
    points: DataFrame, centres: list[Centre], num_segments: int
) -> list[Centre]:
    """Validate MLlib's centres, and run more k-means iterations if a segment is empty or they have not converged.

    An empty segment is reseeded with the fund farthest from its assigned centre.
    """
    for _ in range(_MOST_ITERATIONS):
        assigned = points.withColumn("nearest", _nearest_centre(centres))
        summaries = assigned.groupBy("nearest.segment").agg(
            array(*(avg(col("point")[dim]) for dim in range(len(centres[0])))).alias(
                "mean"
            ),
            (F.min("point") < F.max("point")).alias("is_mixed"),
            F.max(struct("nearest.distance", "point")).alias("farthest"),
        )
        segment_stats = sorted(summaries.collect())
        means = [tuple(segment.mean) for segment in segment_stats]
        outliers = [segment.farthest for segment in segment_stats if segment.is_mixed]
        if len(segment_stats) < num_segments and outliers:
            means.append(tuple(max(outliers).point))
        elif (
            len(segment_stats) == len(centres)
            and _misassigned_fraction(assigned, means) <= _MOST_MISPLACED
        ):
            return centres
        centres = means
    raise RuntimeError(
        f"{num_segments} segments did not settle in {_MOST_ITERATIONS} further passes"
    )


def _misassigned_fraction(assigned: DataFrame, means: Sequence[Centre]) -> float:
    is_misassigned = _nearest_centre(means)["segment"] != col("nearest.segment")
    return assigned.agg(avg(is_misassigned.cast("int"))).first()[0]
