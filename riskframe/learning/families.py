"""Clustering of similar jobs into families, using k-means on the five factor scores."""

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    sqrt,
)

from riskframe.columns import FACTOR_SCORES
from riskframe.functions.vectors import argmin, squared_distance
from riskframe.operators.lookup import rows_per_task
from riskframe.operators.rows import create_local_df

Centers = list[list[float]]

# Clustering has converged once at most this fraction of records is closer to another centroid.
_MAX_REASSIGNED_FRACTION = 0.02
# Squared distances up to this value are treated as rounding error in the centroid.
_SQUARED_DISTANCE_EPSILON = 1e-18
# MLlib caches a partition as one block of objects, many times the size of its Parquet split.
_MAX_POINTS_PER_TASK = 400_000


class ClusteringResult(NamedTuple):
    """The records with ``cluster_id`` and ``distance``, and each cluster's size and centroid."""

    members: DataFrame
    profiles: DataFrame


def cluster_records(records: DataFrame, k: int = 9, seed: int = 0) -> ClusteringResult:
    """Assign records to ``k`` clusters, all non-empty given at least ``k`` distinct points.

    MLlib fits the initial centres, but may leave a cluster empty or stop before assignments are
    stable. Its result is therefore checked and refined with Lloyd iterations until it converges.
    """
    centers = _fit_centers(records, k, seed)
    while True:
        assigned = records.withColumn("cluster_id", _nearest_center_index(centers))
        profiles = assigned.groupBy("cluster_id").agg(
            count("*"), *map(avg, FACTOR_SCORES)
        )
        clusters = sorted(profiles.collect())
        centroids = [list(cluster[2:]) for cluster in clusters] or centers
        if len(centroids) < k and (
            farthest_point := _find_farthest_point(records, centroids)
        ):
            centers = [*centroids, farthest_point]
        elif (
            len(centroids) < len(centers)
            or _reassigned_fraction(assigned, centroids) > _MAX_REASSIGNED_FRACTION
        ):
            centers = centroids
        else:
            break
    assigned_centroid = [get(lit(list(axis)), "cluster_id") for axis in zip(*centroids)]
    members = assigned.withColumn(
        "distance", sqrt(squared_distance(FACTOR_SCORES, assigned_centroid))
    )
    schema = "cluster_id int, records bigint, " + ", ".join(
        f"{name} double" for name in FACTOR_SCORES
    )
    return ClusteringResult(
        members, create_local_df(records.sparkSession, clusters, schema)
    )


def _fit_centers(records: DataFrame, k: int, seed: int) -> Centers:
    if records.isEmpty():
        return [[0.0] * len(FACTOR_SCORES)]
    assembler = VectorAssembler(inputCols=list(FACTOR_SCORES), outputCol="features")
    points = _repartition_if_oversized(records.select(*FACTOR_SCORES))
    model = KMeans(k=k, seed=seed, tol=5e-3).fit(
        assembler.transform(points).select("features")
    )
    return [center.tolist() for center in model.clusterCenters()]


def _repartition_if_oversized(points: DataFrame) -> DataFrame:
    """Repartition the points evenly if any partition exceeds the per-task row limit."""
    max_rows = min(rows_per_task(points.sparkSession), _MAX_POINTS_PER_TASK)
    sizes = points.groupBy(spark_partition_id()).count()
    total_rows, largest_size, n_partitions = sizes.agg(
        F.sum("count"), F.max("count"), count("*")
    ).first()
    if largest_size <= max_rows:
        return points
    target_partitions = max(n_partitions, math.ceil(total_rows / max_rows))
    # Sort because MLlib zips two reads of a partition, and row order after a shuffle may vary.
    repartitioned = points.repartition(target_partitions, monotonically_increasing_id())
    return repartitioned.sortWithinPartitions(*points.columns)


def _nearest_center_index(centers: Centers) -> Column:
    return argmin([squared_distance(FACTOR_SCORES, center) for center in centers])


def _reassigned_fraction(assigned: DataFrame, centroids: Centers) -> float:
    is_reassigned = (_nearest_center_index(centroids) != col("cluster_id")).cast("int")
    return assigned.agg(avg(is_reassigned)).first()[0] or 0.0


def _find_farthest_point(records: DataFrame, centroids: Centers) -> list[float] | None:
    """Return the point farthest from its nearest centroid, to seed an empty cluster.

    Return None if every point coincides with a centroid.
    """
    min_squared_distance = array_min(
        array(*(squared_distance(FACTOR_SCORES, centroid) for centroid in centroids))
    )
    candidates = records.withColumn("gap", min_squared_distance).where(
        col("gap") > _SQUARED_DISTANCE_EPSILON
    )
    point = (
        candidates.orderBy(desc("gap"), *FACTOR_SCORES).select(*FACTOR_SCORES).first()
    )
    return list(point) if point else None
