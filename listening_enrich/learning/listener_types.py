"""Cluster listeners into types by their audio feature profiles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.functions.sql_text import is_finite
from listening_enrich.schemas import UNIT_INTERVAL_FEATURES
from listening_enrich.storage.scratch import materialize_with_metrics

# Aggregate that is true if a group contains more than one distinct point.
_HAS_DISTINCT_POINTS_SQL = "min(xxhash64(point)) != max(xxhash64(point)) AS mixed"


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster the output of `build_audio_profiles` with k-means on the unit-interval features.

    Returns personID, `cluster` and the `distance` to the cluster centroid. No cluster is left empty
    if there are at least `num_clusters` distinct profiles.
    """
    valid_df = profiles.filter(" AND ".join(map(is_finite, UNIT_INTERVAL_FEATURES)))
    points, point_stats = materialize_with_metrics(
        valid_df.select("personID", F.array(*UNIT_INTERVAL_FEATURES).alias("point")),
        F.expr(_HAS_DISTINCT_POINTS_SQL),
    )
    if not point_stats["mixed"]:
        return points.selectExpr("personID", "0 AS cluster", "0D AS distance")
    vectors = points.select(array_to_vector(F.col("point")).alias("features"))
    centroids = (
        KMeans(k=num_clusters, maxIter=100, seed=seed).fit(vectors).clusterCenters()
    )
    distances = [
        f"({_distance_sql(f'{x}D' for x in centroid)}, {n} AS n)"
        for n, centroid in enumerate(centroids)
    ]
    assignments = points.selectExpr(
        "*", f"array_min(array({', '.join(distances)})).n AS cluster"
    )
    while True:
        assignments, cluster_stats = materialize_with_metrics(
            _with_centroid_distance(assignments),
            F.expr("collect_set(cluster) AS used"),
            F.expr("max(IF(mixed, struct(distance, point), NULL)).point AS outlier"),
        )
        empty_clusters = set(range(num_clusters)) - set(cluster_stats["used"])
        if not empty_clusters or cluster_stats["outlier"] is None:
            return assignments.select("personID", "cluster", "distance")
        # k-means can leave a cluster empty. Reseed it with the point farthest from its centroid.
        new_cluster = F.when(
            F.col("point") == F.lit(cluster_stats["outlier"]), min(empty_clusters)
        )
        assignments = assignments.withColumn(
            "cluster", new_cluster.otherwise(F.col("cluster"))
        )


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    centroid = ", ".join(f"avg(point[{i}])" for i in range(len(UNIT_INTERVAL_FEATURES)))
    centroids = assignments.groupBy("cluster").agg(
        F.expr(f"array({centroid}) AS centre"), F.expr(_HAS_DISTINCT_POINTS_SQL)
    )
    distance = _distance_sql(f"centre[{i}]" for i in range(len(UNIT_INTERVAL_FEATURES)))
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of listeners.
    return assignments.join(F.broadcast(centroids), "cluster").selectExpr(
        "personID", "point", "cluster", "mixed", f"{distance} AS distance"
    )


def _distance_sql(centroid: Iterable[str]) -> str:
    """Return SQL for the Euclidean distance from `point` to a centroid given as SQL coordinates."""
    return f"sqrt({' + '.join(f'pow(point[{i}] - {x}, 2)' for i, x in enumerate(centroid))})"
