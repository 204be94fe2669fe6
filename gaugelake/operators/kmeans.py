"""K-means clustering from given initial assignments, which Spark ML's DataFrame API lacks.

Each iteration reduces the within-cluster sum of squares, so the result is never worse than the
initial clustering and needs no random seed. An iteration is one aggregation with a row per cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Point = Sequence[float]

# Stop iterating once at most this fraction of the points would be reassigned.
CONVERGENCE_THRESHOLD = 0.002


def refine_clusters(
    points: DataFrame, features: Sequence[str], initial_cluster: Column, k: int
) -> Column:
    """Run k-means from ``initial_cluster`` and return an expression for each point's cluster ID.

    Cluster IDs start at 0. There are ``k`` clusters, or one per distinct point if that is fewer.
    ``points`` is scanned on every iteration, so it should be materialized.
    """
    centroids = [
        row.centre
        for row in _compute_cluster_stats(
            points, features, initial_cluster, initial_cluster
        )
    ]
    if not centroids:
        return initial_cluster
    current_cluster = initial_cluster
    can_converge = False
    while True:
        next_cluster = _nearest_centroid(features, centroids)
        stats = _compute_cluster_stats(points, features, next_cluster, current_cluster)
        num_reassigned, num_points = (
            sum(row[metric] for row in stats) for metric in ("moved", "size")
        )
        if can_converge and num_reassigned <= CONVERGENCE_THRESHOLD * num_points:
            return current_cluster
        all_centroids_used = len(stats) == len(centroids)
        new_centroid = (
            _pick_new_centroid(points, features, next_cluster, stats)
            if len(stats) < k
            else None
        )
        centroids = [row.centre for row in stats] + (
            [new_centroid] if new_centroid else []
        )
        current_cluster = next_cluster
        can_converge = all_centroids_used and not new_centroid


def _compute_cluster_stats(
    points: DataFrame,
    features: Sequence[str],
    cluster: Column,
    previous_cluster: Column,
) -> list[Row]:
    """Return each cluster's centroid, size, reassigned point count and whether its points differ."""
    has_variance = F.greatest(
        F.lit(False), *(F.min(name) < F.max(name) for name in features)
    )
    stats_df = (
        points.withColumns({"cluster": cluster, "previous": previous_cluster})
        .groupBy("cluster")
        .agg(
            F.array(*map(F.avg, features)).alias("centre"),
            F.count("*").alias("size"),
            F.count_if(F.col("cluster") != F.col("previous")).alias("moved"),
            has_variance.alias("is_varied"),
        )
    )
    return sorted(stats_df.collect())


def _pick_new_centroid(
    points: DataFrame, features: Sequence[str], cluster: Column, stats: list[Row]
) -> Point | None:
    """Return the point farthest from its centroid in the largest splittable cluster, if any."""
    splittable = [row for row in stats if row.is_varied]
    if not splittable:
        return None
    largest = max(splittable, key=lambda row: row.size)
    distance = F.expr(_squared_distance_sql(features, largest.centre))
    farthest = F.max(F.struct(distance, F.array(*features).alias("point")))
    return points.where(cluster == largest.cluster).agg(farthest["point"]).first()[0]


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    distances = F.array(
        *(F.expr(_squared_distance_sql(features, centroid)) for centroid in centroids)
    )
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def _squared_distance_sql(features: Sequence[str], centroid: Point) -> str:
    return " + ".join(
        f"pow({name} - ({value!r}D), 2)" for name, value in zip(features, centroid)
    )
