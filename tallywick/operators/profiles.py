"""Profile the clusters of a given clustering and find misassigned points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, sqrt, transform

from tallywick.functions.numeric import round_for_comparison
from tallywick.operators.assignment import center_targets
from tallywick.operators.moments import (
    cluster_moments,
    mean_distance_targets,
    with_centroid_distance,
)
from tallywick.operators.nearest import distances_to_all, with_nearest
from tallywick.plans.ranking import get_top_per_group
from tallywick.plans.side_tables import SideTable


def cluster_profiles(clustering: DataFrame) -> DataFrame:
    """Return ``(cluster_no, cluster_size, centroid, spread, scatter, radius)`` for each cluster.

    ``spread`` is the population standard deviation of each coordinate, ``scatter`` the sum of
    squared distances to the centroid and ``radius`` the maximum Euclidean distance to it.
    """
    moments = SideTable(cluster_moments(clustering))
    radii = (
        with_centroid_distance(clustering, moments)
        .groupBy("cluster_no")
        .agg(sqrt(F.max("centroid_sq_distance")).alias("radius"))
    )
    stddev = transform("variance", lambda variance: sqrt(variance)).alias("spread")
    return moments.frame.join(radii, "cluster_no").select(
        "cluster_no", "cluster_size", "centroid", stddev, "scatter", "radius"
    )


def cluster_representatives(clustering: DataFrame) -> DataFrame:
    """Return each cluster's medoid: the member with the lowest mean squared distance to its points.

    Ties are broken by the lowest ``point_id``.
    """
    distances = with_centroid_distance(
        clustering, SideTable(cluster_moments(clustering))
    )
    mean_distance = col("centroid_sq_distance") + col("scatter") / col("cluster_size")
    members = distances.select(
        "cluster_no", "point_id", "features", mean_distance.alias("mean_sq_distance")
    )
    order = [round_for_comparison("mean_sq_distance"), "point_id"]
    return get_top_per_group(members, 1, ["cluster_no"], order).drop("rank_no")


def cluster_distance_matrix(clustering: DataFrame) -> DataFrame:
    """Return the mean squared point distance and squared centroid distance for each cluster pair.

    The former equals the latter plus each cluster's mean scatter, so points aren't cross joined.
    """
    moments = SideTable(cluster_moments(clustering)).frame
    mean_scatter = col("scatter") / col("cluster_size")
    clusters = moments.withColumns({"features": col("centroid"), "own": mean_scatter})
    others = moments.select(
        col("cluster_no").alias("other_cluster_no"), mean_scatter.alias("other")
    )
    centroids = center_targets(
        moments.select("cluster_no", col("centroid").alias("center"))
    )
    return (
        distances_to_all(clusters, centroids, keep=["cluster_no", "own"])
        .join(others, "other_cluster_no")
        .select(
            "cluster_no",
            "other_cluster_no",
            (col("distance") + (col("own") + col("other"))).alias("mean_sq_distance"),
            col("distance").alias("centroid_sq_distance"),
        )
    )


def relabel_suggestions(points: DataFrame, min_gain: float = 1e-6) -> DataFrame:
    """Suggest a cluster for points that are unlabeled or closer to another cluster than their own.

    Distances are mean squared distances to a cluster's points under the given labels. A labeled
    point is included if another cluster is closer by more than ``min_gain``.
    """
    moments = SideTable(cluster_moments(points.filter(isnotnull("cluster_no"))))
    nearest = with_nearest(
        points, {"nearest": mean_distance_targets(moments)}, own="cluster_no"
    )
    suggestions = nearest.select(
        "point_id",
        "cluster_no",
        "nearest.own_distance",
        col("nearest.cluster_no").alias("suggested_cluster_no"),
        col("nearest.distance").alias("suggested_distance"),
    )
    gain = coalesce("own_distance", lit(float("inf"))) - col("suggested_distance")
    return suggestions.filter(gain > min_gain)
