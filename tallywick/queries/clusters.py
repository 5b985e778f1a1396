"""Sampling, silhouette and profiling queries for the clusters in ``labeled_points``.

``t`` is the expected number of sampled points per cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.draws import portable_draw
from tallywick.operators import plain_silhouette, profiles, sampling, silhouette
from tallywick.queries.inputs import (
    load_clustering,
    load_labeled_embeddings,
    load_valid_points,
)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's point count and share of all points."""
    return sampling.compute_cluster_shares(load_clustering(spark, data_dir))


def inclusion_probabilities(
    spark: SparkSession, data_dir: str, t: float = 20
) -> DataFrame:
    """Compute each point's sample inclusion probability."""
    probabilities_df = sampling.with_inclusion_probability(
        load_clustering(spark, data_dir), t
    )
    return probabilities_df.select("point_id", "cluster_no", "cluster_size", "p")


def stratified_sample(spark: SparkSession, data_dir: str, t: float = 100) -> DataFrame:
    """Draw a reproducible stratified sample of about ``t`` points per cluster."""
    sample_df = sampling.stratified_sample(load_clustering(spark, data_dir), t)
    return sample_df.select("point_id", "cluster_no", "features", "p")


def sample_cluster_sizes(
    spark: SparkSession, data_dir: str, t_values: Sequence[int] = (1, 100)
) -> DataFrame:
    """Compare expected and actual sample sizes to identify clusters with no sampled points."""
    return sampling.compute_sample_cluster_sizes(
        load_clustering(spark, data_dir), t_values
    )


def cluster_distance_sums(
    spark: SparkSession, data_dir: str, t: float = 20
) -> DataFrame:
    """Sum the squared distances from each point to each cluster's sampled points."""
    return silhouette.compute_cluster_distance_sums(
        sampling.mark_sample(load_clustering(spark, data_dir), t)
    )


def approx_silhouette_points(
    spark: SparkSession, data_dir: str, t: float = 20
) -> DataFrame:
    """Estimate each point's silhouette score from a small sample."""
    flagged_df = sampling.mark_sample(load_clustering(spark, data_dir), t)
    scored_df = silhouette.with_approx_silhouette(flagged_df, t)
    return scored_df.select("point_id", "cluster_no", "sampled", "a", "b", "silhouette")


def approx_silhouette(
    spark: SparkSession, data_dir: str, sample_budget: float = 3000
) -> DataFrame:
    """Estimate the overall silhouette score, splitting ``sample_budget`` evenly across clusters."""
    return silhouette.compute_approx_silhouette(
        load_clustering(spark, data_dir), sample_budget=sample_budget
    )


def exact_silhouette_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's exact silhouette score."""
    scored_df = silhouette.with_exact_silhouette(load_clustering(spark, data_dir))
    return scored_df.select("point_id", "cluster_no", "a", "b", "silhouette")


def exact_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact overall silhouette score."""
    return silhouette.compute_exact_silhouette(load_clustering(spark, data_dir))


def evaluate_clustering(
    spark: SparkSession, data_dir: str, t: float = 500
) -> DataFrame:
    """Estimate the overall silhouette score from a sample and compute that sample's exact score."""
    return silhouette.evaluate_clustering(load_clustering(spark, data_dir), t)


def evaluate_clustering_replay(
    spark: SparkSession, data_dir: str, t: float = 20
) -> DataFrame:
    """Compute the approximate overall and exact sample silhouette scores of labeled ``embeddings``.

    The sample is reproducible across query engines.
    """
    embeddings_df = load_labeled_embeddings(spark, data_dir)
    return silhouette.evaluate_clustering(embeddings_df, t, draw=portable_draw)


def silhouette_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's mean and minimum silhouette score to identify low-scoring clusters."""
    return silhouette.summarize_silhouette_by_cluster(
        exact_silhouette_points(spark, data_dir)
    )


def silhouette_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster score quantiles, as shown in a silhouette plot."""
    return silhouette.compute_silhouette_quantiles(
        exact_silhouette_points(spark, data_dir)
    )


def silhouette_sample_size_study(
    spark: SparkSession, data_dir: str, t_values: Sequence[int] = (20, 100, 500, 2500)
) -> DataFrame:
    """Measure the silhouette approximation error at several sample sizes."""
    return silhouette.evaluate_sample_sizes(load_clustering(spark, data_dir), t_values)


def approx_silhouette_plain_distance(
    spark: SparkSession, data_dir: str, t: int = 1000
) -> DataFrame:
    """Estimate each cluster's standard silhouette score (unsquared distances) from a sample."""
    return plain_silhouette.approx_plain_silhouette(load_clustering(spark, data_dir), t)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's size, centroid, standard deviations, sum of squares and radius."""
    return profiles.cluster_profiles(load_clustering(spark, data_dir))


def cluster_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's medoid (its most central data point)."""
    return profiles.cluster_representatives(load_clustering(spark, data_dir))


def cluster_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cluster distances to identify overlapping clusters."""
    return profiles.cluster_distance_matrix(load_clustering(spark, data_dir))


def relabel_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest cluster for points that are unlabeled or closer to another cluster."""
    return profiles.relabel_suggestions(
        load_valid_points(spark, data_dir, "labeled_points")
    )
