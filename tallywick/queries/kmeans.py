"""K-means queries over the stored tables.

Queries that write take an ``output`` path, defaulting to a new one under the checkpoint directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywick.kmeans import by_group, fitting, mllib, segments, selection, sweep
from tallywick.plans.workspace import new_scratch_path
from tallywick.queries.inputs import (
    centers,
    load_clustering,
    load_documents,
    load_valid_points,
    load_valid_reviews,
)
from tallywick.sources.tables import DIMENSIONS
from tallywick.sources.writers import write_table


def kmeans_fit(
    spark: SparkSession, data_dir: str, k: int = 9, output: str | None = None
) -> DataFrame:
    """Fit k-means on ``feature_points``, write the centers and return the saved table."""
    centers_df = fitting.kmeans_fit(
        load_valid_points(spark, data_dir, "feature_points"), k
    )
    return write_table(
        centers_df.coalesce(1), output or new_scratch_path(spark, "centers")
    )


def kmeans_fit_mllib(spark: SparkSession, data_dir: str, k: int = 9) -> DataFrame:
    """Fit MLlib k-means on ``feature_points`` and return the centers."""
    return mllib.kmeans_fit_mllib(
        load_valid_points(spark, data_dir, "feature_points"), k
    )


def kmeans_fit_on_sample(
    spark: SparkSession, data_dir: str, k: int = 9, sample_size: int = 2000
) -> DataFrame:
    """Fit k-means on a uniform sample of ``feature_points`` and evaluate it on all points."""
    return fitting.kmeans_fit_on_sample(
        load_valid_points(spark, data_dir, "feature_points"), k, sample_size
    )


def kmeans_standardized(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster ``wide_points`` with standardized features so each has equal weight."""
    return fitting.kmeans_standardized(
        load_valid_points(spark, data_dir, "wide_points"), k
    )


def kmeans_from_given_centers(
    spark: SparkSession, data_dir: str, set_name: str = "current", iterations: int = 3
) -> DataFrame:
    """Fit k-means on ``feature_points``, initialized from a stored center set."""
    return fitting.kmeans_from_given_centers(
        load_valid_points(spark, data_dir, "feature_points"),
        centers(spark, data_dir, set_name),
        iterations,
    )


def kmeans_convergence_trace(
    spark: SparkSession, data_dir: str, set_name: str = "coarse"
) -> DataFrame:
    """Report per-iteration convergence on ``feature_points`` to help choose an iteration limit."""
    return fitting.kmeans_convergence_trace(
        load_valid_points(spark, data_dir, "feature_points"),
        centers(spark, data_dir, set_name),
    )


def kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    k_values: Sequence[int] = range(8, 13),
    sample_budget: int = 4000,
) -> DataFrame:
    """Compute the cost and approximate silhouette score for each k on ``feature_points``."""
    return sweep.kmeans_sweep(
        load_valid_points(spark, data_dir, "feature_points"), k_values, sample_budget
    )


def kmeans_sweep_resume(
    spark: SparkSession,
    data_dir: str,
    sittings: Sequence[Sequence[int]] = (range(2, 4), range(2, 6)),
    iterations: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Run a resumable sweep on ``wide_points``, skipping k values that already have saved results.

    ``sittings`` lists the k values for each successive run.
    """
    output = output or new_scratch_path(spark, "sweep")
    points_df = load_valid_points(spark, data_dir, "wide_points")
    results = [
        selection.resumable_sweep(points_df, k_values, iterations, output)
        for k_values in sittings
    ]
    return results[-1].select("k", "cost", "silhouette")


def kmeans_best_k(
    spark: SparkSession,
    data_dir: str,
    k_values: Sequence[int] = range(8, 11),
    output: str | None = None,
) -> DataFrame:
    """Select k for ``feature_points`` by silhouette score and save its centers and assignments."""
    return selection.kmeans_best_k(
        load_valid_points(spark, data_dir, "feature_points"),
        k_values,
        output or new_scratch_path(spark, "best-k"),
    )


def kmeans_seed_stability(
    spark: SparkSession, data_dir: str, k: int = 5, seeds: Sequence[int] = (1, 2, 3, 4)
) -> DataFrame:
    """Measure the stability of k-means on ``wide_points`` across random seeds."""
    return selection.kmeans_seed_stability(
        load_valid_points(spark, data_dir, "wide_points"), k, seeds
    )


def kmeans_per_source(
    spark: SparkSession, data_dir: str, k: int = 3, iterations: int = 3
) -> DataFrame:
    """Fit a separate small k-means model for each ``source_id`` in ``feature_points``."""
    points_df = load_valid_points(spark, data_dir, "feature_points")
    dimension = DIMENSIONS["feature_points"]
    return by_group.kmeans_by_group(points_df, "source_id", dimension, k, iterations)


def kmeans_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between ``labeled_points`` labels and a new fit, and compare scores."""
    return selection.kmeans_label_agreement(load_clustering(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Segment the users in ``product_reviews`` by rating level, variability and frequency."""
    return segments.user_segments(load_valid_reviews(spark, data_dir), k)


def document_clusters(
    spark: SparkSession, data_dir: str, n_terms: int = 100, k: int = 5
) -> DataFrame:
    """Cluster the documents in ``text_lines`` using the most frequent terms as features."""
    return segments.document_clusters(
        load_documents(spark, data_dir), "line_id", n_terms, k
    )
