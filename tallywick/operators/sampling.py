"""Stratified Poisson sampling of a clustering.

A *clustering* has ``point_id``, ``features`` and ``cluster_no``. Points are sampled independently
with probability ``min(t / cluster size, 1)``, so each cluster yields about ``t`` points and
clusters of size at most ``t`` are kept in full. Sampling uses a hash of the id: the same seed gives
the same sample regardless of partitioning, and a larger ``t`` gives a superset.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, least, lit

from tallywick.arguments import require_positive
from tallywick.functions.draws import DEFAULT_SEED, hashed_draw
from tallywick.plans.side_tables import SideTable

RandomDrawFn = Callable[[str, int], Column]


def compute_cluster_sizes(clustering: DataFrame) -> DataFrame:
    """Return ``(cluster_no, cluster_size)`` for each cluster."""
    return clustering.groupBy("cluster_no").agg(count("*").alias("cluster_size"))


def compute_cluster_shares(clustering: DataFrame) -> DataFrame:
    """Return ``(cluster_no, cluster_size, point_share)``; the shares sum to 1."""
    sizes = compute_cluster_sizes(clustering)
    n_points = sizes.agg(F.sum("cluster_size")).scalar()
    return sizes.withColumn("point_share", col("cluster_size") / n_points)


def with_cluster_size(
    clustering: DataFrame, sizes: SideTable | None = None
) -> DataFrame:
    """Add ``cluster_size``. Pass ``sizes`` to reuse the result of :func:`compute_cluster_sizes`."""
    sizes = sizes or SideTable(compute_cluster_sizes(clustering))
    return sizes.join_to(clustering.drop("cluster_size"), "cluster_no", "cluster_size")


def inclusion_probability(t: float | Column) -> Column:
    """Return a row's probability of being sampled, based on its ``cluster_size``."""
    return least(lit(t) / col("cluster_size"), lit(1.0))


def with_inclusion_probability(
    clustering: DataFrame, t: float, sizes: SideTable | None = None
) -> DataFrame:
    """Add ``cluster_size`` and ``p``, each point's inclusion probability."""
    require_positive(t=t)
    return with_cluster_size(clustering, sizes).withColumn(
        "p", inclusion_probability(t)
    )


def mark_sample(
    clustering: DataFrame,
    t: float,
    seed: int = DEFAULT_SEED,
    *,
    draw: RandomDrawFn = hashed_draw,
    sizes: SideTable | None = None,
) -> DataFrame:
    """Add ``cluster_size``, ``p`` and a boolean ``sampled`` flag to each point."""
    with_probability = with_inclusion_probability(clustering, t, sizes)
    return with_probability.withColumn("sampled", draw("point_id", seed) <= col("p"))


def stratified_sample(
    clustering: DataFrame,
    t: float,
    seed: int = DEFAULT_SEED,
    *,
    draw: RandomDrawFn = hashed_draw,
) -> DataFrame:
    """Return the sampled points, with their ``cluster_size`` and ``p``."""
    return mark_sample(clustering, t, seed, draw=draw).filter("sampled").drop("sampled")


def mark_samples(
    clustering: DataFrame, t_values: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per point and distinct ``t``, adding ``cluster_size`` and ``sampled``."""
    require_positive(t=min(t_values))
    return (
        with_cluster_size(clustering)
        .withColumn("t", explode(lit(sorted(set(t_values)))))
        .withColumn(
            "sampled", hashed_draw("point_id", seed) <= inclusion_probability(col("t"))
        )
    )


def compute_sample_cluster_sizes(
    clustering: DataFrame, t_values: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the expected and actual sample size per ``t`` and cluster, including zero counts."""
    return (
        mark_samples(clustering, t_values, seed)
        .groupBy("t", "cluster_no", "cluster_size")
        .agg(
            least("t", "cluster_size").alias("expected_size"),
            count_if("sampled").alias("sample_size"),
        )
    )
