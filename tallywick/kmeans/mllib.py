"""Wrapper around MLlib's k-means, for comparison with results from other jobs that use it."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tallywick.arguments import require_at_least
from tallywick.functions.draws import DEFAULT_SEED
from tallywick.operators.assignment import with_size_and_cost
from tallywick.plans.side_tables import create_local_df


def kmeans_fit_mllib(
    points: DataFrame, k: int, max_iter: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit k-means with MLlib's default initialization and tolerance.

    Returns ``(cluster_no, center, cluster_size, cost)``. Unlike
    :func:`tallywick.kmeans.fitting.kmeans_fit`, it may leave a cluster empty, and results are
    reproducible only with the same partitioning.
    """
    require_at_least(2, k=k)
    require_at_least(1, max_iter=max_iter)
    coordinates = []
    if not points.isEmpty():
        vectors = points.select(array_to_vector("features").alias("features"))
        model = KMeans(k=k, maxIter=max_iter, seed=seed).fit(vectors)
        coordinates = [center.tolist() for center in model.clusterCenters()]
    schema = "cluster_no int, center array<double>"
    centers = create_local_df(points.sparkSession, enumerate(coordinates), schema)
    return with_size_and_cost(centers, points)
