"""Model selection across values of k, random initializations or stored sets of centers."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from tallywick.arguments import require_at_least
from tallywick.functions.draws import DEFAULT_SEED
from tallywick.kmeans import lloyd
from tallywick.kmeans.fitting import fit_to_dataframe, first_points, fit_models
from tallywick.kmeans.lloyd import KMeansFit
from tallywick.kmeans.packed import PackedPoints
from tallywick.kmeans.scoring import exact_silhouettes
from tallywick.operators.assignment import assign_nearest_center
from tallywick.operators.silhouette import compute_exact_silhouette
from tallywick.plans.side_tables import SideTable, create_local_df
from tallywick.sources.versions import VersionedStore

_CANDIDATE_SCHEMA = "n_points bigint, centers array<array<double>>, cost double, silhouette double, is_best boolean"
_CENTER_SET_SCHEMA = (
    "set_name string, n_centers int, n_clusters int, cost double, silhouette double"
)
_AGREEMENT_SCHEMA = (
    "n_points bigint, k int, centers array<array<double>>, purity double,"
    " given_silhouette double, learned_silhouette double"
)


def kmeans_best_k(
    points: DataFrame,
    k_values: Sequence[int],
    path: str,
    max_iter: int = 20,
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.0,
) -> DataFrame:
    """Fit each k and flag the highest exact silhouette as ``is_best``; ties go to the smaller k.

    The best model's ``centers`` and every point's ``assignments`` are published together in a
    :class:`~tallywick.sources.versions.VersionedStore` at ``path``.
    """
    spark = points.sparkSession
    k_values = sorted(set(k_values))
    with PackedPoints(points) as packed:
        fits = fit_models(packed, k_values, max_iter, [seed], tolerance)
        scores = exact_silhouettes(packed, fits)
    best_idx = int(np.argmax([-np.inf if score is None else score for score in scores]))
    centers = fit_to_dataframe(spark, fits[best_idx])
    with VersionedStore(spark, path).new_version() as version:
        version.replace("centers", centers.coalesce(1))
        assignments = assign_nearest_center(points, centers)
        version.replace(
            "assignments", assignments.select("point_id", "cluster_no", "sq_distance")
        )
    return create_local_df(
        spark,
        _build_candidate_rows(k_values, fits, scores, best_idx),
        f"k int, {_CANDIDATE_SCHEMA}",
    )


def kmeans_seed_stability(
    points: DataFrame,
    k: int,
    seeds: Sequence[int],
    max_iter: int = 20,
    tolerance: float = 0.0,
) -> DataFrame:
    """Fit the same k once per seed and flag the lowest-cost run as ``is_best``."""
    with PackedPoints(points) as packed:
        fits = fit_models(packed, [k], max_iter, seeds, tolerance)
        scores = exact_silhouettes(packed, fits)
    best_idx = int(np.argmin([fit.cost for fit in fits]))
    rows = _build_candidate_rows(range(1, len(seeds) + 1), fits, scores, best_idx)
    return create_local_df(
        points.sparkSession, rows, f"run_no int, {_CANDIDATE_SCHEMA}"
    )


def resumable_sweep(
    points: DataFrame, k_values: Sequence[int], iterations: int, path: str
) -> DataFrame:
    """Return ``(k, cost, silhouette, centers)`` for each k, reusing results saved at ``path``.

    Each fit starts from the ``k`` points with the lowest ids and runs a fixed number of
    ``iterations``, so a resumed sweep matches an uninterrupted one. Only reuse a ``path`` with the
    same points and iteration count.
    """
    require_at_least(1, k=min(k_values))
    require_at_least(0, iterations=iterations)
    spark = points.sparkSession
    stores = {k: VersionedStore(spark, f"{path}/k{k}") for k in sorted(set(k_values))}
    pending_k_values = [k for k, store in stores.items() if store.latest() is None]
    if pending_k_values:
        initial_centers = first_points(points, max(pending_k_values))
        with PackedPoints(points) as packed:
            for k in pending_k_values:
                fit = lloyd.iterate(packed, initial_centers[:k], iterations)
                (score,) = exact_silhouettes(packed, [fit])
                result = create_local_df(
                    spark,
                    [(k, fit.cost, score, fit.centers.tolist())],
                    "k int, cost double, silhouette double, centers array<array<double>>",
                )
                with stores[k].new_version() as version:
                    version.replace("result", result)
    return reduce(
        DataFrame.unionByName, (store.read("result") for store in stores.values())
    )


def center_set_comparison(points: DataFrame, center_sets: DataFrame) -> DataFrame:
    """Return ``(set_name, n_centers, n_clusters, cost, silhouette)`` for each stored center set.

    ``n_clusters`` counts the non-empty clusters. The points are cached once. Sets are evaluated in
    batches small enough to send to the executors, and each batch shares two passes over the points.
    """
    centers = SideTable(center_sets.select("set_name", "cluster_no", "center"))
    rows = []
    with PackedPoints(points) as packed:
        for batch in _batch_center_sets(centers):
            fits = lloyd.evaluate_centers(packed, list(batch.values()))
            for name, fit, score in zip(batch, fits, exact_silhouettes(packed, fits)):
                rows.append(
                    (
                        name,
                        len(fit.centers),
                        np.count_nonzero(fit.sizes),
                        fit.cost,
                        score,
                    )
                )
    return create_local_df(points.sparkSession, rows, _CENTER_SET_SCHEMA)


def kmeans_label_agreement(
    clustering: DataFrame,
    max_iter: int = 20,
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.0,
) -> DataFrame:
    """Compare a clustering with a new k-means fit, where k is the number of distinct labels.

    Returns one row: ``(n_points, k, centers, purity, given_silhouette, learned_silhouette)``.
    ``purity`` is the fraction of points that have the most frequent label in their fitted cluster.
    """
    spark = clustering.sparkSession
    n_points, k, given_score = compute_exact_silhouette(clustering).first()
    with PackedPoints(clustering) as packed:
        (fit,) = fit_models(packed, [max(k, 1)], max_iter, [seed], tolerance)
        (learned_score,) = exact_silhouettes(packed, [fit])
    labeled_points = clustering.withColumnRenamed("cluster_no", "label")
    (purity,) = (
        assign_nearest_center(labeled_points, fit_to_dataframe(spark, fit))
        .groupBy("cluster_no", "label")
        .count()
        .groupBy("cluster_no")
        .agg(F.max("count").alias("n_agreeing"))
        .agg(try_divide(F.sum("n_agreeing"), lit(n_points)))
        .first()
    )
    row = (n_points, k, fit.centers.tolist(), purity, given_score, learned_score)
    return create_local_df(spark, [row], _AGREEMENT_SCHEMA)


def _build_candidate_rows(
    candidate_ids: Sequence[int],
    fits: list[KMeansFit],
    scores: list[float | None],
    best_idx: int,
) -> list[tuple]:
    return [
        (
            candidate_id,
            int(fit.sizes.sum()),
            fit.centers.tolist(),
            fit.cost,
            score,
            idx == best_idx,
        )
        for idx, (candidate_id, fit, score) in enumerate(
            zip(candidate_ids, fits, scores)
        )
    ]


def _batch_center_sets(centers: SideTable) -> Iterator[dict[str, np.ndarray]]:
    """Yield batches of center sets, keyed by name, with up to ``block_rows`` centers per batch.

    Sets are never split, so a set that exceeds the limit forms its own batch.
    """
    batch, n_centers = {}, 0
    for name, rows in groupby(
        centers.sorted_rows("set_name"), key=lambda row: row.set_name
    ):
        coordinates = np.array([row.center for row in sorted(rows)], dtype=float)
        if batch and n_centers + len(coordinates) > centers.block_rows:
            yield batch
            batch, n_centers = {}, 0
        batch[name] = coordinates
        n_centers += len(coordinates)
    if batch:
        yield batch
