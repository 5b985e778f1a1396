"""Brute-force reference implementations and helpers for building small test DataFrames."""

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallywick.plans.side_tables import create_local_df
from tallywick.sources.tables import DIMENSIONS


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_valid_rows(data_dir: str, table: str) -> list[dict]:
    """Read points with complete, finite coordinates and, in labeled tables, a non-null label."""
    return [
        row
        for row in read_table_rows(data_dir, table)
        if len(row["features"] or []) == DIMENSIONS[table]
        and all(x is not None and math.isfinite(x) for x in row["features"])
        and row.get("cluster_no", 0) is not None
    ]


def extract_column(rows: Sequence, name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def create_clustering_df(
    spark: SparkSession, points, labels=None, sampled_ids=None
) -> DataFrame:
    """Create a DataFrame of points with IDs starting at 0. Scalars become 1-D points."""
    labels = [0] * len(points) if labels is None else list(labels)
    rows = [
        (
            i,
            np.atleast_1d(point).tolist(),
            label,
            sampled_ids is None or i in sampled_ids,
        )
        for i, (point, label) in enumerate(zip(points, labels))
    ]
    schema = "point_id long, features array<double>, cluster_no int, sampled boolean"
    return create_local_df(spark, rows, schema)


def split_words(line: str) -> list[str]:
    tokens = line.split(" ")
    while line and tokens and tokens[-1] == "":
        tokens.pop()
    return tokens


def count_words(lines: Sequence[str]) -> Counter:
    return Counter(word for line in lines for word in split_words(line))


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array([((points - other) ** 2).sum(axis=1) for other in others]).T


def nearest(points: np.ndarray, centers) -> tuple[np.ndarray, np.ndarray]:
    distances = squared_distances(points, np.array(centers))
    return distances.argmin(axis=1), distances.min(axis=1)


def scatter(points: np.ndarray, labels: np.ndarray | None = None) -> float:
    """Return the within-cluster sum of squared distances to the centroids."""
    clusters = (
        [points]
        if labels is None
        else [points[labels == label] for label in set(labels)]
    )
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def distance_sums(points, labels, sample_mask=None, power: int = 2) -> np.ndarray:
    """Sum ``distance ** power`` from each point to each cluster's sample, in label order."""
    clusters, cluster_indices = np.unique(labels, return_inverse=True)
    sums = np.zeros((len(clusters), len(points)))
    for i in range(len(points)) if sample_mask is None else np.flatnonzero(sample_mask):
        sums[cluster_indices[i]] += ((points - points[i]) ** 2).sum(axis=1) ** (
            power / 2
        )
    return sums.T


def compute_silhouette_scores(
    points, labels, sample_mask=None, t: float = math.inf
) -> tuple[np.ndarray, ...]:
    """Return each point's ``a``, ``b`` and silhouette score, using squared distances."""
    _, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    a, b = _own_and_nearest_other_distances(
        distance_sums(points, labels, sample_mask) / np.minimum(t, sizes),
        cluster_indices,
    )
    return a, b, (b - a) / np.maximum(a, b)


def silhouette(points, labels, sample_mask=None, t: float = math.inf) -> float | None:
    """Return the mean silhouette score, or ``None`` if any point's score is undefined."""
    with np.errstate(invalid="ignore"):
        mean = compute_silhouette_scores(points, labels, sample_mask, t)[2].mean()
    return None if np.isnan(mean) else mean


def compute_standard_silhouette_scores(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    _, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    intra_cluster_mean, b = _own_and_nearest_other_distances(
        distance_sums(points, labels, power=1) / sizes, cluster_indices
    )
    a = (
        intra_cluster_mean
        * sizes[cluster_indices]
        / np.maximum(sizes[cluster_indices] - 1, 1)
    )
    return np.where(sizes[cluster_indices] > 1, (b - a) / np.maximum(a, b), 0.0)


def assert_converged(
    points: np.ndarray, centers, k: int, slack: float = 0.02
) -> np.ndarray:
    """Assert k non-empty clusters with centers close to their centroids, and return the labels."""
    labels, distances = nearest(points, centers)
    assert len(centers) == len(set(labels)) == k
    assert scatter(points, labels) >= (1 - slack) * distances.sum() - 1e-9
    return labels


def assert_cluster_stats_match(
    points: np.ndarray, clusters: Sequence, centers=None
) -> None:
    """Check each row's ``cluster_size`` and ``cost``. Rows must be sorted by ``cluster_no``."""
    labels, distances = nearest(
        points, extract_column(clusters, "center") if centers is None else centers
    )
    assert extract_column(clusters, "cluster_no").tolist() == list(range(len(clusters)))
    assert (
        extract_column(clusters, "cluster_size").tolist()
        == np.bincount(labels).tolist()
    )
    assert extract_column(clusters, "cost") == pytest.approx(
        np.bincount(labels, distances), abs=1e-9
    )


def _own_and_nearest_other_distances(
    distances: np.ndarray, cluster_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_own_cluster = np.arange(distances.shape[1]) == cluster_indices[:, None]
    return distances[is_own_cluster], np.where(is_own_cluster, np.inf, distances).min(
        axis=1
    )
