"""Compute point-to-cluster distances as a narrow transformation, without shuffling the points.

Clusters are passed as bounded blocks of :class:`~tallywick.functions.kernels.DistanceTargets`.
Normally there is one block, serialized in the task closure. Additional blocks are broadcast, and
each batch of points is compared with each block in turn, so any number of clusters takes one pass.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from tallywick.functions.kernels import (
    NO_TARGET,
    DistanceTargets,
    row_slices,
    valid_points,
)
from tallywick.plans.evaluation import with_columns_no_pushdown

_COMPARISON_TYPE = "struct<own_distance: double, distance: double, cluster_no: int>"


class _DistributedTargets:
    """Target blocks distributed to tasks. The driver holds only two in memory at a time."""

    def __init__(self, spark: SparkSession, blocks: Iterable[DistanceTargets]):
        blocks = iter(blocks)
        self.first = next(blocks, None)
        self._others = [
            spark.sparkContext.broadcast(cloudpickle.dumps(block)) for block in blocks
        ]

    def __iter__(self) -> Iterator[DistanceTargets]:
        if self.first:
            yield self.first
        for broadcast_block in self._others:
            yield cloudpickle.loads(broadcast_block.value)


def with_nearest(
    points: DataFrame,
    targets: Mapping[str, Iterable[DistanceTargets]],
    own: str | None = None,
) -> DataFrame:
    """Add a struct column for each named set of targets.

    Its ``cluster_no`` and ``distance`` describe the nearest target, with ties broken by the lowest
    label. If ``own`` names a label column, that cluster is excluded from the search and its
    distance is returned as ``own_distance``. Fields are null where there is no such target or the
    point's ``features`` are invalid.
    """
    own_label = (col(own) if own else lit(None)).cast("int")
    distributed = {
        name: _DistributedTargets(points.sparkSession, blocks)
        for name, blocks in targets.items()
    }
    comparisons = {
        name: _compare_to_targets(blocks, own_label)
        for name, blocks in distributed.items()
    }
    return with_columns_no_pushdown(points, comparisons)


def distances_to_all(
    points: DataFrame, targets: Iterable[DistanceTargets], keep: Sequence[str]
) -> DataFrame:
    """Return ``(*keep, other_cluster_no, distance)`` for every valid point and every target."""
    projected = points.select(*keep, col("features").cast("array<double>"))
    schema = (
        projected.schema[:-1]
        .add("other_cluster_no", "integer")
        .add("distance", "double")
    )
    blocks = _DistributedTargets(points.sparkSession, targets)
    return projected.mapInArrow(partial(_list_distances, blocks), schema)


def _compare_to_targets(blocks: _DistributedTargets, own_label: Column) -> Column:
    if blocks.first is None:
        return lit(None).cast(_COMPARISON_TYPE)

    @arrow_udf(_COMPARISON_TYPE)
    def compare_with_clusters(features: pa.Array, labels: pa.Array) -> pa.Array:
        valid, points = valid_points(features, blocks.first.dimension)
        result = _find_nearest_across_blocks(
            blocks, points, labels.to_numpy(zero_copy_only=False)[valid]
        )
        return (
            result
            if valid.all()
            else result.take(pa.array(valid.cumsum() - 1, mask=~valid))
        )

    return compare_with_clusters(col("features").cast("array<double>"), own_label)


def _find_nearest_across_blocks(
    blocks: _DistributedTargets, points: np.ndarray, labels: np.ndarray
) -> pa.Array:
    (own_distance, min_distance), nearest_label = np.zeros((2, len(points))), np.zeros(
        len(points), np.int32
    )
    has_own, has_other = np.zeros((2, len(points)), bool)
    for targets in blocks:
        own_index = targets.index_of(labels)
        np.copyto(
            own_distance,
            targets.distance_to(points, own_index),
            where=own_index != NO_TARGET,
        )
        has_own |= own_index != NO_TARGET

        other_index = targets.nearest(points, excluded=own_index)
        distance = targets.distance_to(points, other_index)
        label = targets.labels[other_index]
        is_nearer = (
            ~has_other
            | (distance < min_distance)
            | ((distance == min_distance) & (label < nearest_label))
        )
        is_nearer &= other_index != NO_TARGET
        np.copyto(min_distance, distance, where=is_nearer)
        np.copyto(nearest_label, label, where=is_nearer)
        has_other |= is_nearer
    fields = [
        (own_distance, has_own),
        (min_distance, has_other),
        (nearest_label, has_other),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(values, mask=~has_value) for values, has_value in fields],
        names=["own_distance", "distance", "cluster_no"],
    )


def _list_distances(
    blocks: _DistributedTargets, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for targets in blocks:
            labels = targets.labels.astype(np.int32)
            valid, points = valid_points(batch["features"], targets.dimension)
            passthrough = batch.drop_columns("features")
            row_indices = np.flatnonzero(valid)
            for rows in row_slices(len(points), len(labels)):
                distances = targets.all_distances(points[rows])
                yield (
                    passthrough.take(row_indices[rows].repeat(len(labels)))
                    .append_column(
                        "other_cluster_no", pa.array(np.tile(labels, len(distances)))
                    )
                    .append_column("distance", pa.array(distances.ravel()))
                )
