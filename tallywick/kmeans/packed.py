"""Points cached as dense blocks, for iterative algorithms that scan them many times."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tallywick.functions.kernels import valid_points
from tallywick.plans.partitioning import task_group_key
from tallywick.plans.ranking import get_top_per_group
from tallywick.timing import Stopwatch

# Takes a block's point matrix and a 64-bit hash of each point id; returns one array per model.
BlockFunction = Callable[[np.ndarray, np.ndarray], list[np.ndarray]]
ModelFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Partial results totaling more values than this are reduced with a shuffle before collection.
MAX_COLLECTED_VALUES = 1_000_000

_BLOCK_SCHEMA = (
    "n_points long, dimension long, keys binary, nonzero binary, coordinates binary"
)
_BLOCK_DTYPES = (np.uint64, np.uint8, np.float64)


class PackedPoints:
    """``(point_id, features)`` rows, cached on the executors as one row per Arrow batch.

    Converting rows to Arrow costs several times as much as a k-means iteration, so it is done once.
    Lineage is preserved, so lost blocks are recomputed. Use this as a context manager, which
    unpersists the cache on exit. Blocks that are mostly zeros are stored in sparse form and
    converted to dense only while in use.
    """

    def __init__(self, points: DataFrame):
        keyed = points.select(
            xxhash64("point_id"), col("features").cast("array<double>")
        )
        self._blocks = keyed.mapInArrow(_pack, _BLOCK_SCHEMA)

    def __enter__(self) -> PackedPoints:
        self._blocks.persist()
        try:
            self.n_points, self.dimension, self._n_tasks = self._fill_cache()
        except BaseException:
            self._blocks.unpersist()
            raise
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def sum(self, statistics: BlockFunction) -> list[np.ndarray]:
        """Sum the fixed-shape arrays returned by ``statistics`` over all blocks in one pass."""
        zeros = statistics(*self._empty_block())
        offsets = np.cumsum([0, *(array.size for array in zeros)])
        n_values = int(offsets[-1])
        if self.n_points == 0 or n_values == 0:
            return zeros

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(n_values)
            for block in _unpack(batches):
                total += np.concatenate(statistics(*block), axis=None)
            if total.any():
                yield pa.record_batch({"slot": np.arange(n_values), "value": total})

        partial_sums = self._blocks.mapInArrow(sum_partition, "slot long, value double")
        if self._n_tasks * n_values > MAX_COLLECTED_VALUES:
            partial_sums = partial_sums.groupBy("slot").agg(
                F.sum("value").alias("value")
            )
        sums = partial_sums.toArrow()
        total = np.bincount(sums["slot"].to_numpy(), sums["value"].to_numpy(), n_values)
        return [
            part.reshape(zero.shape)
            for part, zero in zip(np.split(total, offsets[1:]), zeros)
        ]

    def timed_sum(
        self, model_fns: Sequence[ModelFunction]
    ) -> tuple[list[np.ndarray], list[float]]:
        """Return each model's :meth:`sum` and elapsed seconds from a single shared pass.

        Tasks time each model separately, and the pass's wall time is allocated proportionally.
        """

        def compute_timed_stats(
            points: np.ndarray, keys: np.ndarray
        ) -> list[np.ndarray]:
            results, seconds = [], np.zeros(len(model_fns))
            for model, statistics in enumerate(model_fns):
                with Stopwatch() as model_timer:
                    results.append(statistics(points, keys))
                seconds[model] = model_timer.seconds
            return [*results, seconds]

        with Stopwatch() as pass_timer:
            *sums, model_seconds = self.sum(compute_timed_stats)
        return (
            sums,
            (pass_timer.seconds * model_seconds / (model_seconds.sum() or 1)).tolist(),
        )

    def lowest(self, priority_fn: BlockFunction, n: int) -> list[np.ndarray]:
        """Return each model's ``n`` points with the lowest priority values, excluding ``+inf``."""
        dimension = self.dimension
        n_models = len(priority_fn(*self._empty_block()))

        def select_partition_top_n(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_n = [(np.empty(0), np.empty((0, dimension)))] * n_models
            for points, keys in _unpack(batches):
                for model, priority in enumerate(priority_fn(points, keys)):
                    pairs = zip(
                        top_n[model], _select_lowest_priority(priority, points, n)
                    )
                    top_n[model] = _select_lowest_priority(
                        *map(np.concatenate, pairs), n
                    )
            for model, (priority, points) in enumerate(top_n):
                if len(points):
                    model_ids = np.full(len(points), model)
                    yield pa.record_batch(
                        {
                            "model": model_ids,
                            "priority": priority,
                            "point": list(points),
                        }
                    )

        candidates = self._blocks.mapInArrow(
            select_partition_top_n, "model long, priority double, point array<double>"
        )
        if self._n_tasks * n_models * n * dimension > MAX_COLLECTED_VALUES:
            candidates = candidates.withColumn("neighbourhood", task_group_key())
            for group_cols in (["model", "neighbourhood"], ["model"]):
                candidates = get_top_per_group(
                    candidates, n, group_cols, ["priority", "point"]
                )
        points_by_model = [[] for _ in range(n_models)]
        for row in sorted(candidates.collect()):
            points_by_model[row.model].append(row.point)
        return [np.reshape(points[:n], (-1, dimension)) for points in points_by_model]

    def _fill_cache(self) -> tuple[int, int, int]:
        shapes = (
            self._blocks.withColumn("task", spark_partition_id())
            .groupBy("dimension")
            .agg(
                F.sum("n_points").alias("n_points"),
                (F.max("task") + 1).alias("n_tasks"),
            )
            .select("n_points", "dimension", "n_tasks")
            .take(2)
        )
        if len(shapes) > 1:
            raise ValueError("points must have the same number of coordinates")
        return shapes[0] if shapes else (0, 1, 0)

    def _empty_block(self) -> tuple[np.ndarray, np.ndarray]:
        return np.empty((0, self.dimension)), np.empty(0, np.uint64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        keys, vectors = batch.columns
        is_valid, points = valid_points(vectors, len(vectors[0].as_py() or [0]))
        if not is_valid.all():
            raise ValueError(
                "points must have the same number of coordinates, all finite"
            )
        nonzero = points != 0
        is_sparse = nonzero.mean() < 0.5
        yield pa.record_batch(
            {
                "n_points": [len(points)],
                "dimension": [points.shape[1]],
                "keys": [keys.to_numpy().tobytes()],
                "nonzero": [np.packbits(nonzero).tobytes() if is_sparse else b""],
                "coordinates": [(points[nonzero] if is_sparse else points).tobytes()],
            }
        )


def _unpack(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for block in zip(batch["keys"], batch["nonzero"], batch["coordinates"]):
            keys, nonzero, values = map(
                np.frombuffer, (field.as_buffer() for field in block), _BLOCK_DTYPES
            )
            yield _to_dense(
                nonzero, values, (len(keys), batch["dimension"][0].as_py())
            ), keys


def _to_dense(
    nonzero: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    if not len(nonzero):
        return values.reshape(shape)
    points = np.zeros(shape)
    points[np.unpackbits(nonzero, count=points.size).view(bool).reshape(shape)] = values
    return points


def _select_lowest_priority(
    priority: np.ndarray, points: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.flatnonzero(priority < np.inf)
    if len(indices) > n:
        indices = indices[np.argpartition(priority[indices], n)[:n]]
    return priority[indices], points[indices]
