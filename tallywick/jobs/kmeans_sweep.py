"""Fit k-means to files of points for a range of k and report each sampled silhouette score."""

from pyspark.sql import SparkSession

from tallywick.arguments import require_at_least
from tallywick.functions.draws import DEFAULT_SEED
from tallywick.jobs.report import Report, format_value
from tallywick.kmeans.sweep import timed_sweep
from tallywick.operators.silhouette import REPORT_B_CAP
from tallywick.plans.side_tables import create_local_df
from tallywick.sources.line_counts import LineCounter
from tallywick.sources.line_ids import with_position_ids
from tallywick.sources.readers import read_points
from tallywick.timing import to_milliseconds

_RESULT_SCHEMA = (
    "k int, n_points bigint, centers array<array<double>>, silhouette double"
)


def sweep_point_files(
    spark: SparkSession,
    path: str,
    k_start: int,
    n_values: int,
    max_iter: int,
    sample_budget: int,
    min_partitions: int,
    *,
    dimension: int | None = None,
    drop_last: bool = True,
    strict: bool = False,
    require_usable: bool = False,
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.0,
) -> Report:
    """Cluster the space-separated points at ``path`` for ``n_values`` values of k from ``k_start``.

    Each model is scored against a sample with an expected ``sample_budget / k`` points per cluster.
    The last field of each line is ignored unless ``drop_last`` is false.
    """
    require_at_least(
        1,
        k_start=k_start,
        n_values=n_values,
        max_iter=max_iter,
        sample_budget=sample_budget,
        min_partitions=min_partitions,
    )
    counter = LineCounter()
    points = read_points(
        spark,
        path,
        dimension,
        drop_last=drop_last,
        strict=strict,
        counter=counter,
        ids=with_position_ids,
        min_partitions=min_partitions,
    )
    k_values = range(k_start, k_start + n_values)
    sweep = timed_sweep(
        points, k_values, sample_budget, max_iter, seed, tolerance, b_cap=REPORT_B_CAP
    )

    lines = [f"Time for input reading = {to_milliseconds(sweep.reading_seconds)}", ""]
    for model in sweep.models:
        lines += [
            f"Number of clusters k = {model.k}",
            f"Silhouette coefficient = {format_value(model.silhouette)}",
            f"Time for clustering = {to_milliseconds(model.fit.seconds)}",
            f"Time for silhouette computation = {to_milliseconds(model.silhouette_seconds)}",
            "",
        ]
    rows = [
        (m.k, sweep.n_points, m.fit.centers.tolist(), m.silhouette)
        for m in sweep.models
    ]
    return Report(
        create_local_df(spark, rows, _RESULT_SCHEMA),
        lambda: lines,
        counter.counts(require_usable),
    )
