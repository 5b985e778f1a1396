"""Fit a range of k values, score each by its sampled silhouette, and time each phase."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallywick.functions.draws import DEFAULT_SEED
from tallywick.kmeans.fitting import fit_models
from tallywick.kmeans.lloyd import KMeansFit
from tallywick.kmeans.packed import PackedPoints
from tallywick.kmeans.scoring import sampled_silhouettes
from tallywick.plans.side_tables import create_local_df
from tallywick.timing import Stopwatch


@dataclass(frozen=True)
class ScoredFit:
    k: int
    fit: KMeansFit
    silhouette: float | None
    silhouette_seconds: float


@dataclass(frozen=True)
class TimedSweep:
    """Sweep results and timings. Time in shared passes is allocated by each k's measured work."""

    n_points: int
    reading_seconds: float
    models: list[ScoredFit]


def timed_sweep(
    points: DataFrame,
    k_values: Sequence[int],
    sample_budget: float,
    max_iter: int = 20,
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.0,
    *,
    b_cap: float | None = None,
) -> TimedSweep:
    """Read the points, then fit and score each k, timing each phase.

    Silhouette scores use a sample of about ``sample_budget / k`` points per cluster.
    """
    with ExitStack() as stack:
        with Stopwatch() as read_timer:
            packed = stack.enter_context(PackedPoints(points))
        fits = fit_models(packed, k_values, max_iter, [seed], tolerance)
        sample_sizes = [sample_budget / k for k in k_values]
        scores, seconds = sampled_silhouettes(packed, fits, sample_sizes, seed, b_cap)
    models = map(ScoredFit, k_values, fits, scores, seconds)
    return TimedSweep(packed.n_points, read_timer.seconds, list(models))


def kmeans_sweep(
    points: DataFrame,
    k_values: Sequence[int],
    sample_budget: float,
    max_iter: int = 20,
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.0,
) -> DataFrame:
    """Run :func:`timed_sweep` and return ``(k, cost, silhouette)`` for each k."""
    sweep = timed_sweep(points, k_values, sample_budget, max_iter, seed, tolerance)
    rows = [(model.k, model.fit.cost, model.silhouette) for model in sweep.models]
    return create_local_df(
        points.sparkSession, rows, "k int, cost double, silhouette double"
    )
