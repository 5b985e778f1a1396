"""Compute approximate and sampled silhouette scores from files of labeled points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, count, format_string, isnull

from tallywick.arguments import require_at_least, require_positive
from tallywick.functions.draws import DEFAULT_SEED
from tallywick.jobs.report import Report, format_value
from tallywick.operators.silhouette import REPORT_B_CAP, cached_sample, mean_score
from tallywick.plans.side_tables import create_local_df
from tallywick.plans.workspace import cached
from tallywick.sources.line_counts import LineCounter
from tallywick.sources.line_ids import with_position_ids
from tallywick.sources.readers import read_labeled_points
from tallywick.timing import Stopwatch, to_milliseconds

_RESULT_SCHEMA = "n_points bigint, sample_size bigint, approx_silh_full double, exact_silh_sample double"


def evaluate_clustering_files(
    spark: SparkSession,
    path: str,
    k: int,
    t: float,
    *,
    dimension: int | None = None,
    strict: bool = False,
    require_usable: bool = False,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Score ``x1,...,xd,label`` lines at ``path`` using one sample of ``t`` points per cluster.

    Lines with a label outside 0 to ``k - 1`` are treated as malformed. The sample's exact score
    is undefined if any cluster has no sampled points.
    """
    require_at_least(1, k=k)
    require_positive(t=t)
    counter = LineCounter()
    points = read_labeled_points(
        spark,
        path,
        dimension,
        n_labels=None if strict else k,
        strict=strict,
        counter=counter,
        ids=with_position_ids,
    )
    with (
        cached(_assert_labels_in_range(points, k) if strict else points) as cached_df,
        cached_sample(cached_df, t, seed, REPORT_B_CAP) as sample,
    ):
        with Stopwatch() as approx_timer:
            n_points, approx_score = _count_and_mean(sample.approximate_scores())
        with Stopwatch() as exact_timer:
            sample_size, exact_score = _count_and_mean(sample.exact_scores_of_sample())
    if sample.misses_a_cluster():
        exact_score = None
    lines = [
        f"Value of approxSilhFull = {format_value(approx_score)}",
        f"Time to compute approxSilhFull = {to_milliseconds(approx_timer.seconds)} ms",
        f"Value of exactSilhSample = {format_value(exact_score)}",
        f"Time to compute exactSilhSample = {to_milliseconds(exact_timer.seconds)} ms",
    ]
    result = create_local_df(
        spark, [(n_points, sample_size, approx_score, exact_score)], _RESULT_SCHEMA
    )
    return Report(result, lambda: lines, counter.counts(require_usable))


def _assert_labels_in_range(points: DataFrame, k: int) -> DataFrame:
    error_message = format_string(f"label %d is outside 0 to {k - 1}", "cluster_no")
    return points.filter(
        isnull(assert_true(col("cluster_no").between(0, k - 1), error_message))
    )


def _count_and_mean(scores_df: DataFrame) -> tuple[int, float | None]:
    return scores_df.agg(count("*"), mean_score()).first()
