"""Run several jobs and report how many input lines each one skipped."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallywick.jobs.report import Report
from tallywick.plans.side_tables import create_local_df
from tallywick.sources.line_counts import LineCounts, NoValidLinesError

_LINE_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in LineCounts._fields)


def count_skipped_lines_by_run(
    spark: SparkSession, runs: Mapping[tuple[str, str], Callable[..., Report]]
) -> DataFrame:
    """Return one row of line counts per run, keyed by ``job`` and ``table_name``.

    Every run is called with ``require_usable=True``. A run with no valid lines is marked
    ``failed`` and doesn't stop the others.
    """
    rows = []
    for run_key, run in runs.items():
        try:
            rows.append((*run_key, *run(require_usable=True).line_counts, False))
        except NoValidLinesError as error:
            rows.append((*run_key, *error.counts, True))
    return create_local_df(
        spark,
        rows,
        f"job string, table_name string, {_LINE_COUNTS_SCHEMA}, failed boolean",
    )
