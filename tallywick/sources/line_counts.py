"""Metrics on skipped lines by error type, observed while a job reads its input."""

from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

ERROR_TYPES = ("empty", "wrong_field_count", "bad_number", "bad_label")


class LineCounts(NamedTuple):
    """Line counts by parse result. A skipped line is counted under its first error type."""

    n_lines: int
    n_used: int
    n_skipped: int
    n_empty: int
    n_wrong_field_count: int
    n_bad_number: int
    n_bad_label: int

    def __str__(self) -> str:
        counts = (
            (getattr(self, f"n_{error}"), error.replace("_", " "))
            for error in ERROR_TYPES
        )
        reasons = "".join(f"; {reason}: {count}" for count, reason in counts if count)
        return f"Skipped {self.n_skipped} of {self.n_lines} lines{reasons}"


class NoValidLinesError(ValueError):
    """Raised when a non-empty input has no valid lines."""

    def __init__(self, counts: LineCounts):
        super().__init__(counts)
        self.counts = counts


class LineCounter:
    """Counts the lines read by the first action on an observed DataFrame."""

    def __init__(self):
        self._observation = Observation()
        self._parsed: DataFrame | None = None

    def watch(self, parsed: DataFrame) -> DataFrame:
        self._parsed = parsed
        return parsed.observe(self._observation, *_line_count_columns())

    def counts(self, require_usable: bool = False) -> LineCounts:
        """Return the line counts once the first action has completed.

        With ``require_usable``, raise if a non-empty input has no valid lines.

        Spark prunes a stage that produced no rows from the plan, along with its observed metrics.
        The input is rescanned only in that case.
        """
        try:
            observed = tuple(self._observation.get.values())
        except Py4JJavaError:
            observed = ()
        counts = LineCounts(
            *(
                observed
                if any(observed)
                else self._parsed.agg(*_line_count_columns()).first()
            )
        )
        if require_usable and counts.n_lines and not counts.n_used:
            raise NoValidLinesError(counts)
        return counts


def _line_count_columns() -> list[Column]:
    error = col("fault")
    conditions = [
        lit(True),
        isnull(error),
        isnotnull(error),
        *(error == name for name in ERROR_TYPES),
    ]
    return [
        count_if(condition).alias(name)
        for condition, name in zip(conditions, LineCounts._fields)
    ]
