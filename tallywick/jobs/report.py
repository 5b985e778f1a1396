"""The report type returned by jobs."""

import posixpath
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallywick.sources.folders import Folder
from tallywick.sources.line_counts import LineCounts


@dataclass(frozen=True)
class Report:
    """A job's ``result`` DataFrame and a ``lines`` callable that renders it as text.

    Jobs that can skip input lines record how many in ``line_counts``.
    """

    result: DataFrame
    lines: Callable[[], Iterable[str]]
    line_counts: LineCounts | None = None

    def save(self, path: str) -> None:
        """Write the report lines to a new file on any file system that Spark can access."""
        directory, file_name = posixpath.split(path)
        Folder(self.result.sparkSession, directory or ".").write_lines(
            file_name, self.lines()
        )


def format_value(value: float | None) -> str:
    """Format a metric for a report, rendering ``None`` as ``NaN``."""
    return "NaN" if value is None else str(value)
