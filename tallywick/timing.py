"""Wall-clock timing for job reports."""

from __future__ import annotations

import time


class Stopwatch:
    """Context manager that measures the elapsed time of a ``with`` block."""

    seconds = 0.0

    def __enter__(self) -> Stopwatch:
        self._began = time.perf_counter()
        return self

    def __exit__(self, *exc_info) -> None:
        self.seconds = time.perf_counter() - self._began


def to_milliseconds(seconds: float) -> int:
    return round(1000 * seconds)
