"""Argument validation that fails fast, before any Spark job starts."""

from numbers import Integral


def require_at_least(minimum: int, **values: int) -> None:
    """Raise ``ValueError`` unless every named value is an integer of at least ``minimum``."""
    for name, value in values.items():
        if not isinstance(value, Integral) or value < minimum:
            raise ValueError(
                f"{name} must be an integer of at least {minimum}, not {value!r}"
            )


def require_positive(**values: float) -> None:
    """Raise ``ValueError`` unless every named value is greater than zero."""
    for name, value in values.items():
        if not value > 0:
            raise ValueError(f"{name} must be above 0, not {value!r}")
