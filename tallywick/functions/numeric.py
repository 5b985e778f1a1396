"""Numeric and timestamp column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    hour,
    lit,
    minute,
    nullif,
    second,
    unix_date,
    when,
)

COMPARED_DECIMALS = 6


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def round_for_comparison(value: Column | str) -> Column:
    """Round a value for ranking so that floating-point noise cannot break a tie."""
    return F.round(value, COMPARED_DECIMALS)


def null_if_any_null(value: Column | str, aggregate: Column) -> Column:
    """Return ``aggregate``, or null if any ``value`` in the group is null."""
    return when(count(value) == count("*"), aggregate)


def safe_int_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, or null if the divisor is 0."""
    return call_function("div", dividend, nullif(divisor, lit(0)))


def epoch_seconds(utc_time: Column) -> Column:
    """Convert a naive UTC timestamp to whole epoch seconds, regardless of session time zone."""
    days = unix_date(utc_time.cast("date")).cast("long")
    return ((days * 24 + hour(utc_time)) * 60 + minute(utc_time)) * 60 + second(
        utc_time
    )
