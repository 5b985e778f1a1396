"""Expressions on points, which are ``array<double>`` columns."""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_size,
    coalesce,
    expr,
    lit,
    zip_with,
)

# A longer unrolled sum exceeds the JVM's method size limit for compilation.
_MAX_UNROLLED_DIMENSION = 12


def is_valid_vector(vector: Column | str, dimension: int) -> Column:
    """Return whether the vector has exactly ``dimension`` coordinates, all finite; never null."""
    # array_contains is null if a coordinate is null, and array_max ranks NaN above infinity.
    all_finite = ~array_contains(vector, -math.inf) & (array_max(vector) < math.inf)
    return coalesce((array_size(vector) == dimension) & all_finite, lit(False))


def squared_distance(left: Column, right: Column, dimension: int) -> Column:
    """Return the squared Euclidean distance between two valid vectors."""
    if dimension > _MAX_UNROLLED_DIMENSION:
        squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return reduce(add, ((left[i] - right[i]) ** 2 for i in range(dimension)))


def mean_offset(vector_col: str, origin_col: str, dimension: int) -> Column:
    """Aggregate the element-wise mean difference between two columns of valid vectors."""
    mean_exprs = (
        f"avg({vector_col}[{i}] - {origin_col}[{i}])" for i in range(dimension)
    )
    return expr(f"array({', '.join(mean_exprs)})")
