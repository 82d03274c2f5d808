"""Column expressions for numbers, scores and vectors."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exists,
    expr,
    hypot,
    lit,
    rint,
    transform,
    try_divide,
    when,
    zip_with,
)

# Treat scores equal to nine decimal places as ties, so summation order cannot affect ranking.
TIE_SCALE = 1e9
# Shifts the rounding boundary off short decimals, where floating-point error would break ties.
TIE_EPSILON = 1e-4


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    # Spark orders NaN above infinity, so one comparison excludes both.
    return when(F.abs(value) < math.inf, value)


def tie_key(score: Column | str) -> Column:
    """Round a score to the precision used for ranking."""
    score = col(score) if isinstance(score, str) else score
    return rint(score * TIE_SCALE + TIE_EPSILON) / TIE_SCALE


def rescale(value: Column, low: float | None, high: float | None) -> Column:
    """Min-max scale ``[low, high]`` to [0, 1]. With equal bounds, non-null values become 0."""
    if low == high:
        return when(value.isNotNull(), 0.0)
    return (value - low) / (high - low)


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal in a single JVM call, regardless of its length."""
    return expr(
        f"CAST(array({', '.join(str(int(value)) for value in values)}) AS array<bigint>)"
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays, or null if either is null."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def is_nonzero(vector: Column | str) -> Column:
    """Check whether a vector has at least one non-zero element."""
    return exists(vector, lambda x: x != 0)


def unit_vector(vector: Column | str) -> Column:
    """L2-normalise a non-zero vector. ``hypot`` prevents underflow on very small elements."""
    return aggregate(
        vector,
        lit(0.0),
        lambda norm, x: hypot(norm, x),
        lambda norm: transform(vector, lambda x: try_divide(x, norm)),
    )
