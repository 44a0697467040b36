"""Rounding, and the handling of NaN and infinity.

Spark orders NaN above every number, so ``price > 0`` alone is true for it. In price data NaN
means "missing", which these helpers handle explicitly.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, isnull, lit, nanvl, rint, when


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a Column."""
    return col(value) if isinstance(value, str) else value


def round_half_even(value: Column | str, decimals: int = 2) -> Column:
    """Scale, round to the nearest integer with ties to even, and scale back.

    This matches NumPy and pandas. Spark's ``round`` and ``bround`` use the decimal string of a
    double instead and differ on values such as 1.015. Adding zero normalises -0.0 to 0.0.
    """
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale + 0.0


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def is_missing(value: Column | str) -> Column:
    """True for null and NaN."""
    return isnull(value) | isnan(value)


def is_positive(value: Column | str) -> Column:
    """True for positive numbers, including infinity."""
    return (as_column(value) > 0) & ~isnan(value)


def is_finite_positive(value: Column | str) -> Column:
    """True for finite positive numbers. Both comparisons support predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    value = as_column(value).cast("double")
    return when(F.abs(value) < math.inf, value)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def sum_or_zero(count: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(count), lit(0))
