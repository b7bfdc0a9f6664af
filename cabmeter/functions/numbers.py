"""Numeric checks and arithmetic with NULL rather than errors on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_non_negative(value: Column | str) -> Column:
    """True when a double is >= 0 and finite; false for NULL, NaN, infinity and negatives.

    Spark orders NaN above every number, including infinity, so ``< inf`` also
    rejects NaN. The result is never NULL.
    """
    c = _col(value)
    return F.coalesce((c >= F.lit(0.0)) & (c < F.lit(float("inf"))), F.lit(False))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def outside_band(value: Column | str, lower: Column | float, upper: Column | float) -> Column:
    """True when value is strictly below ``lower`` or strictly above ``upper``; never NULL."""
    v = _col(value)
    lo = lower if isinstance(lower, Column) else F.lit(float(lower))
    hi = upper if isinstance(upper, Column) else F.lit(float(upper))
    return F.coalesce((v < lo) | (v > hi), F.lit(False))


def whole_number(value: Column | str) -> Column:
    """A numeric raw count as integer, NULL kept; ``1.0`` becomes 1."""
    return _col(value).cast("double").try_cast("int")
