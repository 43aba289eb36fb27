"""Exact arithmetic on whole-unit amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale``
    decimals, computed exactly in integer arithmetic and returned as double.

    Rounding a floating or fixed-scale quotient rounds twice and can land on
    the wrong side of a half; here ``q = floor((2 * 10^scale * |n| + |d|) / (2 * |d|))``
    is the exact rounded magnitude.  A zero or NULL denominator gives NULL.
    """
    n = numerator.cast(_DEC)
    d = denominator.cast(_DEC)
    magnitude = (F.abs(n) * F.lit(2 * 10**scale).cast(_DEC) + F.abs(d)).cast(_DEC)
    divisor = (F.abs(d) * F.lit(2).cast(_DEC)).cast(_DEC)
    # magnitude - (magnitude mod divisor) is an exact multiple of divisor, so
    # the division below is exact and q is the floored quotient.
    q = ((magnitude - magnitude % divisor) / divisor).cast(_DEC)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    scaled = (q * sign).cast(_DEC) / F.lit(10**scale).cast(_DEC)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(scaled.cast("double"))


def digits_exceed(col: Column, digits: int) -> Column:
    """True when an integer has more than ``digits`` digits in its absolute value."""
    limit = F.lit(10**digits).cast("decimal(38,0)")
    c = col.cast("decimal(38,0)")
    return (c >= limit) | (c <= -limit)
