"""Exact arithmetic for ratings and means.

Ratings are one-decimal numbers held in doubles; sums and means of doubles
drift (three 3.2s average to 3.2000000000000006), which flips threshold tests.
Ratings are therefore handled as whole thousandths and means are compared by
cross-multiplying integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousandths(rating: Column) -> Column:
    """A rating as a whole number of thousandths (exact for up to three decimals)."""
    return F.round(rating * F.lit(1000)).cast("long")


def round_half_away(numerator: Column, denominator: Column, scale_hundredths: bool = True) -> Column:
    """numerator / denominator rounded half away from zero to two decimals, computed on integers.

    Both inputs are longs; the result is a double equal to the correctly
    rounded two-decimal value.
    """
    numerator, denominator = numerator.cast("long"), denominator.cast("long")
    num = numerator * F.lit(100) if scale_hundredths else numerator
    twice = F.abs(num) * F.lit(2) + F.abs(denominator)
    width = F.abs(denominator) * F.lit(2)
    # Integer division without a floating-point step: the dividend is made an
    # exact multiple of the divisor first.
    hundredths = ((twice - F.pmod(twice, width)) / width).cast("long")
    sign = F.when((num < 0) != (denominator < 0), F.lit(-1)).otherwise(F.lit(1))
    return (hundredths * sign) / F.lit(100.0)
