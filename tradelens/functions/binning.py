"""Equal-width histogram bins.

Bins run from the smallest to the largest value; a flat range is widened by
0.5 on each side. The lower edge is inclusive and the last bin also takes the
maximum, so every value falls in exactly one bin.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def widened_bounds(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Bounds widened by 0.5 each way when the range is flat."""
    flat = lo == hi
    return (F.when(flat, lo - 0.5).otherwise(lo),
            F.when(flat, hi + 0.5).otherwise(hi))


def bin_index(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """0-based bin of ``value`` for ``bins`` equal bins over [lo, hi].

    The index is found from the bin edges themselves, ``lo + k * width``, so
    a value on an edge lands in the same bin as the edge table says.
    """
    width = (hi - lo) / F.lit(bins)
    guess = F.floor((value - lo) / width).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    start = lo + guess * width
    end = F.when(guess == bins - 1, hi).otherwise(lo + (guess + 1) * width)
    fixed = (F.when(value < start, guess - 1)
             .when((value >= end) & (guess < bins - 1), guess + 1)
             .otherwise(guess))
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))


def bin_start(index: Column, lo: Column, hi: Column, bins: int) -> Column:
    return lo + index * ((hi - lo) / F.lit(bins))


def bin_end(index: Column, lo: Column, hi: Column, bins: int) -> Column:
    return F.when(index == bins - 1, hi).otherwise(
        lo + (index + 1) * ((hi - lo) / F.lit(bins)))
