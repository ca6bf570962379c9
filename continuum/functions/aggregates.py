"""Aggregate expressions.

``exact_mean`` averages the part of each value that a decimal holds exactly as decimals, and
what is left as doubles.  For values of ordinary size nothing is left, so equal
multisets of values always give the same mean however partial sums are combined, and rankings
break such ties by their declared tie rules instead of by floating-point noise.  Values
beyond the decimal range count in full.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL = "decimal(38,12)"
# Leaves room for a hundred billion values of this size in one sum.
EXACT_LIMIT = 1e15


def exact_part(value: Column) -> Column:
    """The part of a value that is added as a decimal; zero for values too large for it."""
    small = F.when(F.abs(value) < EXACT_LIMIT, value).when(value.isNotNull(), 0.0)
    return small.cast(EXACT_DECIMAL)


def rest_part(value: Column) -> Column:
    """What ``exact_part`` leaves out: zero, or digits below its scale, or the whole of a large value."""
    return value - exact_part(value).cast("double")


def exact_mean(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(exact_part(col)).cast("double") + F.avg(rest_part(col))
