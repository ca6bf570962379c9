"""Calendar helpers for monthly series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(year: Column, month: Column) -> Column:
    """First day of (year, month); null when the month is outside 1..12 or a part is null."""
    valid = month.between(1, 12) & year.between(1, 9999)
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def months_apart(later: Column, earlier: Column) -> Column:
    """Whole months from ``earlier`` to ``later`` (both first-of-month dates)."""
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")
