"""Ratios, percentages and rounding with the conventions of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` in doubles; null when ``whole`` is 0 or null."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def hours(minutes: Column | str) -> Column:
    """Minutes as fractional hours."""
    return _col(minutes).cast("double") / F.lit(60.0)


def half_even_1dp(x: Column | str) -> Column:
    """Round to one decimal, halves to even, on the scaled binary value (48.25 -> 48.2)."""
    return F.rint(_col(x) * F.lit(10.0)) / F.lit(10.0)
