"""Numeric guards: missing values are SQL NULL only, never NaN or infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c: Column) -> Column:
    """True for a finite number, false for NaN, ±infinity, null is null."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: Column) -> Column:
    """NaN and ±infinity become null; other values pass unchanged."""
    return F.when(is_finite(c), c)


def usable(c: Column) -> Column:
    """True only for a non-null finite value."""
    return F.coalesce(is_finite(c), F.lit(False))
