"""Arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(a: Column, b: Column) -> Column:
    """Floating division that is NULL for a NULL or zero divisor."""
    return F.when(b != 0, a.cast("double") / b.cast("double"))
