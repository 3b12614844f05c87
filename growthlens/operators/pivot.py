"""Pivot reports over an explicit list of values.

Each listed value becomes one conditional aggregate in a single grouping,
which plans one shuffle with map-side combining, keeps groups that match no
listed value, and lets the caller choose what non-matching rows contribute
(``otherwise``): NULL to leave them out, or 0 to let them take part.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def pivot(
    df: DataFrame,
    index: str,
    column: str,
    values: Sequence[Any],
    names: Sequence[str],
    value: Column,
    agg: str = "sum",
    otherwise: Any = None,
) -> DataFrame:
    """One row per ``index`` value, one column per listed ``column`` value.

    Cell ``names[i]`` aggregates, over the group's rows, ``value`` where
    ``column == values[i]`` and ``otherwise`` elsewhere.
    """
    fn = _AGGS[agg]
    cells = []
    for v, name in zip(values, names, strict=True):
        hit = F.col(column) == F.lit(v)
        expr = F.when(hit, value) if otherwise is None else F.when(hit, value).otherwise(F.lit(otherwise))
        cells.append(fn(expr).cast("bigint").alias(name))
    return df.groupBy(index).agg(*cells)


def date_column_name(d) -> str:
    """Column name of a date cell: ``d_`` and the date with underscores."""
    return "d_" + d.isoformat().replace("-", "_")
