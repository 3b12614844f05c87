"""The next event of some kind after each event of a key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.time import MICROS_PER_HOUR


def with_following(
    rows: DataFrame,
    by: Sequence[str],
    t: str,
    marks: Mapping[str, tuple[Column, int]],
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """``rows`` with one more column for each of ``marks``: the time of the next row that the mark holds for.

    A mark is a condition and the least distance in time: 0 takes rows of the
    same time (the row itself too), 1 only later ones. Rows are ordered within
    time buckets, and the first marked time of every bucket is carried back to
    the buckets before it, so a key with very many rows spreads over tasks.
    The columns ``by`` and ``t`` hold no NULLs.
    """
    placed = rows.withColumn("_bucket", F.floor(F.col(t) / bucket_micros))
    latest_first = Window.partitionBy(*by, "_bucket").orderBy(F.desc(t))
    marked = {name: F.when(condition, F.col(t)) for name, (condition, _) in marks.items()}
    inside = placed.select("*", *[
        F.min(marked[name]).over(latest_first.rangeBetween(Window.unboundedPreceding, -least)).alias(name)
        for name, (_, least) in marks.items()
    ])
    firsts = placed.groupBy(*by, "_bucket").agg(*[F.min(time).alias(name) for name, time in marked.items()])
    later_buckets = Window.partitionBy(*by).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carried = firsts.select(*by, "_bucket", *[F.min(name).over(later_buckets).alias(f"_later_{name}") for name in marks])
    return inside.join(carried, [*by, "_bucket"]).select(
        *rows.columns, *[F.coalesce(name, f"_later_{name}").alias(name) for name in marks]
    )
