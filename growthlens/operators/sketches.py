"""Relative-error quantiles as a distributed log-bucket histogram.

Values are mapped to logarithmic buckets of ratio ``gamma = (1 + a) / (1 - a)``
(the DDSketch idea: Masson, Rim and Lee, VLDB 2019), counted with an ordinary
grouped aggregate, and each group's cumulative bucket counts locate the
bucket holding the q-quantile. Returning the bucket's centre gives a value
within relative error ``a`` of the exact quantile (the smallest value with at
least ``q * n`` values at or below it); zero is its own bucket and comes back
exactly. The per-group histogram has a few thousand buckets at most whatever
the data size, so no group's values are ever collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OFFSET = 1 << 20  # keeps bucket indexes of values below 1 positive


def _bucket_index(v: Column, gamma: float) -> Column:
    mag = F.ceil(F.log(F.abs(v)) / math.log(gamma)).cast("bigint") + _OFFSET
    return F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0).cast("bigint"))


def _bucket_value(b: Column, gamma: float) -> Column:
    mag = F.abs(b) - _OFFSET
    centre = 2 * F.pow(F.lit(gamma), mag) / (gamma + 1)
    return F.when(b > 0, centre).when(b < 0, -centre).otherwise(F.lit(0.0))


def relative_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    count_as: str,
    rel_error: float = 0.004,
) -> DataFrame:
    """Per group of ``by``: the exact row count and each named quantile of ``value``
    within relative error ``rel_error``. NULL values are ignored."""
    gamma = (1 + rel_error) / (1 - rel_error)
    hist = (
        df.where(F.col(value).isNotNull())
        .select(*by, _bucket_index(F.col(value), gamma).alias("_bk"))
        .groupBy(*by, "_bk")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*by).orderBy("_bk")
    cum = hist.select(
        *by,
        "_bk",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(*by)).alias("_n"),
    )
    aggs = [F.first("_n").alias(count_as)]
    for name, q in quantiles.items():
        # Smallest bucket whose cumulative count reaches q * n (integer test).
        scale = 1_000_000
        reached = F.col("_cum") * F.lit(scale) >= F.lit(round(q * scale)) * F.col("_n")
        aggs.append(F.min(F.when(reached, F.col("_bk"))).alias(f"_{name}_bk"))
    per = cum.groupBy(*by).agg(*aggs)
    return per.select(
        *by,
        F.col(count_as).cast("bigint").alias(count_as),
        *[_bucket_value(F.col(f"_{name}_bk"), gamma).alias(name) for name in quantiles],
    )


def approx_distinct(df: DataFrame, by: Sequence[str], value: str, out: str, precision: int = 14) -> DataFrame:
    """Per group of ``by`` (NULL groups included): estimated number of distinct non-NULL ``value``s.

    One HyperLogLog sketch of ``2**precision`` registers per group, merged from
    map-side sketches: a relative standard error of about ``0.83 / 2**(precision / 2)``
    (0.65 % by default), exact in practice for small groups.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, precision)).cast("double")
    return df.where(F.col(value).isNotNull()).groupBy(*by).agg(estimate.alias(out))


def daily_sketches(days: DataFrame, user: str = "user", day: str = "local_date", precision: int = 14) -> DataFrame:
    """``(day, sketch)``: one HyperLogLog sketch of the users of each day, of bounded size however many there are."""
    return days.groupBy(day).agg(F.hll_sketch_agg(user, precision).alias("sketch"))


def merged_sketches(*parts: DataFrame, day: str = "local_date") -> DataFrame:
    """One sketch per day from several tables of them; users that several hold count once."""
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy(day).agg(F.hll_union_agg("sketch").alias("sketch"))


def rolling_distinct(sketches: DataFrame, windows: Sequence[int], out: str, day: str = "local_date") -> DataFrame:
    """For each day and each number of days in ``windows``, the estimated distinct users of the days up to it.

    Reads the sketches only: one row per calendar day, so one ordered window is enough.
    """
    number = F.unix_date(day)
    estimates = [
        F.struct(
            F.lit(w).alias("window_days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(Window.orderBy(number).rangeBetween(1 - w, 0))).cast("double").alias(out),
        )
        for w in windows
    ]
    return sketches.select(day, F.array(*estimates).alias("found")).select(day, F.inline("found"))
