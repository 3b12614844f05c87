"""Ordered scans (running totals, trailing frames) that never put a whole
table or a whole hot key into one task.

Spark runs a window without ``PARTITION BY`` on a single partition, and a
window partitioned by a very active key on a single task. These helpers use a
two-level prefix scan instead (Blelloch, "Prefix Sums and Their
Applications", 1990):

1. every row gets a *bucket*, a non-decreasing function of its order key, so
   tied rows share a bucket;
2. the scan runs inside each ``(key, bucket)`` window partition;
3. a per-bucket summary is scanned (it has one row per key and bucket) and the
   carry of all earlier buckets is joined back.

Summaries are taken from the bucketed input (``base``), not from the frame that
earlier scans have added columns to, so several scans over one table do not
repeat each other's work. The plan is the same for tables of every size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_buckets(df: DataFrame, order: str, out: str = "_bucket", rows_per_bucket: int = 1 << 20) -> DataFrame:
    """Add a bucket column: ranges of ``order`` holding about ``rows_per_bucket`` rows each, NULLs first.

    The boundaries come from an approximate quantile pass, so the bucket is a
    non-decreasing step function of ``order`` and equal values share a bucket.
    One number per bucket reaches the driver.
    """
    from pyspark.ml.feature import Bucketizer

    n = max(1, math.ceil(df.count() / rows_per_bucket))
    bounds = {float(q) for q in df.approxQuantile(order, [i / n for i in range(1, n + 1)], 0.25 / n)}
    value, raw = f"{out}_value", f"{out}_raw"
    cut = Bucketizer(splits=[-math.inf, *sorted(bounds or {0.0}), math.inf], inputCol=value, outputCol=raw, handleInvalid="keep")
    bucketed = cut.transform(df.withColumn(value, F.col(order).cast("double")))
    return bucketed.withColumn(out, F.when(F.col(order).isNull(), -1).otherwise(F.col(raw)).cast("int")).drop(value, raw)


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], exact: Sequence[str]) -> DataFrame:
    """Join ``right`` (a per-key summary) onto ``left``; ``keys`` match NULL to NULL."""
    renamed = right
    for c in [*keys, *exact]:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = [left[c] == renamed[f"_r_{c}"] for c in exact] + [
        left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys
    ]
    return left.join(renamed, cond, "inner").drop(*[f"_r_{c}" for c in [*keys, *exact]])


def running_sum(
    df: DataFrame,
    base: DataFrame,
    value: str,
    out: str,
    order: Sequence[str],
    bucket: str,
    keys: Sequence[str] = (),
    total_out: str | None = None,
) -> DataFrame:
    """Running sum of ``value`` per ``keys`` in ``order``, peers (equal order keys) included.

    NULL values are skipped; the result is NULL until the first non-NULL value.
    ``bucket`` must be a non-decreasing function of the leading order key.
    With ``total_out`` the sum over all rows of the key is added as well.
    """
    part = [*keys, bucket]
    local = df.withColumn("_local_sum", F.sum(value).over(Window.partitionBy(*part).orderBy(*order)))
    summary = base.groupBy(*part).agg(F.sum(value).alias("_bucket_sum"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [*part, F.sum("_bucket_sum").over(earlier).alias("_carry_sum")]
    if total_out:
        carry_cols.append(F.sum("_bucket_sum").over(Window.partitionBy(*keys)).alias(total_out))
    joined = _join_on(local, summary.select(*carry_cols), keys, [bucket])
    total = F.coalesce(
        F.col("_carry_sum") + F.col("_local_sum"), F.col("_carry_sum"), F.col("_local_sum")
    )
    return joined.withColumn(out, total).drop("_local_sum", "_carry_sum")


def trailing_mean(
    df: DataFrame, base: DataFrame, value: str, out: str, order: Sequence[str], bucket: str, k: int
) -> DataFrame:
    """Mean of non-NULL ``value`` over the ``k`` rows just before each row in ``order``
    (the row itself excluded); NULL when there is none.

    Rows that agree in all of ``order`` should be equal, or which of them comes
    first is left open. The first ``k`` rows of a bucket also look at the last rows before it:
    each bucket's last ``k`` values are passed on to the buckets that follow.
    """
    inside = Window.partitionBy(bucket).orderBy(*order)
    frame = inside.rowsBetween(-k, -1)
    local = df.select("*", F.row_number().over(inside).alias("_place"), F.sum(value).over(frame).alias("_sum"), F.count(value).over(frame).alias("_n"))
    from_end = F.row_number().over(Window.partitionBy(bucket).orderBy(*(F.desc(c) for c in order)))
    last = base.withColumn("_from_end", from_end).where(F.col("_from_end") <= k)
    tails = last.groupBy(bucket).agg(
        F.array_sort(F.collect_list(F.struct((-F.col("_from_end")).alias("at"), F.col(value).alias("value"))))["value"].alias("_tail")
    )
    earlier = F.flatten(F.collect_list("_tail").over(Window.orderBy(bucket).rowsBetween(-k, -1)))
    joined = _join_on(local, tails.select(bucket, earlier.alias("_earlier")), [], [bucket])
    missing = F.greatest(F.lit(0), k + 1 - F.col("_place"))
    before = F.slice("_earlier", F.greatest(F.lit(1), F.size("_earlier") - missing + 1), missing)
    known = F.filter(before, lambda v: v.isNotNull())
    total = F.coalesce("_sum", F.lit(0)) + F.aggregate(known, F.lit(0).cast("double"), lambda s, v: s + v)
    return joined.withColumn(out, F.try_divide(total, F.col("_n") + F.size(known))).drop("_place", "_sum", "_n", "_earlier")


def with_grand_total(df: DataFrame, value: str, out: str, buckets: int = 64) -> DataFrame:
    """Add the sum of ``value`` over the whole table to every row.

    Rows are spread over ``buckets`` hash buckets; the per-bucket sums (at most
    ``buckets`` rows) are totalled and broadcast back, so neither a
    single-partition window nor a cross join is needed.
    """
    d = df.withColumn("_gb", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)))
    sums = d.groupBy("_gb").agg(F.sum(value).alias("_s"))
    total = sums.select("_gb", F.sum("_s").over(Window.partitionBy()).alias(out))
    return d.join(F.broadcast(total), "_gb").drop("_gb")
