"""Daily series: forward fill, bounded fill, moving averages, gap completion.

Series are per store and ordered by date; rows equal in (store, date) are
copies and count once. Each store's window holds at most one row per
calendar day, so the per-key windows are bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import week_start


def dedup_reports(df: DataFrame, keys: Sequence[str] = ("store_id", "order_date")) -> DataFrame:
    """One row per key; copies are equal in every column, so any one is kept.

    Rows are dealt out by key first. A file of reports packs so tightly that one
    task may read millions, and almost all keys differ, so looking for copies
    before that would only fill the task's memory.
    """
    return df.repartition(*keys).dropDuplicates(list(keys))


def forward_fill(
    df: DataFrame,
    order: str = "order_date",
    value: str = "number_of_orders",
    by: Sequence[str] = ("store_id",),
    limit: int | None = None,
    out: str = "value",
) -> DataFrame:
    """Replace NULL with the latest earlier non-NULL value of the series.

    With ``limit`` only the ``limit`` rows just before are searched, so longer
    NULL runs stay visible. Leading NULLs stay; absent dates are not added.
    """
    w = Window.partitionBy(*by).orderBy(order)
    if limit is None:
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        frame = w.rowsBetween(-limit, Window.currentRow)
    return df.withColumn(out, F.last(value, ignorenulls=True).over(frame))


def moving_average(
    df: DataFrame,
    order: str = "order_date",
    value: str = "value",
    by: Sequence[str] = ("store_id",),
    rows: int = 3,
    out: str = "moving_avg",
) -> DataFrame:
    """Mean of the non-NULL values among this row and the ``rows - 1`` rows before."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumn(out, F.avg(value).over(w))


def fill_missing_dates(
    df: DataFrame,
    order: str = "order_date",
    value: str = "number_of_orders",
    by: str = "store_id",
) -> DataFrame:
    """Every calendar date from each store's first to last date, forward filled.

    Each report stands for the days up to the store's next one, so the days
    between are written out from it and never sorted or joined.
    """
    reports = dedup_reports(df.where(F.col(order).isNotNull()), [by, order])
    series = Window.partitionBy(by).orderBy(order)
    spans = reports.select(
        by,
        F.col(order).alias("_from"),
        F.coalesce(F.date_sub(F.lead(order).over(series), 1), order).alias("_to"),
        F.col(value).isNotNull().alias("_known"),
        F.last(value, ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_value"),
    )
    days = spans.select("*", F.explode(F.sequence("_from", "_to")).alias("_day"))
    return days.select(
        by, F.col("_day").alias(order), (F.col("_known") & (F.col("_day") == F.col("_from"))).alias("reported"), F.col("_value").alias("value")
    )


def weekly_totals(df: DataFrame) -> DataFrame:
    """Orders per store and Sunday week with the number of reported days."""
    reports = dedup_reports(df)
    return reports.groupBy("store_id", week_start("order_date").alias("week_start")).agg(
        F.sum("number_of_orders").alias("orders"),
        F.count("number_of_orders").alias("reported_days"),
        F.count(F.lit(1)).alias("rows"),
    )
