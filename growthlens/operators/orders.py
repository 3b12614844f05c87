"""Order operators: running metrics, order gaps, cohorts, revenue and RFM.

Order-level running metrics are global prefix computations; they go through
:mod:`growthlens.operators.scan` so no window holds the whole table or the
whole history of a corporate account in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.operators.scan import _join_on, order_buckets, running_sum, trailing_mean


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id; rows repeating an id are copies, so any one is kept."""
    return orders.dropDuplicates(["order_id"])


def running_metrics(
    orders: DataFrame,
    order: str = "order_id",
    value: str = "amount",
    by: str = "user_id",
    trailing: int = 5,
    rows_per_bucket: int = 1 << 20,
) -> DataFrame:
    """Per order row: grand total, running total, running total per ``by`` and
    the mean of the ``trailing`` rows before it, all in ``order`` order.

    Running totals include every row with an order key up to this row's
    (copies of one order count together). NULL amounts are skipped.
    """
    base = order_buckets(orders.select(order, "order_date", by, value), order, "_b", rows_per_bucket)
    cum = running_sum(base, base, value, "cumulative_sum", [order], "_b", total_out="amount_total")
    cum = running_sum(cum, base, value, "cumulative_sum_by_user", [order], "_b", keys=[by])
    # Ties on the order key are broken by the other columns, so the rows before
    # a row depend only on row content (fully equal rows are interchangeable).
    avg = trailing_mean(cum, base, value, "last_5_orders_avg_amount", [order, value, by, "order_date"], "_b", trailing)
    return avg.select(
        order,
        "order_date",
        by,
        value,
        F.col("amount_total").cast("bigint").alias("amount_total"),
        F.col("cumulative_sum").cast("bigint").alias("cumulative_sum"),
        F.col("cumulative_sum_by_user").cast("bigint").alias("cumulative_sum_by_user"),
        "last_5_orders_avg_amount",
    )


def order_gaps(orders: DataFrame, bucket_days: int = 31) -> DataFrame:
    """Each order's position in its user's history and days since the previous order.

    A user's orders are ordered by (order_date, order_id). The scan runs per
    (user, date bucket) and carries counts and the last date across buckets,
    so a corporate account's history is spread over many tasks.
    """
    o = (
        distinct_orders(orders)
        .where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .select("order_id", "user_id", "order_date")
        .withColumn("_b", F.floor(F.datediff("order_date", F.lit(dt.date(1970, 1, 1))) / bucket_days))
    )
    w = Window.partitionBy("user_id", "_b").orderBy("order_date", "order_id")
    local = o.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.lag("order_date").over(w).alias("_prev"),
    )
    summary = o.groupBy("user_id", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.max("order_date").alias("_last")
    )
    sw = Window.partitionBy("user_id").orderBy("_b")
    carry = summary.select(
        "user_id",
        "_b",
        F.coalesce(
            F.sum("_n").over(sw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_carry_n"),
        F.lag("_last").over(sw).alias("_carry_last"),
    )
    joined = _join_on(local, carry, [], ["user_id", "_b"])
    prev = F.when(F.col("_rn") == 1, F.col("_carry_last")).otherwise(F.col("_prev"))
    return joined.select(
        "order_id",
        "user_id",
        "order_date",
        (F.col("_carry_n") + F.col("_rn")).cast("bigint").alias("order_number"),
        F.datediff("order_date", prev).alias("days_since_previous"),
    )


def cohort_retention_monthly(orders: DataFrame) -> DataFrame:
    """Share of each first-order month cohort ordering again k months later."""
    o = orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    months = o.select("user_id", F.trunc("order_date", "month").alias("m")).distinct()
    with_first = months.withColumn("cohort_month", F.min("m").over(Window.partitionBy("user_id")))
    cells = (
        with_first.select(
            "cohort_month",
            F.months_between("m", "cohort_month").cast("int").alias("month_offset"),
            "user_id",
        )
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("buyers"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.withColumn("cohort_size", size).select(
        "cohort_month",
        "month_offset",
        "buyers",
        "cohort_size",
        (F.col("buyers") / F.col("cohort_size")).alias("rate"),
    )


def cohort_value(orders: DataFrame) -> DataFrame:
    """Revenue of each first-order month cohort by months since then, and its running value per customer.

    The divisor is the whole cohort, so customers who stop ordering lower the
    value. Orders are summed per account and month first, which leaves an
    account no more rows than the calendar has months.
    """
    placed = distinct_orders(orders).where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    months = placed.groupBy("user_id", F.trunc("order_date", "month").alias("month")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue")
    )
    cells = (
        months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue"))
    )
    so_far = Window.partitionBy("cohort_month").orderBy("month_offset")
    return cells.select(
        "cohort_month",
        "month_offset",
        F.first("buyers").over(so_far).alias("cohort_size"),  # the whole cohort orders in its first month
        "revenue",
        F.sum("revenue").over(so_far).alias("cumulative_revenue"),
    ).withColumn("value_per_customer", F.col("cumulative_revenue") / F.col("cohort_size"))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per day with the running revenue to date.

    The running total is over one row per calendar day, which is bounded by
    the calendar, so a single ordered window is fine here.
    """
    o = distinct_orders(orders).where(F.col("order_date").isNotNull())
    daily = o.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue")
    )
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w))


def rfm(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency (days before ``as_of``), frequency and monetary value per user."""
    o = distinct_orders(orders).where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    per_user = o.groupBy("user_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary"),
    )
    return per_user.select(
        "user_id",
        "last_order_date",
        F.datediff(F.lit(as_of), "last_order_date").alias("recency_days"),
        "frequency",
        "monetary",
    )
