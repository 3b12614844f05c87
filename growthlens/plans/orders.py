"""Order reports: pivots, running metrics, gaps, cohorts, revenue, RFM, quantiles, segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.operators import orders as O
from growthlens.operators.pivot import date_column_name, pivot
from growthlens.operators.segments import rfm_segments
from growthlens.operators.sketches import relative_quantiles
from growthlens.functions import month_key
from growthlens.sources import read_table

# Accounts shown as columns of the date-by-user pivot.
PIVOT_USERS = (1000000042, 1000000007, 10000000000)
# Dates shown as columns of the user-by-date pivots.
PIVOT_DATES = tuple(dt.date(2023, 5, d) for d in range(1, 6))
RFM_AS_OF = dt.date(2023, 6, 30)

_DATE_COLS = ", ".join(
    "{agg}(CASE WHEN order_date = DATE '" + d.isoformat() + "' THEN {val} ELSE {other} END) AS "
    + date_column_name(d)
    for d in PIVOT_DATES
)


def _date_pivot_sql(agg: str, val: str, other: str) -> str:
    cols = _DATE_COLS.format(agg=agg, val=val, other=other)
    casts = ", ".join(f"CAST({date_column_name(d)} AS BIGINT) AS {date_column_name(d)}" for d in PIVOT_DATES)
    return f"SELECT user_id, {casts} FROM (SELECT user_id, {cols} FROM food_orders GROUP BY user_id)"


PIVOT_SUM_SQL = """
SELECT order_date,
  CAST(sum(CASE WHEN user_id = 1000000042 THEN amount END) AS BIGINT) AS user_1,
  CAST(sum(CASE WHEN user_id = 1000000007 THEN amount END) AS BIGINT) AS user_2,
  CAST(sum(CASE WHEN user_id = 10000000000 THEN amount END) AS BIGINT) AS user_3
FROM food_orders GROUP BY order_date
"""
PIVOT_MAX_SQL = _date_pivot_sql("max", "amount", "0")
PIVOT_PRESENCE_SQL = _date_pivot_sql("max", "1", "0")
PIVOT_SUM_ZERO_FILLED_SQL = _date_pivot_sql("sum", "amount", "0")
PIVOT_COUNT_SQL = _date_pivot_sql("sum", "1", "0")

ORDER_RUNNING_METRICS_SQL = """
SELECT order_id, order_date, user_id, amount,
  CAST(sum(amount) OVER () AS BIGINT) AS amount_total,
  CAST(sum(amount) OVER (ORDER BY order_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_sum,
  CAST(sum(amount) OVER (PARTITION BY user_id ORDER BY order_id
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_sum_by_user,
  avg(amount) OVER (ORDER BY order_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS last_5_orders_avg_amount
FROM food_orders
"""

DISTINCT_ORDERS_SQL = "SELECT DISTINCT ON (order_id) * FROM food_orders"

USER_ORDER_GAPS_SQL = f"""
SELECT order_id, user_id, order_date,
  CAST(row_number() OVER w AS BIGINT) AS order_number,
  CAST(order_date - lag(order_date) OVER w AS INTEGER) AS days_since_previous
FROM ({DISTINCT_ORDERS_SQL}) WHERE user_id IS NOT NULL AND order_date IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY order_date, order_id)
"""

ORDER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS m
           FROM food_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT *, min(m) OVER (PARTITION BY user_id) AS cohort_month FROM m),
c AS (SELECT cohort_month,
             CAST((year(m) - year(cohort_month)) * 12 + month(m) - month(cohort_month) AS INTEGER) AS month_offset,
             CAST(count(*) AS BIGINT) AS buyers FROM f GROUP BY 1, 2),
s AS (SELECT cohort_month, buyers AS cohort_size FROM c WHERE month_offset = 0)
SELECT c.cohort_month, month_offset, buyers, cohort_size, buyers / cohort_size AS rate
FROM c JOIN s USING (cohort_month)
"""

COHORT_VALUE_SQL = f"""
WITH o AS (SELECT user_id, CAST(date_trunc('month', order_date) AS DATE) AS m, coalesce(amount, 0) AS amount
           FROM ({DISTINCT_ORDERS_SQL}) WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT user_id, min(m) AS cohort_month FROM o GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
c AS (SELECT cohort_month, date_diff('month', cohort_month, m) AS month_offset, CAST(sum(amount) AS BIGINT) AS revenue
      FROM o JOIN f USING (user_id) GROUP BY ALL)
SELECT cohort_month, month_offset, cohort_size, revenue,
       CAST(sum(revenue) OVER w AS BIGINT) AS cumulative_revenue, sum(revenue) OVER w / cohort_size AS value_per_customer
FROM c JOIN s USING (cohort_month) WINDOW w AS (PARTITION BY cohort_month ORDER BY month_offset)
"""

DAILY_REVENUE_SQL = f"""
WITH d AS (SELECT order_date, CAST(count(*) AS BIGINT) AS orders, CAST(sum(amount) AS BIGINT) AS revenue
           FROM ({DISTINCT_ORDERS_SQL}) WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT *, CAST(sum(revenue) OVER (ORDER BY order_date) AS BIGINT) AS running_revenue FROM d
"""

USER_RFM_SQL = f"""
SELECT user_id, max(order_date) AS last_order_date,
       CAST(DATE '2023-06-30' - max(order_date) AS INTEGER) AS recency_days,
       CAST(count(*) AS BIGINT) AS frequency, CAST(sum(amount) AS BIGINT) AS monetary
FROM ({DISTINCT_ORDERS_SQL}) WHERE user_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY user_id
"""


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "food_orders")


def _date_pivot(spark, data_dir, agg, value, otherwise) -> DataFrame:
    return pivot(
        _orders(spark, data_dir),
        index="user_id",
        column="order_date",
        values=PIVOT_DATES,
        names=[date_column_name(d) for d in PIVOT_DATES],
        value=value,
        agg=agg,
        otherwise=otherwise,
    )


def pivot_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount per order date (rows) and listed account (columns)."""
    return pivot(
        _orders(spark, data_dir),
        index="order_date",
        column="user_id",
        values=PIVOT_USERS,
        names=[f"user_{i}" for i in range(1, len(PIVOT_USERS) + 1)],
        value=F.col("amount"),
        agg="sum",
    )


def pivot_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest order per account and listed date; other dates count as zero."""
    return _date_pivot(spark, data_dir, "max", F.col("amount"), 0)


def pivot_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 if the account ordered on the listed date, else 0."""
    return _date_pivot(spark, data_dir, "max", F.lit(1), 0)


def pivot_sum_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per account and listed date, zero where it did not order."""
    return _date_pivot(spark, data_dir, "sum", F.col("amount"), 0)


def pivot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of orders per account and listed date."""
    return _date_pivot(spark, data_dir, "sum", F.lit(1), 0)


def order_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand, running and per-account running totals and the trailing five-order mean."""
    return O.running_metrics(_orders(spark, data_dir))


def user_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's position in its account's history and days since the previous one."""
    return O.order_gaps(_orders(spark, data_dir))


def order_cohort_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-order month cohort ordering k months later."""
    return O.cohort_retention_monthly(_orders(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer of each first-order month cohort, by months since the first order."""
    return O.cohort_value(_orders(spark, data_dir))


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per day with the running revenue."""
    return O.daily_revenue(_orders(spark, data_dir))


def user_rfm(spark: SparkSession, data_dir: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per account."""
    return O.rfm(_orders(spark, data_dir), as_of)


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile order amount per month, within 1%."""
    o = O.distinct_orders(_orders(spark, data_dir)).where(
        F.col("order_date").isNotNull() & F.col("amount").isNotNull()
    )
    return relative_quantiles(
        o.withColumn("month", month_key("order_date")),
        ["month"],
        "amount",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        "orders",
    )


def customer_segments(spark: SparkSession, data_dir: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """RFM scores and a named segment per account."""
    return rfm_segments(O.rfm(_orders(spark, data_dir), as_of))
