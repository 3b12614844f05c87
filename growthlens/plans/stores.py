"""Store daily-order series: fills, moving averages, completed calendars, weekly totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators import series as S
from growthlens.operators.forecast import seasonal_forecast
from growthlens.sources import read_table

DEDUP_SQL = "SELECT DISTINCT ON (store_id, order_date) * FROM store_daily_orders"

FORWARD_FILL_SQL = f"""
SELECT store_id, order_date,
       last_value(number_of_orders IGNORE NULLS) OVER (PARTITION BY store_id ORDER BY order_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM ({DEDUP_SQL})
"""

FORWARD_FILL_BOUNDED_SQL = f"""
SELECT store_id, order_date,
       coalesce(number_of_orders,
                lag(number_of_orders, 1) OVER w,
                lag(number_of_orders, 2) OVER w) AS value
FROM ({DEDUP_SQL}) WINDOW w AS (PARTITION BY store_id ORDER BY order_date)
"""

FILLED_MOVING_AVERAGE_SQL = f"""
SELECT *, avg(value) OVER (PARTITION BY store_id ORDER BY order_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM ({FORWARD_FILL_SQL})
"""

BOUNDED_FILL_MOVING_AVERAGE_SQL = f"""
SELECT *, avg(value) OVER (PARTITION BY store_id ORDER BY order_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM ({FORWARD_FILL_BOUNDED_SQL})
"""

STORE_FILL_MISSING_DATES_SQL = f"""
WITH r AS ({DEDUP_SQL}),
cal AS (SELECT store_id, CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
        FROM r GROUP BY store_id)
SELECT cal.store_id, cal.order_date, r.number_of_orders IS NOT NULL AS reported,
       last_value(r.number_of_orders IGNORE NULLS) OVER (PARTITION BY cal.store_id ORDER BY cal.order_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM cal LEFT JOIN r ON r.store_id = cal.store_id AND r.order_date = cal.order_date
"""

STORE_WEEKLY_ORDERS_SQL = f"""
SELECT store_id, CAST(order_date - CAST(dayofweek(order_date) AS INTEGER) AS DATE) AS week_start,
       CAST(sum(number_of_orders) AS BIGINT) AS orders,
       CAST(count(number_of_orders) AS BIGINT) AS reported_days,
       CAST(count(*) AS BIGINT) AS "rows"
FROM ({DEDUP_SQL}) GROUP BY 1, 2
"""


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dedup_reports(read_table(spark, data_dir, "store_daily_orders"))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing daily counts filled with the store's last reported count."""
    return S.forward_fill(_reports(spark, data_dir)).select("store_id", "order_date", "value")


def forward_fill_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing daily counts filled from at most two reported rows back."""
    return S.forward_fill(_reports(spark, data_dir), limit=2).select("store_id", "order_date", "value")


def filled_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row trailing mean of the forward-filled counts."""
    filled = S.forward_fill(_reports(spark, data_dir)).select("store_id", "order_date", "value")
    return S.moving_average(filled)


def bounded_fill_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row trailing mean of the counts filled from at most two rows back."""
    filled = S.forward_fill(_reports(spark, data_dir), limit=2).select("store_id", "order_date", "value")
    return S.moving_average(filled)


def store_fill_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day of each store's range, with reported flag and filled count."""
    return S.fill_missing_dates(read_table(spark, data_dir, "store_daily_orders"))


def store_weekly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly orders per store with reported days."""
    return S.weekly_totals(read_table(spark, data_dir, "store_daily_orders"))


def store_order_forecast(spark: SparkSession, data_dir: str, last_day: dt.date = dt.date(2023, 6, 23)) -> DataFrame:
    """Expected orders of each store on the seven days after ``last_day``, from its reports up to then."""
    return seasonal_forecast(read_table(spark, data_dir, "store_daily_orders"), last_day)
