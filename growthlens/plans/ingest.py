"""Jobs that load raw rows into clean tables and maintain derived tables.

Every job writes with overwrite semantics (whole table, or only the touched
partitions), so a rerun, or a retry after a failure at any point, leaves the
same table: Spark's commit protocol makes each write job all-or-nothing.
Each job returns the table it wrote, read back with its declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions import local_date, month_key
from growthlens.operators.cleaning import distinct_by_day, split_invalid
from growthlens.operators.orders import distinct_orders
from growthlens.operators.profile import customer_profiles
from growthlens.operators.retention import active_days
from growthlens.operators.series import dedup_reports
from growthlens.sources import SCHEMAS, job_output_dir, read_table, write_table

APP_LOG_COLUMNS = [f.name for f in SCHEMAS["app_logs"].fields]

CLEAN_APP_LOGS_SQL = """
SELECT DISTINCT * FROM app_logs WHERE event_timestamp IS NOT NULL AND event_date IS NOT NULL
"""

CLEAN_FOOD_ORDERS_SQL = """
SELECT DISTINCT ON (order_id) order_id, order_date, user_id, amount
FROM food_orders WHERE order_date IS NOT NULL
"""

DAILY_ORDER_COUNTS_SQL = """
SELECT order_date, CAST(count(DISTINCT order_id) AS BIGINT) AS number_of_orders
FROM food_orders WHERE order_date IS NOT NULL GROUP BY order_date
"""

MONTHLY_VISITS_FROM_LOGS_SQL = """
SELECT DISTINCT user_id,
       CAST(year(make_timestamp(event_timestamp) + INTERVAL 9 HOUR) * 100
            + month(make_timestamp(event_timestamp) + INTERVAL 9 HOUR) AS BIGINT) AS visit_month
FROM app_logs WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
"""

CLEAN_STORE_REPORTS_SQL = """
SELECT DISTINCT ON (store_id, order_date) store_id, order_date, number_of_orders FROM store_daily_orders
"""

DAILY_KPI_SQL = """
WITH a AS (SELECT DISTINCT user_pseudo_id AS u, CAST(make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS DATE) AS d,
                  event_name = 'click_payment' AS pay
           FROM app_logs WHERE event_timestamp IS NOT NULL),
f AS (SELECT u, min(d) AS first FROM a GROUP BY u),
act AS (SELECT a.d,
               count(DISTINCT a.u) AS active_users,
               count(DISTINCT a.u) FILTER (WHERE a.d = f.first) AS new_users,
               count(DISTINCT a.u) FILTER (WHERE a.d - f.first = 1) AS day1_retained,
               count(DISTINCT a.u) FILTER (WHERE a.pay) AS payers
        FROM a JOIN f USING (u) GROUP BY a.d),
o AS (SELECT order_date AS d, count(*) AS orders, sum(amount) AS revenue
      FROM (SELECT DISTINCT ON (order_id) * FROM food_orders) WHERE order_date IS NOT NULL GROUP BY 1)
SELECT coalesce(act.d, o.d) AS local_date,
       CAST(coalesce(active_users, 0) AS BIGINT) AS active_users,
       CAST(coalesce(new_users, 0) AS BIGINT) AS new_users,
       CAST(coalesce(day1_retained, 0) AS BIGINT) AS day1_retained,
       CAST(coalesce(payers, 0) AS BIGINT) AS payers,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       CAST(revenue AS BIGINT) AS revenue
FROM act FULL OUTER JOIN o ON act.d = o.d
"""


CUSTOMER_PROFILE_SQL = """
WITH e AS (SELECT *, CAST(make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS DATE) AS d,
                  list_max(list_transform(list_filter(event_params, lambda e: e.key = 'food_id'), lambda e: e.value.int_value)) AS food
           FROM app_logs WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
a AS (SELECT user_id, min(d) AS first_active_date, max(d) AS last_active_date, count(DISTINCT d) AS active_days,
             count(DISTINCT user_pseudo_id) AS devices FROM e GROUP BY user_id),
c AS (SELECT user_id, food, count(DISTINCT (user_pseudo_id, event_timestamp)) AS n
      FROM e WHERE event_name = 'click_cart' AND food IS NOT NULL GROUP BY user_id, food),
f AS (SELECT user_id, food AS favourite_food_id FROM c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, food) = 1),
o AS (SELECT user_id, count(*) AS orders, CAST(sum(amount) AS BIGINT) AS revenue, max(order_date) AS last_order_date
      FROM (SELECT DISTINCT ON (order_id) * FROM food_orders) WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY user_id)
SELECT user_id, first_active_date, last_active_date, coalesce(active_days, 0) AS active_days, coalesce(devices, 0) AS devices,
       favourite_food_id, coalesce(orders, 0) AS orders, revenue, last_order_date
FROM a LEFT JOIN f USING (user_id) FULL JOIN o USING (user_id)
"""


def clean_app_logs(app_logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct valid events, dealt out by event date, quarantined rows with a reason)."""
    valid, bad = split_invalid(app_logs, ["event_timestamp", "event_date"])
    return distinct_by_day(valid, APP_LOG_COLUMNS, "event_date"), bad


def write_clean_app_logs(app_logs: DataFrame, out_dir: str) -> None:
    """Write the clean event table (partitioned by event date) and its quarantine."""
    clean, bad = clean_app_logs(app_logs)
    write_table(bad, f"{out_dir}/quarantine")
    write_table(clean, f"{out_dir}/clean", partition_by=["event_date"], dealt=True)


def read_clean_app_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["app_logs"]).parquet(f"{out_dir}/clean").select(*APP_LOG_COLUMNS)


def ingest_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw events into the clean event table; invalid rows are quarantined."""
    out = job_output_dir(spark, "ingest_app_logs", data_dir)
    write_clean_app_logs(read_table(spark, data_dir, "app_logs"), out)
    return read_clean_app_logs(spark, out)


def ingest_food_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw orders into a table with one row per order id."""
    out = job_output_dir(spark, "ingest_food_orders", data_dir)
    valid, bad = split_invalid(read_table(spark, data_dir, "food_orders"), ["order_date"])
    write_table(bad, f"{out}/quarantine")
    write_table(distinct_orders(valid), f"{out}/orders", partition_by=["order_date"])
    return spark.read.schema(SCHEMAS["food_orders"]).parquet(f"{out}/orders").select(
        "order_id", "order_date", "user_id", "amount"
    )


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per order date (rows without a date are skipped)."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.count_distinct("order_id").alias("number_of_orders"))
    )


def merge_daily_counts(batch: DataFrame, table: str) -> None:
    """Merge one batch of orders (whole days) into the daily count table.

    Only the dates present in the batch are replaced (dynamic partition
    overwrite), so reloading a day replaces its count instead of adding to it.
    """
    write_table(daily_order_counts(batch), table, partition_by=["order_date"], dynamic=True)


def build_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily order-count table from the orders."""
    table = f"{job_output_dir(spark, 'build_daily_orders', data_dir)}/daily_orders"
    merge_daily_counts(read_table(spark, data_dir, "food_orders"), table)
    return spark.read.schema("number_of_orders bigint, order_date date").parquet(table).select(
        "order_date", "number_of_orders"
    )


def monthly_visits_from_logs(app_logs: DataFrame) -> DataFrame:
    """Distinct (account, Seoul month) of events with an account and a timestamp."""
    return (
        app_logs.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .select("user_id", month_key(local_date("event_timestamp")).alias("visit_month"))
        .distinct()
    )


def build_monthly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the monthly visit table from the event log."""
    table = f"{job_output_dir(spark, 'build_monthly_visits', data_dir)}/monthly_visits"
    write_table(monthly_visits_from_logs(read_table(spark, data_dir, "app_logs")), table)
    return spark.read.schema(SCHEMAS["monthly_visits"]).parquet(table)


def ingest_store_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load store reports into a table with one row per store and day."""
    table = f"{job_output_dir(spark, 'ingest_store_daily_orders', data_dir)}/store_daily_orders"
    reports = dedup_reports(read_table(spark, data_dir, "store_daily_orders"))
    write_table(reports, table, partition_by=["order_date"])
    return spark.read.schema(SCHEMAS["store_daily_orders"]).parquet(table).select(
        "store_id", "order_date", "number_of_orders"
    )


def daily_kpis(app_logs: DataFrame, orders: DataFrame) -> DataFrame:
    """Per date with an event or an order: actives, new devices, day-1 retained,
    payers, orders and revenue."""
    days = active_days(app_logs)
    first = days.groupBy("user").agg(F.min("local_date").alias("first"))
    activity = (
        days.join(first, "user")
        .groupBy("local_date")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count_if(F.col("local_date") == F.col("first")).alias("new_users"),
            F.count_if(F.datediff("local_date", "first") == 1).alias("day1_retained"),
        )
    )
    payers = (
        active_days(app_logs.where(F.col("event_name") == "click_payment"))
        .groupBy("local_date")
        .agg(F.count(F.lit(1)).alias("payers"))
    )
    sales = (
        distinct_orders(orders)
        .where(F.col("order_date").isNotNull())
        .groupBy(F.col("order_date").alias("local_date"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    )
    joined = activity.join(payers, "local_date", "left").join(sales, "local_date", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "local_date",
        *[F.coalesce(c, zero).alias(c) for c in ("active_users", "new_users", "day1_retained", "payers", "orders")],
        F.col("revenue").cast("bigint").alias("revenue"),
    )


def daily_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily growth KPI report table."""
    table = f"{job_output_dir(spark, 'daily_kpi_report', data_dir)}/daily_kpi_report"
    report = daily_kpis(read_table(spark, data_dir, "app_logs"), read_table(spark, data_dir, "food_orders"))
    write_table(report, table)
    return spark.read.parquet(table)



def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of account profiles that segment queries and mailings read."""
    table = f"{job_output_dir(spark, 'customer_profile', data_dir)}/customer_profile"
    profiles = customer_profiles(read_table(spark, data_dir, "app_logs"), read_table(spark, data_dir, "food_orders"))
    write_table(profiles, table)
    return spark.read.schema(profiles.schema).parquet(table)
