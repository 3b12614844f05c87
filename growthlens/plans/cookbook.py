"""The relational building blocks of growth analysis, each shown as a small
query over the growth tables: scans, projections, filters, unnesting,
aggregates, window functions and frames, sorts, unions and scalar functions.

Each query is written the way the larger reports use the construct, and each
has an SQL statement of the same result for checking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.functions import local_date, local_datetime, param_string, safe_divide, sunday_week_number
from growthlens.operators.visits import neighbors
from growthlens.operators.scan import order_buckets, running_sum, with_grand_total
from growthlens.sources import read_table

DAY = dt.date(2022, 8, 1)
RANGE_END = dt.date(2022, 8, 18)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- scans, projections and filters -----------------------------------------

SCAN_TABLE_SQL = "SELECT o.* FROM food_orders AS o"


def scan_table(spark, data_dir):
    """A whole table read with its declared schema, under an alias."""
    return _t(spark, data_dir, "food_orders").alias("o").select("o.*")


PROJECT_ALIAS_SQL = """
SELECT order_id AS id, order_date AS day, amount AS amount_won,
       CASE WHEN order_date = DATE '2023-05-01' THEN amount ELSE 0 END AS "2023-05-01"
FROM food_orders
"""


def project_alias(spark, data_dir):
    """Selected and renamed columns, including a date-shaped column name."""
    o = _t(spark, data_dir, "food_orders")
    return o.select(
        F.col("order_id").alias("id"),
        F.col("order_date").alias("day"),
        F.col("amount").alias("amount_won"),
        F.when(F.col("order_date") == F.lit(dt.date(2023, 5, 1)), F.col("amount")).otherwise(0).alias("2023-05-01"),
    )


PROJECT_STAR_APPEND_SQL = 'SELECT *, CAST(year(query_date) AS INTEGER) AS query_year FROM query_logs'


def project_star_append(spark, data_dir):
    """All columns plus a derived one."""
    return _t(spark, data_dir, "query_logs").withColumn("query_year", F.year("query_date"))


PROJECT_STAR_EXCEPT_SQL = "SELECT * EXCLUDE (event_params, platform) FROM app_logs"


def project_star_except(spark, data_dir):
    """All columns but the named ones."""
    return _t(spark, data_dir, "app_logs").drop("event_params", "platform")


FILTER_EQUAL_AND_SQL = """
SELECT event_date, event_timestamp, event_name, user_id, user_pseudo_id FROM app_logs
WHERE event_date = DATE '2022-08-01' AND user_id = 1000000007 AND event_name = 'click_cart'
"""


def filter_equal_and(spark, data_dir):
    """Rows matching a date, an integer and a string equality (pushed to the scan)."""
    a = _t(spark, data_dir, "app_logs")
    return a.where(
        (F.col("event_date") == F.lit(DAY)) & (F.col("user_id") == 1000000007) & (F.col("event_name") == "click_cart")
    ).select("event_date", "event_timestamp", "event_name", "user_id", "user_pseudo_id")


FILTER_IN_SQL = """
SELECT event_date, event_timestamp, event_name, user_pseudo_id FROM app_logs
WHERE event_name IN ('screen_view', 'click_payment')
"""


def filter_in(spark, data_dir):
    """Rows whose value is in a literal list."""
    a = _t(spark, data_dir, "app_logs")
    return a.where(F.col("event_name").isin("screen_view", "click_payment")).select(
        "event_date", "event_timestamp", "event_name", "user_pseudo_id"
    )


FILTER_BETWEEN_SQL = "SELECT * FROM food_orders WHERE order_date BETWEEN DATE '2022-08-01' AND DATE '2022-08-18'"


def filter_between(spark, data_dir):
    """Rows in a date range, both ends included."""
    return _t(spark, data_dir, "food_orders").where(F.col("order_date").between(F.lit(DAY), F.lit(RANGE_END)))


PREDICATE_COMPARE_SQL = """
SELECT order_id, amount, amount > 1 AS above_one, amount >= 10000 AS at_least_10000 FROM food_orders
"""


def predicate_compare(spark, data_dir):
    """Ordered comparisons as flags (NULL amount gives NULL flags)."""
    o = _t(spark, data_dir, "food_orders")
    return o.select("order_id", "amount", (F.col("amount") > 1).alias("above_one"),
                    (F.col("amount") >= 10000).alias("at_least_10000"))


PREDICATE_NULL_SQL = """
SELECT order_id, user_id IS NULL AS guest, amount IS NOT NULL AS amount_known FROM food_orders
"""


def predicate_null(spark, data_dir):
    """NULL tests."""
    o = _t(spark, data_dir, "food_orders")
    return o.select("order_id", F.col("user_id").isNull().alias("guest"), F.col("amount").isNotNull().alias("amount_known"))


FILTER_HAVING_SQL = """
SELECT user_id, CAST(sum(amount) AS BIGINT) AS total FROM food_orders GROUP BY user_id HAVING total IS NOT NULL
"""


def filter_having(spark, data_dir):
    """Groups filtered on an aggregate by its alias."""
    o = _t(spark, data_dir, "food_orders")
    return o.groupBy("user_id").agg(F.sum("amount").alias("total")).where(F.col("total").isNotNull())


FILTER_QUALIFY_SQL = """
SELECT * FROM (SELECT order_date, order_id, amount,
                      CAST(rank() OVER (PARTITION BY order_date ORDER BY amount DESC) AS BIGINT) AS rk
               FROM food_orders WHERE amount IS NOT NULL) WHERE rk = 1
"""


def filter_qualify(spark, data_dir):
    """Rows filtered on a window result: the largest order of each day, ties kept."""
    o = _t(spark, data_dir, "food_orders").where(F.col("amount").isNotNull())
    w = Window.partitionBy("order_date").orderBy(F.desc("amount"))
    return o.select("order_date", "order_id", "amount", F.rank().over(w).cast("bigint").alias("rk")).where("rk = 1")


# --- unnesting and aggregates -------------------------------------------------

LATERAL_UNNEST_SQL = """
SELECT event_timestamp, user_pseudo_id, e.key AS key, e.value.string_value AS string_value
FROM (SELECT *, unnest(event_params) AS e FROM app_logs)
"""


def lateral_unnest(spark, data_dir):
    """Each event paired with each of its parameters; empty or NULL arrays vanish."""
    a = _t(spark, data_dir, "app_logs")
    return a.select("event_timestamp", "user_pseudo_id", F.explode("event_params").alias("e")).select(
        "event_timestamp", "user_pseudo_id", F.col("e.key").alias("key"), F.col("e.value.string_value").alias("string_value")
    )


GROUP_BY_KEYS_SQL = "SELECT order_date, CAST(sum(amount) AS BIGINT) AS revenue FROM food_orders GROUP BY order_date"


def group_by_keys(spark, data_dir):
    return _t(spark, data_dir, "food_orders").groupBy("order_date").agg(F.sum("amount").alias("revenue"))


GROUP_BY_ALL_SQL = 'SELECT "user", team, CAST(count(*) AS BIGINT) AS runs FROM query_logs GROUP BY ALL'


def group_by_all(spark, data_dir):
    return _t(spark, data_dir, "query_logs").groupBy("user", "team").agg(F.count(F.lit(1)).alias("runs"))


DISTINCT_ROWS_SQL = "SELECT DISTINCT user_pseudo_id, event_name FROM app_logs"


def distinct_rows(spark, data_dir):
    return _t(spark, data_dir, "app_logs").select("user_pseudo_id", "event_name").distinct()


DISTINCT_THEN_WINDOW_SQL = """
WITH d AS (SELECT DISTINCT user_pseudo_id, CAST(make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS DATE) AS local_date
           FROM app_logs WHERE event_timestamp IS NOT NULL)
SELECT user_pseudo_id, local_date, min(local_date) OVER (PARTITION BY user_pseudo_id) AS first_date FROM d
"""


def distinct_then_window(spark, data_dir):
    """Deduplicate first, then evaluate a window on the distinct rows."""
    a = _t(spark, data_dir, "app_logs").where(F.col("event_timestamp").isNotNull())
    d = a.select("user_pseudo_id", local_date("event_timestamp").alias("local_date")).distinct()
    return d.withColumn("first_date", F.min("local_date").over(Window.partitionBy("user_pseudo_id")))


AGG_CONDITIONAL_SUM_SQL = """
SELECT order_date, CAST(sum(CASE WHEN amount < 0 THEN amount END) AS BIGINT) AS refunds FROM food_orders GROUP BY order_date
"""


def agg_conditional_sum(spark, data_dir):
    """Sum of matching rows per group; NULL where none match."""
    o = _t(spark, data_dir, "food_orders")
    return o.groupBy("order_date").agg(F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("refunds"))


AGG_CONDITIONAL_MAX_SQL = """
SELECT event_date, max(CASE WHEN event_name = 'click_search' THEN user_pseudo_id END) AS last_searcher,
       CAST(max(CASE WHEN event_name = 'click_cart' THEN 1 ELSE 0 END) AS BIGINT) AS any_cart
FROM app_logs GROUP BY event_date
"""


def agg_conditional_max(spark, data_dir):
    """Largest matching string (NULL if none) and a 0/1 presence flag per group."""
    a = _t(spark, data_dir, "app_logs")
    return a.groupBy("event_date").agg(
        F.max(F.when(F.col("event_name") == "click_search", F.col("user_pseudo_id"))).alias("last_searcher"),
        F.max(F.when(F.col("event_name") == "click_cart", 1).otherwise(0)).cast("bigint").alias("any_cart"),
    )


AGG_COUNT_SQL = 'SELECT team, CAST(count("user") AS BIGINT) AS runs_with_user FROM query_logs GROUP BY team'


def agg_count(spark, data_dir):
    """Count of non-NULL values per group."""
    return _t(spark, data_dir, "query_logs").groupBy("team").agg(F.count("user").alias("runs_with_user"))


AGG_COUNT_DISTINCT_SQL = """
SELECT event_date, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS devices FROM app_logs GROUP BY event_date
"""


def agg_count_distinct(spark, data_dir):
    """Exact distinct count per group."""
    return _t(spark, data_dir, "app_logs").groupBy("event_date").agg(F.count_distinct("user_pseudo_id").alias("devices"))


# --- window functions and frames ---------------------------------------------


WINDOW_LEAD_SQL = """
SELECT user_id, visit_month, lead(visit_month, 3) OVER (PARTITION BY user_id ORDER BY visit_month NULLS FIRST) AS next_3month
FROM monthly_visits
"""


def window_lead(spark, data_dir):
    """Visit month three rows later within each account (copies handled without skew)."""
    return neighbors(_t(spark, data_dir, "monthly_visits"), leads=(3,))


WINDOW_LAG_SQL = """
SELECT user_id, visit_month, lag(visit_month) OVER (PARTITION BY user_id ORDER BY visit_month NULLS FIRST) AS last_1month,
       lag(visit_month, 2) OVER (PARTITION BY user_id ORDER BY visit_month NULLS FIRST) AS last_2month
FROM monthly_visits
"""


def window_lag(spark, data_dir):
    """Visit months one and two rows earlier within each account."""
    return neighbors(_t(spark, data_dir, "monthly_visits"), leads=(), lags=(1, 2))


WINDOW_RANK_SQL = """
SELECT "user", team, runs, CAST(rank() OVER (PARTITION BY team ORDER BY runs DESC) AS BIGINT) AS rk
FROM (SELECT "user", team, count(*) AS runs FROM query_logs GROUP BY ALL)
"""


def window_rank(spark, data_dir):
    runs = _t(spark, data_dir, "query_logs").groupBy("user", "team").agg(F.count(F.lit(1)).alias("runs"))
    return runs.withColumn("rk", F.rank().over(Window.partitionBy("team").orderBy(F.desc("runs"))).cast("bigint"))


WINDOW_FIRST_VALUE_SQL = """
SELECT order_date, orders, first_value(orders) OVER (ORDER BY order_date) AS first_day_orders
FROM (SELECT order_date, count(*) AS orders FROM food_orders WHERE order_date IS NOT NULL GROUP BY order_date)
"""


def window_first_value(spark, data_dir):
    """First value in order on every row (over a per-day series, bounded by the calendar)."""
    daily = _t(spark, data_dir, "food_orders").where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"))
    return daily.withColumn("first_day_orders", F.first("orders").over(Window.orderBy("order_date")))


WINDOW_LAST_NON_NULL_SQL = """
SELECT store_id, order_date, number_of_orders,
       last_value(number_of_orders IGNORE NULLS) OVER (PARTITION BY store_id ORDER BY order_date) AS last_reported
FROM (SELECT DISTINCT ON (store_id, order_date) * FROM store_daily_orders)
"""


def window_last_non_null(spark, data_dir):
    s = _t(spark, data_dir, "store_daily_orders").dropDuplicates(["store_id", "order_date"])
    return s.withColumn("last_reported", F.last("number_of_orders", ignorenulls=True).over(
        Window.partitionBy("store_id").orderBy("order_date")))


WINDOW_PARTITION_MIN_SQL = """
SELECT order_id, user_id, order_date, min(order_date) OVER (PARTITION BY user_id) AS first_order_date FROM food_orders
"""


def window_partition_min(spark, data_dir):
    """Each order with its account's first order date (aggregate, then join back)."""
    o = _t(spark, data_dir, "food_orders").select("order_id", "user_id", "order_date")
    first = o.groupBy(F.col("user_id").alias("_u")).agg(F.min("order_date").alias("first_order_date"))
    return o.join(first, o["user_id"].eqNullSafe(first["_u"])).select(
        "order_id", "user_id", "order_date", "first_order_date")


WINDOW_GRAND_TOTAL_SQL = "SELECT order_id, amount, CAST(sum(amount) OVER () AS BIGINT) AS amount_total FROM food_orders"


def window_grand_total(spark, data_dir):
    o = _t(spark, data_dir, "food_orders").select("order_id", "amount")
    return with_grand_total(o, "amount", "amount_total").select("order_id", "amount", F.col("amount_total").cast("bigint"))


WINDOW_RUNNING_SUM_SQL = """
SELECT order_id, amount, CAST(sum(amount) OVER (ORDER BY order_id) AS BIGINT) AS cumulative_sum FROM food_orders
"""


def window_running_sum(spark, data_dir):
    """Global running total in key order, peers included (two-level prefix scan)."""
    o = order_buckets(_t(spark, data_dir, "food_orders").select("order_id", "amount"), "order_id", "_b")
    return running_sum(o, o, "amount", "cumulative_sum", ["order_id"], "_b").select(
        "order_id", "amount", F.col("cumulative_sum").cast("bigint"))


WINDOW_RUNNING_SUM_BY_KEY_SQL = """
SELECT order_id, user_id, amount,
       CAST(sum(amount) OVER (PARTITION BY user_id ORDER BY order_id) AS BIGINT) AS cumulative_sum_by_user
FROM food_orders
"""


def window_running_sum_by_key(spark, data_dir):
    o = order_buckets(_t(spark, data_dir, "food_orders").select("order_id", "user_id", "amount"), "order_id", "_b")
    return running_sum(o, o, "amount", "cumulative_sum_by_user", ["order_id"], "_b", keys=["user_id"]).select(
        "order_id", "user_id", "amount", F.col("cumulative_sum_by_user").cast("bigint"))


WINDOW_AVG_TRAILING_SQL = """
SELECT store_id, order_date, number_of_orders,
       avg(number_of_orders) OVER (PARTITION BY store_id ORDER BY order_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3
FROM (SELECT DISTINCT ON (store_id, order_date) * FROM store_daily_orders)
"""


def window_avg_trailing(spark, data_dir):
    s = _t(spark, data_dir, "store_daily_orders").dropDuplicates(["store_id", "order_date"])
    w = Window.partitionBy("store_id").orderBy("order_date").rowsBetween(-2, 0)
    return s.withColumn("avg_3", F.avg("number_of_orders").over(w))


# --- sorts and set operations --------------------------------------------------

SORT_BY_KEYS_SQL = 'SELECT * FROM query_logs ORDER BY "user", query_date'


def sort_by_keys(spark, data_dir):
    return _t(spark, data_dir, "query_logs").orderBy("user", "query_date")


UNION_ALL_SQL = """
SELECT order_date AS activity_date, 'order' AS source FROM food_orders
UNION ALL SELECT query_date, 'query' FROM query_logs
"""


def union_all(spark, data_dir):
    """Rows of two tables appended by position, duplicates kept."""
    o = _t(spark, data_dir, "food_orders").select(F.col("order_date").alias("activity_date"), F.lit("order").alias("source"))
    q = _t(spark, data_dir, "query_logs").select("query_date", F.lit("query"))
    return o.union(q)


# --- scalar functions ------------------------------------------------------------

FN_IF_SQL = "SELECT order_id, CASE WHEN amount > 0 THEN 'paid' ELSE 'other' END AS kind FROM food_orders"


def fn_if(spark, data_dir):
    """Two-way choice; a NULL condition takes the else branch."""
    o = _t(spark, data_dir, "food_orders")
    return o.select("order_id", F.when(F.col("amount") > 0, "paid").otherwise("other").alias("kind"))


FN_CASE_SQL = """
SELECT order_id, CASE WHEN amount IS NULL THEN 'unknown' WHEN amount < 0 THEN 'refund' WHEN amount = 0 THEN 'free'
                      WHEN amount < 20000 THEN 'small' ELSE 'large' END AS band
FROM food_orders
"""


def fn_case(spark, data_dir):
    """First matching branch."""
    a = F.col("amount")
    band = (F.when(a.isNull(), "unknown").when(a < 0, "refund").when(a == 0, "free")
            .when(a < 20000, "small").otherwise("large"))
    return _t(spark, data_dir, "food_orders").select("order_id", band.alias("band"))


FN_CONCAT_SQL = """
SELECT event_timestamp, user_pseudo_id,
       event_name || '-' || list_max(list_transform(list_filter(event_params, lambda e: e.key = 'firebase_screen'),
                                                    lambda e: e.value.string_value)) AS label
FROM app_logs
"""


def fn_concat(spark, data_dir):
    """String concatenation; NULL if any part is NULL."""
    a = _t(spark, data_dir, "app_logs")
    return a.select("event_timestamp", "user_pseudo_id",
                    F.concat("event_name", F.lit("-"), param_string("event_params", "firebase_screen")).alias("label"))


FN_STRUCT_FIELD_SQL = """
SELECT event_timestamp, user_pseudo_id, event_params[1].key AS first_key,
       event_params[1].value.string_value AS first_string, event_params[1].value.int_value AS first_int
FROM app_logs
"""


def fn_struct_field(spark, data_dir):
    """Nested struct fields of the first parameter (NULL when there is none)."""
    first = F.try_element_at("event_params", F.lit(1))
    return _t(spark, data_dir, "app_logs").select(
        "event_timestamp", "user_pseudo_id", first["key"].alias("first_key"),
        first["value"]["string_value"].alias("first_string"), first["value"]["int_value"].alias("first_int"))


FN_DATE_LITERAL_SQL = "SELECT * FROM food_orders WHERE order_date = '2023-05-01'"


def fn_date_literal(spark, data_dir):
    """A date compared with a string literal (coerced to a date)."""
    return _t(spark, data_dir, "food_orders").where(F.col("order_date") == F.lit("2023-05-01").cast("date"))


FN_TIMESTAMP_MICROS_SQL = "SELECT event_timestamp, make_timestamp(event_timestamp) AS event_time_utc FROM app_logs"


def fn_timestamp_micros(spark, data_dir):
    """Epoch microseconds as a UTC wall-clock time."""
    return _t(spark, data_dir, "app_logs").select("event_timestamp", local_datetime("event_timestamp", "UTC").alias("event_time_utc"))


FN_LOCAL_DATETIME_SQL = """
SELECT event_timestamp, make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS event_datetime FROM app_logs
"""


def fn_local_datetime(spark, data_dir):
    return _t(spark, data_dir, "app_logs").select("event_timestamp", local_datetime("event_timestamp").alias("event_datetime"))


FN_TO_DATE_SQL = """
SELECT event_timestamp, CAST(make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS DATE) AS local_date FROM app_logs
"""


def fn_to_date(spark, data_dir):
    return _t(spark, data_dir, "app_logs").select("event_timestamp", local_date("event_timestamp").alias("local_date"))


FN_WEEK_NUMBER_SQL = "SELECT query_date, CAST(strftime(query_date, '%U') AS BIGINT) AS week_number FROM query_logs"


def fn_week_number(spark, data_dir):
    """Sunday-based week of the year (0 to 53)."""
    return _t(spark, data_dir, "query_logs").select("query_date", sunday_week_number("query_date").alias("week_number"))


FN_DATE_DIFF_SQL = "SELECT order_id, CAST(order_date - DATE '2022-07-01' AS INTEGER) AS days_since_launch FROM food_orders"


def fn_date_diff(spark, data_dir):
    return _t(spark, data_dir, "food_orders").select(
        "order_id", F.datediff("order_date", F.lit(dt.date(2022, 7, 1))).alias("days_since_launch"))


FN_SECOND_DIFF_SQL = """
SELECT event_timestamp, event_date,
       CAST(floor(event_timestamp / 1000000) - epoch(CAST(event_date AS TIMESTAMP)) AS BIGINT) AS seconds_after_midnight_utc
FROM app_logs
"""


def fn_second_diff(spark, data_dir):
    """Second boundaries crossed between the stored date's UTC midnight and the event."""
    a = _t(spark, data_dir, "app_logs")
    midnight = F.unix_date("event_date").cast("bigint") * 86_400
    return a.select("event_timestamp", "event_date",
                    (F.floor(F.col("event_timestamp") / 1_000_000) - midnight).cast("bigint").alias("seconds_after_midnight_utc"))


FN_SAFE_DIVIDE_SQL = """
SELECT user_id, sum(amount) / NULLIF(count(amount), 0) AS mean_amount FROM food_orders GROUP BY user_id
"""


def fn_safe_divide(spark, data_dir):
    """Division that is NULL for a zero divisor (accounts whose amounts are all unknown)."""
    o = _t(spark, data_dir, "food_orders").groupBy("user_id").agg(F.sum("amount").alias("s"), F.count("amount").alias("n"))
    return o.select("user_id", safe_divide(F.col("s"), F.col("n")).alias("mean_amount"))


FN_SUBTRACT_SQL = "SELECT user_id, visit_month, visit_month - 202207 AS yyyymm_offset FROM monthly_visits"


def fn_subtract(spark, data_dir):
    """Integer difference (of yyyymm numbers, which ignores month arithmetic)."""
    return _t(spark, data_dir, "monthly_visits").select("user_id", "visit_month", (F.col("visit_month") - 202207).alias("yyyymm_offset"))


SORT_BY_ORDINAL_SQL = """
SELECT event_date, CAST(count(*) AS BIGINT) AS events FROM app_logs GROUP BY event_date ORDER BY 1
"""


def sort_by_ordinal(spark, data_dir):
    """A small report sorted by its first output column."""
    daily = _t(spark, data_dir, "app_logs").groupBy("event_date").agg(F.count(F.lit(1)).alias("events"))
    return daily.orderBy(daily.columns[0])
