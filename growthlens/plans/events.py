"""Event log views: flattened parameters, lookups, long form, key profile,
local time, data quality and cart leaders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.functions import (
    has_params,
    local_date,
    local_datetime,
    sunday_week_number,
    week_start,
)
from growthlens.operators.events import EVENT_KEY, find_events, flatten_params, profile_param_keys, unnest_params
from growthlens.sources import read_table

LOOKUP_DATE = dt.date(2022, 8, 1)
LOOKUP_USER = 1000000007
LOOKUP_EVENT = "click_cart"

# Screens the app sends as firebase_screen.
KNOWN_SCREENS = (
    "welcome", "home", "food_category", "restaurant", "cart", "search",
    "mypage", "order_history", "event_banner", "review", "error",
)

FLATTENED_EVENTS_SQL = """
SELECT event_date, event_timestamp, event_name, user_id, user_pseudo_id,
       max(CASE WHEN p.key = 'firebase_screen' THEN p.value.string_value END) AS screen,
       max(CASE WHEN p.key = 'food_id' THEN p.value.int_value END) AS food_id,
       max(CASE WHEN p.key = 'session_id' THEN p.value.string_value END) AS session_id
FROM (SELECT *, unnest(event_params) AS p FROM app_logs)
GROUP BY event_date, event_timestamp, event_name, user_id, user_pseudo_id
"""

EVENT_LOOKUP_SQL = f"""
SELECT * FROM ({FLATTENED_EVENTS_SQL})
WHERE event_date = DATE '2022-08-01' AND user_id = 1000000007 AND event_name = 'click_cart'
"""

PARAMS_LONG_FORM_SQL = """
SELECT event_date, event_timestamp, event_name, user_id, user_pseudo_id,
       CAST(i AS INTEGER) AS param_index,
       event_params[i].key AS key,
       event_params[i].value.string_value AS string_value,
       event_params[i].value.int_value AS int_value
FROM (SELECT *, generate_subscripts(event_params, 1) AS i FROM app_logs)
"""

PARAM_KEY_PROFILE_SQL = """
WITH rows AS (SELECT row_number() OVER () AS rid, event_params FROM app_logs),
elems AS (SELECT rid, unnest(event_params) AS p FROM rows)
SELECT p.key AS key,
       CAST(count(DISTINCT rid) AS BIGINT) AS events,
       CAST(count(*) AS BIGINT) AS entries,
       CAST(count(p.value.string_value) AS BIGINT) AS string_values,
       CAST(count(p.value.int_value) AS BIGINT) AS int_values,
       CAST(count(DISTINCT p.value.string_value) AS BIGINT) AS distinct_string_values
FROM elems GROUP BY p.key
"""

LOCAL_TIME_SQL = """
SELECT event_timestamp, user_pseudo_id, event_name,
       make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS event_datetime,
       CAST(make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS DATE) AS local_date,
       CAST(strftime(CAST(make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS DATE), '%U') AS BIGINT) AS week_number,
       CAST(CAST(make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS DATE)
            - CAST(dayofweek(make_timestamp(event_timestamp) + INTERVAL 9 HOUR) AS INTEGER) AS DATE) AS week_start
FROM app_logs
"""

QUALITY_REPORT_SQL = """
WITH base AS (
  SELECT *,
    CAST(make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS DATE) AS seoul_date,
    len(list_filter(list_transform(event_params, lambda e: e.key), lambda k: k IS NOT NULL)) AS n_keys,
    len(list_distinct(list_filter(list_transform(event_params, lambda e: e.key), lambda k: k IS NOT NULL))) AS n_distinct_keys,
    len(list_filter(event_params, lambda e: e.key = 'firebase_screen'
        AND (e.value.string_value IS NULL OR e.value.string_value NOT IN
        ('welcome','home','food_category','restaurant','cart','search','mypage',
         'order_history','event_banner','review','error')))) AS n_unknown
  FROM app_logs),
checks AS (
  SELECT
    count(*) FILTER (WHERE event_timestamp IS NULL) AS null_timestamp,
    count(*) FILTER (WHERE event_date IS NULL) AS null_event_date,
    count(*) FILTER (WHERE event_date IS NOT NULL AND event_timestamp IS NOT NULL
                     AND event_date <> seoul_date) AS date_mismatch,
    count(*) FILTER (WHERE user_id IS NULL) AS null_user,
    count(*) FILTER (WHERE event_params IS NULL OR len(event_params) = 0) AS empty_params,
    count(*) FILTER (WHERE n_keys > n_distinct_keys) AS repeated_param_key,
    count(*) FILTER (WHERE n_unknown > 0) AS unknown_screen
  FROM base),
copies AS (
  SELECT sum(c - 1) AS repeated_row FROM (
    SELECT count(*) AS c FROM app_logs
    GROUP BY event_date, event_timestamp, event_name, user_id, user_pseudo_id, platform, event_params))
SELECT 'null_timestamp' AS "check", CAST(null_timestamp AS BIGINT) AS "rows" FROM checks
UNION ALL SELECT 'null_event_date', CAST(null_event_date AS BIGINT) FROM checks
UNION ALL SELECT 'date_mismatch', CAST(date_mismatch AS BIGINT) FROM checks
UNION ALL SELECT 'null_user', CAST(null_user AS BIGINT) FROM checks
UNION ALL SELECT 'empty_params', CAST(empty_params AS BIGINT) FROM checks
UNION ALL SELECT 'repeated_param_key', CAST(repeated_param_key AS BIGINT) FROM checks
UNION ALL SELECT 'repeated_row', CAST(coalesce(repeated_row, 0) AS BIGINT) FROM copies
UNION ALL SELECT 'unknown_screen', CAST(unknown_screen AS BIGINT) FROM checks
"""

TOP_CART_FOODS_SQL = """
WITH ev AS (
  SELECT event_date, event_timestamp, event_name, user_id, user_pseudo_id,
         max(CASE WHEN p.key = 'food_id' THEN p.value.int_value END) AS food_id
  FROM (SELECT *, unnest(event_params) AS p FROM app_logs
        WHERE event_name = 'click_cart' AND event_date IS NOT NULL)
  GROUP BY event_date, event_timestamp, event_name, user_id, user_pseudo_id),
c AS (SELECT event_date, food_id, count(*) AS carts FROM ev WHERE food_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY event_date ORDER BY carts DESC) AS rk FROM c)
SELECT event_date, food_id, CAST(carts AS BIGINT) AS carts, CAST(rk AS BIGINT) AS rk FROM r WHERE rk <= 10
"""


def flatten_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed screen, food id and session id per distinct event key."""
    return flatten_params(read_table(spark, data_dir, "app_logs"))


def event_lookup(
    spark: SparkSession,
    data_dir: str,
    event_date: dt.date = LOOKUP_DATE,
    user_id: int = LOOKUP_USER,
    event_name: str = LOOKUP_EVENT,
) -> DataFrame:
    """What one account did (e.g. put in the cart) on one stored event date."""
    return find_events(read_table(spark, data_dir, "app_logs"), event_date, user_id, event_name)


def event_params_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event parameter with its position, key and both slots."""
    return unnest_params(read_table(spark, data_dir, "app_logs"))


def param_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each parameter key appears and which slot carries it."""
    return profile_param_keys(read_table(spark, data_dir, "app_logs"))


def app_logs_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seoul wall-clock time, date, week-of-year and week start of every event."""
    logs = read_table(spark, data_dir, "app_logs")
    d = local_date("event_timestamp")
    return logs.select(
        "event_timestamp",
        "user_pseudo_id",
        "event_name",
        local_datetime("event_timestamp").alias("event_datetime"),
        d.alias("local_date"),
        sunday_week_number(d).alias("week_number"),
        week_start(d).alias("week_start"),
    )


def app_logs_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each data-quality check of the event log (one row per check).

    Every check depends only on a row's content, so the log is grouped once by
    all its columns: each distinct row carries its number of copies, the
    checks count distinct rows weighted by copies, and the copies beyond the
    first are the repeated rows. One scan and one shuffle serve all checks.
    """
    logs = read_table(spark, data_dir, "app_logs")
    distinct_rows = logs.groupBy(*logs.columns).agg(F.count(F.lit(1)).alias("_copies"))
    keys = F.filter(F.transform("event_params", lambda e: e["key"]), lambda k: k.isNotNull())
    unknown = F.exists(
        "event_params",
        lambda e: (e["key"] == F.lit("firebase_screen"))
        & (e["value"]["string_value"].isNull() | ~e["value"]["string_value"].isin(*KNOWN_SCREENS)),
    )
    ts, d = F.col("event_timestamp"), F.col("event_date")
    checks = {
        "null_timestamp": ts.isNull(),
        "null_event_date": d.isNull(),
        "date_mismatch": ts.isNotNull() & d.isNotNull() & (d != local_date(ts)),
        "null_user": F.col("user_id").isNull(),
        "empty_params": ~has_params("event_params"),
        "repeated_param_key": F.size(keys) > F.size(F.array_distinct(keys)),
        "unknown_screen": F.coalesce(unknown, F.lit(False)),
    }
    copies = F.col("_copies")
    counts = distinct_rows.agg(
        *[F.sum(F.when(cond, copies).otherwise(0)).alias(name) for name, cond in checks.items()],
        F.sum(copies - 1).alias("repeated_row"),
    )
    names = [*checks, "repeated_row"]
    pairs = ", ".join(f"'{n}', {n}" for n in names)
    return counts.select(F.expr(f"stack({len(names)}, {pairs}) AS (`check`, `rows`)")).select(
        "check", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def top_cart_foods_daily(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Most added-to-cart foods per day: the ``top`` leaders with ties."""
    logs = read_table(spark, data_dir, "app_logs").where(
        (F.col("event_name") == "click_cart") & F.col("event_date").isNotNull()
    )
    events = flatten_params(logs, EVENT_KEY, {"food_id": ("food_id", "int")})
    carts = (
        events.where(F.col("food_id").isNotNull())
        .groupBy("event_date", "food_id")
        .agg(F.count(F.lit(1)).alias("carts"))
    )
    w = Window.partitionBy("event_date").orderBy(F.desc("carts"))
    return carts.withColumn("rk", F.rank().over(w).cast("bigint")).where(F.col("rk") <= top)
