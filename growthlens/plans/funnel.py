"""Funnel reports over app events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.operators.funnel import (
    open_funnel,
    ordered_session_funnel,
    ordered_session_funnel_by_entry,
    step_conversion,
    time_to_last_step,
    weekly_conversion_by_platform,
)
from growthlens.operators.sketches import relative_quantiles
from growthlens.functions import local_date, week_start
from growthlens.functions.time import MICROS_PER_SECOND
from growthlens.sources import read_table

START = dt.date(2022, 8, 1)
END = dt.date(2022, 8, 18)

# Merged funnel events of the range with their step (shared by the SQL below).
FUNNEL_EVENTS_SQL = """
SELECT event_date, event_timestamp, event_name, user_id, user_pseudo_id, platform,
       event_name || '-' || screen AS screen_view,
       CAST(CASE event_name || '-' || screen
         WHEN 'screen_view-welcome' THEN 1 WHEN 'screen_view-home' THEN 2
         WHEN 'screen_view-food_category' THEN 3 WHEN 'screen_view-restaurant' THEN 4
         WHEN 'screen_view-cart' THEN 5 WHEN 'click_payment-cart' THEN 6 END AS BIGINT) AS step_number
FROM (
  SELECT event_date, event_timestamp, event_name, user_id, user_pseudo_id, platform,
         max(CASE WHEN p.key = 'firebase_screen' THEN p.value.string_value END) AS screen
  FROM (SELECT *, unnest(event_params) AS p FROM app_logs
        WHERE event_name IN ('screen_view', 'click_payment')
          AND event_date BETWEEN DATE '2022-08-01' AND DATE '2022-08-18')
  GROUP BY event_date, event_timestamp, event_name, user_id, user_pseudo_id, platform)
"""

# Seconds from the first funnel step to the payment, per session that has both.
TIME_TO_CONVERT_SQL = """
WITH e AS (
  SELECT user_pseudo_id AS u, event_timestamp AS t, event_name AS name,
         list_max(list_transform(list_filter(event_params, lambda e: e.key = 'session_id'), lambda e: e.value.string_value)) AS s,
         list_max(list_transform(list_filter(event_params, lambda e: e.key = 'firebase_screen'), lambda e: e.value.string_value)) AS screen
  FROM app_logs WHERE event_timestamp IS NOT NULL),
a AS (SELECT u, s, min(t) AS t FROM e WHERE s IS NOT NULL AND name = 'screen_view'
      AND screen IN ('welcome', 'home', 'food_category', 'restaurant', 'cart') GROUP BY u, s),
b AS (SELECT a.u, a.s, a.t AS started, min(e.t) AS ended FROM a JOIN e ON e.u = a.u AND e.s = a.s AND e.t >= a.t
      WHERE name = 'click_payment' AND screen = 'cart' GROUP BY ALL)
SELECT CAST(CAST(make_timestamp(started) + INTERVAL 9 HOUR AS DATE)
            - CAST(dayofweek(make_timestamp(started) + INTERVAL 9 HOUR) AS INTEGER) AS DATE) AS week_start,
       (ended - started) / 1000000 AS seconds
FROM b
"""

FUNNEL_DAILY_SQL = f"""
SELECT event_date, screen_view, step_number, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS cnt
FROM ({FUNNEL_EVENTS_SQL}) WHERE step_number IS NOT NULL
GROUP BY event_date, screen_view, step_number
"""

FUNNEL_PERIOD_SQL = f"""
SELECT screen_view, step_number, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS cnt
FROM ({FUNNEL_EVENTS_SQL}) WHERE step_number IS NOT NULL
GROUP BY screen_view, step_number
"""

FUNNEL_BY_PLATFORM_SQL = f"""
SELECT event_date, platform, screen_view, step_number,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS cnt
FROM ({FUNNEL_EVENTS_SQL}) WHERE step_number IS NOT NULL
GROUP BY event_date, platform, screen_view, step_number
"""

STEP_CONVERSION_SQL = f"""
WITH steps(step_number, screen_view) AS (VALUES
  (1, 'screen_view-welcome'), (2, 'screen_view-home'), (3, 'screen_view-food_category'),
  (4, 'screen_view-restaurant'), (5, 'screen_view-cart'), (6, 'click_payment-cart')),
c AS (SELECT step_number, count(DISTINCT user_pseudo_id) AS users
      FROM ({FUNNEL_EVENTS_SQL}) WHERE step_number IS NOT NULL GROUP BY step_number),
j AS (SELECT CAST(s.step_number AS BIGINT) AS step_number, s.screen_view,
             CAST(coalesce(c.users, 0) AS BIGINT) AS users
      FROM steps s LEFT JOIN c ON c.step_number = s.step_number)
SELECT step_number, screen_view, users,
       users / NULLIF(first_value(users) OVER (ORDER BY step_number), 0) AS rate_from_first,
       users / NULLIF(lag(users) OVER (ORDER BY step_number), 0) AS rate_from_previous
FROM j
"""

ORDERED_SESSION_FUNNEL_SQL = """
WITH rows AS (
  SELECT user_pseudo_id, event_timestamp AS ts,
    list_max(list_transform(list_filter(event_params, lambda e: e.key = 'session_id'), lambda e: e.value.string_value)) AS session_id,
    CASE event_name || '-' || list_max(list_transform(list_filter(event_params, lambda e: e.key = 'firebase_screen'), lambda e: e.value.string_value))
      WHEN 'screen_view-welcome' THEN 1 WHEN 'screen_view-home' THEN 2
      WHEN 'screen_view-food_category' THEN 3 WHEN 'screen_view-restaurant' THEN 4
      WHEN 'screen_view-cart' THEN 5 WHEN 'click_payment-cart' THEN 6 END AS step
  FROM app_logs
  WHERE event_date BETWEEN DATE '2022-08-01' AND DATE '2022-08-18' AND event_timestamp IS NOT NULL),
h AS (SELECT DISTINCT user_pseudo_id, session_id, ts, step FROM rows
      WHERE session_id IS NOT NULL AND step IS NOT NULL),
s1 AS (SELECT user_pseudo_id, session_id, min(ts) AS t FROM h WHERE step = 1 GROUP BY ALL),
s2 AS (SELECT h.user_pseudo_id, h.session_id, min(h.ts) AS t FROM h JOIN s1 USING (user_pseudo_id, session_id)
       WHERE h.step = 2 AND h.ts >= s1.t GROUP BY ALL),
s3 AS (SELECT h.user_pseudo_id, h.session_id, min(h.ts) AS t FROM h JOIN s2 USING (user_pseudo_id, session_id)
       WHERE h.step = 3 AND h.ts >= s2.t GROUP BY ALL),
s4 AS (SELECT h.user_pseudo_id, h.session_id, min(h.ts) AS t FROM h JOIN s3 USING (user_pseudo_id, session_id)
       WHERE h.step = 4 AND h.ts >= s3.t GROUP BY ALL),
s5 AS (SELECT h.user_pseudo_id, h.session_id, min(h.ts) AS t FROM h JOIN s4 USING (user_pseudo_id, session_id)
       WHERE h.step = 5 AND h.ts >= s4.t GROUP BY ALL),
s6 AS (SELECT h.user_pseudo_id, h.session_id, min(h.ts) AS t FROM h JOIN s5 USING (user_pseudo_id, session_id)
       WHERE h.step = 6 AND h.ts >= s5.t GROUP BY ALL)
SELECT CAST(1 AS BIGINT) AS step_number, 'screen_view-welcome' AS screen_view, CAST((SELECT count(*) FROM s1) AS BIGINT) AS sessions
UNION ALL SELECT 2, 'screen_view-home', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'screen_view-food_category', (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'screen_view-restaurant', (SELECT count(*) FROM s4)
UNION ALL SELECT 5, 'screen_view-cart', (SELECT count(*) FROM s5)
UNION ALL SELECT 6, 'click_payment-cart', (SELECT count(*) FROM s6)
"""


WEEKLY_FUNNEL_BY_PLATFORM_SQL = """
WITH e AS (
  SELECT event_date, event_timestamp, event_name, user_id, user_pseudo_id, platform,
         max(CASE WHEN p.key = 'firebase_screen' THEN p.value.string_value END) AS screen
  FROM (SELECT *, unnest(event_params) AS p FROM app_logs
        WHERE event_name IN ('screen_view', 'click_payment') AND event_date IS NOT NULL)
  GROUP BY event_date, event_timestamp, event_name, user_id, user_pseudo_id, platform),
s AS (SELECT CAST(event_date - CAST(dayofweek(event_date) AS INTEGER) AS DATE) AS week_start, platform, user_pseudo_id,
             CASE event_name || '-' || screen
               WHEN 'screen_view-welcome' THEN 1 WHEN 'screen_view-home' THEN 2
               WHEN 'screen_view-food_category' THEN 3 WHEN 'screen_view-restaurant' THEN 4
               WHEN 'screen_view-cart' THEN 5 WHEN 'click_payment-cart' THEN 6 END AS step_number FROM e),
c AS (SELECT week_start, platform, step_number, count(DISTINCT user_pseudo_id) AS users
      FROM s WHERE step_number IS NOT NULL GROUP BY ALL),
steps(step_number, screen_view) AS (VALUES
  (1, 'screen_view-welcome'), (2, 'screen_view-home'), (3, 'screen_view-food_category'),
  (4, 'screen_view-restaurant'), (5, 'screen_view-cart'), (6, 'click_payment-cart')),
g AS (SELECT DISTINCT week_start, platform FROM c),
f AS (SELECT g.week_start, g.platform, CAST(steps.step_number AS BIGINT) AS step_number, steps.screen_view,
             CAST(coalesce(c.users, 0) AS BIGINT) AS users
      FROM g CROSS JOIN steps
      LEFT JOIN c ON c.week_start = g.week_start AND c.platform IS NOT DISTINCT FROM g.platform
                 AND c.step_number = steps.step_number)
SELECT *, users / NULLIF(first_value(users) OVER w, 0) AS rate_from_first,
       users / NULLIF(lag(users) OVER w, 0) AS rate_from_previous
FROM f WINDOW w AS (PARTITION BY week_start, platform ORDER BY step_number)
"""


SESSION_FUNNEL_BY_ENTRY_SCREEN_SQL = """
WITH rows AS (
  SELECT user_pseudo_id, event_timestamp AS ts,
    list_max(list_transform(list_filter(event_params, lambda e: e.key = 'session_id'), lambda e: e.value.string_value)) AS session_id,
    list_max(list_transform(list_filter(event_params, lambda e: e.key = 'firebase_screen'), lambda e: e.value.string_value)) AS screen,
    event_name
  FROM app_logs
  WHERE event_date BETWEEN DATE '2022-08-01' AND DATE '2022-08-18' AND event_timestamp IS NOT NULL),
r AS (SELECT *, CASE event_name || '-' || screen
      WHEN 'screen_view-welcome' THEN 1 WHEN 'screen_view-home' THEN 2
      WHEN 'screen_view-food_category' THEN 3 WHEN 'screen_view-restaurant' THEN 4
      WHEN 'screen_view-cart' THEN 5 WHEN 'click_payment-cart' THEN 6 END AS step
      FROM rows WHERE session_id IS NOT NULL),
ent AS (SELECT user_pseudo_id, session_id,
               (min(CASE WHEN screen IS NOT NULL THEN struct_pack(t := ts, s := screen) END)).s AS entry_screen
        FROM r GROUP BY ALL),
h AS (SELECT DISTINCT user_pseudo_id, session_id, ts, step FROM r WHERE step IS NOT NULL),
s1 AS (SELECT user_pseudo_id, session_id, min(ts) AS t FROM h WHERE step = 1 GROUP BY ALL),
s2 AS (SELECT h.user_pseudo_id, h.session_id, min(h.ts) AS t FROM h JOIN s1 USING (user_pseudo_id, session_id)
       WHERE h.step = 2 AND h.ts >= s1.t GROUP BY ALL),
s3 AS (SELECT h.user_pseudo_id, h.session_id, min(h.ts) AS t FROM h JOIN s2 USING (user_pseudo_id, session_id)
       WHERE h.step = 3 AND h.ts >= s2.t GROUP BY ALL),
s4 AS (SELECT h.user_pseudo_id, h.session_id, min(h.ts) AS t FROM h JOIN s3 USING (user_pseudo_id, session_id)
       WHERE h.step = 4 AND h.ts >= s3.t GROUP BY ALL),
s5 AS (SELECT h.user_pseudo_id, h.session_id, min(h.ts) AS t FROM h JOIN s4 USING (user_pseudo_id, session_id)
       WHERE h.step = 5 AND h.ts >= s4.t GROUP BY ALL),
s6 AS (SELECT h.user_pseudo_id, h.session_id, min(h.ts) AS t FROM h JOIN s5 USING (user_pseudo_id, session_id)
       WHERE h.step = 6 AND h.ts >= s5.t GROUP BY ALL),
reached AS (SELECT user_pseudo_id, session_id, 1 AS step_number FROM s1
            UNION ALL SELECT user_pseudo_id, session_id, 2 FROM s2
            UNION ALL SELECT user_pseudo_id, session_id, 3 FROM s3
            UNION ALL SELECT user_pseudo_id, session_id, 4 FROM s4
            UNION ALL SELECT user_pseudo_id, session_id, 5 FROM s5
            UNION ALL SELECT user_pseudo_id, session_id, 6 FROM s6),
c AS (SELECT entry_screen, step_number, count(*) AS sessions FROM reached JOIN ent USING (user_pseudo_id, session_id)
      GROUP BY ALL),
steps(step_number, screen_view) AS (VALUES
  (1, 'screen_view-welcome'), (2, 'screen_view-home'), (3, 'screen_view-food_category'),
  (4, 'screen_view-restaurant'), (5, 'screen_view-cart'), (6, 'click_payment-cart'))
SELECT g.entry_screen, CAST(steps.step_number AS BIGINT) AS step_number, steps.screen_view,
       CAST(coalesce(c.sessions, 0) AS BIGINT) AS sessions
FROM (SELECT DISTINCT entry_screen FROM ent) g CROSS JOIN steps
LEFT JOIN c ON c.entry_screen IS NOT DISTINCT FROM g.entry_screen AND c.step_number = steps.step_number
"""


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_logs")


def funnel_daily(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Distinct devices per day at each open funnel step."""
    return open_funnel(_logs(spark, data_dir), start, end, by=("event_date",))


def funnel_period(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Distinct devices reaching each open funnel step over the whole range."""
    return open_funnel(_logs(spark, data_dir), start, end, by=())


def funnel_by_platform(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Daily open funnel split by platform."""
    return open_funnel(_logs(spark, data_dir), start, end, by=("event_date", "platform"))


def funnel_step_conversion(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Step-to-step and overall conversion of the open funnel."""
    return step_conversion(_logs(spark, data_dir), start, end)


def funnel_ordered_session(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Closed funnel: sessions passing the steps in order."""
    return ordered_session_funnel(_logs(spark, data_dir), start, end)


def approx_funnel_daily(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Daily open funnel with device estimates (exact below 1,000 devices, about 2% error above)."""
    return open_funnel(_logs(spark, data_dir), start, end, by=("event_date",), approximate=True)


def funnel_weekly_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly open funnel per platform with step-to-step conversion, every step listed."""
    return weekly_conversion_by_platform(_logs(spark, data_dir))


def session_funnel_by_entry_screen(
    spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END
) -> DataFrame:
    """Closed funnel split by the screen each session starts on."""
    return ordered_session_funnel_by_entry(_logs(spark, data_dir), start, end)


def funnel_time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile seconds from a session's first step to its payment, per week, within 1%."""
    passed = time_to_last_step(_logs(spark, data_dir)).select(
        week_start(local_date("start")).alias("week_start"), ((F.col("end") - F.col("start")) / MICROS_PER_SECOND).alias("seconds")
    )
    return relative_quantiles(passed, ["week_start"], "seconds", {"p50": 0.5, "p90": 0.9}, "sessions")
