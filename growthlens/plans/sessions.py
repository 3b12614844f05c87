"""Session reports over device event streams (20-second gap)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators import sessions as S
from growthlens.operators.sketches import relative_quantiles
from growthlens.sources import read_table

GAP_SECONDS = 20

# Per-event gap and session start per device, shared by the SQL below.
SESSION_STARTS_SQL = """
WITH e AS (
  SELECT user_pseudo_id, event_timestamp AS ts, floor(event_timestamp / 1000000) AS sec,
         make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS event_datetime
  FROM app_logs WHERE event_timestamp IS NOT NULL),
g AS (SELECT *, CAST(sec - lag(sec) OVER (PARTITION BY user_pseudo_id ORDER BY ts) AS BIGINT) AS diff_second FROM e)
SELECT *, CASE WHEN diff_second IS NULL OR diff_second >= 20 THEN 1 ELSE 0 END AS is_start FROM g
"""

SESSIONIZE_PER_USER_SQL = f"""
SELECT user_pseudo_id, event_datetime, diff_second,
       CAST(sum(is_start) OVER (PARTITION BY user_pseudo_id ORDER BY ts
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS custom_session_id
FROM ({SESSION_STARTS_SQL})
"""

SESSIONIZE_GLOBAL_COUNTER_SQL = f"""
SELECT user_pseudo_id, event_datetime, diff_second,
       CAST(sum(is_start) OVER (ORDER BY ts, user_pseudo_id, is_start DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS custom_session_id
FROM ({SESSION_STARTS_SQL})
"""

SESSION_SUMMARY_SQL = f"""
WITH s AS (
  SELECT user_pseudo_id, ts,
         sum(is_start) OVER (PARTITION BY user_pseudo_id ORDER BY ts
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number
  FROM ({SESSION_STARTS_SQL}))
SELECT user_pseudo_id, CAST(session_number AS BIGINT) AS session_number,
       min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS events,
       (max(ts) - min(ts)) / 1000000 AS duration_seconds,
       CAST(make_timestamp(min(ts)) + INTERVAL 9 HOUR AS DATE) AS start_date
FROM s GROUP BY user_pseudo_id, session_number
"""


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_logs")


def sessionize_global_counter(spark: SparkSession, data_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Session-start flags numbered by one running count over all devices."""
    return S.sessionize_global_counter(_logs(spark, data_dir), gap_seconds)


def sessionize_per_user(spark: SparkSession, data_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions numbered 1, 2, 3 within each device."""
    return S.sessionize_per_user(_logs(spark, data_dir), gap_seconds)


def session_summary(spark: SparkSession, data_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per device session with start, end, events and duration."""
    return S.session_summary(_logs(spark, data_dir), gap_seconds)


def session_duration_percentiles(spark: SparkSession, data_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Median and 90th percentile session length per day, within 1% of the exact values."""
    sessions = S.session_summary(_logs(spark, data_dir), gap_seconds)
    return relative_quantiles(
        sessions, ["start_date"], "duration_seconds", {"p50": 0.5, "p90": 0.9}, "sessions"
    )
