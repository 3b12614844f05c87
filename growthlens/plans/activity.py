"""Analyst activity reports over warehouse query logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators import activity as A
from growthlens.sources import read_table

WEEK_SQL = "CAST(strftime(query_date, '%U') AS BIGINT)"

CALENDAR_WEEK_LEADERS_SQL = """
WITH counts AS (
    SELECT "user", team, query_date - CAST(dayofweek(query_date) AS INTEGER) AS week_start, count(*) AS query_cnt
    FROM query_logs WHERE "user" IS NOT NULL AND query_date IS NOT NULL GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY team, week_start ORDER BY query_cnt DESC) AS BIGINT) AS rk FROM counts QUALIFY rk = 1
"""

CALENDAR_WEEK_BEFORE_SQL = """
WITH counts AS (
    SELECT "user", query_date - CAST(dayofweek(query_date) AS INTEGER) AS week_start, count(*) AS query_cnt
    FROM query_logs WHERE "user" IS NOT NULL AND query_date IS NOT NULL GROUP BY ALL)
SELECT a.*, coalesce(b.query_cnt, 0) AS week_before_query_cnt
FROM counts a LEFT JOIN counts b ON a."user" = b."user" AND b.week_start = a.week_start - 7
"""

ACTIVITY_TOTAL_PER_USER_SQL = """
SELECT "user", team, query_date,
       CAST(count(query_date) OVER (PARTITION BY "user") AS BIGINT) AS total_query_cnt
FROM query_logs
"""

ACTIVITY_TOTAL_COUNT_USER_SQL = """
SELECT "user", team, query_date,
       CAST(count("user") OVER (PARTITION BY "user") AS BIGINT) AS total_query_cnt
FROM query_logs
"""

ACTIVITY_RUNNING_COUNT_SQL = """
SELECT "user", team, query_date,
       CAST(count("user") OVER (PARTITION BY "user" ORDER BY query_date ASC NULLS FIRST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_cnt
FROM query_logs
"""

ACTIVE_DAY_ORDINAL_SQL = """
WITH t AS (SELECT DISTINCT "user", team, query_date FROM query_logs),
c AS (SELECT *, count("user") OVER (PARTITION BY "user" ORDER BY query_date ASC NULLS FIRST
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS query_cnt FROM t)
SELECT "user", team, query_date, CAST(query_cnt AS BIGINT) AS query_cnt,
       CAST(sum(query_cnt) OVER (PARTITION BY "user" ORDER BY query_date ASC NULLS FIRST, team ASC NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_query_cnt
FROM c
"""

WEEKLY_COUNTS_SQL = f"""
SELECT "user", team, {WEEK_SQL} AS week_number, CAST(count("user") AS BIGINT) AS query_cnt
FROM query_logs GROUP BY 1, 2, 3
"""

WEEKLY_TEAM_LEADERS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY team, week_number ORDER BY query_cnt DESC) AS BIGINT) AS rk
  FROM ({WEEKLY_COUNTS_SQL})) WHERE rk = 1
"""

WEEKLY_TEAM_LEADERS_CUMULATIVE_SQL = f"""
WITH r AS (SELECT "user", team, {WEEK_SQL} AS week_number FROM query_logs),
c AS (SELECT *, CAST(count("user") OVER (PARTITION BY "user" ORDER BY week_number ASC NULLS FIRST
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS week_cnt FROM r),
k AS (SELECT *, rank() OVER (PARTITION BY week_number, team ORDER BY week_cnt DESC) AS team_rank FROM c)
SELECT DISTINCT "user", team, week_number, week_cnt, CAST(team_rank AS BIGINT) AS team_rank FROM k WHERE team_rank = 1
"""

PREVIOUS_WEEK_ACTIVITY_SQL = f"""
SELECT *, lag(query_cnt) OVER (PARTITION BY "user" ORDER BY week_number ASC NULLS FIRST, team ASC NULLS FIRST)
       AS prev_query_cnt
FROM ({WEEKLY_COUNTS_SQL})
"""

PREVIOUS_WEEK_ACTIVITY_WINDOWED_SQL = f"""
WITH r AS (SELECT "user", team, {WEEK_SQL} AS week_number FROM query_logs),
c AS (SELECT DISTINCT "user", team, week_number,
             CAST(count("user") OVER (PARTITION BY "user", week_number) AS BIGINT) AS week_cnt FROM r)
SELECT *, lag(week_cnt) OVER (PARTITION BY "user" ORDER BY week_number ASC NULLS FIRST, team ASC NULLS FIRST)
       AS last_week_cnt
FROM c
"""

CUMULATIVE_DAILY_ACTIVITY_SQL = """
WITH c AS (SELECT "user", team, query_date, CAST(count("user") AS BIGINT) AS query_cnt
           FROM query_logs GROUP BY 1, 2, 3)
SELECT *, CAST(sum(query_cnt) OVER (PARTITION BY "user" ORDER BY query_date ASC NULLS FIRST, team ASC NULLS FIRST
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_cnt
FROM c
"""


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_logs")


def activity_total_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run plus its analyst's number of dated runs."""
    return A.with_user_total(_logs(spark, data_dir), counted=A.DATE)


def activity_total_count_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run plus its analyst's number of runs (NULL analysts get 0)."""
    return A.with_user_total(_logs(spark, data_dir), counted=A.USER)


def activity_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run plus its analyst's runs up to and including that day."""
    return A.with_running_count(_logs(spark, data_dir))


def active_day_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal of each analyst's distinct (team, day) entries and its running sum."""
    return A.active_day_ordinal(_logs(spark, data_dir))


def weekly_team_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most active analyst per team and week, ties kept."""
    return A.period_leaders(_logs(spark, data_dir))


def weekly_team_leaders_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and week, the analysts with most runs to date among those active that week."""
    return A.cumulative_period_leaders(_logs(spark, data_dir))


def previous_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly runs beside the runs of the analyst's previous active week."""
    return A.previous_period(_logs(spark, data_dir))


def previous_week_activity_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous active week's runs per analyst, counting the whole week across teams."""
    return A.previous_period_windowed(_logs(spark, data_dir))


def cumulative_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily runs per analyst and team with the running total over days."""
    return A.cumulative_activity(_logs(spark, data_dir))


def calendar_week_team_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most active analysts per team and calendar week, ties kept."""
    return A.calendar_week_leaders(_logs(spark, data_dir))


def activity_calendar_week_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each analyst's runs per calendar week beside those of the week just before."""
    return A.calendar_week_before(_logs(spark, data_dir))
