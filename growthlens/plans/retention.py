"""Retention and active-user reports over device activity (Seoul local dates)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions import month_start
from growthlens.operators import retention as R
from growthlens.operators.sketches import daily_sketches, merged_sketches, rolling_distinct
from growthlens.sources import job_output_dir, read_table, write_table

LAST_DAY = dt.date(2023, 6, 30)
ROLLING_DAYS = (7, 30, 90)

# Distinct (user, Seoul date) pairs of rows with a timestamp, shared by the SQL below.
ACTIVE_DAYS_SQL = """
SELECT DISTINCT user_pseudo_id AS u,
       CAST(make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS DATE) AS d
FROM app_logs WHERE event_timestamp IS NOT NULL
"""

RETENTION_DAY_N_SQL = f"""
WITH f AS (SELECT u, d, min(d) OVER (PARTITION BY u) AS first FROM ({ACTIVE_DAYS_SQL})),
c AS (SELECT CAST(d - first AS BIGINT) AS diff_of_day, count(u) AS user_cnt FROM f GROUP BY 1),
r AS (SELECT diff_of_day, CAST(user_cnt AS BIGINT) AS user_cnt,
             CAST(lag(user_cnt) OVER (ORDER BY diff_of_day) AS BIGINT) AS before_cnt,
             CAST(first_value(user_cnt) OVER (ORDER BY diff_of_day) AS BIGINT) AS total_cnt FROM c)
SELECT *, user_cnt / NULLIF(total_cnt, 0) AS total_cvr, user_cnt / NULLIF(before_cnt, 0) AS funnel_cvr FROM r
"""

RETENTION_WEEKLY_SQL = f"""
WITH w AS (SELECT DISTINCT u, CAST(strftime(d, '%U') AS BIGINT) AS wk FROM ({ACTIVE_DAYS_SQL})),
f AS (SELECT u, wk, min(wk) OVER (PARTITION BY u) AS first FROM w),
c AS (SELECT wk - first AS diff_of_week, CAST(count(u) AS BIGINT) AS user_cnt FROM f GROUP BY 1)
SELECT diff_of_week, user_cnt, first_value(user_cnt) OVER (ORDER BY diff_of_week) AS total_cnt,
       user_cnt / first_value(user_cnt) OVER (ORDER BY diff_of_week) AS cvr FROM c
"""

RETENTION_CALENDAR_WEEK_SQL = f"""
WITH w AS (SELECT DISTINCT u, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS ws FROM ({ACTIVE_DAYS_SQL})),
f AS (SELECT u, ws, min(ws) OVER (PARTITION BY u) AS first FROM w),
c AS (SELECT CAST((ws - first) // 7 AS BIGINT) AS diff_of_week, CAST(count(u) AS BIGINT) AS user_cnt FROM f GROUP BY 1)
SELECT diff_of_week, user_cnt, first_value(user_cnt) OVER (ORDER BY diff_of_week) AS total_cnt,
       user_cnt / first_value(user_cnt) OVER (ORDER BY diff_of_week) AS cvr FROM c
"""

COHORT_MATRIX_SQL = f"""
WITH f AS (SELECT u, d, min(d) OVER (PARTITION BY u) AS cohort_date FROM ({ACTIVE_DAYS_SQL})),
c AS (SELECT cohort_date, CAST(d - cohort_date AS INTEGER) AS day_offset,
             CAST(count(*) AS BIGINT) AS active_users FROM f GROUP BY 1, 2),
s AS (SELECT cohort_date, CAST(count(DISTINCT u) AS BIGINT) AS cohort_size FROM f GROUP BY 1)
SELECT c.cohort_date, day_offset, active_users, cohort_size, active_users / cohort_size AS rate
FROM c JOIN s USING (cohort_date)
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT d AS local_date, CAST(count(*) AS BIGINT) AS active_users FROM ({ACTIVE_DAYS_SQL}) GROUP BY d
"""

WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start,
       CAST(count(DISTINCT u) AS BIGINT) AS active_users
FROM ({ACTIVE_DAYS_SQL}) GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = """
SELECT CAST(year(ld) * 100 + month(ld) AS BIGINT) AS month,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS active_devices,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_accounts
FROM (SELECT *, CAST(make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS DATE) AS ld
      FROM app_logs WHERE event_timestamp IS NOT NULL)
GROUP BY 1
"""

STICKINESS_SQL = f"""
WITH a AS ({ACTIVE_DAYS_SQL}),
days AS (SELECT DISTINCT d FROM a)
SELECT days.d AS local_date,
       CAST(count(DISTINCT a.u) FILTER (WHERE a.d = days.d) AS BIGINT) AS dau,
       CAST(count(DISTINCT a.u) AS BIGINT) AS mau,
       count(DISTINCT a.u) FILTER (WHERE a.d = days.d) / count(DISTINCT a.u) AS stickiness
FROM days JOIN a ON a.d BETWEEN days.d - 29 AND days.d
GROUP BY days.d
"""

NEW_VS_RETURNING_SQL = f"""
WITH f AS (SELECT u, d, min(d) OVER (PARTITION BY u) AS first FROM ({ACTIVE_DAYS_SQL}))
SELECT d AS local_date,
       CAST(count(*) FILTER (WHERE d = first) AS BIGINT) AS new_users,
       CAST(count(*) FILTER (WHERE d > first) AS BIGINT) AS returning_users
FROM f GROUP BY d
"""


RETENTION_BY_PLATFORM_SQL = f"""
WITH r AS (SELECT user_pseudo_id AS u, platform,
                  row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, platform) AS k
           FROM app_logs WHERE event_timestamp IS NOT NULL AND platform IS NOT NULL),
f AS (SELECT u, platform AS first_platform FROM r WHERE k = 1),
d AS (SELECT u, d, min(d) OVER (PARTITION BY u) AS first FROM ({ACTIVE_DAYS_SQL})),
c AS (SELECT first_platform, CAST(d - first AS BIGINT) AS diff_of_day, CAST(count(*) AS BIGINT) AS user_cnt
      FROM d LEFT JOIN f USING (u) GROUP BY 1, 2)
SELECT *, max(CASE WHEN diff_of_day = 0 THEN user_cnt END) OVER (PARTITION BY first_platform) AS total_cnt,
       user_cnt / max(CASE WHEN diff_of_day = 0 THEN user_cnt END) OVER (PARTITION BY first_platform) AS cvr
FROM c
"""

SURVIVAL_CURVE_SQL = f"""
WITH s AS (SELECT u, min(d) AS first, max(d) AS last FROM ({ACTIVE_DAYS_SQL}) WHERE d <= DATE '2023-06-30' GROUP BY u),
e AS (SELECT least(last, DATE '2023-05-31') - first AS n, last <= DATE '2023-05-31' AS lost FROM s WHERE first <= DATE '2023-05-31'),
r AS (SELECT n, count(*) AS lost, (SELECT count(*) FROM e x WHERE x.n >= e.n) AS at_risk FROM e WHERE lost GROUP BY n)
SELECT CAST(n AS INTEGER) AS day_offset, at_risk, lost,
       product(1 - lost / at_risk) OVER (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM r
"""


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.active_days(read_table(spark, data_dir, "app_logs"))


def retention_day_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices active exactly N local days after their first day, pooled over cohorts."""
    return R.day_n_retention(_days(spark, data_dir))


def retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention by difference of week-of-year numbers (year ignored)."""
    return R.weekly_retention(_days(spark, data_dir), unit="week_number")


def retention_calendar_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention by calendar weeks since the first active week."""
    return R.weekly_retention(_days(spark, data_dir), unit="week")


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-N retention per first-day cohort."""
    return R.cohort_matrix(_days(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per Seoul date."""
    return R.daily_active(_days(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per Sunday-to-Saturday week."""
    return R.weekly_active(_days(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices and logged-in accounts per month."""
    return R.monthly_active(read_table(spark, data_dir, "app_logs"))


def dau_mau_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily actives over actives of the trailing 30 calendar days."""
    return R.stickiness(_days(spark, data_dir))


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's devices split into first-seen and returning."""
    return R.new_vs_returning(_days(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated daily active devices (exact below 1,000 devices, about 1% error above)."""
    return R.approx_daily_active(read_table(spark, data_dir, "app_logs"))


def retention_by_first_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-N retention of devices split by the platform they were first seen on."""
    return R.day_n_retention_by_platform(read_table(spark, data_dir, "app_logs"))


def retention_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of devices still in use N days after their first day, new devices counted as far as they were seen."""
    return R.survival_curve(_days(spark, data_dir), LAST_DAY)


def _stored_sketches(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema("local_date date, sketch binary, month date").parquet(table).select("local_date", "sketch")


def add_active_devices(app_logs: DataFrame, table: str) -> None:
    """Merge newly arrived events into the stored daily summaries of active devices.

    Only the months of these events are rewritten. Events that were merged
    before change nothing, so a batch may be repeated.
    """
    spark = app_logs.sparkSession
    new = daily_sketches(R.active_days(app_logs)).checkpoint()
    months = new.select(month_start("local_date").alias("month")).distinct()
    stored = spark.read.schema("local_date date, sketch binary, month date").parquet(table)
    touched = stored.join(F.broadcast(months), "month", "left_semi").select("local_date", "sketch")
    # Read in full before its files are replaced.
    merged = merged_sketches(touched, new).withColumn("month", month_start("local_date")).checkpoint()
    write_table(merged, table, partition_by=["month"], dynamic=True)


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices of the last 7, 30 and 90 days, from one stored summary per day."""
    table = f"{job_output_dir(spark, 'rolling_active_devices', data_dir)}/daily_devices"
    write_table(daily_sketches(_days(spark, data_dir)).withColumn("month", month_start("local_date")), table, partition_by=["month"])
    return rolling_distinct(_stored_sketches(spark, table), ROLLING_DAYS, "active_devices_estimate")
