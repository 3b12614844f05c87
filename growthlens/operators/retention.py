"""Active users and retention over device activity.

Everything starts from :func:`active_days`, the distinct ``(user, local
date)`` pairs. That reduction is a partial aggregate, so a device with a huge
event count costs no more than one row per active day after the map side;
per-user windows then run over at most one row per calendar day.
Report-level windows (one row per offset or per day) are bounded by the
calendar and run on one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import local_date, month_key, safe_divide, sunday_week_number, week_start
from growthlens.functions.time import DEFAULT_TZ


def active_days(
    app_logs: DataFrame,
    user: str = "user_pseudo_id",
    ts: str = "event_timestamp",
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Distinct ``(user, local_date)`` of rows with a timestamp, in zone ``tz``."""
    return (
        app_logs.where(F.col(ts).isNotNull())
        .select(F.col(user).alias("user"), local_date(ts, tz).alias("local_date"))
        .distinct()
    )


def with_first(days: DataFrame, period: str, first: str = "first") -> DataFrame:
    """Add the user's earliest ``period`` value; the window holds one row per period."""
    return days.withColumn(first, F.min(period).over(Window.partitionBy("user")))


def _pooled(cnt: DataFrame, offset: str) -> DataFrame:
    w = Window.orderBy(offset)
    return cnt.withColumn("total_cnt", F.first("user_cnt").over(w))


def day_n_retention(days: DataFrame) -> DataFrame:
    """Users active exactly N days after their first day, pooled over cohorts."""
    cnt = (
        with_first(days, "local_date")
        .select(F.datediff("local_date", "first").cast("bigint").alias("diff_of_day"), "user")
        .groupBy("diff_of_day")
        .agg(F.count("user").alias("user_cnt"))
    )
    w = Window.orderBy("diff_of_day")
    out = cnt.select(
        "diff_of_day",
        "user_cnt",
        F.lag("user_cnt").over(w).alias("before_cnt"),
        F.first("user_cnt").over(w).alias("total_cnt"),
    )
    return out.select(
        "*",
        safe_divide(F.col("user_cnt"), F.col("total_cnt")).alias("total_cvr"),
        safe_divide(F.col("user_cnt"), F.col("before_cnt")).alias("funnel_cvr"),
    )


def weekly_retention(days: DataFrame, unit: str = "week") -> DataFrame:
    """Users per week offset from their first week, with the share of week 0.

    ``unit="week"`` counts calendar weeks (Sunday starts) and is right across
    New Year; ``unit="week_number"`` subtracts week-of-year numbers and ignores
    the year, as the classic query does.
    """
    if unit == "week":
        period = week_start("local_date")
    elif unit == "week_number":
        period = sunday_week_number("local_date")
    else:
        raise ValueError(f"unknown unit {unit!r}")
    weeks = days.select("user", period.alias("period")).distinct()
    first = with_first(weeks, "period")
    if unit == "week":
        diff = F.floor(F.datediff("period", "first") / 7)
    else:
        diff = F.col("period") - F.col("first")
    cnt = (
        first.select(diff.cast("bigint").alias("diff_of_week"), "user")
        .groupBy("diff_of_week")
        .agg(F.count("user").alias("user_cnt"))
    )
    out = cnt.withColumn("total_cnt", F.first("user_cnt").over(Window.orderBy("diff_of_week")))
    return out.select(
        "diff_of_week", "user_cnt", "total_cnt",
        safe_divide(F.col("user_cnt"), F.col("total_cnt")).alias("cvr"),
    )


def cohort_matrix(days: DataFrame) -> DataFrame:
    """Share of each first-day cohort active N days later."""
    cells = (
        with_first(days, "local_date", "cohort_date")
        .select("cohort_date", F.datediff("local_date", "cohort_date").alias("day_offset"), "user")
        .groupBy("cohort_date", "day_offset")
        .agg(F.count("user").alias("active_users"))
    )
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_date")
    )
    return cells.withColumn("cohort_size", size).select(
        "cohort_date",
        F.col("day_offset").cast("int").alias("day_offset"),
        "active_users",
        "cohort_size",
        safe_divide(F.col("active_users"), F.col("cohort_size")).alias("rate"),
    )


def daily_active(days: DataFrame) -> DataFrame:
    return days.groupBy("local_date").agg(F.count(F.lit(1)).alias("active_users"))


def weekly_active(days: DataFrame) -> DataFrame:
    return (
        days.select(week_start("local_date").alias("week_start"), "user")
        .distinct()
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def monthly_active(app_logs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct devices and distinct logged-in accounts per local month.

    One grouping with two exact distinct counts: Spark expands each row once
    per counted column and deduplicates map-side before the shuffle.
    """
    base = app_logs.where(F.col("event_timestamp").isNotNull()).select(
        month_key(local_date("event_timestamp", tz)).alias("month"), "user_pseudo_id", "user_id"
    )
    return base.groupBy("month").agg(
        F.count_distinct("user_pseudo_id").alias("active_devices"),
        F.count_distinct("user_id").alias("active_accounts"),
    )


def stickiness(days: DataFrame, window_days: int = 30) -> DataFrame:
    """DAU over devices active in the trailing ``window_days`` calendar days.

    A user active on day ``a`` is in the trailing window of days
    ``a .. a + window_days - 1``. Per user, overlapping coverage is merged
    into runs with a lag/lead over the user's active days; each run adds +1
    on its first day and -1 after its end. The daily trailing count is the
    running sum of those changes over the calendar, so no user-day is ever
    copied ``window_days`` times.
    """
    w = Window.partitionBy("user").orderBy("local_date")
    prev = F.lag("local_date").over(w)
    nxt = F.lead("local_date").over(w)
    marked = days.select(
        "local_date",
        (prev.isNull() | (F.datediff("local_date", prev) > window_days)).alias("opens"),
        (nxt.isNull() | (F.datediff(nxt, "local_date") > window_days)).alias("closes"),
    )
    # Every active day appears (delta 0 when it opens no run) so that each
    # reported day gets its running value.
    starts = marked.select(
        F.col("local_date").alias("d"), F.when(F.col("opens"), 1).otherwise(0).alias("delta")
    )
    ends = marked.where("closes").select(
        F.date_add("local_date", window_days).alias("d"), F.lit(-1).alias("delta")
    )
    deltas = starts.unionByName(ends).groupBy("d").agg(F.sum("delta").alias("delta"))
    trailing = deltas.select(
        F.col("d").alias("local_date"),
        F.sum("delta").over(Window.orderBy("d")).alias("mau"),
    )
    dau = daily_active(days).withColumnRenamed("active_users", "dau")
    return dau.join(trailing, "local_date", "left").select(
        "local_date",
        "dau",
        F.col("mau").cast("bigint").alias("mau"),
        safe_divide(F.col("dau"), F.col("mau")).alias("stickiness"),
    )


def new_vs_returning(days: DataFrame) -> DataFrame:
    """Per day: devices seen for the first time and devices seen before."""
    first = with_first(days, "local_date")
    return first.groupBy("local_date").agg(
        F.count_if(F.col("local_date") == F.col("first")).alias("new_users"),
        F.count_if(F.col("local_date") > F.col("first")).alias("returning_users"),
    )


def approx_daily_active(app_logs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct devices per local date, estimated from one sketch per date."""
    from growthlens.operators.sketches import approx_distinct

    rows = app_logs.where(F.col("event_timestamp").isNotNull()).select(
        local_date("event_timestamp", tz).alias("local_date"), "user_pseudo_id"
    )
    return approx_distinct(rows, ["local_date"], "user_pseudo_id", "active_users_estimate")


def day_n_retention_by_platform(app_logs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Day-N retention split by each device's first platform.

    A device's first platform is the platform of its earliest event that
    carries one (the smallest platform text among events at that instant);
    devices that never report a platform form the NULL group. Per platform
    and offset: devices active that many local days after their first day,
    the platform's day-0 devices and their ratio.
    """
    rows = app_logs.where(F.col("event_timestamp").isNotNull())
    first = (
        rows.where(F.col("platform").isNotNull())
        .groupBy(F.col("user_pseudo_id").alias("user"))
        .agg(F.min(F.struct("event_timestamp", "platform")).alias("_f"))
        .select("user", F.col("_f.platform").alias("first_platform"))
    )
    days = with_first(active_days(rows), "local_date")
    cells = (
        days.join(first, "user", "left")
        .groupBy("first_platform", F.datediff("local_date", "first").cast("bigint").alias("diff_of_day"))
        .agg(F.count(F.lit(1)).alias("user_cnt"))
    )
    total = F.max(F.when(F.col("diff_of_day") == 0, F.col("user_cnt"))).over(Window.partitionBy("first_platform"))
    return cells.withColumn("total_cnt", total).withColumn(
        "cvr", safe_divide(F.col("user_cnt"), F.col("total_cnt"))
    )


def survival_curve(days: DataFrame, last_day: dt.date, lost_after: int = 30) -> DataFrame:
    """Share of devices still in use N days after their first day (Kaplan and Meier's estimate).

    A device without activity in the last ``lost_after`` days up to ``last_day`` was
    lost on its last active day. Any other is still in use and counts as at
    risk only as far as it was watched, up to the cutoff ``lost_after`` days before
    ``last_day``; devices that came after the cutoff are left out. One row per
    day offset on which a device was lost.
    """
    cutoff = F.lit(last_day - dt.timedelta(days=lost_after))
    spans = days.where(F.col("local_date") <= F.lit(last_day)).groupBy("user").agg(
        F.min("local_date").alias("first"), F.max("local_date").alias("last")
    )
    ends = spans.where(F.col("first") <= cutoff).select(
        F.datediff(F.least("last", cutoff), "first").alias("day_offset"), (F.col("last") <= cutoff).alias("lost")
    )
    counts = ends.groupBy("day_offset").agg(F.count_if("lost").alias("lost"), F.count(F.lit(1)).alias("left"))
    later = Window.orderBy(F.desc("day_offset"))
    so_far = Window.orderBy("day_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counts.withColumn("at_risk", F.sum("left").over(later))
        .where(F.col("lost") > 0)
        .withColumn("survival", F.product(1 - F.col("lost") / F.col("at_risk")).over(so_far))
        .select("day_offset", "at_risk", "lost", "survival")
    )
