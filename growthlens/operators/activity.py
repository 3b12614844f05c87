"""Analyst activity over warehouse query logs.

Query logs have no id, so equal rows are separate runs, and one scheduler
account may hold a large share of all rows. Counting therefore happens in
aggregates with map-side combining first; windows then run over per-user
summaries bounded by the calendar (days or weeks times teams), and row-level
outputs get their values back through a join on the summary key, which
adaptive execution can split when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import sunday_week_number

USER, TEAM, DATE = "user", "team", "query_date"


def _null_safe_join(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    s = summary
    for k in keys:
        s = s.withColumnRenamed(k, f"_s_{k}")
    cond = [rows[k].eqNullSafe(s[f"_s_{k}"]) for k in keys]
    return rows.join(s, cond, "inner").drop(*[f"_s_{k}" for k in keys])


def with_user_total(logs: DataFrame, counted: str = DATE, out: str = "total_query_cnt") -> DataFrame:
    """Each row plus the number of its user's rows with non-NULL ``counted``.

    All NULL users form one group. Equivalent to ``count(counted) OVER
    (PARTITION BY user)`` without putting a hot user's rows in one task.
    """
    totals = logs.groupBy(USER).agg(F.count(counted).alias(out))
    return _null_safe_join(logs, totals, [USER]).select(USER, TEAM, DATE, out)


def with_running_count(logs: DataFrame, out: str = "running_cnt") -> DataFrame:
    """Each row plus its user's number of runs dated on or before the row's date.

    NULL dates sort first (they count toward every row of the user); rows of
    one day share a value; NULL users get 0.
    """
    per_day = logs.groupBy(USER, DATE).agg(F.count(USER).alias("_n"))
    w = Window.partitionBy(USER).orderBy(F.asc_nulls_first(DATE)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = per_day.select(USER, DATE, F.sum("_n").over(w).alias(out))
    return _null_safe_join(logs, running, [USER, DATE]).select(USER, TEAM, DATE, out)


def active_day_ordinal(logs: DataFrame) -> DataFrame:
    """Ordinal of each distinct (user, team, date) among the user's dated tuples,
    and the running sum of those ordinals (the dedup-then-count variant)."""
    tuples = logs.select(USER, TEAM, DATE).distinct()
    by_date = Window.partitionBy(USER).orderBy(F.asc_nulls_first(DATE))
    ordered = Window.partitionBy(USER).orderBy(
        F.asc_nulls_first(DATE), F.asc_nulls_first(TEAM)
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_cnt = tuples.withColumn("query_cnt", F.count(USER).over(by_date))
    return with_cnt.withColumn("cumulative_query_cnt", F.sum("query_cnt").over(ordered))


def _weekly(logs: DataFrame) -> DataFrame:
    return logs.withColumn("week_number", sunday_week_number(DATE))


def weekly_counts(logs: DataFrame) -> DataFrame:
    """Runs per (user, team, week-of-year); NULL users count 0."""
    return _weekly(logs).groupBy(USER, TEAM, "week_number").agg(F.count(USER).alias("query_cnt"))


def period_leaders(logs: DataFrame) -> DataFrame:
    """Most active user per team and week, ties kept (rank 1)."""
    w = Window.partitionBy(TEAM, "week_number").orderBy(F.desc("query_cnt"))
    return (
        weekly_counts(logs)
        .withColumn("rk", F.rank().over(w).cast("bigint"))
        .where(F.col("rk") == 1)
    )


def cumulative_period_leaders(logs: DataFrame) -> DataFrame:
    """Per team and week, the users with the most runs to date among those active that week."""
    weekly = _weekly(logs)
    per_week = weekly.groupBy(USER, "week_number").agg(F.count(USER).alias("_n"))
    w = Window.partitionBy(USER).orderBy(F.asc_nulls_first("week_number")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    to_date = per_week.select(USER, "week_number", F.sum("_n").over(w).alias("week_cnt"))
    tuples = weekly.select(USER, TEAM, "week_number").distinct()
    ranked = _null_safe_join(tuples, to_date, [USER, "week_number"])
    rw = Window.partitionBy("week_number", TEAM).orderBy(F.desc("week_cnt"))
    return (
        ranked.withColumn("team_rank", F.rank().over(rw).cast("bigint"))
        .where(F.col("team_rank") == 1)
        .select(USER, TEAM, "week_number", "week_cnt", "team_rank")
    )


def _user_order(*cols: str) -> Window:
    return Window.partitionBy(USER).orderBy(*[F.asc_nulls_first(c) for c in cols])


def previous_period(logs: DataFrame) -> DataFrame:
    """Weekly count beside the count of the user's previous active (user, team, week) group."""
    counts = weekly_counts(logs)
    return counts.withColumn(
        "prev_query_cnt", F.lag("query_cnt").over(_user_order("week_number", TEAM))
    )


def previous_period_windowed(logs: DataFrame) -> DataFrame:
    """Previous active week's count, counting the whole week across teams."""
    weekly = _weekly(logs)
    per_week = weekly.groupBy(USER, "week_number").agg(F.count(USER).alias("week_cnt"))
    tuples = weekly.select(USER, TEAM, "week_number").distinct()
    joined = _null_safe_join(tuples, per_week, [USER, "week_number"])
    return joined.withColumn(
        "last_week_cnt", F.lag("week_cnt").over(_user_order("week_number", TEAM))
    ).select(USER, TEAM, "week_number", "week_cnt", "last_week_cnt")


def cumulative_activity(logs: DataFrame) -> DataFrame:
    """Daily runs per (user, team, date) and their running total per user."""
    counts = logs.groupBy(USER, TEAM, DATE).agg(F.count(USER).alias("query_cnt"))
    w = _user_order(DATE, TEAM).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("cumulative_cnt", F.sum("query_cnt").over(w))


def _calendar_weeks(logs: DataFrame) -> DataFrame:
    """Runs with a user and a date, and the Sunday that starts their week."""
    dated = logs.where(F.col(USER).isNotNull() & F.col(DATE).isNotNull())
    return dated.withColumn("week_start", F.date_sub(DATE, F.dayofweek(DATE) - 1))


def calendar_week_leaders(logs: DataFrame) -> DataFrame:
    """Users with the most runs per team and calendar week, ties kept; equal weeks of two years stay apart."""
    counts = _calendar_weeks(logs).groupBy(USER, TEAM, "week_start").agg(F.count(F.lit(1)).alias("query_cnt"))
    ranks = Window.partitionBy(TEAM, "week_start").orderBy(F.desc("query_cnt"))
    return counts.withColumn("rk", F.rank().over(ranks).cast("bigint")).where("rk = 1")


def calendar_week_before(logs: DataFrame) -> DataFrame:
    """Each user's runs per active calendar week and in the week just before it, 0 if there were none."""
    counts = _calendar_weeks(logs).groupBy(USER, "week_start").agg(F.count(F.lit(1)).alias("query_cnt"))
    last = Window.partitionBy(USER).orderBy("week_start")
    before = F.when(F.lag("week_start").over(last) == F.date_sub("week_start", 7), F.lag("query_cnt").over(last))
    return counts.withColumn("week_before_query_cnt", F.coalesce(before, F.lit(0)).cast("bigint"))
