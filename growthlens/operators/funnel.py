"""Open and closed funnels over screen events.

A funnel step is a label ``event_name + '-' + screen`` matched exactly. The
open funnel counts each step on its own (no order, session or earlier-step
condition); the closed funnel follows sessions through the steps in time
order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.functions import has_params, param_string, safe_divide
from growthlens.sources.tables import storage_root

# The six steps of the food-ordering funnel, in order: (event_name, screen).
DEFAULT_STEPS: tuple[tuple[str, str], ...] = (
    ("screen_view", "welcome"),
    ("screen_view", "home"),
    ("screen_view", "food_category"),
    ("screen_view", "restaurant"),
    ("screen_view", "cart"),
    ("click_payment", "cart"),
)

EVENT_KEY_WITH_PLATFORM = (
    "event_date",
    "event_timestamp",
    "event_name",
    "user_id",
    "user_pseudo_id",
    "platform",
)


def step_labels(steps: Sequence[tuple[str, str]] = DEFAULT_STEPS) -> list[str]:
    return [f"{name}-{screen}" for name, screen in steps]


def step_number(label, steps: Sequence[tuple[str, str]] = DEFAULT_STEPS):
    """Step number of a label, NULL when it is no step (a CASE over the few labels)."""
    expr = None
    for i, lab in enumerate(step_labels(steps), start=1):
        expr = (F.when(label == F.lit(lab), F.lit(i)) if expr is None
                else expr.when(label == F.lit(lab), F.lit(i)))
    return expr.cast("bigint")


def steps_frame(spark: SparkSession, steps: Sequence[tuple[str, str]] = DEFAULT_STEPS) -> DataFrame:
    """The step list as a tiny DataFrame (one row per step)."""
    rows = [(i, lab) for i, lab in enumerate(step_labels(steps), start=1)]
    return spark.createDataFrame(rows, "step_number bigint, screen_view string")


def funnel_events(
    app_logs: DataFrame,
    start: dt.date,
    end: dt.date,
    steps: Sequence[tuple[str, str]] = DEFAULT_STEPS,
    keys: Sequence[str] = EVENT_KEY_WITH_PLATFORM,
) -> DataFrame:
    """Merged events of the funnel's event names in ``[start, end]`` (every
    dated event when both are None) with their step.

    Rows are filtered on stored columns first, so the filter reaches the scan.
    Rows with equal ``keys`` merge and take the largest screen of all their
    elements; events of no step are dropped.
    """
    names = sorted({name for name, _ in steps})
    cond = F.col("event_name").isin(names) & has_params("event_params")
    if start is not None or end is not None:
        cond = cond & F.col("event_date").between(F.lit(start), F.lit(end))
    else:
        cond = cond & F.col("event_date").isNotNull()
    rows = app_logs.where(cond).select(*keys, param_string("event_params", "firebase_screen").alias("screen"))
    events = rows.groupBy(*keys).agg(F.max("screen").alias("screen"))
    label = F.concat(F.col("event_name"), F.lit("-"), F.col("screen"))
    return (
        events.select(*keys, label.alias("screen_view"))
        .withColumn("step_number", step_number(F.col("screen_view"), steps))
        .where(F.col("step_number").isNotNull())
    )


def open_funnel(
    app_logs: DataFrame,
    start: dt.date,
    end: dt.date,
    by: Sequence[str] = ("event_date",),
    steps: Sequence[tuple[str, str]] = DEFAULT_STEPS,
    approximate: bool = False,
) -> DataFrame:
    """Distinct devices per step (and per ``by`` columns); steps counted independently.

    With ``approximate`` the count is a sketch's estimate (``cnt_estimate``)
    instead of an exact distinct count (``cnt``).
    """
    ev = funnel_events(app_logs, start, end, steps)
    group = [*by, "screen_view", "step_number"]
    if not approximate:
        # Reduce to distinct (group, device) first: a partial aggregate that
        # also collapses a very active device before the count.
        return (
            ev.select(*group, "user_pseudo_id").distinct()
            .groupBy(*group).agg(F.count(F.lit(1)).alias("cnt"))
        )
    from growthlens.operators.sketches import approx_distinct

    return approx_distinct(ev, group, "user_pseudo_id", "cnt_estimate")


def step_conversion(
    app_logs: DataFrame,
    start: dt.date,
    end: dt.date,
    steps: Sequence[tuple[str, str]] = DEFAULT_STEPS,
) -> DataFrame:
    """Users per step over the range with rates to step 1 and to the previous step.

    Every step gets a row (0 users when nobody reached it). The per-step
    counts are a handful of rows, so the final window runs on one partition.
    """
    spark = app_logs.sparkSession
    counts = open_funnel(app_logs, start, end, by=(), steps=steps).select(
        "step_number", F.col("cnt").alias("users")
    )
    all_steps = F.broadcast(steps_frame(spark, steps))
    joined = all_steps.join(counts, "step_number", "left").select(
        "step_number", "screen_view", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")
    )
    w = Window.orderBy("step_number")
    first = F.first("users").over(w)
    prev = F.lag("users").over(w)
    return joined.select(
        "step_number",
        "screen_view",
        "users",
        safe_divide(F.col("users"), first).alias("rate_from_first"),
        safe_divide(F.col("users"), prev).alias("rate_from_previous"),
    )


def _session_rows(app_logs: DataFrame, start: dt.date, end: dt.date, steps: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of the range that belong to a session, with time, screen and step."""
    return app_logs.where(
        F.col("event_date").between(F.lit(start), F.lit(end))
        & F.col("event_timestamp").isNotNull()
    ).select(
        "user_pseudo_id",
        param_string("event_params", "session_id").alias("session_id"),
        F.col("event_timestamp").alias("ts"),
        param_string("event_params", "firebase_screen").alias("screen"),
        F.col("event_name"),
    ).where(F.col("session_id").isNotNull()).select(
        "user_pseudo_id",
        "session_id",
        "ts",
        "screen",
        step_number(F.concat(F.col("event_name"), F.lit("-"), F.col("screen")), steps).alias("step_number"),
    )


def sessions_reaching_steps(
    app_logs: DataFrame,
    start: dt.date,
    end: dt.date,
    steps: Sequence[tuple[str, str]] = DEFAULT_STEPS,
) -> DataFrame:
    """One row per (session, step) the session reaches in order (non-decreasing time).

    A session is ``(user_pseudo_id, session_id)``. A session reaches step k
    at the first step-k time not before the time it reached step k - 1;
    taking the earliest time at every step is optimal, so the result is exact.

    Each round joins the step-k rows with the sessions that reached step
    k - 1 (the many step rows are the side adaptive execution can split when
    one session is huge) and keeps each session's earliest match. No session
    is collected into one row. The narrow hits are checkpointed once to the
    cluster's checkpoint folder; rounds share the earlier rounds' shuffles.
    """
    spark = app_logs.sparkSession
    rows = _session_rows(app_logs, start, end, steps).where(F.col("step_number").isNotNull())
    # One row per session, step and time: repeated rows change nothing. The
    # narrow hits are materialised once and read by every round.
    storage_root(spark)  # makes sure a checkpoint folder is set
    hits = rows.select("user_pseudo_id", "session_id", "ts", "step_number").distinct().checkpoint()
    session = ["user_pseudo_id", "session_id"]
    reached = hits.where(F.col("step_number") == 1).groupBy(*session).agg(F.min("ts").alias("t"))
    tagged = [reached.select(*session, F.lit(1).cast("bigint").alias("step_number"))]
    for k in range(2, len(steps) + 1):
        step_k = hits.where(F.col("step_number") == k).select(*session, "ts")
        reached = (
            step_k.join(reached, session)
            .where(F.col("ts") >= F.col("t"))
            .groupBy(*session)
            .agg(F.min("ts").alias("t"))
        )
        tagged.append(reached.select(*session, F.lit(k).cast("bigint").alias("step_number")))
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out


def ordered_session_funnel(
    app_logs: DataFrame,
    start: dt.date,
    end: dt.date,
    steps: Sequence[tuple[str, str]] = DEFAULT_STEPS,
) -> DataFrame:
    """Sessions that pass the steps in order (non-decreasing time) within one session,
    one row per step (0 where none)."""
    spark = app_logs.sparkSession
    per_step = (
        sessions_reaching_steps(app_logs, start, end, steps)
        .groupBy("step_number")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    return (
        F.broadcast(steps_frame(spark, steps))
        .join(per_step, "step_number", "left")
        .select(
            "step_number",
            "screen_view",
            F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        )
    )


def ordered_session_funnel_by_entry(
    app_logs: DataFrame,
    start: dt.date,
    end: dt.date,
    steps: Sequence[tuple[str, str]] = DEFAULT_STEPS,
) -> DataFrame:
    """The closed funnel split by each session's entry screen.

    A session's entry screen is the screen of its earliest row that has one
    (the smallest screen text among rows at that instant); sessions without
    any screen form the NULL group. Every entry screen gets one row per step.
    """
    session = ["user_pseudo_id", "session_id"]
    entry = (
        _session_rows(app_logs, start, end, steps)
        .groupBy(*session)
        .agg(F.min(F.when(F.col("screen").isNotNull(), F.struct("ts", "screen"))).alias("_e"))
        .select(*session, F.col("_e.screen").alias("entry_screen"))
    )
    reached = sessions_reaching_steps(app_logs, start, end, steps).join(entry, session)
    counts = reached.groupBy("entry_screen", "step_number").agg(F.count(F.lit(1)).alias("sessions"))
    grid = entry.select("entry_screen").distinct().select(
        "entry_screen",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(len(steps)).cast("bigint"))).alias("step_number"),
    )
    full = _null_safe_left(grid, counts, ["entry_screen", "step_number"])
    labels = F.broadcast(steps_frame(app_logs.sparkSession, steps))
    return full.join(labels, "step_number").select(
        "entry_screen",
        "step_number",
        "screen_view",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
    )


def time_to_last_step(app_logs: DataFrame, steps: Sequence[tuple[str, str]] = DEFAULT_STEPS) -> DataFrame:
    """``(user_pseudo_id, session_id, start, end)`` of the sessions that take the last step after another one.

    ``start`` is the session's earliest row on any earlier step, ``end`` its
    earliest row on the last step from then on.
    """
    session = ["user_pseudo_id", "session_id"]
    names = sorted({name for name, _ in steps})
    label = F.concat("event_name", F.lit("-"), param_string("event_params", "firebase_screen"))
    rows = app_logs.where(F.col("event_name").isin(names) & F.col("event_timestamp").isNotNull()).select(
        "user_pseudo_id",
        param_string("event_params", "session_id").alias("session_id"),
        F.col("event_timestamp").alias("t"),
        step_number(label, steps).alias("step"),
    ).where(F.col("session_id").isNotNull() & F.col("step").isNotNull())
    starts = rows.where(F.col("step") < len(steps)).groupBy(*session).agg(F.min("t").alias("start"))
    last = rows.where(F.col("step") == len(steps)).join(starts, session).where(F.col("t") >= F.col("start"))
    return last.groupBy(*session, "start").agg(F.min("t").alias("end"))


def weekly_conversion_by_platform(
    app_logs: DataFrame, steps: Sequence[tuple[str, str]] = DEFAULT_STEPS
) -> DataFrame:
    """Open funnel per Sunday week (of the stored event date) and platform,
    every step listed, with rates to step 1 and to the step before.

    Each (week, platform) that has a funnel event gets one row per step
    (0 devices where nobody reached it); the steps come from a generator,
    not a join. Rates are NULL for a zero divisor.
    """
    from growthlens.functions import week_start

    ev = funnel_events(app_logs, None, None, steps).withColumn("week_start", week_start("event_date"))
    group = ["week_start", "platform"]
    counts = (
        ev.select(*group, "step_number", "user_pseudo_id").distinct()
        .groupBy(*group, "step_number")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    grid = counts.select(*group).distinct().select(
        *group, F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(len(steps)).cast("bigint"))).alias("step_number")
    )
    full = _null_safe_left(grid, counts, group + ["step_number"])
    labels = F.broadcast(steps_frame(app_logs.sparkSession, steps))
    w = Window.partitionBy(*group).orderBy("step_number")
    users = F.coalesce(F.col("users"), F.lit(0)).cast("bigint")
    out = full.join(labels, "step_number").select(*group, "step_number", "screen_view", users.alias("users"))
    return out.select(
        *group, "step_number", "screen_view", "users",
        safe_divide(F.col("users"), F.first("users").over(w)).alias("rate_from_first"),
        safe_divide(F.col("users"), F.lag("users").over(w)).alias("rate_from_previous"),
    )


def _null_safe_left(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])
