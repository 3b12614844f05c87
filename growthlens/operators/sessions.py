"""Sessionization of device event streams.

A device's events are ordered by time; an event starts a session when it is
the device's first or when the number of whole-second boundaries since the
previous event is at least the gap. Sessions do not break at midnight.

Copies of one event (same device and time) are first collapsed into one
pair with a copy count by a partial aggregate, so a group of copies, however
large, is a single row in the scan. Event rows are written out again from these
counts, where the first copy keeps the gap and the others are 0 seconds after it.

The scan over pairs is two-level so that a very active device holding a large
share of all events is spread over many tasks: the gap test and the session counter
run inside ``(device, time bucket)`` window partitions, and a per-bucket
summary (first and last second, starts inside the bucket) carries the
previous event time and the number of earlier sessions across bucket edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import local_date, local_datetime, whole_seconds
from growthlens.functions.time import DEFAULT_TZ, MICROS_PER_DAY, MICROS_PER_MINUTE
from growthlens.operators.copies import each_copy

USER = "user_pseudo_id"
TS = "event_timestamp"


def _event_rows(app_logs: DataFrame) -> DataFrame:
    """Device and time of the rows that have both."""
    return app_logs.where(F.col(TS).isNotNull() & F.col(USER).isNotNull()).select(USER, TS)


def _pair_sessions(rows: DataFrame, gap_seconds: int, bucket_micros: int) -> DataFrame:
    """Session scan over distinct ``(device, timestamp)`` pairs.

    Returns one row per pair with ``_copies`` (rows of that pair),
    ``diff_second`` (from the device's previous distinct time), ``is_start``
    and ``session_number``. Copies of
    one event are collapsed by a partial aggregate first, so even a group of
    copies holding a large share of all rows is one row here.
    """
    ev = rows.groupBy(USER, TS).agg(F.count(F.lit(1)).alias("_copies"))
    ev = ev.withColumn("_sec", whole_seconds(TS)).withColumn("_b", F.floor(F.col(TS) / bucket_micros))
    # Spelled out so the join below adds no filter to one branch only.
    ev = ev.where(F.col("_b").isNotNull())
    w = Window.partitionBy(USER, "_b").orderBy(TS)
    local = ev.select(
        "*", F.row_number().over(w).alias("_rn"), F.lag("_sec").over(w).alias("_prev_sec")
    )
    inner_start = (
        (F.col("_rn") > 1) & (F.col("_sec") - F.col("_prev_sec") >= gap_seconds)
    ).cast("int")
    local = local.withColumn("_inner", inner_start).withColumn(
        "_local_starts",
        F.sum("_inner").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    # The summary reads the same pair columns as the detail rows (the
    # condition is always true), so column pruning leaves both branches with
    # one plan and they share a single scan and shuffle.
    same_columns = F.col("_copies") > 0
    summary = local.groupBy(USER, "_b").agg(
        F.min("_sec").alias("_first_sec"),
        F.max("_sec").alias("_last_sec"),
        F.sum(F.when(same_columns, F.col("_inner"))).alias("_inner_starts"),
    )
    sw = Window.partitionBy(USER).orderBy("_b")
    prev_last = F.lag("_last_sec").over(sw)
    first_start = (prev_last.isNull() | (F.col("_first_sec") - prev_last >= gap_seconds)).cast("int")
    carry = summary.select(
        F.col(USER).alias("_cu"),
        F.col("_b").alias("_cb"),
        prev_last.alias("_carry_last"),
        first_start.alias("_first_start"),
        (F.col("_inner_starts") + first_start).alias("_bucket_starts"),
    ).select(
        "*",
        F.coalesce(
            F.sum("_bucket_starts").over(
                Window.partitionBy("_cu").orderBy("_cb").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_carry_starts"),
    )
    joined = local.join(
        carry, (local[USER] == carry["_cu"]) & (local["_b"] == carry["_cb"]), "inner"
    )
    is_first = F.col("_rn") == 1
    diff = F.when(is_first, F.col("_sec") - F.col("_carry_last")).otherwise(
        F.col("_sec") - F.col("_prev_sec")
    )
    return joined.select(
        USER,
        TS,
        "_copies",
        diff.cast("bigint").alias("diff_second"),
        F.when(is_first, F.col("_first_start")).otherwise(F.col("_inner")).alias("is_start"),
        (F.col("_carry_starts") + F.col("_first_start") + F.col("_local_starts"))
        .cast("bigint")
        .alias("session_number"),
    )


def _to_rows(pairs: DataFrame, extra: list[str]) -> DataFrame:
    """One row per event row: the pair's values, with only the first copy keeping
    the gap and the start flag (later copies are 0 seconds after it)."""
    first = F.col("_copy") == 1
    return each_copy(pairs, "_copies", "_copy").select(
        USER,
        TS,
        F.when(first, F.col("diff_second")).otherwise(F.lit(0).cast("bigint")).alias("diff_second"),
        F.when(first, F.col("is_start")).otherwise(F.lit(0)).alias("is_start"),
        *extra,
    )


def session_starts(
    app_logs: DataFrame,
    gap_seconds: int = 20,
    bucket_micros: int = MICROS_PER_DAY,
) -> DataFrame:
    """Every event with a timestamp, with ``diff_second``, ``is_start`` (0/1) and
    ``session_number`` (sessions numbered 1, 2, 3 within each device)."""
    return _to_rows(_pair_sessions(_event_rows(app_logs), gap_seconds, bucket_micros), ["session_number"])


def sessionize_per_user(app_logs: DataFrame, gap_seconds: int = 20, tz: str = DEFAULT_TZ) -> DataFrame:
    """Session ids numbered within each device: ``(user_pseudo_id, custom_session_id)`` is a session."""
    s = session_starts(app_logs, gap_seconds)
    return s.select(
        USER,
        local_datetime(TS, tz).alias("event_datetime"),
        "diff_second",
        F.col("session_number").alias("custom_session_id"),
    )


def sessionize_global_counter(
    app_logs: DataFrame,
    gap_seconds: int = 20,
    tz: str = DEFAULT_TZ,
    bucket_micros: int = 10 * MICROS_PER_MINUTE,
) -> DataFrame:
    """Session-start flags counted by one running count over all devices.

    The id of a row is the number of session starts among all rows ordered by
    (time, device) up to and including it, starts first among tied rows, so
    copies of one event share an id. The ids are shared across devices and do
    not identify sessions; this is the classic global-counter form. It is a
    global prefix count over distinct (device, time) pairs, computed per time
    bucket with the carry of earlier buckets.
    """
    pairs = _pair_sessions(_event_rows(app_logs), gap_seconds, MICROS_PER_DAY).withColumn(
        "_hb", F.floor(F.col(TS) / bucket_micros)
    )
    w = Window.partitionBy("_hb").orderBy(TS, USER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = pairs.withColumn("_local", F.sum("is_start").over(w))
    summary = pairs.groupBy("_hb").agg(F.sum("is_start").alias("_n"))
    carry = summary.select(
        F.col("_hb").alias("_chb"),
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_carry"),
    )
    numbered = local.join(carry, local["_hb"] == carry["_chb"], "inner").withColumn(
        "custom_session_id", (F.col("_carry") + F.col("_local")).cast("bigint")
    )
    out = _to_rows(numbered, ["custom_session_id"])
    return out.select(
        USER, local_datetime(TS, tz).alias("event_datetime"), "diff_second", "custom_session_id"
    )


def merged_sessions(parts: DataFrame, gap_seconds: int = 20, tz: str = DEFAULT_TZ, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Sessions of all events from the sessions of several parts of them.

    ``parts`` has ``user_pseudo_id``, ``session_start``, ``session_end`` and
    ``events``. Inside a session no two neighbouring events are ``gap_seconds``
    apart, and more events only close gaps, so sessions of the whole are runs of
    parts that overlap or come closer than that. As in the scan over events,
    runs are found within time buckets and carried across their edges.
    """
    rows = parts.select(USER, "session_start", "session_end", "events", F.floor(F.col("session_start") / bucket_micros).alias("_b"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(USER, "_b").orderBy("session_start", "session_end")
    across = Window.partitionBy(USER).orderBy("_b")
    ends = rows.groupBy(USER, "_b").agg(F.max("session_end").alias("_end")).withColumn("_before", F.max("_end").over(before(across)))
    reached = F.greatest(F.max("session_end").over(before(inside)), "_before")
    gap = whole_seconds("session_start") - whole_seconds(reached)
    flagged = rows.join(ends.select(USER, "_b", "_before"), [USER, "_b"]).withColumn("_start", (gap.isNull() | (gap >= gap_seconds)).cast("int"))
    starts = flagged.groupBy(USER, "_b").agg(F.sum("_start").alias("_n")).select(
        USER, "_b", F.coalesce(F.sum("_n").over(before(across)), F.lit(0)).alias("_earlier"))
    # Of equal parts the one that starts the session comes first.
    counted = inside.orderBy("session_start", "session_end", F.desc("_start")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = F.col("_earlier") + F.sum("_start").over(counted)
    numbered = flagged.join(starts, [USER, "_b"]).withColumn("session_number", number.cast("bigint"))
    return _summarised(numbered.groupBy(USER, "session_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")), tz)


def _summarised(sessions: DataFrame, tz: str) -> DataFrame:
    """The columns of a session report."""
    return sessions.select(
        USER,
        "session_number",
        "session_start",
        "session_end",
        F.col("events").cast("bigint").alias("events"),
        ((F.col("session_end") - F.col("session_start")) / 1_000_000).alias("duration_seconds"),
        local_date("session_start", tz).alias("start_date"),
    )


def session_summary(app_logs: DataFrame, gap_seconds: int = 20, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per device session: start, end, events and local start date.

    Computed from the distinct (device, time) pairs and their copy counts, so
    the event rows are never joined back.
    """
    pairs = _pair_sessions(_event_rows(app_logs), gap_seconds, MICROS_PER_DAY)
    per = pairs.groupBy(USER, "session_number").agg(
        F.min(TS).alias("session_start"),
        F.max(TS).alias("session_end"),
        F.sum("_copies").alias("events"),
    )
    return _summarised(per, tz)
