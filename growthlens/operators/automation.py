"""Telling devices that scripts or tests drive from those in people's hands.

People open the app in a few hours of a day, sleep at night and leave it alone
on some days. Each of these habits is measured per device on its own, so the
verdict on a device depends neither on the other devices nor on their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import local_datetime
from growthlens.functions.time import DEFAULT_TZ

NIGHT = (1, 5)  # first and last hour in which most people sleep


def device_automation(
    app_logs: DataFrame,
    hours_per_day: float = 6,
    run_days: int = 60,
    night_share: float = 0.15,
    least_hours: int = 100,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """One row per device with its habits, the ``signals`` against a person, and whether it is ``automated``.

    Signals are ``all_day`` (active in ``hours_per_day`` or more hours on an average
    active day), ``every_day`` (``run_days`` active days in a row) and ``at_night``
    (at least ``night_share`` of its active hours between one and six; hours
    spread evenly would give 0.21). Two signals make a device automated. The
    first and the last need ``least_hours`` active hours, so that a few odd days prove nothing.

    Events are reduced to the distinct hours in which a device was active, which
    the calendar bounds however many events it sends.
    """
    at = local_datetime("event_timestamp", tz)
    hours = app_logs.where(F.col("event_timestamp").isNotNull()).select(
        "user_pseudo_id", at.cast("date").alias("day"), F.hour(at).alias("hour")
    ).distinct()
    days = hours.groupBy("user_pseudo_id", "day").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(F.col("hour").between(*NIGHT)).alias("night_hours")
    )
    # Days in a row keep the same distance to their place among the device's days.
    run = F.unix_date("day") - F.row_number().over(Window.partitionBy("user_pseudo_id").orderBy("day"))
    runs = days.withColumn("run", run).groupBy("user_pseudo_id", "run").agg(
        F.count(F.lit(1)).alias("days"), F.sum("hours").alias("hours"), F.sum("night_hours").alias("night_hours")
    )
    habits = runs.groupBy("user_pseudo_id").agg(
        F.sum("days").alias("active_days"),
        F.sum("hours").alias("active_hours"),
        F.max("days").alias("longest_run"),
        (F.sum("hours") / F.sum("days")).alias("hours_per_day"),
        (F.sum("night_hours") / F.sum("hours")).alias("night_share"),
    )
    enough = F.col("active_hours") >= least_hours
    signals = F.array_compact(F.array(
        F.when(enough & (F.col("hours_per_day") >= hours_per_day), F.lit("all_day")),
        F.when(F.col("longest_run") >= run_days, F.lit("every_day")),
        F.when(enough & (F.col("night_share") >= night_share), F.lit("at_night")),
    ))
    return habits.withColumn("signals", signals).withColumn("automated", F.size("signals") >= 2)
