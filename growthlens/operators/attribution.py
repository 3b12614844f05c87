"""Crediting orders and campaigns with the banner clicks that came before.

Clicks and payments are summarised per account (or device) and calendar day
before anything is put in order. A window over these summaries never holds
more than the calendar's days for one account, however active it is, and the
orders of a very active account get their credit by a join on (account, day),
which spreads them over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import local_date, param_int, safe_divide
from growthlens.functions.time import DEFAULT_TZ, MICROS_PER_DAY
from growthlens.operators.orders import distinct_orders


def banner_clicks(app_logs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``(user_id, device, t, day, banner_id)`` of every banner click with a time and a banner."""
    ts = F.col("event_timestamp")
    clicks = app_logs.where((F.col("event_name") == "click_banner") & ts.isNotNull())
    return clicks.select(
        "user_id",
        F.col("user_pseudo_id").alias("device"),
        ts.alias("t"),
        local_date(ts, tz).alias("day"),
        param_int("event_params", "banner_id").alias("banner_id"),
    ).where(F.col("banner_id").isNotNull())


def last_click_before_order(
    orders: DataFrame, app_logs: DataFrame, days: int = 7, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Each dated order of an account with the banner that the account clicked last.

    Clicks count from ``days`` days before the order's date up to the end of
    that date, since orders carry no time of day. Of clicks at the same time
    the largest banner wins. Orders without such a click keep NULLs.
    """
    placed = distinct_orders(orders).where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    last = F.max(F.struct("t", "banner_id")).alias("click")
    clicked = banner_clicks(app_logs, tz).where(F.col("user_id").isNotNull()).groupBy("user_id", "day").agg(last)
    ordered = placed.select("user_id", F.col("order_date").alias("day")).distinct()
    calendar = clicked.unionByName(ordered, allowMissingColumns=True)
    week = Window.partitionBy("user_id").orderBy(F.unix_date("day")).rangeBetween(-days, 0)
    # A day with clicks and orders has two rows; both see the same frame.
    credit = (
        calendar.withColumn("last", F.max("click").over(week))
        .where(F.col("click").isNull() & F.col("last").isNotNull())
        .select("user_id", F.col("day").alias("order_date"), "last")
    )
    return placed.join(credit, ["user_id", "order_date"], "left").select(
        "order_id",
        "order_date",
        "user_id",
        "amount",
        F.col("last.banner_id").alias("banner_id"),
        F.col("last.t").alias("click_timestamp"),
    )


def converting_clicks(app_logs: DataFrame, days: int = 7, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per device, banner and day: the number of ``clicks`` and whether one of them ``converted``.

    A click converts if its device clicks payment at the same time or up to
    ``days`` times 24 hours later, one day at least. Of a day's clicks, the first is the likeliest to
    have a payment after it on the same day, and the last to reach the first
    payment of the days that follow, so these two decide for all of them.
    Repeated deliveries of a click count once.
    """
    clicks = (
        banner_clicks(app_logs, tz)
        .select("device", "day", "banner_id", "t")
        .distinct()
        .groupBy("device", "day", "banner_id")
        .agg(F.count(F.lit(1)).alias("clicks"), F.min("t").alias("first"), F.max("t").alias("last"))
    )
    ts = F.col("event_timestamp")
    payments = (
        app_logs.where((F.col("event_name") == "click_payment") & ts.isNotNull())
        .groupBy(F.col("user_pseudo_id").alias("device"), local_date(ts, tz).alias("day"))
        .agg(F.min(ts).alias("first_payment"), F.max(ts).alias("last_payment"))
    )
    both = clicks.unionByName(payments, allowMissingColumns=True)
    by_day = Window.partitionBy("device").orderBy(F.unix_date("day"))
    same_day = F.max("last_payment").over(by_day.rangeBetween(0, 0)) >= F.col("first")
    later = F.min("first_payment").over(by_day.rangeBetween(1, days + 1)) <= F.col("last") + days * MICROS_PER_DAY
    converted = F.coalesce(same_day, F.lit(False)) | F.coalesce(later, F.lit(False))
    return both.withColumn("converted", converted).where(F.col("clicks").isNotNull()).select(
        "device", "day", "banner_id", "clicks", "converted"
    )


def campaign_costs(bookings: DataFrame, app_logs: DataFrame, days: int = 7, tz: str = DEFAULT_TZ) -> DataFrame:
    """Spend, clicks, devices and converted devices of each campaign, with the cost per converted device.

    A booking covers its banner from ``start_date`` to ``end_date``; a NULL
    end leaves that side open. Bookings are matched with the days on which
    their banner was clicked at all, so no booking meets single clicks, and
    the days that a campaign covers, each once however its bookings overlap,
    are then joined to the clicks by equality.
    """
    booked = bookings.where(F.col("campaign").isNotNull()).dropDuplicates(["booking_id"])
    spend = booked.groupBy("campaign").agg(F.sum("spend").alias("spend"))
    clicks = converting_clicks(app_logs, days, tz)
    clicked = banner_clicks(app_logs, tz).select("banner_id", "day").distinct()
    starts, ends = F.col("start_date"), F.col("end_date")
    inside = (starts.isNull() | (F.col("day") >= starts)) & (ends.isNull() | (F.col("day") <= ends))
    covered = booked.join(clicked, "banner_id").where(inside).select("campaign", "banner_id", "day").distinct()
    devices = clicks.join(covered, ["banner_id", "day"]).groupBy("campaign", "device").agg(
        F.sum("clicks").alias("clicks"), F.max("converted").alias("converted")
    )
    reached = devices.groupBy("campaign").agg(
        F.sum("clicks").alias("clicks"),
        F.count(F.lit(1)).alias("devices"),
        F.count(F.when(F.col("converted"), 1)).alias("converted_devices"),
    )
    counts = ["clicks", "devices", "converted_devices"]
    return spend.join(reached, "campaign", "left").na.fill(0, counts).select(
        "campaign",
        "spend",
        *counts,
        safe_divide(F.col("spend"), F.col("converted_devices")).alias("cost_per_converted_device"),
    )
