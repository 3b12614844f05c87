"""One row per account with what it does in the app and what it orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions import local_date, param_int
from growthlens.functions.time import DEFAULT_TZ
from growthlens.operators.orders import distinct_orders


def favourite_foods(app_logs: DataFrame) -> DataFrame:
    """``(user_id, favourite_food_id)``: the food each account puts in the cart most often, the smallest id of several.

    Repeated deliveries of an event count once.
    """
    carted = app_logs.where(
        (F.col("event_name") == "click_cart") & F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
    ).select("user_id", "user_pseudo_id", "event_timestamp", param_int("event_params", "food_id").alias("food_id"))
    counts = carted.where(F.col("food_id").isNotNull()).distinct().groupBy("user_id", "food_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("user_id").agg(F.max_by("food_id", F.struct("n", -F.col("food_id"))).alias("favourite_food_id"))


def customer_profiles(app_logs: DataFrame, orders: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each account that has an event or an order, with its active days, devices, favourite food and orders.

    Events are reduced to distinct days and devices of an account before
    anything is counted. Counts are 0 and other columns NULL where an account has no such rows.
    """
    seen = app_logs.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "user_id", "user_pseudo_id", local_date("event_timestamp", tz).alias("day")
    ).distinct()
    activity = seen.groupBy("user_id").agg(
        F.min("day").alias("first_active_date"),
        F.max("day").alias("last_active_date"),
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("user_pseudo_id").alias("devices"),
    )
    placed = distinct_orders(orders).where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    sales = placed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"), F.max("order_date").alias("last_order_date")
    )
    joined = activity.join(favourite_foods(app_logs), "user_id", "left").join(sales, "user_id", "full")
    return joined.na.fill(0, ["active_days", "devices", "orders"]).select(
        "user_id", "first_active_date", "last_active_date", "active_days", "devices", "favourite_food_id", "orders", "revenue", "last_order_date"
    )
