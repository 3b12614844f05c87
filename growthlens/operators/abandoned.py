"""Carts that nobody paid for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions import param_int, param_string
from growthlens.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE
from growthlens.operators.following import with_following


def cart_steps(app_logs: DataFrame) -> DataFrame:
    """Distinct ``(user_pseudo_id, session_id, t, user_id, food_id)`` of foods put in carts; payments have no food."""
    carting = F.col("event_name") == "click_cart"
    steps = app_logs.where(F.col("event_name").isin("click_cart", "click_payment") & F.col("event_timestamp").isNotNull()).select(
        "user_pseudo_id",
        F.when(carting, param_string("event_params", "session_id")).alias("session_id"),
        F.col("event_timestamp").alias("t"),
        F.when(carting, F.col("user_id")).alias("user_id"),
        F.when(carting, param_int("event_params", "food_id")).alias("food_id"),
        carting.alias("carting"),
    )
    known = ~F.col("carting") | (F.col("session_id").isNotNull() & F.col("food_id").isNotNull())
    return steps.where(known).drop("carting").distinct()


def abandoned_carts(steps: DataFrame, minutes: int = 60, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Per session, the foods put in the cart that its device never paid for, from the rows of :func:`cart_steps`.

    A payment covers what went into a cart before it, in whatever session of
    the device it is made, up to ``minutes`` after the session's last food.
    So foods wait for the same payment as the session's last food do, or were paid for:
    per session only the foods with the latest next payment can be unpaid.
    """
    payment = {"next_payment": (F.col("food_id").isNull(), 0)}
    foods = with_following(steps.distinct(), ["user_pseudo_id"], "t", payment, bucket_micros).where("food_id is not null")
    waiting = foods.groupBy("user_pseudo_id", "session_id", "next_payment").agg(
        F.max("t").alias("last_cart_timestamp"), F.max("user_id").alias("user_id"), F.array_sort(F.collect_set("food_id")).alias("foods")
    )
    latest = waiting.groupBy("user_pseudo_id", "session_id").agg(
        F.max_by(F.struct("next_payment", "last_cart_timestamp", "user_id", "foods"), "last_cart_timestamp").alias("cart")
    ).select("user_pseudo_id", "session_id", "cart.*")
    late = F.col("next_payment") - F.col("last_cart_timestamp") > minutes * MICROS_PER_MINUTE
    return latest.where(F.col("next_payment").isNull() | late).drop("next_payment")
