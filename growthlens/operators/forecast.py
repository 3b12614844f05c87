"""Forecasts of daily series from exponentially weighted means.

A store's level is the mean of its known days, recent days weighing more. Each
weekday departs from the level by a factor, learned from the store's own days and,
as far as these are few, from all stores. Every figure is a weighted sum, so
stores of any number are forecast by two aggregates, without a loop over days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions import safe_divide
from growthlens.operators.series import dedup_reports


def seasonal_forecast(
    df: DataFrame,
    last_day: dt.date,
    days: int = 7,
    half_life: float = 28.0,
    season_half_life: float = 90.0,
    prior_weight: float = 20.0,
) -> DataFrame:
    """``(store_id, order_date, forecast)`` for the ``days`` days after ``last_day``.

    Stores without a known count up to ``last_day`` have no row; later rows
    play no part. Negative counts are taken as 0. ``half_life`` is the age in days at which a
    day counts half for the level, ``season_half_life`` the same for weekdays, and ``prior_weight`` the
    weight of all stores' weekdays, in days, beside a store's own.
    """
    known = dedup_reports(df).where((F.col("order_date") <= F.lit(last_day)) & F.col("number_of_orders").isNotNull())
    age = F.datediff(F.lit(last_day), "order_date")
    # The floor keeps the level of a store that last reported long ago.
    weight = lambda half: F.greatest(F.pow(F.lit(0.5), age / half), F.lit(1e-100))
    daily = known.select(
        "store_id",
        F.dayofweek("order_date").alias("weekday"),
        F.greatest("number_of_orders", F.lit(0)).cast("double").alias("y"),
        weight(half_life).alias("w"),
        weight(season_half_life).alias("sw"),
    )
    level = daily.groupBy("store_id").agg(
        (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("level"),
        (F.sum(F.col("sw") * F.col("y")) / F.sum("sw")).alias("usual"),
    )
    own = daily.groupBy("store_id", "weekday").agg(F.sum(F.col("sw") * F.col("y")).alias("orders"), F.sum("sw").alias("seen"))
    # Orders that would be expected on these days if no weekday stood out.
    against = own.join(level, "store_id").withColumn("even", F.col("seen") * F.col("usual"))
    everywhere = against.groupBy("weekday").agg(safe_divide(F.sum("orders"), F.sum("even")).alias("common"))
    ahead = F.sequence(F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=days)))
    calendar = level.withColumn("order_date", F.explode(ahead)).withColumn("weekday", F.dayofweek("order_date"))
    common = F.coalesce("common", F.lit(1.0))
    extra = prior_weight * F.col("usual")
    factor = safe_divide(F.coalesce("orders", F.lit(0.0)) + common * extra, F.coalesce("seen", F.lit(0.0)) * F.col("usual") + extra)
    return (
        calendar.join(own, ["store_id", "weekday"], "left")
        .join(everywhere, "weekday", "left")
        .select("store_id", "order_date", (F.col("level") * F.coalesce(factor, F.lit(1.0))).alias("forecast"))
    )
