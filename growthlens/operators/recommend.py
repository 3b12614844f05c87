"""Foods that a device is likely to put in the cart next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import param_int
from growthlens.operators.baskets import pair_counts

# Weight of a food's overall popularity, which orders foods that nothing else tells apart.
POPULAR = 1e-3


def carted_often(app_logs: DataFrame) -> DataFrame:
    """``(user_pseudo_id, food_id, times)``: how often each device put each food in the cart, repeated deliveries once."""
    carted = app_logs.where(F.col("event_name") == "click_cart").select(
        "user_pseudo_id", "event_timestamp", param_int("event_params", "food_id").alias("food_id")
    )
    return carted.where(F.col("food_id").isNotNull()).distinct().groupBy("user_pseudo_id", "food_id").agg(F.count(F.lit(1)).alias("times"))


def similar_foods(tastes: DataFrame, neighbours: int = 50) -> DataFrame:
    """``(food_id, suggestion, likeness)``: each food's closest foods by the devices that carted both, itself included.

    Likeness is the cosine of the foods' sets of devices: shared devices over
    the geometric mean of both foods' devices.
    """
    devices = tastes.groupBy("food_id").agg(F.count(F.lit(1)).alias("devices"))
    baskets = tastes.groupBy("user_pseudo_id").agg(F.array_sort(F.collect_list("food_id")).alias("foods"))
    pairs = pair_counts(baskets).withColumnRenamed("carts", "shared")
    sizes = [devices.select(F.col("food_id").alias(end), F.col("devices").alias(f"devices_{end}")) for end in "ab"]
    likeness = F.col("shared") / F.sqrt(F.col("devices_a") * F.col("devices_b"))
    alike = pairs.join(sizes[0], "a").join(sizes[1], "b").withColumn("likeness", likeness)
    ways = alike.select(F.explode(F.array(
        F.struct(F.col("a").alias("food_id"), F.col("b").alias("suggestion"), "likeness"),
        F.struct(F.col("b").alias("food_id"), F.col("a").alias("suggestion"), "likeness"),
    )).alias("way")).select("way.*")
    closest = Window.partitionBy("food_id").orderBy(F.desc("likeness"), "suggestion")
    near = ways.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= neighbours).drop("place")
    return near.unionByName(devices.select("food_id", F.col("food_id").alias("suggestion"), F.lit(1.0).alias("likeness")))


def next_foods(app_logs: DataFrame, top: int = 10, neighbours: int = 50) -> DataFrame:
    """For every device, the ``top`` foods it is likeliest to cart next: ``(user_pseudo_id, rk, food_id, score)``.

    A food scores by its likeness to what the device has carted, more for what
    it carts often; foods carted before may return. The most popular foods fill up the
    list of devices that have carted little or nothing.
    """
    tastes = carted_often(app_logs)
    likely = tastes.join(similar_foods(tastes, neighbours), "food_id").select(
        "user_pseudo_id", F.col("suggestion").alias("food_id"), (F.log1p("times") * F.col("likeness")).alias("score")
    )
    total = F.sum("devices").over(Window.partitionBy())  # one row per food
    popularity = tastes.groupBy("food_id").agg(F.count(F.lit(1)).alias("devices")).select(
        "food_id", (F.col("devices") / total * POPULAR).alias("popularity")
    )
    leaders = popularity.orderBy(F.desc("popularity"), "food_id").limit(top).agg(F.collect_list("food_id").alias("foods"))
    everyone = app_logs.select("user_pseudo_id").distinct()
    filling = everyone.join(F.broadcast(leaders)).select("user_pseudo_id", F.explode("foods").alias("food_id"), F.lit(0.0).alias("score"))
    scores = likely.unionByName(filling).groupBy("user_pseudo_id", "food_id").agg(F.sum("score").alias("score"))
    scored = scores.join(popularity, "food_id").withColumn("score", F.round(F.col("score") + F.col("popularity"), 12))
    best = Window.partitionBy("user_pseudo_id").orderBy(F.desc("score"), "food_id")
    return scored.withColumn("rk", F.row_number().over(best)).where(F.col("rk") <= top).select("user_pseudo_id", "rk", "food_id", "score")
