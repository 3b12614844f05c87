"""Foods that go into the same carts.

A cart is the set of foods put into it within one session. Counting pairs takes
a cart's size squared in work, so the foods of a cart are cut into blocks and
every two blocks of it are a piece of work of their own: a very large cart
spreads over many tasks, and a small one is a single piece. Pairs are counted
where they arise, so only one number per pair leaves a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import param_int, param_string, safe_divide

BLOCK = 128


def carted_foods(app_logs: DataFrame) -> DataFrame:
    """``(user_pseudo_id, session_id, foods)``: the distinct foods of each cart, ascending."""
    items = app_logs.where(F.col("event_name") == "click_cart").select(
        "user_pseudo_id",
        param_string("event_params", "session_id").alias("session_id"),
        param_int("event_params", "food_id").alias("food_id"),
    )
    known = F.col("session_id").isNotNull() & F.col("food_id").isNotNull()
    return items.where(known).groupBy("user_pseudo_id", "session_id").agg(
        F.array_sort(F.collect_set("food_id")).alias("foods")
    )


def _block(foods: Column, number: Column, size: int) -> Column:
    return F.slice(foods, number * size + 1, F.lit(size))


def pair_counts(carts: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(a, b, carts)`` with ``a < b``: the number of carts that hold both foods.

    ``carts`` has an ascending array ``foods`` of distinct values.
    """
    last = F.ceil(F.size("foods") / block).cast("int") - 1
    numbers = F.sequence(F.lit(0), last)
    meetings = F.flatten(F.transform(numbers, lambda i: F.transform(F.sequence(i, last), lambda j: F.struct(i.alias("i"), j.alias("j")))))
    pieces = carts.where(F.size("foods") > 1).select("foods", F.explode(meetings).alias("at")).select(
        _block(F.col("foods"), F.col("at.i"), block).alias("left"), _block(F.col("foods"), F.col("at.j"), block).alias("right")
    )
    # Dealt out again, so that the pieces of one large cart do not stay in one task.
    dealt = pieces.repartition(F.xxhash64("left", "right"))
    pairs = dealt.select("right", F.explode("left").alias("a")).select("a", F.explode("right").alias("b")).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("carts"))


def foods_together(app_logs: DataFrame, top: int = 10, block: int = BLOCK) -> DataFrame:
    """For each food, the ``top`` foods that share most carts with it, ties included.

    ``share`` is the part of the food's carts that hold the companion too.
    """
    carts = carted_foods(app_logs)
    pairs = pair_counts(carts, block)
    both_ways = pairs.select(F.col("a").alias("food_id"), F.col("b").alias("companion_food_id"), "carts").unionByName(
        pairs.select(F.col("b").alias("food_id"), F.col("a").alias("companion_food_id"), "carts")
    )
    leaders = Window.partitionBy("food_id").orderBy(F.desc("carts"))
    best = both_ways.withColumn("rk", F.rank().over(leaders)).where(F.col("rk") <= top)
    held = carts.select(F.explode("foods").alias("food_id")).groupBy("food_id").agg(F.count(F.lit(1)).alias("held"))
    return best.join(held, "food_id").select(
        "food_id",
        "companion_food_id",
        F.col("carts").alias("carts_together"),
        safe_divide(F.col("carts"), F.col("held")).alias("share"),
        F.col("rk").cast("bigint").alias("rk"),
    )
