"""Reports on what goes into carts together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators.baskets import foods_together
from growthlens.operators.recommend import next_foods
from growthlens.sources import read_table

FOODS_TOGETHER_SQL = """
WITH i AS (
  SELECT DISTINCT user_pseudo_id AS u,
         list_max(list_transform(list_filter(event_params, lambda e: e.key = 'session_id'), lambda e: e.value.string_value)) AS s,
         list_max(list_transform(list_filter(event_params, lambda e: e.key = 'food_id'), lambda e: e.value.int_value)) AS food
  FROM app_logs WHERE event_name = 'click_cart'),
k AS (SELECT * FROM i WHERE s IS NOT NULL AND food IS NOT NULL),
p AS (SELECT a.food AS food_id, b.food AS companion_food_id, count(*) AS carts_together
      FROM k a JOIN k b ON a.u = b.u AND a.s = b.s AND a.food <> b.food GROUP BY 1, 2),
h AS (SELECT food AS food_id, count(*) AS held FROM k GROUP BY 1)
SELECT food_id, companion_food_id, carts_together, carts_together / held AS share,
       rank() OVER (PARTITION BY food_id ORDER BY carts_together DESC) AS rk
FROM p JOIN h USING (food_id) QUALIFY rk <= 10
"""


def foods_carted_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every food, the ten foods most often put in the cart in the same session."""
    return foods_together(read_table(spark, data_dir, "app_logs"))


def food_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten foods each device is likeliest to put in the cart next, learned from what all devices carted."""
    return next_foods(read_table(spark, data_dir, "app_logs"))
