"""Campaign performance of in-app banners: clicks, conversions, credited orders and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators.attribution import campaign_costs, last_click_before_order
from growthlens.operators.campaign import banner_performance
from growthlens.operators.paths import banner_moves, removal_credit
from growthlens.sources import read_table

BANNER_PERFORMANCE_SQL = """
WITH c AS (
  SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS t,
         list_max(list_transform(list_filter(event_params, lambda e: e.key = 'banner_id'),
                                 lambda e: e.value.int_value)) AS banner_id
  FROM app_logs WHERE event_name = 'click_banner' AND event_timestamp IS NOT NULL),
p AS (SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS t FROM app_logs
      WHERE event_name = 'click_payment' AND event_timestamp IS NOT NULL),
cc AS (SELECT c.*, CAST(make_timestamp(c.t) + INTERVAL 9 HOUR AS DATE) AS d,
              EXISTS (SELECT 1 FROM p WHERE p.u = c.u AND p.t > c.t AND p.t <= c.t + 604800000000) AS conv
       FROM c WHERE banner_id IS NOT NULL)
SELECT banner_id, d AS click_date, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(DISTINCT u) AS BIGINT) AS clickers,
       CAST(count(DISTINCT u) FILTER (WHERE conv) AS BIGINT) AS converted_devices,
       count(DISTINCT u) FILTER (WHERE conv) / count(DISTINCT u) AS conversion_rate
FROM cc GROUP BY banner_id, d
"""

# Distinct banner clicks with their Seoul date, shared by the SQL below.
CLICKS_SQL = """
SELECT DISTINCT user_id, user_pseudo_id AS device, event_timestamp AS t,
       CAST(make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS DATE) AS day,
       list_max(list_transform(list_filter(event_params, lambda e: e.key = 'banner_id'), lambda e: e.value.int_value)) AS banner_id
FROM app_logs WHERE event_name = 'click_banner' AND event_timestamp IS NOT NULL
"""

LAST_BANNER_CLICK_SQL = f"""
WITH o AS (SELECT DISTINCT ON (order_id) * FROM food_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
m AS (SELECT o.order_id, c.banner_id, c.t, row_number() OVER (PARTITION BY o.order_id ORDER BY c.t DESC, c.banner_id DESC) AS place
      FROM o JOIN ({CLICKS_SQL}) c ON c.user_id = o.user_id AND c.day BETWEEN o.order_date - 7 AND o.order_date
      WHERE c.banner_id IS NOT NULL)
SELECT o.order_id, o.order_date, o.user_id, o.amount, m.banner_id, m.t AS click_timestamp
FROM o LEFT JOIN m ON m.order_id = o.order_id AND m.place = 1
"""

CAMPAIGN_COST_SQL = f"""
WITH b AS (SELECT DISTINCT ON (booking_id) * FROM campaign_bookings WHERE campaign IS NOT NULL),
c AS (SELECT DISTINCT device, t, day, banner_id FROM ({CLICKS_SQL})),
p AS (SELECT DISTINCT user_pseudo_id AS device, event_timestamp AS t FROM app_logs
      WHERE event_name = 'click_payment' AND event_timestamp IS NOT NULL),
cc AS (SELECT c.*, EXISTS (SELECT 1 FROM p WHERE p.device = c.device AND p.t >= c.t AND p.t <= c.t + 604800000000) AS converted FROM c),
m AS (SELECT DISTINCT b.campaign, cc.* FROM b JOIN cc ON cc.banner_id = b.banner_id
      AND cc.day >= coalesce(b.start_date, cc.day) AND cc.day <= coalesce(b.end_date, cc.day)),
r AS (SELECT campaign, count(*) AS clicks, count(DISTINCT device) AS devices,
             count(DISTINCT device) FILTER (WHERE converted) AS converted_devices FROM m GROUP BY campaign),
s AS (SELECT campaign, CAST(sum(spend) AS BIGINT) AS spend FROM b GROUP BY campaign)
SELECT s.campaign, s.spend, coalesce(clicks, 0) AS clicks, coalesce(devices, 0) AS devices,
       coalesce(converted_devices, 0) AS converted_devices, s.spend / nullif(converted_devices, 0) AS cost_per_converted_device
FROM s LEFT JOIN r USING (campaign)
"""


def banner_campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per banner and day: clicks, clicking devices and devices paying within seven days."""
    return banner_performance(read_table(spark, data_dir, "app_logs"))


def order_last_banner_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the banner that its account clicked last in the week before."""
    return last_click_before_order(read_table(spark, data_dir, "food_orders"), read_table(spark, data_dir, "app_logs"))


def campaign_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: spend, clicks, devices, converted devices and the cost of one of these."""
    return campaign_costs(read_table(spark, data_dir, "campaign_bookings"), read_table(spark, data_dir, "app_logs"))


def banner_path_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments shared among all banners clicked on the way, by what would be lost without each."""
    return removal_credit(banner_moves(read_table(spark, data_dir, "app_logs")))
