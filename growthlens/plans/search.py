"""Search reports for merchandising."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators.search import search_outcomes as outcomes_per_term
from growthlens.operators.search import weekly_top_terms
from growthlens.sources import read_table

SEARCH_TERMS_WEEKLY_TOP_SQL = """
WITH s AS (
  SELECT DISTINCT user_pseudo_id, event_timestamp,
         lower(trim(regexp_replace(
           list_max(list_transform(list_filter(event_params, lambda e: e.key = 'search_term'),
                                   lambda e: e.value.string_value)),
           '[ \\t\\n\\r\\f]+', ' ', 'g'))) AS term
  FROM app_logs WHERE event_name = 'click_search' AND event_timestamp IS NOT NULL),
t AS (
  SELECT CAST(CAST(make_timestamp(event_timestamp) + INTERVAL 9 HOUR AS DATE)
              - CAST(dayofweek(make_timestamp(event_timestamp) + INTERVAL 9 HOUR) AS INTEGER) AS DATE) AS week_start,
         term, CAST(count(*) AS BIGINT) AS searches, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS searchers
  FROM s WHERE term IS NOT NULL AND term <> '' GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY week_start ORDER BY searches DESC) AS BIGINT) AS rk FROM t)
WHERE rk <= 20
"""

SEARCH_OUTCOMES_SQL = """
WITH e AS (
  SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS t, event_name = 'click_search' AS searching,
         list_max(list_transform(list_filter(event_params, lambda e: e.key = 'session_id'), lambda e: e.value.string_value)) AS s,
         lower(trim(regexp_replace(
           list_max(list_transform(list_filter(event_params, lambda e: e.key = 'search_term'), lambda e: e.value.string_value)),
           '[\\s\\p{Z}\\x{0B}\\x{85}]+', ' ', 'g'))) AS term
  FROM app_logs WHERE event_name IN ('click_search', 'click_food', 'click_cart') AND event_timestamp IS NOT NULL),
q AS (SELECT * FROM e WHERE searching AND s IS NOT NULL AND term <> ''),
f AS (SELECT DISTINCT u, s, t FROM e WHERE NOT searching AND s IS NOT NULL),
n AS (SELECT q.*, (SELECT min(t) FROM q later WHERE later.u = q.u AND later.s = q.s AND later.t > q.t) AS next_search,
             (SELECT min(t) FROM f WHERE f.u = q.u AND f.s = q.s AND f.t >= q.t) AS next_food FROM q)
SELECT term AS search_term, count(*) AS searches,
       count(*) FILTER (WHERE next_food < coalesce(next_search, next_food + 1)) AS successful,
       count(*) FILTER (WHERE next_food < coalesce(next_search, next_food + 1)) / count(*) AS success_rate
FROM n GROUP BY term
"""


def search_terms_weekly_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most searched normalised terms per week, ties kept."""
    return weekly_top_terms(read_table(spark, data_dir, "app_logs"))


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search term, how often people go on to a food before they search again."""
    return outcomes_per_term(read_table(spark, data_dir, "app_logs"))
