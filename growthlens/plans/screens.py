"""Reports on the ways people take through the app's screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators.screens import frequent_paths, screen_moves, session_steps
from growthlens.sources import read_table

SCREEN_FLOW_SQL = """
WITH v AS (
  SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS t,
         list_max(list_transform(list_filter(event_params, lambda e: e.key = 'session_id'), lambda e: e.value.string_value)) AS s,
         list_max(list_transform(list_filter(event_params, lambda e: e.key = 'firebase_screen'), lambda e: e.value.string_value)) AS screen
  FROM app_logs WHERE event_name = 'screen_view' AND event_timestamp IS NOT NULL),
m AS (SELECT screen AS from_screen, lead(screen) OVER (PARTITION BY u, s ORDER BY t, screen) AS to_screen
      FROM v WHERE s IS NOT NULL AND screen IS NOT NULL),
c AS (SELECT from_screen, to_screen, count(*) AS moves FROM m GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_screen) AS share FROM c
"""


def screen_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from each screen to the next within a session, and where sessions end."""
    return screen_moves(read_table(spark, data_dir, "app_logs"))


def frequent_screen_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen sequences that at least one session in a hundred contains."""
    return frequent_paths(session_steps(read_table(spark, data_dir, "app_logs")))
