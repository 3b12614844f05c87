"""Monthly visit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators import visits as V
from growthlens.sources import read_table

NEXT_VISITS_SQL = """
SELECT user_id, visit_month,
  lead(visit_month, 1) OVER w AS next_1month,
  lead(visit_month, 2) OVER w AS next_2month
FROM monthly_visits WINDOW w AS (PARTITION BY user_id ORDER BY visit_month ASC NULLS FIRST)
"""

NEXT_AND_PREVIOUS_VISITS_SQL = """
SELECT user_id, visit_month,
  lead(visit_month, 1) OVER w AS next_1month,
  lead(visit_month, 2) OVER w AS next_2month,
  lag(visit_month, 1) OVER w AS last_1month
FROM monthly_visits WINDOW w AS (PARTITION BY user_id ORDER BY visit_month ASC NULLS FIRST)
"""

NEXT_VISITS_FIRST_1000_SQL = f"""
SELECT * FROM ({NEXT_VISITS_SQL})
ORDER BY user_id, visit_month NULLS FIRST, next_1month NULLS FIRST, next_2month NULLS FIRST
LIMIT 1000
"""

_MONTH_INDEX = "(visit_month // 100) * 12 + visit_month % 100"

VISIT_RETURN_INTERVALS_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, visit_month, {_MONTH_INDEX} AS mi FROM monthly_visits WHERE visit_month IS NOT NULL),
g AS (SELECT user_id, mi - lag(mi) OVER (PARTITION BY user_id ORDER BY mi) AS gap_months FROM v)
SELECT CAST(gap_months AS BIGINT) AS gap_months, CAST(count(*) AS BIGINT) AS returns,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM g WHERE gap_months IS NOT NULL GROUP BY gap_months
"""

MONTHLY_VISITOR_FLOW_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, visit_month, {_MONTH_INDEX} AS mi FROM monthly_visits WHERE visit_month IS NOT NULL),
f AS (SELECT *, min(mi) OVER (PARTITION BY user_id) AS first_mi FROM v),
m AS (SELECT visit_month, mi, count(*) AS visitors,
             count(*) FILTER (WHERE mi = first_mi) AS new_users,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM v p WHERE p.user_id = f.user_id AND p.mi = f.mi - 1)) AS retained
      FROM f GROUP BY visit_month, mi)
SELECT visit_month, CAST(visitors AS BIGINT) AS visitors, CAST(new_users AS BIGINT) AS new_users,
       CAST(retained AS BIGINT) AS retained, CAST(visitors - new_users - retained AS BIGINT) AS resurrected,
       CAST((SELECT count(*) FROM v p WHERE p.mi = m.mi - 1
             AND NOT EXISTS (SELECT 1 FROM v q WHERE q.user_id = p.user_id AND q.mi = m.mi)) AS BIGINT) AS churned
FROM m
"""


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monthly_visits")


def next_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next and second-next visit month after every visit."""
    return V.neighbors(_visits(spark, data_dir))


def next_and_previous_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next, second-next and previous visit month around every visit."""
    return V.neighbors(_visits(spark, data_dir), lags=(1,))


def next_visits_first_1000(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 1,000 rows of the next-visit report in a fixed order (computed on the whole table first)."""
    return V.preview(
        V.neighbors(_visits(spark, data_dir)),
        ["user_id", "visit_month", "next_1month", "next_2month"],
        1000,
    )


def visit_return_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many months users stay away between visits."""
    return V.return_intervals(_visits(spark, data_dir))


def monthly_visitor_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per month split into new, retained and resurrected, with churn."""
    return V.visitor_flow(_visits(spark, data_dir))
