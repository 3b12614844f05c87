"""Growth analytics on Spark.

Parameterised DataFrame operators and ready-made jobs for product and growth
analytics over app event logs, orders, warehouse query logs, monthly visits and
store daily reports: funnels, retention, active users, sessions, pivots,
leaderboards, running metrics, gap filling, sketches and ingestion jobs.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and plans partial aggregation; no operator sends rows through Python.
"""

__version__ = "0.6.0"
