"""Writes survive retries: replaying a micro-batch, rerunning a load or
reloading a day leaves the same tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from growthlens.operators.cleaning import distinct_by_day
from growthlens.plans import funnel, ingest
from growthlens.sources import SCHEMAS, read_table
from growthlens.streaming import jobs
from tests.compare import assert_same


def _rows(df):
    return sorted(map(str, df.collect()))


def test_replayed_ingest_batch_adds_nothing(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ingest-replay-")
    logs = read_table(spark, odd_dir, "app_logs")
    first, second = logs.randomSplit([0.5, 0.5], seed=3)
    jobs.ingest_batch(first, 0, out)
    jobs.ingest_batch(second, 1, out)
    jobs.ingest_batch(second, 1, out)  # the same batch again, as after a crash before commit
    clean = spark.read.schema(SCHEMAS["app_logs"]).parquet(f"{out}/clean").select(*ingest.APP_LOG_COLUMNS)
    assert_same(clean, ingest.CLEAN_APP_LOGS_SQL, odd_dir)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    expected_bad = logs.where(F.col("event_timestamp").isNull() | F.col("event_date").isNull()).count()
    assert quarantined.count() == expected_bad


def test_replayed_funnel_batch_keeps_counts(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="funnel-replay-")
    logs = read_table(spark, odd_dir, "app_logs")
    first, second = logs.randomSplit([0.6, 0.4], seed=5)
    jobs.funnel_batch(first, 0, out)
    jobs.funnel_batch(second, 1, out)
    jobs.funnel_batch(second, 1, out)
    result = jobs.funnel_result(spark, f"{out}")
    assert_same(result, funnel.FUNNEL_DAILY_SQL, odd_dir)


def test_daily_order_merge_replaces_reloaded_days(spark, odd_dir):
    table = tempfile.mkdtemp(prefix="daily-orders-") + "/daily_orders"
    orders = read_table(spark, odd_dir, "food_orders")
    early = orders.where(F.col("order_date") < "2023-01-01")
    late = orders.where(F.col("order_date") >= "2023-01-01")
    ingest.merge_daily_counts(early, table)
    ingest.merge_daily_counts(late, table)
    ingest.merge_daily_counts(late, table)  # reloading the same days replaces them
    got = spark.read.schema("number_of_orders bigint, order_date date").parquet(table).select(
        "order_date", "number_of_orders")
    assert_same(got, ingest.DAILY_ORDER_COUNTS_SQL, odd_dir)
    # A partial reload of one day replaces that day's count instead of adding to it.
    one_day = late.where(F.col("order_date") == "2023-05-01")
    ingest.merge_daily_counts(one_day.limit(1), table)
    after = {r["order_date"].isoformat(): r["number_of_orders"] for r in
             spark.read.schema("number_of_orders bigint, order_date date").parquet(table).collect()}
    assert after["2023-05-01"] == 1
    assert sum(after.values()) == _total_orders(orders) - one_day.select("order_id").distinct().count() + 1


def _total_orders(orders):
    return orders.where(F.col("order_date").isNotNull()).select("order_id").distinct().count()


def test_rerun_load_gives_same_table(spark, odd_dir):
    first = _rows(ingest.ingest_store_daily_orders(spark, odd_dir))
    second = _rows(ingest.ingest_store_daily_orders(spark, odd_dir))
    assert first == second


def test_events_are_shuffled_once_on_their_way_to_the_table(spark, odd_dir):
    rows = read_table(spark, odd_dir, "app_logs").where("event_date is not null")
    found = distinct_by_day(rows, rows.columns, "event_date", rows_per_part=50)
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if " Exchange " in line]
    assert len(shuffles) == 2  # the count of each day, and the events
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.distinct().collect()))
