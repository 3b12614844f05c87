"""Results that later rows, time zones, the turn of the year or missing settings could spoil; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from growthlens.operators.activity import calendar_week_before, calendar_week_leaders
from growthlens.operators.components import connected_components
from growthlens.sources import SCHEMAS
from growthlens.sources.tables import storage_root
from growthlens.streaming import jobs

DAY = dt.date(2022, 8, 2)


def _event(screen: str | None, micros: int = 1_659_400_000_000_000):
    params = [{"key": "firebase_screen", "value": {"string_value": screen, "int_value": None}}]
    row = {"event_date": DAY, "event_timestamp": micros, "event_name": "screen_view", "user_id": 1, "user_pseudo_id": "d", "platform": "ios", "event_params": params}
    return tuple(row[name] for name in SCHEMAS["app_logs"].names)


def test_funnel_stream_drops_a_step_that_a_late_copy_takes_away(spark):
    out = tempfile.mkdtemp(prefix="funnel-")
    jobs.funnel_batch(spark.createDataFrame([_event("home")], SCHEMAS["app_logs"]), 0, out)
    assert jobs.funnel_result(spark, out).count() == 1
    jobs.funnel_batch(spark.createDataFrame([_event("unlisted")], SCHEMAS["app_logs"]), 1, out)
    assert jobs.funnel_result(spark, out).count() == 0


def test_hours_do_not_depend_on_the_session_zone(spark):
    """02:30 in Seoul on 2023-03-12 is an hour that New York's clocks skip."""
    source, out = tempfile.mkdtemp(prefix="hours-"), tempfile.mkdtemp(prefix="hours-")
    micros = int(dt.datetime(2023, 3, 11, 17, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    spark.createDataFrame([_event("home", micros)], SCHEMAS["app_logs"]).write.parquet(f"{source}/app_logs.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        query = jobs.start_hourly_event_counts_stream(spark, source, out)
        query.processAllAvailable()
        query.stop()
        hour = spark.read.parquet(f"{out}/result").select(F.col("hour_start").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hour == "2023-03-12 02:00:00"


def test_weeks_around_new_year(spark):
    day = dt.date.fromisoformat
    rows = [("a", "t", day("2022-01-02"))] * 3 + [("b", "t", day("2022-12-31"))] * 2 + [("a", "t", day("2023-01-01"))] + [("b", "t", day("2023-01-03"))] + [("a", None, None)]
    logs = spark.createDataFrame(rows, "user string, team string, query_date date")
    leaders = {(r["user"], str(r["week_start"]), r["query_cnt"]) for r in calendar_week_leaders(logs).collect()}
    assert leaders == {("a", "2022-01-02", 3), ("b", "2022-12-25", 2), ("a", "2023-01-01", 1), ("b", "2023-01-01", 1)}
    before = {(r["user"], str(r["week_start"])): r["week_before_query_cnt"] for r in calendar_week_before(logs).collect()}
    assert before == {("a", "2022-01-02"): 0, ("a", "2023-01-01"): 0, ("b", "2022-12-25"): 0, ("b", "2023-01-01"): 2}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 400).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {tuple(r) for r in connected_components(edges).collect()} == {(k, 1) for k in range(1, 401)}


def test_missing_shared_folder_is_named():
    session = SimpleNamespace(sparkContext=SimpleNamespace(getConf=lambda: {}))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage_root(session)
