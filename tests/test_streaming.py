"""Streaming jobs: input arriving in several files, a stop and a restart in
between, give exactly the batch result (no lost or doubled rows)."""

from __future__ import annotations

import functools
import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.time import MICROS_PER_DAY
from growthlens.operators import sessions as SS
from growthlens.plans import funnel, ingest, retention, sessions
from growthlens.sources import SCHEMAS, read_table
from growthlens.streaming import jobs
from tests.compare import assert_same

JOBS = [
    (jobs.stream_ingest_app_logs, ingest.CLEAN_APP_LOGS_SQL),
    (jobs.funnel_daily_stream, funnel.FUNNEL_DAILY_SQL),
    (jobs.daily_active_users_stream, retention.DAILY_ACTIVE_USERS_SQL),
    (jobs.hourly_event_counts_stream, jobs.HOURLY_EVENT_COUNTS_SQL),
    (jobs.sessionize_stream, sessions.SESSION_SUMMARY_SQL),
    (jobs.abandoned_carts, jobs.ABANDONED_CARTS_SQL),
]


def _split(src: str, dest_dir: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files; rows are dealt out by position, so
    repeated deliveries and late rows land in different files."""
    con = duckdb.connect()
    paths = []
    for i in range(parts):
        path = f"{dest_dir}/part-{i}.parquet"
        con.execute(
            f"COPY (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER () AS rn FROM read_parquet('{src}'))"
            f" WHERE rn % {parts} = {i}) TO '{path}' (FORMAT parquet)"
        )
        paths.append(path)
    return paths


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_restart_gives_batch_result(spark, odd_dir, job, sql):
    root = tempfile.mkdtemp(prefix="stream-test-")
    staging = f"{root}/incoming"
    os.makedirs(staging)
    parts = _split(f"{odd_dir}/app_logs.parquet", staging, 3)
    table_dir = f"{root}/data/app_logs.parquet"
    os.makedirs(table_dir)
    os.rename(parts[0], f"{table_dir}/part-0.parquet")
    first = job(spark, f"{root}/data").count()
    assert first > 0
    for i, p in enumerate(parts[1:], start=1):
        os.rename(p, f"{table_dir}/part-{i}.parquet")
    assert_same(job(spark, f"{root}/data"), sql, f"{root}/data")
    # Running again with nothing new changes nothing.
    assert_same(job(spark, f"{root}/data"), sql, f"{root}/data")


def test_continuous_funnel_stream_follows_arriving_files(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="stream-continuous-")
    incoming = f"{root}/incoming"
    os.makedirs(incoming)
    parts = _split(f"{odd_dir}/app_logs.parquet", incoming, 2)
    table_dir = f"{root}/data/app_logs.parquet"
    os.makedirs(table_dir)
    os.rename(parts[0], f"{table_dir}/part-0.parquet")
    query = jobs.start_funnel_daily_stream(spark, f"{root}/data", f"{root}/out", processing_time="1 second")
    try:
        query.processAllAvailable()
        os.rename(parts[1], f"{table_dir}/part-1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    result = jobs.funnel_result(spark, f"{root}/out")
    assert_same(result, funnel.FUNNEL_DAILY_SQL, f"{root}/data")


def test_sessions_of_parts_merge_into_the_sessions_of_the_whole(spark, odd_dir):
    logs = read_table(spark, odd_dir, "app_logs").select("user_pseudo_id", "event_timestamp").withColumn("row", F.monotonically_increasing_id())
    parts = [SS.session_summary(logs.where(F.col("row") % 4 == k)) for k in range(4)]  # copies fall into different parts
    merged = functools.reduce(DataFrame.unionByName, parts)
    whole = sorted(map(tuple, SS.session_summary(logs).collect()))
    for width in (1_000_000, MICROS_PER_DAY, 10**18):
        assert sorted(map(tuple, SS.merged_sessions(merged, bucket_micros=width).collect())) == whole


def test_a_session_batch_touches_only_its_own_devices(spark):
    """Two devices made up for the test; a late event of one joins its two sessions."""
    out = tempfile.mkdtemp(prefix="stream-sessions-")
    second = 1_000_000
    rows = lambda *events: spark.createDataFrame([(None, t * second, "screen_view", None, u, None, None) for u, t in events], SCHEMAS["app_logs"])
    jobs.sessions_batch(rows(("a", 0), ("a", 30), ("b", 5)), 0, out)
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{out}/parts/*/*.parquet")}
    for _ in range(2):  # repeated after a failure
        jobs.sessions_batch(rows(("a", 15)), 1, out)
    assert before.items() <= {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{out}/parts/*/*.parquet")}.items()
    stored = spark.read.parquet(f"{out}/parts").where("batch_id = 1").collect()
    assert [r["user_pseudo_id"] for r in stored] == ["a"]
    got = {(r["user_pseudo_id"], r["session_number"], r["events"], r["duration_seconds"]) for r in jobs.sessions_result(spark, out).collect()}
    assert got == {("a", 1, 3, 30.0), ("b", 1, 1, 0.0)}
