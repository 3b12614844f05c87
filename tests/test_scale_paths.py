"""The skew-safe paths (bucketed prefix scans, sketches, iterative components)
agree with plain computations, whatever the bucket or block size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from growthlens.operators import orders as O
from growthlens.operators import scan
from growthlens.operators import sessions as SS
from growthlens.operators.identity import stitch_identities
from growthlens.operators.sketches import relative_quantiles
from growthlens.plans import orders as P
from growthlens.plans import sessions as PS
from growthlens.sources import SCHEMAS, read_table
from tests.compare import assert_same


@pytest.mark.parametrize("rows_per_bucket", [2, 7, 64, 1 << 20])
def test_running_metrics_any_bucketing(spark, odd_dir, rows_per_bucket):
    df = O.running_metrics(read_table(spark, odd_dir, "food_orders"), rows_per_bucket=rows_per_bucket)
    assert_same(df, P.ORDER_RUNNING_METRICS_SQL, odd_dir)


def test_running_metrics_read_the_orders_once_for_each_summary(spark, odd_dir):
    """One scan for the rows and one for each of the three summaries, whatever the number of buckets."""
    orders = read_table(spark, odd_dir, "food_orders")
    plans = [O.running_metrics(orders, rows_per_bucket=n)._jdf.queryExecution().sparkPlan().toString() for n in (50, 1 << 20)]
    assert [p.count("FileScan") for p in plans] == [4, 4]


@pytest.mark.parametrize("bucket_days", [1, 5, 400])
def test_order_gaps_any_bucketing(spark, odd_dir, bucket_days):
    df = O.order_gaps(read_table(spark, odd_dir, "food_orders"), bucket_days=bucket_days)
    assert_same(df, P.USER_ORDER_GAPS_SQL, odd_dir)


@pytest.mark.parametrize("bucket_micros", [60_000_000, 3_600_000_000 * 24 * 7])
def test_sessions_any_bucketing(spark, odd_dir, bucket_micros):
    logs = read_table(spark, odd_dir, "app_logs")
    s = SS.session_starts(logs, 20, bucket_micros=bucket_micros)
    w = Window.partitionBy("user_pseudo_id").orderBy("event_timestamp")
    plain = (
        logs.where(F.col("event_timestamp").isNotNull())
        .withColumn("sec", F.floor(F.col("event_timestamp") / 1_000_000))
        .withColumn("diff_second", F.col("sec") - F.lag("sec").over(w))
        .withColumn("st", (F.col("diff_second").isNull() | (F.col("diff_second") >= 20)).cast("int"))
        .withColumn("session_number", F.sum("st").over(w))
    )
    cols = ["user_pseudo_id", "event_timestamp", "diff_second", "session_number"]
    def key(r):
        return tuple((x is not None, x) for x in r)

    got = sorted((tuple(r) for r in s.select(*cols).collect()), key=key)
    want = sorted((tuple(r) for r in plain.select(*cols).collect()), key=key)
    assert got == want
    glob = SS.sessionize_global_counter(logs, 20, bucket_micros=bucket_micros)
    assert_same(glob, PS.SESSIONIZE_GLOBAL_COUNTER_SQL, odd_dir)


def _exact_quantile(values, q):
    v = sorted(values)
    n = len(v)
    for x in v:
        if sum(1 for y in v if y <= x) >= q * n:
            return x


def test_relative_quantiles_within_one_percent(spark):
    rng = random.Random(7)
    rows = []
    for g in range(4):
        for _ in range(300):
            kind = rng.random()
            if kind < 0.2:
                x = 0.0
            elif kind < 0.3:
                x = -rng.expovariate(1 / 500)
            else:
                x = rng.lognormvariate(3 + g, 1.5)
            rows.append((g, x))
    rows.append((9, 0.0))
    df = spark.createDataFrame(rows, "g int, x double")
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    out = {r["g"]: r for r in relative_quantiles(df, ["g"], "x", qs, "n").collect()}
    for g in {r[0] for r in rows}:
        vals = [x for gg, x in rows if gg == g]
        assert out[g]["n"] == len(vals)
        for name, q in qs.items():
            exact = _exact_quantile(vals, q)
            got = out[g][name]
            if exact == 0:
                assert got == 0
            else:
                assert abs(got - exact) <= 0.01 * abs(exact), (g, name, got, exact)


def _union_find(pairs, devices):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, a in pairs:
        parent[find(("D", d))] = find(("A", a))
    comps = {}
    for d in devices:
        comps.setdefault(find(("D", d)), []).append(d)
    out = {}
    for d in devices:
        root = find(("D", d))
        members = [n for n in list(parent) if find(n) == root] or [("D", d)]
        accounts = [n[1] for n in members if n[0] == "A"]
        out[d] = (min(accounts) if accounts else None, len(comps[root]), len(accounts))
    return out


def test_identity_matches_union_find_on_chains(spark):
    # A long chain d0-a0-d1-a1-... forces many propagation rounds.
    pairs = [(f"d{i}", i) for i in range(12)] + [(f"d{i + 1}", i) for i in range(11)]
    pairs += [("x", 100), ("y", 100), ("y", 50)]
    devices = sorted({d for d, _ in pairs} | {"lonely"})
    rows = [(None, 1, "e", a, d, "ios", None) for d, a in pairs] + [(None, 1, "e", None, "lonely", "ios", None)]
    df = spark.createDataFrame(rows * 2, SCHEMAS["app_logs"])
    got = {r["user_pseudo_id"]: (r["person_id"], r["devices"], r["accounts"]) for r in stitch_identities(df).collect()}
    assert got == _union_find(pairs, devices)


def test_approx_distinct_close_and_keeps_null_groups(spark):
    from growthlens.operators.sketches import approx_distinct

    # Group 0 has 50,000 distinct values, group 1 has 999, the NULL group 3.
    big = spark.range(0, 100_000).select(F.lit(0).alias("g"), (F.col("id") % 50_000).alias("v"))
    small = spark.range(0, 5_000).select(F.lit(1).alias("g"), (F.col("id") % 999).alias("v"))
    none = spark.range(0, 3).select(F.lit(None).cast("int").alias("g"), F.col("id").alias("v"))
    df = big.unionByName(small).unionByName(none)
    est = {r["g"]: r["n"] for r in approx_distinct(df, ["g"], "v", "n").collect()}
    assert abs(est[1] - 999) <= 0.02 * 999
    assert round(est[None]) == 3
    assert abs(est[0] - 50_000) <= 0.05 * 50_000


def test_neighbors_with_large_copy_groups(spark):
    from growthlens.operators.visits import neighbors

    rows = [(1, 202201)] * 7 + [(1, 202203)] + [(1, 202205)] * 3 + [(1, None)] * 2
    rows += [(2, 202212)] * 2 + [(2, 202301)] + [(3, None)]
    df = spark.createDataFrame(rows, "user_id bigint, visit_month bigint")
    w = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("visit_month"))
    plain = df.select(
        "user_id", "visit_month",
        F.lead("visit_month", 1).over(w).alias("next_1month"),
        F.lead("visit_month", 2).over(w).alias("next_2month"),
        F.lead("visit_month", 3).over(w).alias("next_3month"),
        F.lag("visit_month", 1).over(w).alias("last_1month"),
        F.lag("visit_month", 2).over(w).alias("last_2month"),
    )
    got = neighbors(df, leads=(1, 2, 3), lags=(1, 2))

    def key(r):
        return tuple((x is not None, x) for x in r)

    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, plain.collect()), key=key)


@pytest.mark.parametrize("seed", [1, 2])
def test_prefix_scan_matches_plain_windows(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(400):
        key = rng.choice([None, 1, 2, 3])
        order = rng.randint(0, 60)  # many ties, with different values
        value = None if rng.random() < 0.15 else rng.randint(-50, 100)
        rows.append((key, order, value))
    df = spark.createDataFrame(rows, "k bigint, o bigint, v bigint")
    bucketed = scan.order_buckets(df, "o", "_b", rows_per_bucket=37)
    assert bucketed.select("_b").distinct().count() > 5
    got = scan.running_sum(bucketed, bucketed, "v", "total", ["o"], "_b", total_out="grand")
    got = scan.running_sum(got, bucketed, "v", "by_key", ["o"], "_b", keys=["k"])
    plain = (
        df.withColumn("total", F.sum("v").over(Window.orderBy("o")))
        .withColumn("grand", F.sum("v").over(Window.partitionBy()))
        .withColumn("by_key", F.sum("v").over(Window.partitionBy("k").orderBy("o")))
    )
    cols = ["k", "o", "v", "total", "grand", "by_key"]

    def key(r):
        return tuple((x is not None, x) for x in r)

    assert sorted(map(tuple, got.select(*cols).collect()), key=key) == sorted(
        map(tuple, plain.select(*cols).collect()), key=key
    )
    # Rows that tie in all three columns are equal, so their means may only change places.
    total_order = ["o", "v", "k"]
    means = scan.trailing_mean(got, bucketed, "v", "avg5", total_order, "_b", 5).select(*total_order, F.round("avg5", 9))
    wanted = df.select(*total_order, F.round(F.avg("v").over(Window.orderBy(*total_order).rowsBetween(-5, -1)), 9))
    assert sorted(map(tuple, means.collect()), key=key) == sorted(map(tuple, wanted.collect()), key=key)
