"""Hand-worked cases and laws of the attribution, cart, screen, survival, rolling and forecast reports.

All events, bookings and orders built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR
from growthlens.operators import abandoned, attribution, baskets, paths, screens, search
from growthlens.operators.automation import device_automation
from growthlens.operators.forecast import seasonal_forecast
from growthlens.operators.recommend import next_foods
from growthlens.operators.retention import survival_curve
from growthlens.plans import retention, stores
from growthlens.plans import screens as screen_plans
from growthlens.sources import SCHEMAS, read_table, write_table
from tests.compare import duck_connection

DAY = dt.date(2023, 3, 1)


def at(day: int, hour: float = 12) -> int:
    """Epoch microseconds of a Seoul time, ``day`` days after the first."""
    midnight = dt.datetime(2023, 3, 1, tzinfo=dt.timezone(dt.timedelta(hours=9))).timestamp()
    return int(midnight) * 1_000_000 + day * MICROS_PER_DAY + int(hour * MICROS_PER_HOUR)


def event(name: str, t: int | None, device: str, user: int | None = None, **params) -> tuple:
    slots = [(k, (v, None) if isinstance(v, str) else (None, v)) for k, v in params.items()]
    return (None, t, name, user, device, "ios", slots)


@pytest.fixture(scope="module")
def logs(spark):
    return lambda rows: spark.createDataFrame(rows, SCHEMAS["app_logs"])


def test_orders_are_credited_to_the_last_click_of_the_week(spark, logs):
    clicks = [
        event("click_banner", at(0, 1), "a", 1, banner_id=7),
        event("click_banner", at(3, 23.9), "b", 1, banner_id=8),
        event("click_banner", at(3, 23.9), "a", 1, banner_id=9),  # same time: the larger banner
        event("click_banner", at(3, 1), "a", None, banner_id=5),  # no account
        event("click_banner", at(20), "a", 1),  # no banner
    ]
    days = {10: 0, 11: 2, 12: 3, 13: 10, 14: 11, 15: -1}
    orders = [(k, DAY + dt.timedelta(days=d), 1, 5) for k, d in days.items()] * 2 + [(16, DAY, 2, None), (17, None, 1, 1), (18, DAY, None, 1)]
    found = attribution.last_click_before_order(spark.createDataFrame(orders, SCHEMAS["food_orders"]), logs(clicks)).collect()
    got = {r["order_id"]: (r["banner_id"], r["click_timestamp"]) for r in found}
    late = (9, at(3, 23.9))
    assert len(found) == 7
    assert got == {10: (7, at(0, 1)), 11: (7, at(0, 1)), 12: late, 13: late, 14: (None, None), 15: (None, None), 16: (None, None)}


def test_the_orders_of_one_busy_account_spread_over_partitions(spark, logs):
    orders = [(k, DAY + dt.timedelta(days=k % 300), 1, 1) for k in range(3000)]
    clicks = [event("click_banner", at(k, 5), "a", 1, banner_id=k) for k in range(300)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = attribution.last_click_before_order(spark.createDataFrame(orders, SCHEMAS["food_orders"]), logs(clicks))
        parts = [r["n"] for r in found.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
        assert found.where(F.col("banner_id") != F.datediff("order_date", F.lit(DAY))).count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(parts) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(parts) < 1000


def test_campaign_costs_with_overlapping_and_open_bookings(spark, logs):
    date = lambda d: None if d is None else DAY + dt.timedelta(days=d)
    bookings = [
        (1, "spring", 7, date(0), date(5), 100), (1, "spring", 7, date(0), date(5), 100),  # loaded twice
        (2, "spring", 7, date(4), None, 50),  # overlaps and stays open
        (3, "open", 7, None, date(2), None), (4, "open", 8, None, None, -30),
        (5, "idle", 99, date(0), date(9), 10), (6, "unbilled", 7, date(5), date(4), None), (7, None, 7, None, None, 5), (8, "loose", None, None, None, 4),
    ]
    events = [
        event("click_banner", at(2, 0), "a", banner_id=7), event("click_banner", at(2, 0), "a", banner_id=7),  # delivered twice
        event("click_payment", at(9, 0), "a"),  # exactly seven days later
        event("click_banner", at(4, 23.99), "b", banner_id=7), event("click_payment", at(12, 0), "b"),  # too late
        event("click_banner", at(30), "c", banner_id=7), event("click_payment", at(30), "c"),  # at the same time
        event("click_banner", at(3), "c", banner_id=8), event("click_payment", at(2), "c"),  # paid before
    ]
    found = attribution.campaign_costs(spark.createDataFrame(bookings, SCHEMAS["campaign_bookings"]), logs(events)).collect()
    assert {r["campaign"]: tuple(r)[1:] for r in found} == {
        "spring": (150, 3, 3, 2, 75.0),
        "open": (-30, 2, 2, 1, -30.0),
        "idle": (10, 0, 0, 0, None),
        "unbilled": (None, 0, 0, 0, None),
        "loose": (4, 0, 0, 0, None),
    }


def test_pairs_of_a_very_large_cart_are_counted_in_blocks(spark):
    draw = random.Random(1)
    carts = [sorted(draw.sample(range(400), n)) for n in (300, 1, 2, 8, 9, 40)] + [list(range(400))]
    want = Counter(pair for cart in carts for pair in itertools.combinations(cart, 2))
    table = spark.createDataFrame([(c,) for c in carts], "foods array<bigint>")
    for block in (8, 128, 1000):
        assert {(r["a"], r["b"]): r["carts"] for r in baskets.pair_counts(table, block).collect()} == want


def test_foods_share_carts_both_ways(spark, mid_dir):
    rows = baskets.foods_together(read_table(spark, mid_dir, "app_logs"), top=10**6).collect()
    together = {(r["food_id"], r["companion_food_id"]): r["carts_together"] for r in rows}
    assert together and all(together[b, a] == n for (a, b), n in together.items())


def test_screen_moves_do_not_depend_on_the_buckets(spark, mid_dir):
    logs = read_table(spark, mid_dir, "app_logs")
    whole = sorted(map(str, screens.screen_moves(logs, 10**18).collect()))
    assert sorted(map(str, screens.screen_moves(logs, 1_000_000).collect())) == whole
    rows = screen_plans.screen_flow(spark, mid_dir).collect()
    shares = defaultdict(float)
    for r in rows:
        shares[r["from_screen"]] += r["share"]
    assert all(abs(s - 1) < 1e-9 for s in shares.values())
    sessions = screens.screen_views(logs).select("user_pseudo_id", "session_id").distinct().count()
    assert sum(r["moves"] for r in rows if r["to_screen"] is None) == sessions


def test_views_are_shuffled_once_to_their_session(spark, logs):
    plan = screens.session_steps(logs([]).repartition(3))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2  # the views of each session, then equal sequences


def test_frequent_paths_match_a_search_of_every_subsequence(spark, logs):
    draw = random.Random(2)
    sessions = [[draw.choice("abcd") for _ in range(draw.randrange(1, 8))] for _ in range(60)]
    rows = [event("screen_view", at(0) + k, f"d{n}", firebase_screen=s, session_id="1") for n, seen in enumerate(sessions) for k, s in enumerate(seen)]
    want: Counter = Counter()
    for seen in sessions:
        steps = [s for s, _ in itertools.groupby(seen)]
        want.update({c for size in range(2, len(steps) + 1) for c in itertools.combinations(steps, size)})
    found = screens.frequent_paths(screens.session_steps(logs(rows + rows[:20])), share=0.05).collect()
    assert {tuple(r["path"]): r["sessions"] for r in found} == {p: n for p, n in want.items() if n / 60 >= 0.05}
    assert all(r["share"] == r["sessions"] / 60 for r in found)


def test_survival_counts_late_joiners_only_as_far_as_they_were_seen(spark):
    """The last day is day 40, so the cutoff is day 10. Two devices are lost on their first day and one on its day 4."""
    seen = {"gone": [0], "left": [2, 6], "kept": [0, 40], "late": [8, 30], "new": [11, 12], "future": [3, 41]}
    days = spark.createDataFrame([(u, DAY + dt.timedelta(days=d)) for u, ds in seen.items() for d in ds], "user string, local_date date")
    rows = [tuple(r) for r in survival_curve(days, DAY + dt.timedelta(days=40)).collect()]
    # "late" was watched for two days only, "new" came after the cutoff, and day 41 of "future" does not count.
    assert rows == [(0, 5, 2, pytest.approx(3 / 5)), (4, 2, 1, pytest.approx(3 / 10))]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_rolling_actives_stay_within_five_percent(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    exact = duck_connection(data_dir).execute(f"""
        WITH a AS ({retention.ACTIVE_DAYS_SQL}) SELECT l.d, w.w, count(DISTINCT a.u) FROM (SELECT DISTINCT d FROM a) l
        CROSS JOIN (VALUES (7), (30), (90)) w(w) JOIN a ON a.d BETWEEN l.d - w.w + 1 AND l.d GROUP BY 1, 2""").fetchall()
    got = {(r[0], r[1]): r[2] for r in retention.rolling_active_devices(spark, data_dir).collect()}
    assert len(got) == len(exact)
    assert all(abs(got[d, w] - n) <= 0.05 * n for d, w, n in exact)


def test_daily_summaries_take_in_late_events_once(spark, small_dir):
    logs = read_table(spark, small_dir, "app_logs")
    table = tempfile.mkdtemp(prefix="summaries-") + "/daily"
    late = (F.xxhash64("user_pseudo_id", "event_timestamp") % 4) == 0
    first = retention.daily_sketches(retention.R.active_days(logs.where(~late)))
    write_table(first.withColumn("month", F.trunc("local_date", "month")), table, partition_by=["month"])
    for _ in range(2):
        retention.add_active_devices(logs.where(late), table)
    stored = spark.read.schema("local_date date, sketch binary, month date").parquet(table)
    assert stored.groupBy("local_date").count().where("count > 1").isEmpty()
    estimate = F.round(F.hll_sketch_estimate("sketch"), 3)
    whole = retention.daily_sketches(retention.R.active_days(logs))
    assert sorted(map(tuple, stored.select("local_date", estimate).collect())) == sorted(map(tuple, whole.select("local_date", estimate).collect()))


def test_forecasts_beat_the_last_known_count(spark, mid_dir, odd_dir):
    last = dt.date(2023, 6, 23)
    reports = read_table(spark, mid_dir, "store_daily_orders").dropDuplicates(["store_id", "order_date"])
    found = stores.store_order_forecast(spark, mid_dir)
    naive = reports.where((F.col("order_date") <= last) & F.col("number_of_orders").isNotNull()).groupBy("store_id").agg(
        F.max_by("number_of_orders", "order_date").alias("naive"))
    errors = found.join(reports, ["store_id", "order_date"]).join(naive, "store_id").agg(
        F.avg(F.abs(F.col("forecast") - F.col("number_of_orders"))), F.avg(F.abs(F.col("naive") - F.col("number_of_orders")))).first()
    assert errors[0] < errors[1]
    rows = stores.store_order_forecast(spark, odd_dir).collect()
    assert all(r["forecast"] >= 0 and r["forecast"] < float("inf") for r in rows)


def test_forecasts_follow_weekdays_and_ignore_later_reports(spark):
    last = dt.date(2023, 6, 23)
    day = lambda k: last - dt.timedelta(days=k)
    rows = [(1, day(k), 30 if day(k).weekday() == 6 else 10) for k in range(200)]
    rows += [(2, day(0), 0), (3, day(5), None), (4, day(-1), 9), (5, day(40000), 8), (6, day(1), -4)]
    table = spark.createDataFrame(rows, SCHEMAS["store_daily_orders"])
    got = {(r["store_id"], r["order_date"]): r["forecast"] for r in seasonal_forecast(table, last).collect()}
    assert {s for s, _ in got} == {1, 2, 5, 6} and len(got) == 28
    assert all(got[1, day(-k)] == pytest.approx(30 if day(-k).weekday() == 6 else 10, rel=0.1) for k in range(1, 8))
    assert all(got[2, day(-k)] == got[6, day(-k)] == 0 and got[5, day(-k)] > 0 for k in range(1, 8))
    later = table.unionByName(spark.createDataFrame([(1, day(-2), 10**6)], SCHEMAS["store_daily_orders"]))
    assert {(r["store_id"], r["order_date"]): r["forecast"] for r in seasonal_forecast(later, last).collect()} == pytest.approx(got)


def _removal_effects(rows: list[tuple]) -> dict[int, tuple[int, float, float]]:
    """Clicks, removal effect and credited payments by cutting every device's events into paths and dropping banners in turn."""
    clicks, counts, paid = Counter(), Counter(), 0
    for device, events in itertools.groupby(sorted(set(rows)), key=lambda r: r[0]):
        path, before = [], None
        def close(end, path):
            for a, b in zip(["start", *path], [*path, end]) if path else ():
                counts[a, b] += 1
        for _, t, pays, banner in events:
            if before is not None and t - before > 168 * MICROS_PER_HOUR:
                close("lost", path)
                path = []
            if pays:
                paid += bool(path)
                close("paid", path)
                path = []
            else:
                clicks[banner] += 1
                path.append(banner)
            before = t
        close("lost", path)
    totals = Counter()
    for (a, _), n in counts.items():
        totals[a] += n

    def pays(without=None):
        chance = defaultdict(float, paid=1.0)
        for _ in range(3000):
            found = defaultdict(float, paid=1.0)
            for (a, b), n in counts.items():
                found[a] += 0.0 if b == without else n / totals[a] * chance[b]
            chance = found
        return chance["start"]

    every = pays()
    effects = {b: 1 - pays(b) / every if every else 0.0 for b in clicks}
    total = sum(effects.values())
    return {b: (clicks[b], e, paid * e / total if total else 0.0) for b, e in effects.items()}


def test_path_credit_matches_dropping_each_banner(spark, logs):
    draw = random.Random(5)
    events = [(draw.choice("aabc"), at(0) + draw.randrange(4000) * MICROS_PER_HOUR, draw.random() < 0.3, draw.randrange(1, 7)) for _ in range(500)]
    events = [(d, t, pays, None if pays else banner) for d, t, pays, banner in events]
    table = logs([event("click_payment", t, d) if pays else event("click_banner", t, d, banner_id=b) for d, t, pays, b in events + events[:50]])
    want = _removal_effects([(d, t, pays, b or 0) for d, t, pays, b in events])
    for width in (MICROS_PER_HOUR, 30 * MICROS_PER_DAY):
        got = {r[0]: tuple(r)[1:] for r in paths.removal_credit(paths.banner_moves(table, bucket_micros=width)).collect()}
        assert got.keys() == want.keys()
        assert all(got[b] == pytest.approx(want[b], abs=1e-9) for b in want)


def test_expected_visits_of_a_large_catalogue(spark):
    draw, n = np.random.default_rng(3), 300
    moves = draw.random((n, n)) * (draw.random((n, n)) < 0.1)
    moves *= 0.8 / moves.sum(axis=1, keepdims=True)
    cells = [(int(i) * 7, int(j) * 7, float(moves[i, j])) for i, j in zip(*np.nonzero(moves), strict=True)]
    found = paths.expected_visits(spark.createDataFrame(cells, "i bigint, j bigint, v double"), block=100).toPandas()
    got = np.zeros((n, n))
    got[found["i"] // 7, found["j"] // 7] = found["v"]
    assert len(found) == n * n and np.allclose(got, np.linalg.inv(np.eye(n) - moves), atol=1e-12)


def test_path_credit_without_payments(spark, logs):
    table = logs([event("click_banner", at(0), "a", banner_id=3), event("click_banner", at(8), "a", banner_id=4), event("click_payment", at(0, 1), "b")])
    assert sorted(map(tuple, paths.removal_credit(paths.banner_moves(table)).collect())) == [(3, 1, 0.0, 0.0), (4, 1, 0.0, 0.0)]


def test_searches_and_carts_do_not_depend_on_the_buckets(spark, odd_dir):
    table = read_table(spark, odd_dir, "app_logs")
    for report in (search.search_outcomes, lambda t, width: abandoned.abandoned_carts(abandoned.cart_steps(t), bucket_micros=width)):
        whole = sorted(map(str, report(table, 10**18).collect()))
        assert whole and sorted(map(str, report(table, 1_000_000).collect())) == whole


def test_automated_devices_show_in_their_hours(spark, logs):
    rows = [event("screen_view", at(d, h), "script") for d in range(70) for h in range(0, 24, 2)]
    rows += [event("screen_view", at(d, h), "fan") for d in range(70) for h in (8, 12, 19)]  # every day, but by day
    rows += [event("screen_view", at(d, h), "worker") for d in range(0, 70, 2) for h in (1, 2, 3, 4)]  # at night, with days off
    rows += [event("screen_view", at(0, h), "party") for h in range(24)] + [event("screen_view", None, "clockless")]
    found = {r["user_pseudo_id"]: r for r in device_automation(logs(rows * 2)).collect()}
    assert {d: (r["signals"], r["automated"]) for d, r in found.items()} == {
        "script": (["all_day", "every_day", "at_night"], True),
        "fan": (["every_day"], False),
        "worker": (["at_night"], False),
        "party": ([], False),
    }
    assert (found["script"]["hours_per_day"], found["script"]["longest_run"], found["fan"]["active_days"]) == (12.0, 70, 70)


def test_recommended_foods_follow_the_taste_of_similar_devices(spark, logs):
    draw = random.Random(2)
    rows, left_out = [], {}
    for n in range(60):
        device, menu = f"d{n:02}", range(100, 120) if n % 2 else range(200, 220)
        *carted, left_out[device] = draw.sample(menu, 12)
        rows += [event("click_cart", at(k), device, food_id=food) for k, food in enumerate(carted)]
    rows += [event("screen_view", at(0), "new")]
    found = defaultdict(list)
    for r in next_foods(logs(rows + rows[:99]), top=20).orderBy("user_pseudo_id", "rk").collect():
        found[r["user_pseudo_id"]].append(r["food_id"])
    assert len(found) == 61 and all(len(set(foods)) == 20 for foods in found.values())
    assert all(left_out[d] in found[d] for d in left_out)  # the other menu is of the same size, and never suggested
    counts = Counter(food for row in rows for key, (_, food) in row[6] if key == "food_id")
    assert found["new"] == sorted(counts, key=lambda food: (-counts[food], food))[:20]
