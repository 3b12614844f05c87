"""Small hand-built inputs for the semantics that real data rarely shows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from growthlens.operators import activity as A
from growthlens.operators.campaign import banner_performance
from growthlens.operators.search import weekly_top_terms
from growthlens.operators import events as E
from growthlens.operators import funnel as FN
from growthlens.operators import orders as O
from growthlens.operators import retention as R
from growthlens.operators import series as S
from growthlens.operators import sessions as SS
from growthlens.operators.pivot import pivot
from growthlens.sources import SCHEMAS

D = dt.date


def utc_micros(*parts: int) -> int:
    return int(dt.datetime(*parts, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def _nulls_first(row):
    return tuple((x is not None, x) for x in row)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_nulls_first)


@pytest.fixture(scope="module")
def orders(spark):
    data = [
        (1, D(2023, 5, 1), 1, 100),
        (2, D(2023, 5, 1), 1, 50),
        (3, D(2023, 5, 1), 2, 200),
        (4, D(2023, 5, 2), 2, -30),
        (5, D(2023, 5, 3), 3, None),
        (6, D(2023, 5, 4), 4, 1),
        (7, D(2023, 5, 6), 1, 70),
    ]
    return spark.createDataFrame(data, SCHEMAS["food_orders"])


def test_running_metrics(orders):
    out = O.running_metrics(orders, rows_per_bucket=2)
    got = rows(out, "order_id", "amount_total", "cumulative_sum", "cumulative_sum_by_user", "last_5_orders_avg_amount")
    assert [g[:4] for g in got] == [
        (1, 391, 100, 100), (2, 391, 150, 150), (3, 391, 350, 200), (4, 391, 320, 170),
        (5, 391, 320, None), (6, 391, 321, 1), (7, 391, 391, 220),
    ]
    avgs = [g[4] for g in got]
    assert avgs[0] is None
    assert avgs[1:] == pytest.approx([100.0, 75.0, 116.6666667, 80.0, 80.0, 55.25])


def _date_pivot(orders, agg, value, otherwise):
    dates = [D(2023, 5, d) for d in range(1, 6)]
    return pivot(orders, "user_id", "order_date", dates, [f"d{i}" for i in range(5)], value, agg, otherwise)


def test_pivots_negative_and_null_amounts(orders):
    cols = ["user_id"] + [f"d{i}" for i in range(5)]
    assert rows(_date_pivot(orders, "max", F.col("amount"), 0), *cols) == [
        (1, 100, 0, 0, 0, 0), (2, 200, 0, 0, 0, 0), (3, 0, 0, None, 0, 0), (4, 0, 0, 0, 1, 0)]
    assert rows(_date_pivot(orders, "sum", F.col("amount"), 0), *cols) == [
        (1, 150, 0, 0, 0, 0), (2, 200, -30, 0, 0, 0), (3, 0, 0, None, 0, 0), (4, 0, 0, 0, 1, 0)]
    assert rows(_date_pivot(orders, "max", F.lit(1), 0), *cols) == [
        (1, 1, 0, 0, 0, 0), (2, 1, 1, 0, 0, 0), (3, 0, 0, 1, 0, 0), (4, 0, 0, 0, 1, 0)]
    assert rows(_date_pivot(orders, "sum", F.lit(1), 0), *cols) == [
        (1, 2, 0, 0, 0, 0), (2, 1, 1, 0, 0, 0), (3, 0, 0, 1, 0, 0), (4, 0, 0, 0, 1, 0)]


def test_pivot_sum_keeps_every_date(orders):
    out = pivot(orders, "order_date", "user_id", [1, 2, 3], ["u1", "u2", "u3"], F.col("amount"), "sum")
    assert rows(out, "order_date", "u1", "u2", "u3") == [
        (D(2023, 5, 1), 150, 200, None), (D(2023, 5, 2), None, -30, None), (D(2023, 5, 3), None, None, None),
        (D(2023, 5, 4), None, None, None), (D(2023, 5, 6), 70, None, None)]


def test_fills_and_moving_averages(spark):
    # Made-up series: a leading NULL and a run of three NULLs.
    vals = [None, 4, None, None, None, 10]
    df = spark.createDataFrame(
        [(1, D(2024, 5, i + 1), v) for i, v in enumerate(vals)], SCHEMAS["store_daily_orders"]
    )
    full = S.forward_fill(df)
    bounded = S.forward_fill(df, limit=2)
    assert [r[0] for r in rows(full, "order_date", "value")] == [D(2024, 5, i) for i in range(1, 7)]
    assert [r[1] for r in rows(full, "order_date", "value")] == [None, 4, 4, 4, 4, 10]
    assert [r[1] for r in rows(bounded, "order_date", "value")] == [None, 4, 4, 4, None, 10]
    ma = [r[1] for r in rows(S.moving_average(full.drop("number_of_orders")), "order_date", "moving_avg")]
    assert ma == [None, 4.0, 4.0, 4.0, 4.0, 6.0]
    mb = [r[1] for r in rows(S.moving_average(bounded.drop("number_of_orders")), "order_date", "moving_avg")]
    assert mb == [None, 4.0, 4.0, 4.0, 4.0, 7.0]
    again = S.forward_fill(full.drop("number_of_orders").withColumnRenamed("value", "number_of_orders"))
    assert rows(again, "order_date", "value") == rows(full, "order_date", "value")


def test_reports_are_dealt_out_before_copies_are_sought(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), 5)], "store_id bigint, order_date date, number_of_orders bigint")
    plan = S.fill_missing_dates(df)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")  # the plan lists its first steps last


def test_fill_missing_dates_adds_days(spark):
    df = spark.createDataFrame(
        [(7, D(2024, 1, 1), 3), (7, D(2024, 1, 1), 3), (7, D(2024, 1, 4), None), (7, D(2024, 1, 5), 5)],
        SCHEMAS["store_daily_orders"],
    )
    out = rows(S.fill_missing_dates(df), "order_date", "reported", "value")
    assert out == [
        (D(2024, 1, 1), True, 3), (D(2024, 1, 2), False, 3), (D(2024, 1, 3), False, 3),
        (D(2024, 1, 4), False, 3), (D(2024, 1, 5), True, 5)]


def _event(user, ts, name, params, date=D(2024, 1, 1), platform="ios", account=None):
    p = None if params is None else [{"key": k, "value": {"string_value": s, "int_value": i}} for k, s, i in params]
    return (date, ts, name, account, user, platform, p)


@pytest.fixture(scope="module")
def funnel_logs(spark):
    scr = "firebase_screen"
    data = [
        _event("a", 1, "screen_view", [(scr, "welcome", None)]),
        _event("a", 2, "screen_view", [(scr, "welcome", None)]),
        _event("a", 3, "screen_view", [(scr, "cart", None), (scr, "home", None)]),
        _event("b", 4, "screen_view", [(scr, "home", None)]),
        _event("b", 5, "click_payment", [(scr, "cart", None)]),
        _event("c", 6, "screen_view", []),
        _event("c", 7, "screen_view", None),
        _event("c", 8, "screen_view", [("session_id", "s1", None)]),
        _event("c", 9, "click_cart", [("food_id", None, 7)]),
        _event("c", 9, "click_cart", [("food_id", None, 9), ("food_id", "99", None)]),
    ]
    return spark.createDataFrame(data, SCHEMAS["app_logs"])


def test_flatten_drops_merges_and_takes_largest(funnel_logs):
    flat = E.flatten_params(funnel_logs)
    assert flat.count() == 7
    by_ts = {r["event_timestamp"]: r for r in flat.collect()}
    assert by_ts[3]["screen"] == "home"
    assert by_ts[9]["food_id"] == 9
    assert by_ts[8]["screen"] is None and by_ts[8]["session_id"] == "s1"
    assert 6 not in by_ts and 7 not in by_ts


def test_open_funnel_counts_steps_independently(funnel_logs):
    out = FN.open_funnel(funnel_logs, D(2024, 1, 1), D(2024, 1, 1), by=())
    assert rows(out, "step_number", "cnt") == [(1, 1), (2, 2), (6, 1)]


def test_param_profile_counts_events_once_per_key(funnel_logs):
    prof = {r["key"]: r for r in E.profile_param_keys(funnel_logs).collect()}
    assert prof["firebase_screen"]["events"] == 5
    assert prof["firebase_screen"]["entries"] == 6
    assert prof["food_id"]["events"] == 2 and prof["food_id"]["entries"] == 3
    assert prof["food_id"]["string_values"] == 1 and prof["food_id"]["int_values"] == 2


def test_ordered_session_funnel(spark):
    scr = "firebase_screen"
    steps = ["welcome", "home", "food_category", "restaurant", "cart"]

    def ev(user, sess, ts, name, screen):
        return _event(user, ts, name, [(scr, screen, None), ("session_id", sess, None)])

    data = [ev("a", "s", 10 + i, "screen_view", s) for i, s in enumerate(steps)]
    data += [ev("a", "s", 20, "click_payment", "cart")]
    # Session t reaches step 2 only: its home view comes before its welcome view.
    data += [ev("b", "t", 5, "screen_view", "home"), ev("b", "t", 6, "screen_view", "welcome"),
             ev("b", "t", 6, "screen_view", "home")]
    df = spark.createDataFrame(data, SCHEMAS["app_logs"])
    out = rows(FN.ordered_session_funnel(df, D(2024, 1, 1), D(2024, 1, 1)), "step_number", "sessions")
    assert out == [(1, 2), (2, 2), (3, 1), (4, 1), (5, 1), (6, 1)]


def test_retention_uses_seoul_days(spark):
    t = utc_micros
    data = [
        _event("a", t(2024, 1, 1, 14, 59, 59), "x", []), _event("a", t(2024, 1, 1, 15), "x", []),
        _event("a", t(2024, 1, 4), "x", []), _event("b", t(2024, 1, 2), "x", []),
        _event("b", t(2024, 1, 5), "x", []), _event("c", t(2024, 1, 1, 1), "x", []),
        _event("c", t(2024, 1, 1, 2), "x", []), _event("c", None, "x", []),
    ]
    days = R.active_days(spark.createDataFrame(data, SCHEMAS["app_logs"]))
    got = rows(R.day_n_retention(days), "diff_of_day", "user_cnt", "before_cnt", "total_cnt", "total_cvr", "funnel_cvr")
    assert [g[:4] for g in got] == [(0, 3, None, 3), (1, 1, 3, 3), (3, 2, 1, 3)]
    assert got[2][4] == pytest.approx(2 / 3) and got[2][5] == pytest.approx(2.0)


def test_weekly_retention_across_new_year(spark):
    t = utc_micros
    data = [_event("a", t(2022, 12, 31, 3), "x", []), _event("a", t(2023, 1, 1, 3), "x", [])]
    days = R.active_days(spark.createDataFrame(data, SCHEMAS["app_logs"]))
    assert rows(R.weekly_retention(days, "week_number"), "diff_of_week") == [(0,), (51,)]
    assert rows(R.weekly_retention(days, "week"), "diff_of_week") == [(0,), (1,)]


@pytest.fixture(scope="module")
def team_logs(spark):
    x = [("x", "t", D(2024, 1, 8))] * 3 + [("x", "t", D(2024, 1, 22))]
    y = [("y", "t", D(2024, 1, 8)), ("y", "t", D(2024, 1, 15)), ("y", "t", D(2024, 1, 22))]
    nulls = [(None, "t", D(2024, 1, 8)), ("y", "t", None)]
    return spark.createDataFrame(x + y + nulls, SCHEMAS["query_logs"])


def test_team_activity(team_logs):
    totals = rows(A.with_user_total(team_logs), "user", "query_date", "total_query_cnt")
    # NULL analysts form one group; only dated runs count.
    assert (None, D(2024, 1, 8), 1) in totals and ("x", D(2024, 1, 8), 4) in totals
    assert ("y", None, 3) in totals
    by_user = rows(A.with_user_total(team_logs, counted=A.USER), "user", "query_date", "total_query_cnt")
    assert (None, D(2024, 1, 8), 0) in by_user and ("y", None, 4) in by_user
    leaders = rows(A.period_leaders(team_logs.where(F.col("user").isNotNull() & F.col("query_date").isNotNull())),
                   "week_number", "user")
    assert leaders == [(1, "x"), (2, "y"), (3, "x"), (3, "y")]
    cum = rows(A.cumulative_activity(team_logs.where(F.col("query_date").isNotNull())), "user", "query_date",
               "cumulative_cnt")
    assert [c for c in cum if c[0] == "x"] == [("x", D(2024, 1, 8), 3), ("x", D(2024, 1, 22), 4)]
    running = rows(A.with_running_count(team_logs), "user", "query_date", "running_cnt")
    assert [r[2] for r in running if r[0] == "y"] == [1, 2, 3, 4]
    ordinal = rows(A.active_day_ordinal(team_logs.where(F.col("query_date").isNotNull())), "user", "query_date",
                   "query_cnt", "cumulative_query_cnt")
    assert [o[2:] for o in ordinal if o[0] == "y"] == [(1, 1), (2, 3), (3, 6)]


def test_sessions_gap_boundaries_and_interleaving(spark):
    base = utc_micros(2024, 1, 1)
    pts = [("a", 0.0), ("b", 5.0), ("a", 10.0), ("b", 24.0), ("a", 30.0), ("c", 100.9), ("c", 120.1),
           ("c", 120.1)]
    data = [_event(u, base + int(s * 1_000_000), "x", []) for u, s in pts]
    df = spark.createDataFrame(data, SCHEMAS["app_logs"])
    expected_per_user = [("a", None, 1), ("a", 10, 1), ("a", 20, 2), ("b", None, 1), ("b", 19, 1),
                         ("c", None, 1), ("c", 0, 2), ("c", 20, 2)]
    for width in (1_000_000, 7_000_000, 86_400_000_000):
        got = SS.session_starts(df, 20, bucket_micros=width)
        assert rows(got, "user_pseudo_id", "diff_second", "session_number") == sorted(
            expected_per_user, key=_nulls_first)
    glob = SS.sessionize_global_counter(df, 20, bucket_micros=3_000_000)
    assert sorted(r["custom_session_id"] for r in glob.collect()) == [1, 2, 2, 2, 3, 4, 5, 5]


def test_banner_conversion_window_edges(spark):
    day = 86_400_000_000
    t0 = utc_micros(2024, 3, 1, 12)
    banner = [("banner_id", None, 5)]
    data = [
        _event("a", t0, "click_banner", banner),
        _event("a", t0 + 7 * day, "click_payment", []),  # exactly seven days later: converts
        _event("b", t0, "click_banner", banner),
        _event("b", t0 + 7 * day + 1, "click_payment", []),  # one microsecond too late
        _event("c", t0, "click_banner", banner),
        _event("c", t0, "click_payment", []),  # same instant: not after the click
        _event("d", t0, "click_banner", banner),
        _event("d", t0 + 3 * day, "click_payment", []),
        _event("d", t0 + 10, "click_banner", banner),
        _event("e", t0, "click_banner", []),  # no banner id: not a banner click
    ]
    out = banner_performance(spark.createDataFrame(data, SCHEMAS["app_logs"])).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["banner_id"], r["clicks"], r["clickers"], r["converted_devices"]) == (5, 5, 4, 2)
    assert r["conversion_rate"] == pytest.approx(0.5)


def test_search_terms_are_normalised_whole(spark):
    t0 = utc_micros(2024, 3, 5, 3)
    long_term = "pizza " * 300  # made up: a search text far longer than usual
    terms = ["  Tteok\tBokki ", "tteok bokki", "TTEOK  BOKKI\n", "   ", long_term, long_term]
    data = [_event(f"d{i}", t0 + i, "click_search", [("search_term", t, None)]) for i, t in enumerate(terms)]
    data.append(_event("d0", t0, "click_search", [("search_term", terms[0], None)]))  # repeated delivery
    out = {r["term"]: r for r in weekly_top_terms(spark.createDataFrame(data, SCHEMAS["app_logs"])).collect()}
    assert set(out) == {"tteok bokki", long_term.strip()}
    assert (out["tteok bokki"]["searches"], out["tteok bokki"]["searchers"]) == (3, 3)
    assert len(out[long_term.strip()]["term"]) == len(long_term.strip())
