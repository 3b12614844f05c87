"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from growthlens.plans import funnel, orders, retention, sessions
from tests.compare import duck_connection


def _exact_quantile(values, q):
    v = sorted(values)
    need = q * len(v)
    for i, x in enumerate(v, start=1):
        if i >= need - 1e-9:
            return x


@pytest.fixture(params=["mid", "odd"])
def folder(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


def test_approx_funnel_within_ten_percent(spark, folder):
    exact = {(r[0], r[2]): r[3] for r in duck_connection(folder).execute(funnel.FUNNEL_DAILY_SQL).fetchall()}
    got = {(r["event_date"], r["step_number"]): r["cnt_estimate"] for r in funnel.approx_funnel_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.1 * v


def test_approx_daily_actives_within_five_percent(spark, folder):
    exact = dict(duck_connection(folder).execute(retention.DAILY_ACTIVE_USERS_SQL).fetchall())
    got = {r[0]: r[1] for r in retention.approx_daily_active_users(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def _check_quantiles(got_rows, groups, key, names):
    assert {r[key] for r in got_rows} == set(groups)
    for r in got_rows:
        vals = groups[r[key]]
        for name, q in names.items():
            exact = _exact_quantile(vals, q)
            if exact == 0:
                assert r[name] == 0
            else:
                assert abs(r[name] - exact) <= 0.01 * abs(exact), (r[key], name, r[name], exact)


def test_session_duration_percentiles_within_one_percent(spark, folder):
    rows = duck_connection(folder).execute(
        f"SELECT start_date, duration_seconds FROM ({sessions.SESSION_SUMMARY_SQL})").fetchall()
    groups = defaultdict(list)
    for d, dur in rows:
        groups[d].append(dur)
    got = sessions.session_duration_percentiles(spark, folder).collect()
    for r in got:
        assert r["sessions"] == len(groups[r["start_date"]])
    _check_quantiles(got, groups, "start_date", {"p50": 0.5, "p90": 0.9})


def test_order_amount_quantiles_within_one_percent(spark, folder):
    rows = duck_connection(folder).execute(
        "SELECT year(order_date) * 100 + month(order_date), amount FROM "
        "(SELECT DISTINCT ON (order_id) * FROM food_orders) WHERE order_date IS NOT NULL AND amount IS NOT NULL"
    ).fetchall()
    groups = defaultdict(list)
    for m, a in rows:
        groups[m].append(a)
    got = orders.approx_order_amount_quantiles(spark, folder).collect()
    for r in got:
        assert r["orders"] == len(groups[r["month"]])
    _check_quantiles(got, groups, "month", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def test_customer_segments_cover_every_customer(spark, folder):
    rfm = {r[0]: r for r in duck_connection(folder).execute(orders.USER_RFM_SQL).fetchall()}
    seg = orders.customer_segments(spark, folder).collect()
    assert sorted(r["user_id"] for r in seg) == sorted(rfm)
    for r in seg:
        assert all(1 <= r[c] <= 5 for c in ("r_score", "f_score", "m_score"))
        assert r["segment"]
        if r["segment"] == "champions":
            assert min(r["r_score"], r["f_score"], r["m_score"]) >= 4
    # Higher recency scores mean more recent customers.
    by_score = defaultdict(list)
    for r in seg:
        by_score[r["r_score"]].append(r["recency_days"])
    means = [sum(v) / len(v) for s, v in sorted(by_score.items())]
    assert all(a >= b for a, b in zip(means, means[1:]))
    assert not math.isnan(means[0])


def test_time_to_convert_within_one_percent(spark, folder):
    groups = defaultdict(list)
    for week, seconds in duck_connection(folder).execute(funnel.TIME_TO_CONVERT_SQL).fetchall():
        groups[week].append(seconds)
    rows = funnel.funnel_time_to_convert(spark, folder).collect()
    assert groups and {r["week_start"]: r["sessions"] for r in rows} == {week: len(v) for week, v in groups.items()}
    _check_quantiles(rows, groups, "week_start", {"p50": 0.5, "p90": 0.9})
