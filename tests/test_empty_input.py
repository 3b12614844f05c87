"""Every job runs on empty tables and returns an empty or all-zero report."""

from __future__ import annotations

import inspect
import tempfile

import pytest

from growthlens.plans import (
    activity,
    campaign,
    carts,
    cookbook,
    events,
    funnel,
    identity,
    ingest,
    orders,
    propensity,
    retention,
    screens,
    search,
    sessions,
    stores,
    visits,
)
from growthlens.sources import SCHEMAS
from growthlens.streaming import jobs

MODULES = [activity, campaign, carts, cookbook, events, funnel, identity, ingest, orders, propensity, retention,
           screens, search, sessions, stores, visits, jobs]


def _jobs():
    found = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found.append(fn)
    return found


@pytest.fixture(scope="module")
def empty_dir(spark):
    root = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


# Reports that list every step (or check) even when nothing happened.
ALWAYS_ROWS = {"funnel_step_conversion", "funnel_ordered_session", "app_logs_quality_report", "window_grand_total"}


@pytest.mark.parametrize("job", _jobs(), ids=lambda f: f"{f.__module__.split('.')[-1]}.{f.__name__}")
def test_job_on_empty_tables(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    if job.__name__ in ALWAYS_ROWS:
        for r in rows:
            counts = [v for k, v in r.asDict().items() if k in ("users", "sessions", "rows")]
            assert all(c == 0 for c in counts)
    else:
        assert rows == []
