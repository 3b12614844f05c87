"""Event-parameter operators: flattening, lookup, long form and key profile.

Flattening keeps the semantics of the classic "unnest then regroup" query
without exploding: each row reads its parameters with array functions, then
rows equal in the event key are merged by a partial (map-side) aggregation.
Events without parameters are dropped, rows with equal keys merge, and a
repeated parameter resolves to its largest value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions import has_params, param_int, param_string

EVENT_KEY = ("event_date", "event_timestamp", "event_name", "user_id", "user_pseudo_id")

# Output column -> (parameter key, typed slot) of the standard flattening.
DEFAULT_SPEC: Mapping[str, tuple[str, str]] = {
    "screen": ("firebase_screen", "string"),
    "food_id": ("food_id", "int"),
    "session_id": ("session_id", "string"),
}


def _param(params: str, key: str, slot: str):
    if slot == "string":
        return param_string(params, key)
    if slot == "int":
        return param_int(params, key)
    raise ValueError(f"unknown parameter slot {slot!r}")


def flatten_params(
    app_logs: DataFrame,
    keys: Sequence[str] = EVENT_KEY,
    spec: Mapping[str, tuple[str, str]] = DEFAULT_SPEC,
    params: str = "event_params",
) -> DataFrame:
    """One row per distinct event key with one typed column per parameter.

    Rows whose parameter array is NULL or empty are dropped. Rows with equal
    ``keys`` (NULL equal to NULL) merge; each output column is the largest
    value of its key and slot over all elements of the merged rows.
    """
    per_row = app_logs.where(has_params(params)).select(
        *keys, *[_param(params, k, slot).alias(name) for name, (k, slot) in spec.items()]
    )
    return per_row.groupBy(*keys).agg(*[F.max(name).alias(name) for name in spec])


def find_events(
    app_logs: DataFrame,
    event_date: dt.date,
    user_id: int,
    event_name: str,
    keys: Sequence[str] = EVENT_KEY,
    spec: Mapping[str, tuple[str, str]] = DEFAULT_SPEC,
) -> DataFrame:
    """Flattened events of one stored date, account and event name.

    The filter is on stored grouping keys, so it is applied before the merge
    and reaches the Parquet scan.
    """
    hit = app_logs.where(
        (F.col("event_date") == F.lit(event_date))
        & (F.col("user_id") == F.lit(user_id))
        & (F.col("event_name") == F.lit(event_name))
    )
    return flatten_params(hit, keys, spec)


def unnest_params(app_logs: DataFrame, keys: Sequence[str] = EVENT_KEY) -> DataFrame:
    """Long form: one row per parameter element with its 1-based position."""
    return app_logs.select(
        *keys, F.posexplode("event_params").alias("pos", "e")
    ).select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("param_index"),
        F.col("e.key").alias("key"),
        F.col("e.value.string_value").alias("string_value"),
        F.col("e.value.int_value").alias("int_value"),
    )


def profile_param_keys(app_logs: DataFrame) -> DataFrame:
    """Per parameter key: events carrying it, elements, filled slots and distinct strings.

    An event counts once per key however often the key repeats in it: only
    the key's first element in the array marks the event.
    """
    keys = F.transform("event_params", lambda e: e["key"])
    exploded = app_logs.select(
        keys.alias("keys"), F.posexplode("event_params").alias("pos", "e")
    ).select(
        F.col("e.key").alias("key"),
        F.col("e.value.string_value").alias("string_value"),
        F.col("e.value.int_value").alias("int_value"),
        (
            F.size(
                F.filter(
                    F.slice("keys", F.lit(1), F.col("pos")),
                    lambda k: k.eqNullSafe(F.col("e.key")),
                )
            )
            == 0
        ).alias("first_of_key"),
    )
    return exploded.groupBy("key").agg(
        F.count_if("first_of_key").alias("events"),
        F.count(F.lit(1)).alias("entries"),
        F.count("string_value").alias("string_values"),
        F.count("int_value").alias("int_values"),
        F.count_distinct("string_value").alias("distinct_string_values"),
    )
