"""Typed reads from the repeated key/value ``event_params`` record.

``event_params`` is ``array<struct<key, value: struct<string_value, int_value>>>``.
A key may repeat inside one event, so it is never turned into a map; a key
resolves to the largest non-NULL value in the requested slot. The lookups are
higher-order array functions evaluated inside whole-stage codegen, so no row is
exploded to read a parameter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _slot_max(params: Column | str, key: str, slot: str) -> Column:
    # One pass over the array: other keys map to NULL, which array_max skips.
    return F.array_max(
        F.transform(_col(params), lambda e: F.when(e["key"] == F.lit(key), e["value"][slot]))
    )


def param_string(params: Column | str, key: str) -> Column:
    """Largest non-NULL ``string_value`` (code-point order) among elements keyed exactly ``key``."""
    return _slot_max(params, key, "string_value")


def param_int(params: Column | str, key: str) -> Column:
    """Largest non-NULL ``int_value`` among elements keyed exactly ``key``."""
    return _slot_max(params, key, "int_value")


def has_params(params: Column | str) -> Column:
    """True when the parameter array is non-NULL and has at least one element."""
    p = _col(params)
    return p.isNotNull() & (F.size(p) > 0)
