"""Declared schemas of the growth tables.

Reading with a declared schema skips inference, fixes column types for every
job and lets a streaming reader start before any file exists.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_PARAMS_TYPE = (
    "array<struct<key: string, value: struct<string_value: string, int_value: bigint>>>"
)

APP_LOGS_DDL = (
    "event_date date, event_timestamp bigint, event_name string, user_id bigint, "
    f"user_pseudo_id string, platform string, event_params {EVENT_PARAMS_TYPE}"
)
FOOD_ORDERS_DDL = "order_id bigint, order_date date, user_id bigint, amount bigint"
QUERY_LOGS_DDL = "`user` string, team string, query_date date"
MONTHLY_VISITS_DDL = "user_id bigint, visit_month bigint"
STORE_DAILY_ORDERS_DDL = "store_id bigint, order_date date, number_of_orders bigint"
CAMPAIGN_BOOKINGS_DDL = "booking_id bigint, campaign string, banner_id bigint, start_date date, end_date date, spend bigint"

_PARAM = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField(
            "value",
            T.StructType(
                [
                    T.StructField("string_value", T.StringType()),
                    T.StructField("int_value", T.LongType()),
                ]
            ),
        ),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "app_logs": _schema(
        ("event_date", T.DateType()),
        ("event_timestamp", T.LongType()),
        ("event_name", T.StringType()),
        ("user_id", T.LongType()),
        ("user_pseudo_id", T.StringType()),
        ("platform", T.StringType()),
        ("event_params", T.ArrayType(_PARAM)),
    ),
    "food_orders": _schema(
        ("order_id", T.LongType()),
        ("order_date", T.DateType()),
        ("user_id", T.LongType()),
        ("amount", T.LongType()),
    ),
    "query_logs": _schema(
        ("user", T.StringType()),
        ("team", T.StringType()),
        ("query_date", T.DateType()),
    ),
    "monthly_visits": _schema(
        ("user_id", T.LongType()),
        ("visit_month", T.LongType()),
    ),
    "store_daily_orders": _schema(
        ("store_id", T.LongType()),
        ("order_date", T.DateType()),
        ("number_of_orders", T.LongType()),
    ),
    "campaign_bookings": _schema(
        ("booking_id", T.LongType()),
        ("campaign", T.StringType()),
        ("banner_id", T.LongType()),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
        ("spend", T.LongType()),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)
