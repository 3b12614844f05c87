"""Time helpers for epoch-microsecond event clocks.

All helpers are pure Spark SQL expressions and do not depend on the session
time zone: an instant stored as epoch microseconds is first placed on a
zone-less wall clock in UTC and then converted to the requested zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone used by the app's reports (no daylight saving time).
DEFAULT_TZ = "Asia/Seoul"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_datetime(micros: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock time (``timestamp_ntz``) in ``tz`` of an epoch-microsecond instant."""
    utc_wall = F.timestamp_add(
        "MICROSECOND", _col(micros), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_date(micros: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date in ``tz`` of an epoch-microsecond instant."""
    return local_datetime(micros, tz).cast("date")


def sunday_week_number(d: Column | str) -> Column:
    """Week of the year, 0 to 53, weeks starting on Sunday.

    Days before the year's first Sunday are week 0 (the ``%U`` convention).
    The year is not part of the result.
    """
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def week_start(d: Column | str) -> Column:
    """The Sunday on or before the date."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_key(d: Column | str) -> Column:
    """Month of a date as the number ``yyyymm``."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("bigint")


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def whole_seconds(micros: Column | str) -> Column:
    """Whole seconds since the epoch (floor), so differences count second boundaries."""
    return F.floor(_col(micros) / MICROS_PER_SECOND).cast("bigint")
