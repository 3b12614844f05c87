"""Validation, quarantine and deduplication of raw rows before they become tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_invalid(
    df: DataFrame, required: Sequence[str], reason_col: str = "reason"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, quarantined); a row is invalid when a ``required``
    column is NULL, and its reason lists those columns, e.g. ``null_event_date``."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in required]
    reason = F.concat_ws(",", *reasons)
    bad = F.lit(False)
    for c in required:
        bad = bad | F.col(c).isNull()
    valid = df.where(~bad)
    quarantined = df.where(bad).withColumn(reason_col, reason)
    return valid, quarantined


def row_hash(cols: Sequence[str]) -> Column:
    """64-bit hash of whole rows, used only as a join key before exact comparison."""
    return F.xxhash64(*[F.col(c) for c in cols])


def distinct_by_day(df: DataFrame, cols: Sequence[str], day: str, rows_per_part: int = 1 << 19) -> DataFrame:
    """Distinct rows, dealt out so that they can be written by ``day`` without another shuffle.

    A day's rows share a task; a day of more than ``rows_per_part`` rows is
    spread over several by a hash of the whole row, which keeps copies together.
    Large tables get more tasks than the session's default, so that no task holds many more rows than that.
    """
    tasks = df.count() // rows_per_part
    more = [tasks] if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    parts = df.groupBy(day).agg(F.ceil(F.count(F.lit(1)) / rows_per_part).alias("_parts"))
    placed = df.select(*cols).join(F.broadcast(parts), day)  # one row for each day
    dealt = placed.select(*cols, F.pmod(row_hash(cols), F.col("_parts")).alias("_part")).repartition(*more, day, "_part")
    return dealt.distinct().drop("_part")


def new_rows(batch: DataFrame, existing: DataFrame, cols: Sequence[str], partition: str) -> DataFrame:
    """Rows of ``batch`` (deduplicated) that are not already in ``existing``.

    Rows match when equal in every column, NULL equal to NULL and arrays
    compared element by element. The join carries the partition column, so
    only the table partitions present in the batch are read (dynamic
    partition pruning), and the row hash makes it an equi-join.
    """
    b = batch.select(*cols).distinct().withColumn("_h", row_hash(cols))
    e = existing.select(*cols).withColumn("_h", row_hash(cols))
    e = e.select(*[F.col(c).alias(f"_e_{c}") for c in cols], F.col("_h").alias("_e_h"))
    cond = [b["_h"] == e["_e_h"], b[partition] == e[f"_e_{partition}"]] + [
        b[c].eqNullSafe(e[f"_e_{c}"]) for c in cols
    ]
    return b.join(e, cond, "left_anti").drop("_h")
