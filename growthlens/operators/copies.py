"""Working on distinct rows and giving their copies back afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 16


def each_copy(df: DataFrame, count: str, number: str) -> DataFrame:
    """Each row as often as its ``count`` says, the copies numbered from 1 in column ``number``.

    Numbers are made ``CHUNK`` at a time, so a row with very many copies is
    written out as a stream and never held as one array.
    """
    first = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(count), F.lit(CHUNK).cast("bigint")))
    within = F.explode(F.sequence("_from", F.least(F.col("_from") + CHUNK - 1, F.col(count))))
    return df.withColumn("_from", first).withColumn(number, within).drop("_from")
