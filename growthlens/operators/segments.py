"""Customer segmentation from recency, frequency and monetary value (RFM).

Each dimension is scored 1 to 5 against its quintile boundaries (5 is best:
most recent, most frequent, highest spend). The boundaries are four numbers
per dimension from Spark's approximate quantile pass, so only twelve numbers
reach the driver whatever the number of customers; scoring is a plain
column expression. Named segments follow the usual RFM grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUINTILES = [0.2, 0.4, 0.6, 0.8]

# Segment rules, checked in order: (name, condition on r, f, m scores).
SEGMENT_RULES = (
    ("champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("loyal", "r >= 3 AND f >= 4"),
    ("new", "r >= 4 AND f <= 1"),
    ("potential_loyalist", "r >= 4"),
    ("at_risk", "r <= 2 AND f >= 3"),
    ("hibernating", "r <= 2"),
    ("needs_attention", "TRUE"),
)


def _score(v: Column, bounds: list[float], higher_is_better: bool) -> Column:
    above = sum((F.coalesce(v > F.lit(b), F.lit(False))).cast("int") for b in bounds)
    return (F.lit(1) + above) if higher_is_better else (F.lit(5) - above)


def rfm_segments(rfm: DataFrame) -> DataFrame:
    """Add ``r_score``, ``f_score``, ``m_score`` and ``segment`` to an RFM table
    (``user_id, last_order_date, recency_days, frequency, monetary``)."""
    clean = rfm.select(
        F.col("recency_days").cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0)).cast("double").alias("monetary"),
    )
    r_b, f_b, m_b = clean.approxQuantile(["recency_days", "frequency", "monetary"], QUINTILES, 0.001)
    scored = rfm.select(
        "*",
        _score(F.col("recency_days"), r_b, higher_is_better=False).alias("r_score"),
        _score(F.col("frequency"), f_b, higher_is_better=True).alias("f_score"),
        _score(F.coalesce(F.col("monetary"), F.lit(0)), m_b, higher_is_better=True).alias("m_score"),
    )
    seg = None
    for name, cond in SEGMENT_RULES:
        c = F.expr(cond.replace("r ", "r_score ").replace("f ", "f_score ").replace("m ", "m_score "))
        seg = F.when(c, F.lit(name)) if seg is None else seg.when(c, F.lit(name))
    return scored.withColumn("segment", seg)
