"""Monthly visit operators: neighbours, return intervals and visitor flow.

Visit months are ``yyyymm`` numbers; calendar arithmetic goes through a month
index ``year * 12 + month`` so that 202212 is followed by 202301.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.operators.copies import each_copy


def month_index(yyyymm: Column) -> Column:
    """Months since year 0 of a ``yyyymm`` number."""
    return (F.floor(yyyymm / 100) * 12 + F.pmod(yyyymm, F.lit(100))).cast("bigint")


def neighbors(
    visits: DataFrame,
    by: str = "user_id",
    order: str = "visit_month",
    leads: Sequence[int] = (1, 2),
    lags: Sequence[int] = (),
) -> DataFrame:
    """Each row with the ``order`` value n rows later (``next_<n>month``) and
    earlier (``last_<n>month``) within its ``by`` group, NULLs first.

    Neighbours are rows, not calendar months, and equal rows are copies: the
    copies of one value sit next to each other, so only the last n copies of
    a value look past it. One window therefore runs over the distinct values of
    each group, which the calendar bounds, with the number of their copies. A
    row's neighbours follow from its place among its copies and from these counts.
    """
    n_lead, n_lag = max(leads, default=0), max(lags, default=0)
    w = Window.partitionBy(by).orderBy(F.asc_nulls_first(order))
    value = F.struct(F.col(order).alias("value"), F.col("_c").alias("copies"))
    ahead = [F.lead(value, i).over(w).alias(f"_next{i}") for i in range(1, n_lead + 1)]
    behind = [F.lag(value, i).over(w).alias(f"_last{i}") for i in range(1, n_lag + 1)]
    months = visits.groupBy(by, order).agg(F.count(F.lit(1)).alias("_c")).select(by, order, "_c", *ahead, *behind)
    rows = each_copy(months, "_c", "_copy")

    def walk(k: int, left: Column, side: str, depth: int) -> Column:
        """The value ``k`` rows away, with ``left`` copies of the row's own value on that side."""
        found, passed = F.when(left >= k, F.col(order)), left
        for j in range(1, depth + 1):
            passed = passed + F.col(f"{side}{j}.copies")
            found = found.when(passed >= k, F.col(f"{side}{j}.value"))
        return found

    after, before = F.col("_c") - F.col("_copy"), F.col("_copy") - 1
    return rows.select(
        by,
        order,
        *[walk(n, after, "_next", n_lead).alias(f"next_{n}month") for n in leads],
        *[walk(n, before, "_last", n_lag).alias(f"last_{n}month") for n in lags],
    )


def preview(df: DataFrame, order: Sequence[str], n: int = 1000) -> DataFrame:
    """The first ``n`` rows in a total order (NULLs first): a top-k, not a sample."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in order]).limit(n)


def _distinct_visits(visits: DataFrame) -> DataFrame:
    return visits.where(F.col("visit_month").isNotNull()).select("user_id", "visit_month").distinct()


def return_intervals(visits: DataFrame) -> DataFrame:
    """Distribution of months between consecutive distinct visit months."""
    v = _distinct_visits(visits)
    w = Window.partitionBy("user_id").orderBy("visit_month")
    gaps = v.select(
        "user_id",
        (month_index(F.col("visit_month")) - month_index(F.lag("visit_month").over(w))).alias("gap_months"),
    ).where(F.col("gap_months").isNotNull())
    return gaps.groupBy("gap_months").agg(
        F.count(F.lit(1)).alias("returns"), F.count_distinct("user_id").alias("users")
    )


def visitor_flow(visits: DataFrame) -> DataFrame:
    """Per month: visitors, new, retained from the month before, resurrected, churned."""
    v = _distinct_visits(visits).withColumn("mi", month_index(F.col("visit_month")))
    w = Window.partitionBy("user_id").orderBy("mi")
    flagged = v.select(
        "user_id",
        "visit_month",
        "mi",
        (F.lag("mi").over(w).isNull()).alias("is_new"),
        (F.lag("mi").over(w) == F.col("mi") - 1).alias("is_retained"),
        (F.lead("mi").over(w).isNull() | (F.lead("mi").over(w) != F.col("mi") + 1)).alias("churns_next"),
    )
    per_month = flagged.groupBy("mi").agg(
        F.first("visit_month").alias("visit_month"),
        F.count(F.lit(1)).alias("visitors"),
        F.count_if("is_new").alias("new_users"),
        F.count_if("is_retained").alias("retained"),
    )
    # A visitor of month m who skips m + 1 is churned in m + 1.
    churn = (
        flagged.where("churns_next")
        .groupBy((F.col("mi") + 1).alias("mi"))
        .agg(F.count(F.lit(1)).alias("churned"))
    )
    return per_month.join(churn, "mi", "left").select(
        "visit_month",
        "visitors",
        "new_users",
        "retained",
        (F.col("visitors") - F.col("new_users") - F.col("retained")).alias("resurrected"),
        F.coalesce("churned", F.lit(0)).cast("bigint").alias("churned"),
    )
