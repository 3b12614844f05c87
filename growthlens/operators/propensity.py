"""Purchase propensity: chance that a device clicks payment in the next 7 days.

Examples are (device, cutoff day) pairs on weekly cutoffs (Saturdays, by the
logger's event date). Features summarise the device's 28 days up to the
cutoff; the label is a payment click in the 7 days after it. Every activity
day is attached to the four cutoffs whose window covers it by arithmetic on
the day number, so building examples is a map and an aggregate, with no
range join. The model is Spark ML logistic regression, trained on cutoffs
whose label window is complete and applied to the latest cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_DAYS = 28
HORIZON_DAYS = 7
CUTOFF_WEEKDAY = 2  # days after 1970-01-01 (a Thursday) of a Saturday, modulo 7
FEATURES = (
    "events_28d",
    "events_7d",
    "active_days_28d",
    "views_28d",
    "carts_28d",
    "payments_28d",
    "days_since_last",
)


def _day_number(d: Column) -> Column:
    return F.datediff(d, F.lit(dt.date(1970, 1, 1)))


def _from_day_number(n: Column) -> Column:
    return F.date_add(F.lit(dt.date(1970, 1, 1)), n.cast("int"))


def daily_activity(app_logs: DataFrame) -> DataFrame:
    """Per device and event date: events, screen views, cart and payment clicks."""
    name = F.col("event_name")
    return (
        app_logs.where(F.col("event_date").isNotNull())
        .groupBy("user_pseudo_id", _day_number(F.col("event_date")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(name == "screen_view").alias("views"),
            F.count_if(name == "click_cart").alias("carts"),
            F.count_if(name == "click_payment").alias("payments"),
        )
    )


def examples(daily: DataFrame) -> DataFrame:
    """Features of every (device, cutoff) with activity in the cutoff's window, and its label."""
    first_cutoff = F.col("day") + F.pmod(F.lit(CUTOFF_WEEKDAY) - F.col("day"), F.lit(7))
    covered = daily.select(
        "*",
        F.explode(F.array(*[first_cutoff + k for k in range(0, WINDOW_DAYS, 7)])).alias("cutoff"),
    )
    recent = F.col("day") > F.col("cutoff") - HORIZON_DAYS
    feats = covered.groupBy("user_pseudo_id", "cutoff").agg(
        F.sum("events").alias("events_28d"),
        F.sum(F.when(recent, F.col("events")).otherwise(0)).alias("events_7d"),
        F.count(F.lit(1)).alias("active_days_28d"),
        F.sum("views").alias("views_28d"),
        F.sum("carts").alias("carts_28d"),
        F.sum("payments").alias("payments_28d"),
        (F.col("cutoff") - F.max("day")).alias("days_since_last"),
    )
    # A payment on day p labels the one cutoff c with c < p <= c + 7.
    p1 = F.col("day") - 1
    labels = (
        daily.where(F.col("payments") > 0)
        .select("user_pseudo_id", (p1 - F.pmod(p1 - CUTOFF_WEEKDAY, F.lit(7))).alias("cutoff"))
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    return feats.join(labels, ["user_pseudo_id", "cutoff"], "left").withColumn(
        "label", F.coalesce("label", F.lit(0.0))
    )


def _assemble(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    logged = df.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"_f_{c}") for c in FEATURES])
    return VectorAssembler(inputCols=[f"_f_{c}" for c in FEATURES], outputCol="features").transform(logged)


def fit_model(train: DataFrame):
    from pyspark.ml.classification import LogisticRegression

    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return (model.setWeightCol("weight") if "weight" in train.columns else model).fit(_assemble(train))


def _no_activity() -> list[Column]:
    """Features of a device without activity in the window."""
    return [F.lit(WINDOW_DAYS if c == "days_since_last" else 0).cast("bigint").alias(c) for c in FEATURES]


def idle_examples(daily: DataFrame, train: DataFrame) -> DataFrame:
    """Devices seen before a cutoff but not in its window: all have the same features, so one weighted row per label."""
    first = daily.groupBy("user_pseudo_id").agg(F.min("day").alias("first"))
    active = train.groupBy("cutoff").agg(F.count(F.lit(1)).alias("active"))
    starts = first.groupBy("first").agg(F.count(F.lit(1)).alias("n"))
    idle = active.join(F.broadcast(starts), F.col("first") <= F.col("cutoff")).groupBy("cutoff", "active").agg(F.sum("n").alias("known"))
    p1 = F.col("day") - 1
    paid = daily.where("payments > 0").select("user_pseudo_id", (p1 - F.pmod(p1 - CUTOFF_WEEKDAY, F.lit(7))).alias("cutoff")).distinct()
    back = paid.join(first, "user_pseudo_id").where("first <= cutoff").join(active, "cutoff").join(
        train.select("user_pseudo_id", "cutoff"), ["user_pseudo_id", "cutoff"], "left_anti")
    total = idle.agg(F.coalesce(F.sum(F.col("known") - F.col("active")), F.lit(0)).alias("idle")).crossJoin(back.agg(F.count(F.lit(1)).alias("back")))
    rows = F.array(*[F.struct(F.lit(y).alias("label"), w.cast("double").alias("weight")) for y, w in ((1.0, F.col("back")), (0.0, F.col("idle") - F.col("back")))])
    return total.select(F.inline(rows)).where("weight > 0").select(*_no_activity(), "label", "weight")


def score(model, df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(_assemble(df))
    return scored.withColumn("propensity", vector_to_array("probability")[1])


def scoring_cutoff(daily: DataFrame, min_share: float = 0.1) -> int | None:
    """Last weekly cutoff on or before the data's last full day of activity.

    The last day is the latest day with at least ``min_share`` of a usual day's
    active devices, so a few devices with clocks far ahead do not count. The
    usual day is that of the median visit, without the busiest day, so one busy day moves nothing.
    One number per calendar day reaches the driver.
    """
    per_day = daily.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()
    if not per_day:
        return None
    counts = sorted(r["n"] for r in per_day)
    rest = counts[:-1] or counts
    usual = next(n for k, n in enumerate(rest) if 2 * sum(rest[: k + 1]) >= sum(rest))
    last = max(r["day"] for r in per_day if r["n"] >= min_share * usual)
    return last - ((last - CUTOFF_WEEKDAY) % 7)


def propensity_scores(app_logs: DataFrame) -> DataFrame:
    """Score each device at the latest cutoff of the data; one without activity in the 28 days before has zeros."""
    daily = daily_activity(app_logs)
    ex = examples(daily)
    latest = scoring_cutoff(daily)
    out_cols = [
        "user_pseudo_id",
        _from_day_number(F.col("cutoff")).alias("cutoff_date"),
        *[F.col(c).cast("bigint").alias(c) for c in FEATURES],
    ]
    if latest is None:
        return ex.select(*out_cols).withColumn("propensity", F.lit(None).cast("double"))
    idle = app_logs.select("user_pseudo_id").distinct().select("user_pseudo_id", *_no_activity())
    current = ex.where(F.col("cutoff") == F.lit(latest)).select("user_pseudo_id", *FEATURES).unionByName(idle).groupBy("user_pseudo_id").agg(
        F.max(F.struct(*FEATURES)).alias("f")).select("user_pseudo_id", F.lit(latest).alias("cutoff"), "f.*")
    train = ex.where(F.col("cutoff") + HORIZON_DAYS <= F.lit(latest))
    train = train.select(*FEATURES, "label", F.lit(1.0).alias("weight")).unionByName(idle_examples(daily, train))
    if train.where(F.col("label") > 0).limit(1).count() == 0:
        return current.select(*out_cols).withColumn("propensity", F.lit(None).cast("double"))
    return score(fit_model(train), current).select(*out_cols, "propensity")
