"""Campaign (banner) performance: clicks, clicking devices and conversions.

A device converts on a banner click when it clicks payment within seven days
after it. Payments are first reduced to their earliest and latest time per
device and day; each click then looks at the eight day-summaries that can
hold such a payment (its own day and the seven after). Within the click's own
day any later payment qualifies, on days one to six every payment does, and
on day seven the earliest payment decides. So no click is paired with a
device's individual payments and the check is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions import local_date, param_int, safe_divide
from growthlens.functions.time import DEFAULT_TZ, MICROS_PER_DAY

HORIZON_DAYS = 7


def banner_performance(
    app_logs: DataFrame,
    click_event: str = "click_banner",
    conversion_event: str = "click_payment",
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Per banner and local click date: clicks, clickers, converted devices and their share."""
    ts = F.col("event_timestamp")
    clicks = (
        app_logs.where((F.col("event_name") == click_event) & ts.isNotNull())
        .select(
            F.col("user_pseudo_id").alias("u"),
            ts.alias("t"),
            param_int("event_params", "banner_id").alias("banner_id"),
        )
        .where(F.col("banner_id").isNotNull())
        .distinct()
        .withColumn("b", F.floor(F.col("t") / MICROS_PER_DAY))
    )
    payments = (
        app_logs.where((F.col("event_name") == conversion_event) & ts.isNotNull())
        .groupBy(F.col("user_pseudo_id").alias("u"), F.floor(ts / MICROS_PER_DAY).alias("pb"))
        .agg(F.min(ts).alias("pmin"), F.max(ts).alias("pmax"))
    )
    probes = clicks.select("*", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS))).alias("k"))
    joined = probes.join(
        payments,
        (probes["u"] == payments["u"]) & (probes["b"] + probes["k"] == payments["pb"]),
        "left",
    ).drop(payments["u"])
    k = F.col("k")
    converts = (
        ((k == 0) & (F.col("pmax") > F.col("t")))
        | ((k > 0) & (k < HORIZON_DAYS) & F.col("pmin").isNotNull())
        | ((k == HORIZON_DAYS) & (F.col("pmin") <= F.col("t") + HORIZON_DAYS * MICROS_PER_DAY))
    )
    per_click = joined.groupBy("u", "t", "banner_id").agg(F.max(F.coalesce(converts, F.lit(False))).alias("conv"))
    per_day = per_click.groupBy("banner_id", local_date("t", tz).alias("click_date")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("u").alias("clickers"),
        F.count_distinct(F.when(F.col("conv"), F.col("u"))).alias("converted_devices"),
    )
    return per_day.withColumn(
        "conversion_rate", safe_divide(F.col("converted_devices"), F.col("clickers"))
    )
