"""Identity stitching: devices and accounts seen together form one person.

The graph has a node per distinct device and per distinct account and an edge
per (device, account) pair that occurs in some row. Persons are its connected
components; a device never seen with an account is a person of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.operators.components import connected_components


def _account_node(user_id) -> F.Column:
    return F.concat(F.lit("A:"), user_id.cast("string"))


def _device_node(device) -> F.Column:
    return F.concat(F.lit("D:"), device)


def stitch_identities(app_logs: DataFrame) -> DataFrame:
    """One row per device: the person's smallest account id, its devices and accounts."""
    devices = app_logs.select(F.col("user_pseudo_id").alias("device")).where(
        F.col("device").isNotNull()
    ).distinct()
    pairs = (
        app_logs.where(F.col("user_id").isNotNull() & F.col("user_pseudo_id").isNotNull())
        .select(F.col("user_pseudo_id").alias("device"), "user_id")
        .distinct()
    )
    edges = pairs.select(_device_node(F.col("device")).alias("src"), _account_node(F.col("user_id")).alias("dst"))
    labels = connected_components(edges)
    node = _device_node(F.col("device"))
    device_labels = devices.join(labels.withColumnRenamed("node", "dnode"), node == F.col("dnode"), "left").select(
        "device", F.coalesce("component", node).alias("label")
    )
    account_labels = (
        pairs.select("user_id").distinct()
        .join(labels.withColumnRenamed("node", "anode"), _account_node(F.col("user_id")) == F.col("anode"))
        .select("user_id", F.col("component").alias("label"))
    )
    per_person = (
        device_labels.groupBy("label").agg(F.count(F.lit(1)).alias("devices"))
        .join(
            account_labels.groupBy("label").agg(
                F.min("user_id").alias("person_id"), F.count(F.lit(1)).alias("accounts")
            ),
            "label",
            "left",
        )
    )
    return device_labels.join(per_person, "label").select(
        F.col("device").alias("user_pseudo_id"),
        "person_id",
        F.col("devices").cast("bigint").alias("devices"),
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
    )
