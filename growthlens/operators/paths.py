"""Sharing the credit for payments among all banners on the way to them.

The ways of all devices are summed up as a chain of moves between banners, from
a start to a payment or a loss. A banner's removal effect is the part of the
payments that would be lost if everyone who comes to it left: the chance of ever
coming to it times the chance of paying from there. Both follow from the expected
number of visits to each banner from each other one. The only table that does
not shrink is that of pairs of banners, which grows with the catalogue of
banners and not with the events.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import param_int
from growthlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR
from growthlens.sources.tables import saved

PAYMENT = "click_payment"
BLOCK = 512
_BLOCKS = "row bigint, col bigint, height bigint, most double, cells binary"


def banner_moves(app_logs: DataFrame, gap_hours: int = 168, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """``(origin, target, paid, moves)``: how often devices go from one banner to the next.

    A NULL ``origin`` is the start of a path. A NULL ``target`` is its end, with
    a payment if ``paid``. Paths end with a payment or before a gap of more than
    ``gap_hours``. Events at the same time are taken clicks first, by banner;
    repeated deliveries count once. Events are ordered within time buckets and
    the buckets' first and last events linked, so a busy device spreads over tasks.
    """
    ts = F.col("event_timestamp")
    paying = F.col("event_name") == PAYMENT
    events = app_logs.where(F.col("event_name").isin("click_banner", PAYMENT) & ts.isNotNull()).select(
        F.col("user_pseudo_id").alias("device"),
        F.struct(
            ts.alias("t"), paying.alias("paid"), F.when(~paying, param_int("event_params", "banner_id")).alias("banner")
        ).alias("now"),
    ).where(F.col("now.paid") | F.col("now.banner").isNotNull()).distinct().withColumn("bucket", F.floor(F.col("now.t") / bucket_micros))

    following = F.lead("now").over(Window.partitionBy("device", "bucket").orderBy("now"))
    inside = events.select("now", following.alias("next")).where(F.col("next").isNotNull())
    edges = events.groupBy("device", "bucket").agg(F.min("now").alias("first"), F.max("now").alias("last"))
    buckets = Window.partitionBy("device").orderBy("bucket")
    across = edges.select(F.col("last").alias("now"), F.lead("first").over(buckets).alias("next"))
    opening = edges.groupBy("device").agg(F.min("first").alias("next")).select(F.lit(None).cast(events.schema["now"].dataType).alias("now"), "next")
    steps = inside.unionByName(across).unionByName(opening)

    clicked, following_click = F.col("now.banner").isNotNull(), F.col("next.banner").isNotNull()
    together = F.coalesce(clicked & (F.col("next.t") - F.col("now.t") <= gap_hours * MICROS_PER_HOUR), F.lit(False))
    move = lambda origin, target, paid: F.struct(origin.alias("origin"), target.alias("target"), paid.alias("paid"))
    none = F.lit(None).cast("bigint")
    onward = F.when(clicked, move(
        F.col("now.banner"), F.when(together, F.col("next.banner")), together & F.coalesce("next.paid", F.lit(False))
    ))
    fresh = F.when(following_click & ~together, move(none, F.col("next.banner"), F.lit(False)))
    found = steps.select(F.inline(F.filter(F.array(onward, fresh), lambda m: m.isNotNull())))
    return found.groupBy("origin", "target", "paid").agg(F.count(F.lit(1)).alias("moves"))


def _filled(shares: pd.DataFrame) -> pd.DataFrame:
    """One block of a matrix from its shares of moves."""
    first = shares.iloc[0]
    block = np.zeros((int(first["height"]), int(first["width"])))
    np.add.at(block, (shares["at_i"].to_numpy(), shares["at_j"].to_numpy()), shares["v"].to_numpy())
    return _block(first, block)


def _block(place: pd.Series, block: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"row": [place["row"]], "col": [place["col"]], "height": [len(block)], "most": [block.sum(axis=1).max()], "cells": [block.tobytes()]})


def _summed(terms: pd.DataFrame) -> pd.DataFrame:
    """The sum of all products, and of blocks without a right side, that meet in one block."""
    total = 0.0
    for height, cells, right in zip(terms["height"], terms["cells"], terms["right"], strict=True):
        left = np.frombuffer(cells).reshape(height, -1)
        total = total + (left if right is None else left @ np.frombuffer(right).reshape(left.shape[1], -1))
    return _block(terms.iloc[0], total)


def _cells(blocks: pd.DataFrame) -> pd.DataFrame:
    """The cells of one block that are not 0."""
    first = blocks.iloc[0]
    block = np.frombuffer(first["cells"]).reshape(first["height"], -1)
    i, j = np.nonzero(block)
    return pd.DataFrame({"row": first["row"], "col": first["col"], "at_i": i, "at_j": j, "v": block[i, j]})


def _product(a: DataFrame, b: DataFrame, plus: DataFrame | None = None) -> DataFrame:
    """Product of two matrices of blocks, with a third one added."""
    right = b.select(F.col("row").alias("inner"), F.col("col").alias("to"), F.col("cells").alias("right"))
    terms = a.join(right, F.col("col") == F.col("inner")).select("row", F.col("to").alias("col"), "height", "cells", "right")
    if plus is not None:
        terms = terms.unionByName(plus.select("row", "col", "height", "cells", F.lit(None).cast("binary").alias("right")))
    return terms.groupBy("row", "col").applyInPandas(_summed, _BLOCKS)


def _sum(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("i", "j").agg(F.sum("v").alias("v"))


def expected_visits(steps: DataFrame, precision: float = 1e-13, block: int = BLOCK) -> DataFrame:
    """``(i, j, v)``: how often a walk from ``i`` is expected at ``j``, for shares of moves ``(i, j, v)`` between states.

    The visits within ``2n`` moves are those within ``n`` moves, plus as many
    again from wherever the walk is by then, so their number doubles in each
    round. Rounds end when less than ``precision`` of every walk is still on its way.
    States are dealt into groups of about ``block``, and the moves from one
    group to another are multiplied as one dense block.
    """
    steps = saved(steps, "banner-steps")
    states = steps.select(F.explode(F.array("i", "j")).alias("state")).distinct()
    groups = states.count() // block + 1
    grouped = states.withColumn("group", F.pmod(F.xxhash64("state"), F.lit(groups)))
    group = Window.partitionBy("group")
    places = saved(grouped.select("*", (F.row_number().over(group.orderBy("state")) - 1).alias("at"), F.count(F.lit(1)).over(group).alias("size")), "banner-places")
    rows = places.select(F.col("state").alias("i"), F.col("group").alias("row"), F.col("at").alias("at_i"), F.col("size").alias("height"))
    cols = places.select(F.col("state").alias("j"), F.col("group").alias("col"), F.col("at").alias("at_j"), F.col("size").alias("width"))

    def blocks(cells: DataFrame) -> DataFrame:
        return cells.join(rows, "i").join(cols, "j").drop("i", "j").groupBy("row", "col").applyInPandas(_filled, _BLOCKS)

    visits = saved(blocks(places.select(F.col("state").alias("i"), F.col("state").alias("j"), F.lit(1.0).alias("v"))), "banner-visits")
    onward = saved(blocks(steps), "banner-moves")
    while True:
        visits = saved(_product(onward, visits, plus=visits), "banner-visits")
        onward = saved(_product(onward, onward), "banner-moves")
        left = onward.groupBy("row").agg(F.sum("most").alias("left")).agg(F.max("left")).first()[0]
        if left is None or left < precision:
            break
    found = visits.groupBy("row", "col").applyInPandas(_cells, "row bigint, col bigint, at_i bigint, at_j bigint, v double")
    return saved(found.join(rows, ["row", "at_i"]).join(cols, ["col", "at_j"]).select("i", "j", "v"), "banner-pairs")


def removal_credit(moves: DataFrame) -> DataFrame:
    """``(banner_id, clicks, removal_effect, credited_payments)`` from the moves of :func:`banner_moves`.

    Every payment is shared among the banners by their removal effects. Without
    any payment both columns are 0.
    """
    moves = saved(moves, "banner-counts")
    share: Column = F.col("moves") / F.sum("moves").over(Window.partitionBy("origin"))
    shares = moves.withColumn("share", share)
    between = shares.where("origin is not null and target is not null")
    clicks = moves.where("origin is not null").groupBy("origin").agg(F.sum("moves").alias("clicks"))
    # Banners that lead to no other one are states too, with a move of share 0 to themselves.
    every = clicks.select(F.col("origin").alias("i"), F.col("origin").alias("j"), F.lit(0.0).alias("v"))
    visits = expected_visits(_sum(between.select(F.col("origin").alias("i"), F.col("target").alias("j"), F.col("share").alias("v")), every))

    entered = shares.where("origin is null").select(F.col("target").alias("i"), F.col("share").alias("entered"))
    paying = shares.where("paid").select(F.col("origin").alias("j"), F.col("share").alias("paying"))
    visited = visits.join(entered, "i").groupBy(F.col("j").alias("origin")).agg(F.sum(F.col("v") * F.col("entered")).alias("visited"))
    pays = visits.join(paying, "j").groupBy(F.col("i").alias("origin")).agg(F.sum(F.col("v") * F.col("paying")).alias("pays"))
    returns = visits.where("i = j").select(F.col("i").alias("origin"), F.col("v").alias("returns"))
    total = entered.join(pays, F.col("i") == F.col("origin")).agg(F.sum(F.col("entered") * F.col("pays")).alias("total"))
    paid = moves.agg(F.coalesce(F.sum(F.when(F.col("paid"), F.col("moves"))), F.lit(0)).alias("paid_paths"))

    effect = F.coalesce(F.col("visited") / F.col("returns") * F.col("pays") / F.col("total"), F.lit(0.0))
    banners = clicks.join(visited, "origin", "left").join(pays, "origin", "left").join(returns, "origin", "left")
    effects = banners.join(F.broadcast(total.crossJoin(paid))).select(  # one row
        F.col("origin").alias("banner_id"), "clicks", F.when(effect < 1e-9, 0.0).otherwise(effect).alias("removal_effect"), "paid_paths"
    )
    everything = F.sum("removal_effect").over(Window.partitionBy())
    part = F.when(everything > 0, F.col("removal_effect") / everything).otherwise(0.0)
    return effects.select("banner_id", "clicks", "removal_effect", (F.col("paid_paths") * part).alias("credited_payments"))
