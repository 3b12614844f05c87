"""Merkle manifest of a dataset: one digest that vouches for every row, and a short proof for each.

Rows are hashed into leaves. The leaves of a source, in order of their keys, are
hashed together sixteen at a time until one digest is left; the digests of all
sources are joined in the same way into the root. The manifest stores what each
digest was made of. A proof is read off by descent: requests start at the root
and follow the digits of their rank to base 16 from record to record, picking up
the digests beside their way; read backwards, these lead from the leaf to the
root. Requests travel together as long as their digits agree, so a record is
looked up once, however many leaves lie below it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.llm.frames import saved

FAN = 16
_DIGIT = 4
_PART = 33  # monotonically_increasing_id keeps the partition above this bit


@dataclass
class Manifest:
    """What each digest was made of, by height above the leaves.

    ``leaves`` has ``(key, tree, rank, leaf)``. ``records`` and ``top`` hold, for
    heights 1, 2 and so on, ``(digest, children)`` of the sources' trees and of
    the tree above them. ``subroots`` has ``(tree, digest, height, rank)``, one row for
    each source. ``root`` is None for an empty table.
    """

    key: str
    tree: str
    fields: list[str]
    leaves: DataFrame
    records: list[DataFrame]
    subroots: DataFrame
    top: list[DataFrame]
    root: str | None


def leaf_digest(fields: list[str]) -> Column:
    """SHA-256 of a row's fields: each ``-`` if null, else its size in UTF-8 bytes, ``:`` and its value."""
    text = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _ranked(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their ``rank`` from 0 within their ``tree``, and the ``size`` of that tree.

    Range partitions are numbered on their own and shifted by the rows before
    them, so a tree of any size spreads over many tasks.
    """
    sorted_ = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = saved(sorted_.withColumn("at", F.monotonically_increasing_id()), name).withColumn("part", F.shiftright("at", _PART))
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return placed.join(shifts, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _grow(leaves: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Records of each height over ``(tree, rank, size, digest)``, and ``(tree, digest, height)`` of each tree's last digest."""
    levels, now, height = [], leaves.select("tree", "rank", "size", "digest"), 0
    roots = now.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))
    most = now.agg(F.max("size")).first()[0] or 0
    while most > 1:
        runs = now.where("size > 1").groupBy("tree", "size", F.shiftright("rank", _DIGIT).alias("run")).agg(
            F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"))
        now = saved(runs.select("tree", F.col("run").alias("rank"), F.ceil(F.col("size") / FAN).alias("size"),
                                F.sha2(F.array_join("children", ""), 256).alias("digest"), "children"), f"{name}-{height + 1}")
        levels, height, most = [*levels, now], height + 1, -(-most // FAN)
        roots = roots.unionByName(now.where("size = 1").select("tree", "digest", F.lit(height).alias("height")))
    return levels, roots


def build_manifest(docs: DataFrame, fields: list[str], key: str = "doc_id", tree: str = "source") -> Manifest:
    """Hash all rows of ``docs``, by the values of ``fields``, into a manifest.

    Leaves ascend by ``key``, null first; rows that share a key, by their digest.
    Null is a source of its own and comes first. Other columns play no part.
    """
    named = F.coalesce(F.concat(F.lit("+"), F.col(tree).cast("string")), F.lit(""))
    hashed = saved(docs.select(F.col(key).alias("key"), named.alias("tree"), leaf_digest(fields).alias("digest")), "manifest-leaves")
    leaves = saved(_ranked(hashed, ["key", "digest"], "manifest-order"), "manifest-ranks")
    records, roots = _grow(leaves, "manifest-records")
    above = roots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest", "height")
    subroots = saved(_ranked(above, ["of"], "manifest-sources"), "manifest-subroots")
    top, last = _grow(subroots, "manifest-top")
    root = last.first()
    return Manifest(key, tree, fields, leaves.select("key", "tree", "rank", F.col("digest").alias("leaf")), records,
                    subroots.select(F.col("of").alias("tree"), "digest", "height", "rank"), top, root["digest"] if root else None)


def _beside(children: Column, digit: Column) -> Column:
    """The digests left and right of a chosen child, each side joined."""
    left = F.array_join(F.slice(children, F.lit(1), digit), "")
    return F.struct(left.alias("left"), F.array_join(F.slice(children, digit + 2, F.lit(FAN)), "").alias("right"))


def _opened(requests: DataFrame, records: DataFrame) -> DataFrame:
    """``requests`` with the ``children`` that their digests were made of. Equal digests share one record.

    Both sides grow with the dataset, and estimates of their size miss how long
    the digests are. So these joins always sort and never send a side to all tasks.
    """
    return requests.join(records.select("digest", "children").dropDuplicates(["digest"]).hint("merge"), "digest")


def _descend(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Requests one step further down: a row for each child, with what lies beside it added to the way."""
    rest = [c for c in requests.columns if c not in ("digest", "rank", "way")]
    opened = _opened(requests, records).select(*rest, "rank", "way", "children", F.posexplode("children").alias("digit", "digest"))
    return opened.select(*rest, "digest", (F.col("rank") * FAN + F.col("digit")).alias("rank"),
                         F.concat("way", F.array(_beside(F.col("children"), F.col("digit")))).alias("way"))


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests``, rows with the ``tree`` and ``rank`` of a leaf, with its ``subroot`` and ``proof``.

    A proof lists, from the leaf up to the root, the digests ``left`` and
    ``right`` of the way, joined. Requests for leaves that do not exist are dropped.
    """
    spark = requests.sparkSession
    way = F.array().cast("array<struct<left: string, right: string>>")
    now = spark.range(1).select(F.lit(manifest.root).alias("digest"), F.lit(0).cast("bigint").alias("rank"), way.alias("way"))
    for records in reversed(manifest.top):
        now = _descend(now, records)
    sources = saved(now.select("rank", "way").join(manifest.subroots, "rank").select(
        "tree", "height", F.col("digest").alias("subroot"), "digest", F.lit(0).cast("bigint").alias("rank"), "way"), "manifest-ways")
    wanted = saved(requests.select("tree", F.shiftright("rank", _DIGIT).alias("rank")).distinct(), "manifest-wanted")
    now = None
    for height in range(len(manifest.records), 0, -1):
        own = sources.where(F.col("height") == height).drop("height")
        now = own if now is None else own.unionByName(_descend(now, manifest.records[height]))
        digits = wanted.select("tree", F.shiftright("rank", _DIGIT * (height - 1)).alias("rank")).distinct()
        now = now.join(digits.hint("merge"), ["tree", "rank"], "left_semi")
    runs = sources.where("height = 0").select("tree", F.col("rank").alias("run"), "subroot", "way", F.lit(None).cast("array<string>").alias("children"))
    if now is not None:
        runs = runs.unionByName(_opened(now, manifest.records[0]).select("tree", F.col("rank").alias("run"), "subroot", "way", "children"))
    digit = F.pmod("rank", F.lit(FAN)).cast("int")
    last = F.when(F.col("children").isNull(), way).otherwise(F.array(_beside(F.col("children"), digit)))
    found = requests.withColumn("run", F.shiftright("rank", _DIGIT)).join(runs.hint("merge"), ["tree", "run"])
    inside = F.when(F.col("children").isNull(), F.col("rank") == 0).otherwise(digit < F.size("children"))
    return found.where(inside).withColumn("proof", F.reverse(F.concat("way", last))).drop("run", "way", "children")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``."""
    return F.aggregate(proof, leaf, lambda at, beside: F.sha2(F.concat(beside["left"], at, beside["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, joined from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check ``docs``, a copy of the rows that the manifest was built from, leaf by leaf.

    One row for each leaf whose key ``docs`` holds: the key, ``leaf``, ``subroot``
    and ``root`` of the manifest, ``proof_sha256``, ``folded_root``, which the copy's row leads
    to, and ``verified``, whether the two roots agree. Of rows that share a key,
    the one with the smallest digest is checked against each leaf of that key.
    """
    claims = docs.select(F.col(manifest.key).alias("claimed_key"), leaf_digest(manifest.fields).alias("claim")).groupBy("claimed_key").agg(F.min("claim").alias("claim"))
    requests = manifest.leaves.join(claims, F.col("key").eqNullSafe(F.col("claimed_key"))).drop("claimed_key")
    root = F.lit(manifest.root).cast("string")
    found = prove(manifest, saved(requests, "manifest-requests")).select(
        F.col("key").alias(manifest.key), "leaf", "subroot", root.alias("root"), proof_digest(F.col("proof")).alias("proof_sha256"),
        fold(F.col("claim"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
