"""Mixing sources to target weights by pivotal dependent rounding.

Each source has a target number of words, which gives its documents an expected
number of copies. The whole part is taken as it is. The fractional parts are
settled in pairs: words move at random from one document of a pair to the other
until one of them is taken or left, which keeps both the source's total and every
document's chance. What remains of each small group meets the remains of others
in the next level of a reduction tree, so a source of any size spreads over
many tasks. Documents above their source's mean size are drawn first and the
others then make up for the one that could not be split, so a source's total
misses its target by less than one document of mean size.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.llm.frames import saved

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
FAN_IN = 64
_OPEN = "struct<at: bigint, key: struct<id: {id}, source: {source}>, size: double, p: double>"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Target words of each source, from one row ``(source, source_size, documents)`` per source.

    The weights go round the sources in code point order, null last. All targets
    together make ``share`` of all words; none exceeds ``most`` times its
    source's size, and what that cuts off goes to the others by weight. Sorted
    by the level at which they fill up, all sources before the common level are full.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int")).cast("double")
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * F.lit(float(share))
             - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levels = limits.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("weight") * F.col("level"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", F.col("weight") * common))
    return levels.withColumn("target", target).select("source", "source_size", "documents", "target")


def _bind(value: Column, use) -> Column:
    """``use`` applied to ``value``, which is evaluated once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _meet(state: Column, b: Column) -> Column:
    """Settle the open document of ``state`` against ``b``: one of the two becomes whole, the other stays open."""
    a = state["open"]
    ratio = b["size"] / a["size"]
    up, down = F.least(1 - a["p"], b["p"] * ratio), F.least(a["p"], (1 - b["p"]) * ratio)
    draw = F.pmod(F.xxhash64(a["at"], b["at"], F.lit("pair")), F.lit(1 << 50)) / F.lit(float(1 << 50))

    def settle(m: Column) -> Column:
        def end(first: Column, took: int, left: Column) -> Column:
            """One document's fate, and the other with its new chance."""
            done, rest = (a, b) if first is a else (b, a)
            return F.struct(
                F.struct(rest["at"].alias("at"), rest["key"].alias("key"), rest["size"].alias("size"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), left)).alias("p")).alias("open"),
                F.concat(state["done"], F.array(F.struct(done["key"].alias("key"), F.lit(took).alias("took")))).alias("done"),
            )

        raise_a = draw * (m["up"] + m["down"]) < m["down"]
        return (
            F.when(raise_a & (1 - a["p"] <= b["p"] * ratio), end(a, 1, b["p"] - m["up"] / ratio))
            .when(raise_a, end(b, 0, a["p"] + m["up"]))
            .when(a["p"] <= (1 - b["p"]) * ratio, end(a, 0, b["p"] + m["down"] / ratio))
            .otherwise(end(b, 1, a["p"] - m["down"]))
        )

    return _bind(F.struct(up.alias("up"), down.alias("down")), settle)


def _reduce(open_: DataFrame, name: str) -> DataFrame:
    """One level of the tree: each group's documents meet one after another, in hashed order."""
    done = "array<struct<key: struct<id: {id}, source: {source}>, took: int>>"
    kinds = {"id": open_.schema["key"].dataType["id"].dataType.simpleString(), "source": open_.schema["key"].dataType["source"].dataType.simpleString()}
    grouped = open_.groupBy(F.col("key.source").alias("source"), "part").agg(
        F.array_sort(F.collect_list(F.struct("at", "key", "size", "p"))).alias("rows"))
    start = F.struct(F.element_at("rows", 1).cast(_OPEN.format(**kinds)).alias("open"), F.array().cast(done.format(**kinds)).alias("done"))
    folded = F.aggregate(F.slice("rows", 2, F.size("rows")), start, _meet)
    return saved(grouped.select("source", "part", folded.alias("state")), name)


def draw_copies(units: DataFrame, rates: DataFrame, seed: int = 0, fan_in: int = FAN_IN) -> DataFrame:
    """Copies of each unit ``(id, source, size)``, sizes positive, at the expected ``(source, rate, documents)`` copies of its source."""
    whole = F.floor(F.col("rate") + 1e-12)
    rows = units.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.xxhash64("id", "source", F.lit(seed)).alias("at"), F.struct("id", "source").alias("key"), F.col("size").cast("double").alias("size"),
        F.greatest(F.lit(0.0), F.col("rate") - whole).alias("p"), whole.cast("int").alias("whole"), F.ceil(F.col("documents") / fan_in).alias("parts"))
    taken = [rows.select("key", F.col("whole").alias("took"))]
    most = rates.agg(F.max("documents")).first()[0] or 0
    open_, level = rows.where("p > 0"), 0
    while most > 0:
        state = _reduce(open_.withColumn("part", F.pmod(F.xxhash64("at", F.lit(level)), "parts")), f"mix-level{level}").join(
            rates.select(F.col("source").alias("of"), F.ceil(F.col("documents") / F.lit(float(fan_in)) ** (level + 2)).alias("parts")), F.col("source").eqNullSafe(F.col("of")))
        taken.append(state.select(F.explode("state.done").alias("d")).select("d.key", "d.took"))
        open_ = state.select("state.open.*", "parts")
        most, level = (ceil(most / fan_in) if most > fan_in else 0), level + 1
    last = F.pmod(F.xxhash64("at", F.lit("last")), F.lit(1 << 50)) / F.lit(float(1 << 50)) < F.col("p")
    taken.append(open_.select("key", last.cast("int").alias("took")))
    out = taken[0]
    for more in taken[1:]:
        out = out.unionByName(more)
    return out.groupBy("key").agg(F.sum("took").cast("int").alias("copies")).select("key.id", "key.source", "copies")


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """One row ``(key, source, size, source_size, target, copies)`` for each document.

    ``copies`` says how often the mix takes the document: 0, 1 or 2. Null and
    word-free texts have size 0 and are taken 0 times. Rows that share key and
    source are drawn together. The draw depends only on keys, sources, sizes
    and ``seed``, so reruns agree.
    """
    sized = saved(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "mix-sizes")
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("documents"))), "mix-targets")
    units = sized.where("size > 0").groupBy("id", "source").agg(F.sum("size").alias("size"))
    units = units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", (F.col("size") * F.col("documents") > F.col("source_size")).alias("large"))
    large = saved(draw_copies(units.where("large"), targets.where("source_size > 0").select("source", "documents", (F.col("target") / F.col("source_size")).alias("rate")), seed), "mix-large")
    drawn = units.alias("u").join(large.alias("c"), F.col("u.id").eqNullSafe(F.col("c.id")) & F.col("u.source").eqNullSafe(F.col("c.source")), "left").groupBy("u.source").agg(
        F.sum(F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"), F.sum(F.when(~F.col("large"), F.col("size"))).alias("rest"))
    left = targets.alias("t").join(drawn.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source"))).where("rest > 0").select(
        "t.source", "documents", F.greatest(F.lit(0.0), F.least(F.lit(MOST), (F.col("target") - F.col("taken")) / F.col("rest"))).alias("rate"))
    copies = large.unionByName(draw_copies(units.where("not large"), saved(left, "mix-rates"), seed))
    joined = sized.alias("d").join(copies.alias("c"), F.col("d.id").eqNullSafe(F.col("c.id")) & F.col("d.source").eqNullSafe(F.col("c.source")), "left")
    return joined.join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        F.col("d.id").alias(key), F.col("d.source").alias(source), "d.size", "t.source_size", "t.target",
        F.when(F.col("d.size") > 0, F.coalesce("c.copies", F.lit(0))).otherwise(0).alias("copies"))


def take_mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` takes it."""
    taken = mix_sources(docs, text, source, key, seed).where("copies > 0").select(F.col(key).alias("id"), F.col(source).alias("of"), "copies").distinct()
    worded = docs.where(word_count(F.col(text)) > 0).select(F.struct("*").alias("doc"))  # whatever its columns are called
    joined = worded.join(taken, F.col(f"doc.{key}").eqNullSafe(F.col("id")) & F.col(f"doc.{source}").eqNullSafe(F.col("of")))
    return joined.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
