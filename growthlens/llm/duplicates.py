"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is a weighted set: its five-word shingles with their counts. Darts
are thrown by hashing into the region under each element's weight; those that
land early enough count, and for each coordinate of the signature the earliest
dart is kept. Only about as many darts as the signature needs are looked at,
however long the text. Two documents agree in a coordinate as often as their
weighted sets overlap, so documents that agree in a whole band are compared
exactly, and linked from a similarity of 0.8. A second signature, in which every
shingle counts once, does the same for texts that repeat whole passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.llm.frames import add_columns, saved, slices, text_bytes
from growthlens.llm.words import mix, words
from growthlens.operators.components import connected_components

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 16, 4
SPREAD = 4
PROMISING = 0.6
BLOCK = 256
WEIGHT = 2048  # cells that weigh as much as a document in itself
SLICE_BYTES = 1 << 20
_STEP, _PLACE, _COPY = np.uint64(0xD1342543DE82EF95), np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def weighted_shingles(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit cells of all shingles, the text of each, and whether it is its shingle's first.

    The n-th occurrence of a shingle in a text is the cell between weights n - 1
    and n above that element. A text of fewer words than ``width`` has one shingle.
    """
    hashes, first = words(data, offsets)
    count = np.diff(first)
    shingles = np.where(count > 0, np.maximum(1, count - width + 1), 0)
    text = np.repeat(np.arange(len(count)), shingles)
    start = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[:-1][text]
    value = np.zeros(len(text), np.uint64)
    for k in range(width):
        at = np.minimum(start + k, max(0, len(hashes) - 1))
        value = value * _STEP + np.where(start + k < first[1:][text], hashes[at] if len(hashes) else 0, 0).astype(np.uint64)
    own = mix(value + text.astype(np.uint64) * _COPY)
    order = np.argsort(own, kind="stable")
    begins = np.flatnonzero(np.concatenate((np.ones(min(1, len(own)), bool), own[order][1:] != own[order][:-1])))
    nth = np.zeros(len(own), np.int64)
    nth[order] = np.arange(len(own)) - np.repeat(begins, np.diff(np.append(begins, len(own))))
    return mix(value + nth.astype(np.uint64) * _COPY), text, nth == 0


def dart_signatures(cells: np.ndarray, text: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """Earliest dart of each coordinate for each text; 0 where none landed in time.

    Darts fall into a cell one after another at a rate of one per unit of time.
    The time allowed shrinks with a text's total weight, so that every text
    gets about ``size * ln(size) + 2 * size`` darts.
    """
    darts = size * np.log(size) + 2 * size
    limit = darts / np.maximum(1, np.bincount(text, minlength=texts))[text]
    state, time = mix(cells ^ _PLACE), np.zeros(len(cells))
    early, found = np.full(texts * size, np.inf), np.zeros(texts * size, np.uint64)
    while len(state):
        time = time - np.log1p(-(state >> np.uint64(11)).astype(np.float64) * 2.0**-53)
        landed = time < limit
        state, time, limit, text = state[landed], time[landed], limit[landed], text[landed]
        slot = text * size + (mix(state ^ _COPY) % np.uint64(size)).astype(np.int64)
        order = np.argsort(-time, kind="stable")
        order = order[time[order] < early[slot[order]]]
        early[slot[order]], found[slot[order]] = time[order], state[order]
        state = mix(state + _STEP)
    return found.reshape(texts, size)


def _band_keys(batch: pa.RecordBatch) -> list:
    """Keys of each text's bands, the lowest bytes of its two signatures and the number of its cells.

    The lowest bits of a key are the number of its band.
    The second signature counts every shingle once. Only texts that repeat a
    shingle have one of their own, and only its differing bands add keys.
    """
    data, offsets = text_bytes(batch.column("text"))
    made: list = []
    short: list[bytes] = []
    size: list[np.ndarray] = []
    for a, b in slices(offsets, SLICE_BYTES):
        cells, text, once = weighted_shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        weighted = dart_signatures(cells, text, b - a)
        repeats = np.bincount(text[~once], minlength=b - a) > 0
        single = once & repeats[text]
        plain = np.where(repeats[:, None], dart_signatures(cells[single], text[single], b - a), weighted)
        signature = np.stack((weighted, plain), 1).reshape(b - a, 2, BANDS, ROWS)
        short += [row.tobytes() for row in signature.astype(np.uint8).reshape(b - a, -1)]
        key = np.arange(1, BANDS + 1, dtype=np.uint64) * _COPY + np.zeros((b - a, 2, 1), np.uint64)
        for r in range(ROWS):
            key = mix(key * _STEP + signature[:, :, :, r])
        key = key // np.uint64(BANDS) * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)
        size.append(np.bincount(text, minlength=b - a))
        worded = size[-1] > 0
        made += [k + [q for p, q in zip(k, once_each, strict=True) if p != q] if w else [] for (k, once_each), w in zip(key.view(np.int64).tolist(), worded, strict=True)]
    return [pa.array(made, pa.list_(pa.int64())), pa.array(short, pa.binary()), pa.array(np.concatenate(size))]


def _packed_cells(batch: pa.RecordBatch) -> list:
    """Sorted 32-bit cells of each text; the lowest bit marks a shingle's first cell."""
    data, offsets = text_bytes(batch.column("text"))
    made: list = []
    for a, b in slices(offsets, SLICE_BYTES):
        cells, text, once = weighted_shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        short = (cells >> np.uint64(33) << np.uint64(1)).astype(np.uint32) | once
        short = short[np.lexsort((short, text))].astype("<u4")
        ends = np.cumsum(np.bincount(text, minlength=b - a))
        made += [short[x:y].tobytes() for x, y in zip(np.append(0, ends[:-1]), ends, strict=True)]
    return [pa.array(made, pa.binary())]


def similarity(a: bytes, b: bytes) -> float:
    """The larger of the weighted and the plain Jaccard similarity of two texts' cells."""
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    both = np.intersect1d(x, y, assume_unique=True)
    plain = int((both & 1).sum())
    return max(len(both) / max(1, len(x) + len(y) - len(both)), plain / max(1, int((x & 1).sum()) + int((y & 1).sum()) - plain))


def _compare(batch: pa.RecordBatch) -> list:
    return [pa.array([similarity(a, b) for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True)], pa.float64())]


def _agreement(batch: pa.RecordBatch) -> list:
    """Share of coordinates that two texts have in common in one of their signatures, by their lowest bytes."""
    a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 2, BANDS * ROWS) for c in "ab")
    return [pa.array((a == b).mean(2).max(1))]


def _first_shared_band(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first band in which any signature of one text equals any of the other, for each pair of their lowest bytes."""
    a, b = (x.reshape(len(x), 2, BANDS, ROWS) for x in (a, b))
    return (a[:, :, None] == b[:, None]).all(4).any((1, 2)).argmax(1)


def _block_links(batch: pa.RecordBatch, best: bool, similar: float) -> list:
    """For each block, the linked pairs of an outside document and any document of another group.

    Pairs are compared exactly if their signatures agree, by their lowest bytes.
    With ``best``, that is only the pair that agrees most for each outside
    document; otherwise every such pair, in the first band that it shares.
    """
    blocks = batch.column("block")
    rows, ends = blocks.flatten(), np.append(0, np.cumsum(blocks.value_lengths().to_numpy(zero_copy_only=False)))
    outside, apart, node, group = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("outside", "apart", "node", "group"))
    sketch = np.frombuffer(b"".join(rows.field("sketch").to_pylist()), np.uint8).reshape(len(node), 2, -1)
    cells, bands = rows.field("cells"), batch.column("bucket").to_numpy() % BANDS
    made: list = []
    for x, y, band in zip(ends[:-1], ends[1:], bands, strict=True):
        left, right = np.flatnonzero(outside[x:y]) + x, np.flatnonzero(~outside[x:y]) + x
        agree = np.maximum(*(np.count_nonzero(sketch[left, k][:, None] == sketch[right, k], axis=2) for k in range(2)))
        agree[group[left][:, None] == group[right]] = 0
        if best and agree.size:
            agree[agree < agree.max(1)[:, None]] = 0
        i, j = np.nonzero(agree >= PROMISING * BANDS * ROWS)
        if best:
            i, nth = np.unique(i, return_index=True)
            j = j[nth]
        i, j = left[i], right[j]
        if not best:
            # Two documents that are both outside meet from either side.
            here = (_first_shared_band(sketch[i], sketch[j]) == band) & (~apart[j] | (node[i] < node[j]))
            i, j = i[here], j[here]
        held = {k: cells[int(k)].as_py() for k in np.union1d(i, j)}
        linked = np.array([similarity(held[a], held[b]) >= similar for a, b in zip(i, j, strict=True)], bool)
        one, other = node[i[linked]], node[j[linked]]
        made.append(np.stack((np.minimum(one, other), np.maximum(one, other)), 1))
    found = np.concatenate(made)
    pairs = pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["src", "dst"])
    return [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(m) for m in made])), pa.int32()), pairs)]


def _apart(members: DataFrame) -> DataFrame:
    """``members`` of buckets with several groups, with the ``largest`` group, and the weight of all rows and of those ``out`` of that group."""
    sizes = members.groupBy("bucket", "group").agg(F.sum("weight").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("total"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    return members.join(sizes.select("bucket", F.col("main.group").alias("largest"), "total", (F.col("total") - F.col("main.n")).alias("out")), "bucket")


def _led(members: DataFrame) -> DataFrame:
    """Pairs of each document outside its bucket's largest group with a few hashed representatives of its buckets."""
    apart = _apart(members)
    seat = F.pmod(F.xxhash64("node", F.lit("seat")), F.lit(SPREAD))
    lead = apart.groupBy("bucket", seat.alias("seat")).agg(F.min(F.struct(F.xxhash64("node", F.lit("draw")).alias("draw"), "node", "group")).alias("lead"))
    met = apart.where("group <> largest").join(lead, "bucket").where(F.col("group") != F.col("lead.group")).select("node", "lead").distinct()
    place = F.row_number().over(Window.partitionBy("node").orderBy("lead"))
    return met.withColumn("place", place).where(F.col("place") <= SPREAD).select(
        F.least("node", "lead.node").alias("src"), F.greatest("node", "lead.node").alias("dst")).distinct()


def _all_apart(members: DataFrame, texts: DataFrame, best: bool, similar: float) -> DataFrame:
    """Links between documents of different groups that share a bucket; with ``best``, only to the closest in each block.

    At least one of the two is outside the bucket's largest group. Blocks of
    outside documents meet blocks of all documents, so no task holds a whole
    bucket and only links become rows. A document weighs more the longer it
    is, which keeps blocks of long texts small. ``texts`` has ``(id, sketch, cells)``.
    """
    def blocks(rows: str) -> Column:
        return F.ceil(F.col(rows) / F.lit(BLOCK)).cast("int")

    def met(outside: bool) -> Column:
        """The blocks in which a document stands on one side: its own place there, every place on the other side."""
        own, other = ("out", "total") if outside else ("total", "out")
        place = F.pmod(F.xxhash64("node", F.lit(own)), blocks(own)).cast("int")
        return F.transform(F.sequence(F.lit(0), blocks(other) - 1), lambda k: F.struct(
            F.lit(outside).alias("outside"), (place if outside else k).alias("x"), (k if outside else place).alias("y")))

    apart = F.col("group") != F.col("largest")
    sides = F.when(apart, F.concat(met(True), met(False))).otherwise(met(False))
    placed = _apart(members).join(texts.withColumnRenamed("id", "node"), "node").select("bucket", apart.alias("apart"), "node", "group", "sketch", "cells", F.inline(sides))
    dealt = placed.groupBy("bucket", "x", "y").agg(F.collect_list(F.struct("outside", "apart", "node", "group", "sketch", "cells")).alias("block"))
    return add_columns(dealt, "links array<struct<src: bigint, dst: bigint>>", lambda batch: _block_links(batch, best, similar), []).select(F.inline("links")).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", similar: float = SIMILAR) -> DataFrame:
    """``(key, group_id)`` of each document; ``group_id`` is the smallest key of its group of near copies.

    Equal texts always share a group. Different texts are linked when the exact
    similarity of their five-word shingles reaches ``similar``, and groups are
    connected components of the links. Null texts are groups of their own;
    rows that share a key count as one document, and rows without a key get no group.

    A first pass compares documents with a few hashed representatives of their
    buckets and a second with their closest bucket members, so that large groups
    come together. The last pass then tests every pair that shares a
    bucket and is not in one group yet. Pairs whose signatures agree in less than
    ``PROMISING`` of their coordinates are left out of the exact comparison; a
    pair at the limit falls below that once in 20,000.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    signed = saved(add_columns(rows.withColumn("digest", F.md5("text")), "bands array<bigint>, sketch binary, size bigint", _band_keys, ["id", "digest"]), "dart-signatures")
    same = signed.where("id is not null and digest is not null")
    first = same.groupBy("digest").agg(F.min("id").alias("node"))
    copies = same.join(first, "digest").where("id <> node").select(F.col("id").alias("src"), F.col("node").alias("dst"))
    banded = same.join(first, (same["digest"] == first["digest"]) & (same["id"] == first["node"])).select("node", (1 + F.col("size") / WEIGHT).alias("weight"), F.explode("bands").alias("bucket")).distinct()
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = saved(banded.join(shared, "bucket"), "dart-buckets")
    # Written first, so that its size is known when the texts are joined and they need not be shuffled for a short list.
    wanted = saved(members.select(F.col("node").alias("id")).distinct(), "dart-wanted")
    cells = saved(add_columns(rows.where("text is not null").join(wanted, "id"), "cells binary", _packed_cells, ["id"]).dropDuplicates(["id"]), "dart-cells")

    sketches = saved(signed.select("id", "sketch").join(wanted, "id").dropDuplicates(["id"]), "dart-sketches")

    def beside(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        sides = [table.select(F.col("id").alias(end), F.col(column).alias(name)) for end, name in (("src", "a"), ("dst", "b"))]
        return pairs.join(sides[0], "src").join(sides[1], "dst")

    def linked(pairs: DataFrame) -> DataFrame:
        compared = add_columns(beside(pairs, cells, "cells"), "similarity double", _compare, ["src", "dst"])
        return saved(compared.where(F.col("similarity") >= similar).select("src", "dst"), "dart-links")

    agreeing = add_columns(beside(_led(members.withColumn("group", F.col("node"))), sketches, "sketch"), "agreement double", _agreement, ["src", "dst"])
    edges = linked(agreeing.where(F.col("agreement") >= PROMISING).select("src", "dst"))
    texts = sketches.join(cells, "id")
    for best in (True, False):
        now = members.join(connected_components(edges), "node", "left").select("bucket", "node", "weight", F.coalesce("component", "node").alias("group"))
        edges = edges.unionByName(saved(_all_apart(now, texts, best, similar), "dart-links"))
    groups = connected_components(copies.unionByName(edges))
    return signed.select("id").join(groups, F.col("id") == F.col("node"), "left").select(F.col("id").alias(key), F.coalesce("component", "id").alias("group_id"))
