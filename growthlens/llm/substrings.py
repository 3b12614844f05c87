"""Removal of long strings that repeat anywhere in a corpus.

A suffix is taken to the length in question, so two suffixes are equal when their
first ``length`` bytes are. Sorting all suffixes of a corpus at once would need
many times its size. The work is therefore cut as in blockwise suffix-array
construction with a difference cover:

1. Only suffixes at positions of a difference cover are ranked first, by the
   bytes that any long repeat must share there. Of any two equal strings of
   ``length`` bytes, some pair of these positions lies at the same distance from
   both starts, so a string without a repeated cover position near its start is unique.
2. The remaining suffixes are sorted one bucket at a time. Ranks are 64-bit
   fingerprints, which only tell equal from different, all that is asked here.

Texts are dealt into groups of bounded size; a group sends each rank once and
gets back those that another group has too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.words import fingerprints, prefix_sums

LENGTH = 400
GROUP_BYTES = 2 << 20
HOT_SHARE = 1000
_RANKS = "bucket bigint, part bigint, ranks binary"


def difference_cover(most: int) -> tuple[np.ndarray, int]:
    """Positions modulo a period of ``most`` at most whose differences give every distance (Colbourn and Ling's rule)."""
    r = 0
    while 24 * (r + 1) ** 2 + 36 * (r + 1) + 13 <= most:
        r += 1
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return np.concatenate(([0], np.cumsum(steps))), 24 * r * r + 36 * r + 13


class _Group:
    """Distinct texts of one group, laid end to end in order of their digests, with the ranks of their cover positions."""

    def __init__(self, table: pa.Table, length: int) -> None:
        _, first, self.of = np.unique(np.array(table.column("digest").to_pylist()), return_index=True, return_inverse=True)
        parts = [table.column("text")[int(k)].as_py().encode() for k in first]
        sizes = np.array([len(p) for p in parts])
        self.length, self.copies = length, np.bincount(self.of)
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.sums = prefix_sums(self.data)
        cover, self.period = difference_cover(length * 85 // 100)
        width = length - self.period + 1
        at = (cover + self.period * np.arange(len(self.data) // self.period + 1)[:, None]).ravel()
        at = at[at + width <= len(self.data)]
        self.cover_at = at[at + width <= self.ends[np.searchsorted(self.ends, at, "right")]]
        self.cover_ranks = fingerprints(self.sums, self.cover_at, self.cover_at + width)

    def suffixes(self, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts, and their ranks, of the strings that hold a repeated cover position near their start."""
        hit = self.cover_at[_repeated(self.cover_ranks, elsewhere)]
        edge = np.bincount(np.maximum(0, hit - self.period + 1), minlength=len(self.data) + 2) - np.bincount(hit + 1, minlength=len(self.data) + 2)
        at = np.flatnonzero(np.cumsum(edge) > 0)
        at = at[at + self.length <= len(self.data)]
        at = at[at + self.length <= self.ends[np.searchsorted(self.ends, at, "right")]]
        return at, fingerprints(self.sums, at, at + self.length)

    def removed(self, cover: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Whether each byte lies in a repeated string."""
        at, own = self.suffixes(cover)
        hit = at[_repeated(own, ranks)]
        whole = (self.copies > 1) & (self.ends - self.begins >= self.length)
        n = len(self.data) + 1
        edge = np.bincount(np.append(hit, self.begins[whole]), minlength=n) - np.bincount(np.append(hit + self.length, self.ends[whole]), minlength=n)
        return np.cumsum(edge)[:-1] > 0


def _repeated(ranks: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """Which ranks occur twice here, or also in another group."""
    order = np.argsort(ranks)
    same = ranks[order][1:] == ranks[order][:-1]
    out = np.zeros(len(ranks), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    if len(elsewhere):
        out |= elsewhere[np.minimum(np.searchsorted(elsewhere, ranks), len(elsewhere) - 1)] == ranks
    return out


def _squeeze(ranks: np.ndarray) -> bytes:
    """Sorted ranks as differences, byte by byte, so that the shuffle's compression removes their empty upper bytes."""
    return np.diff(ranks, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _spread(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8")[:, 0], dtype=np.uint64)


def _send(part: int, ranks: np.ndarray) -> pa.Table:
    """Each distinct rank once, cut into buckets."""
    ranks = np.unique(ranks)
    bucket = (ranks >> np.uint64(56)).astype(np.int64)
    used, start = np.unique(bucket, return_index=True)
    made = [_squeeze(r) for r in np.split(ranks, start[1:])] if len(used) else []
    return pa.table([pa.array(used, pa.int64()), pa.array([part] * len(used), pa.int64()), pa.array(made, pa.binary())], names=["bucket", "part", "ranks"])


def _shared(table: pa.Table) -> pa.Table:
    """Of one bucket, the ranks that more than one group has, for each group that has them."""
    rows = [_spread(r) for r in table.column("ranks").to_pylist()]
    every = np.sort(np.concatenate(rows))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    kept = []
    for r in rows:
        place = np.searchsorted(r, twice)
        kept.append(_squeeze(twice[r[np.minimum(place, len(r) - 1)] == twice]))
    return pa.table([table.column("bucket"), table.column("part"), pa.array(kept, pa.binary())], names=["bucket", "part", "ranks"])


def _answers(table: pa.Table, step: int) -> np.ndarray:
    rows = table.filter(pc.equal(table.column("step"), step)).column("ranks").to_pylist()
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *map(_spread, rows)]))


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Each document without the bytes that a repeated string of ``length`` bytes covers.

    Returns ``(key, n_bytes, n_removed, n_spans, kept)``: its size in UTF-8, the
    bytes and the runs removed, and the remaining bytes. A string is repeated if
    it also starts anywhere else in the table, in the same text or another; matches
    never run across texts, and all are judged on the texts as given. Null texts
    are empty; equal rows are copies of each other.

    Groups are chosen by a hash of the text, so copies meet in one group and are
    worked on once. Texts with very many copies (fewer than ``HOT_SHARE`` texts can
    have so many) are spread over several groups.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).withColumn("digest", F.md5("text"))
    size = rows.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count(F.lit(1)).alias("n")).first()
    groups = int((size["bytes"] or 0) // GROUP_BYTES) + 1
    many = size["n"] // HOT_SHARE + 1
    hot = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > many)
    spread = F.coalesce(F.pmod(F.xxhash64("key"), F.ceil(F.col("copies") / many)), F.lit(0))
    dealt = rows.join(F.broadcast(hot), "digest", "left").select(F.pmod(F.xxhash64("digest", spread), F.lit(groups)).alias("part"), "key", "digest", "text")

    def rank_cover(table: pa.Table) -> pa.Table:
        return _send(table.column("part")[0].as_py(), _Group(table, length).cover_ranks)

    def rank_suffixes(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _send(0, np.zeros(0, np.uint64))
        return _send(table.column("part")[0].as_py(), _Group(table, length).suffixes(_answers(answers, 1))[1])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(table, length) if table.num_rows else None
        made = []
        if group:
            gone = group.removed(_answers(answers, 1), _answers(answers, 2))
            for a, b in zip(group.begins.tolist(), group.ends.tolist(), strict=True):
                own = gone[a:b]
                made.append((b - a, int(own.sum()), int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()), group.data[a:b][~own].tobytes()))
        picked = [made[k] for k in group.of] if group else []
        columns = [pa.array([m[k] for m in picked], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        return pa.table([table.column("key"), *columns], names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    cover = dealt.groupBy("part").applyInArrow(rank_cover, _RANKS).groupBy("bucket").applyInArrow(_shared, _RANKS).withColumn("step", F.lit(1))
    suffixes = dealt.groupBy("part").cogroup(cover.groupBy("part")).applyInArrow(rank_suffixes, _RANKS)
    found = suffixes.groupBy("bucket").applyInArrow(_shared, _RANKS).withColumn("step", F.lit(2))
    kind = docs.schema[key].dataType.simpleString()
    return dealt.groupBy("part").cogroup(cover.unionByName(found).groupBy("part")).applyInArrow(cut, f"`{key}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
