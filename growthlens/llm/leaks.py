"""Benchmark decontamination with suffix arrays over the training texts.

Each task turns its documents into shards of words, sorts the shard's suffixes
and binary-searches every suffix of every benchmark item in them. That gives
the longest verbatim match of each item suffix and all its locations, whatever
the number of documents; no row is shuffled. The benchmark is sent to the tasks
in blocks of bounded size, one pass over the rows for each block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.frames import add_columns, slices, text_bytes
from growthlens.llm.words import words

WINDOW = 10
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 2 << 20
_FIELDS = "n_words bigint, n_hit bigint, items array<string>, longest_match bigint, longest_at bigint, hit_spans binary"


@dataclass
class ItemBlock:
    """A block of benchmark items as one row of word numbers, each item ended by a 0."""

    names: list
    vocabulary: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    item: np.ndarray
    needs: np.ndarray
    depth: int


def item_block(rows: list[tuple], window: int) -> ItemBlock:
    data, offsets = text_bytes(pa.array([r[1] for r in rows], pa.string()))
    hashes, first = words(data, offsets)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    counts = np.diff(first)
    item = np.repeat(np.arange(len(rows)), counts)
    starts = np.arange(len(hashes)) + item
    text = np.zeros(len(hashes) + len(rows) + 1, np.int64)
    text[starts] = numbers + 1
    left = first[1:][item] - np.arange(len(hashes))
    needs = np.minimum(window, counts[item])
    depth = int(counts.max(initial=0))
    return ItemBlock([r[0] for r in rows], vocabulary, text, starts, item, np.where(left >= needs, needs, 0), depth)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes whose first word is not 0, sorted by their first ``depth`` words.

    ``text`` ends with at least ``depth`` zeros. Several words are packed into
    one sort key; only suffixes that still tie are sorted by the next key.
    """
    bits = max(1, int(text.max(initial=0)).bit_length())
    step = max(1, min(depth, 62 // bits))
    key = text.copy()
    for k in range(1, step):
        key <<= bits
        key[:-k] |= text[k:]
    at = np.flatnonzero(text)
    at = at[np.argsort(key[at], kind="stable")]
    differs = np.ones(len(at) + 1, bool)
    differs[1:-1] = key[at[1:]] != key[at[:-1]]
    for done in range(step, depth, step):
        tied = np.flatnonzero(~(differs[:-1] & differs[1:]))
        if not len(tied):
            break
        group = np.cumsum(differs[tied])
        after = key[np.minimum(at[tied] + done, len(key) - 1)]
        order = np.lexsort((after, group))
        at[tied], after = at[tied][order], after[order]
        differs[tied[1:]] |= after[1:] != after[:-1]
    return at


def search(text: np.ndarray, suffixes: np.ndarray, block: ItemBlock) -> tuple[np.ndarray, ...]:
    """Binary search of every item suffix, one word deeper at a time.

    Returns for each item suffix the length of its longest match with the range
    of matching suffixes, and the range that matches its whole window.
    """
    n = len(block.starts)
    low, high = np.zeros(n, np.int64), np.full(n, len(suffixes), np.int64)
    length, window = np.zeros(n, np.int64), np.zeros((2, n), np.int64)
    active, depth = np.arange(n), 0
    while len(active) and len(suffixes):
        word = block.text[block.starts[active] + depth]
        active, word = active[word > 0], word[word > 0]
        ends = []
        for least in (word, word + 1):
            a, b = low[active], high[active]
            while (open_ := a < b).any():
                middle = np.minimum((a + b) >> 1, len(suffixes) - 1)
                less = text[suffixes[middle] + depth] < least
                a, b = np.where(open_ & less, middle + 1, a), np.where(open_ & ~less, middle, b)
            ends.append(a)
        found = ends[0] < ends[1]
        active = active[found]
        low[active], high[active] = ends[0][found], ends[1][found]
        depth += 1
        length[active] = depth
        full = active[block.needs[active] == depth]
        window[0, full], window[1, full] = low[full], high[full]
    return length, low, high, window


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and the range each comes from."""
    counts = high - low
    source = np.repeat(np.arange(len(low)), counts)
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[source], source


def match_shard(data: np.ndarray, offsets: np.ndarray, block: ItemBlock, before: list) -> list[tuple]:
    """For each document: words, hit words, items found, the longest match and its place, hit spans."""
    hashes, first = words(data, offsets)
    n = len(offsets) - 1
    place = np.searchsorted(block.vocabulary, hashes)
    known = np.zeros(len(hashes), np.int64)
    if len(block.vocabulary):
        place = np.minimum(place, len(block.vocabulary) - 1)
        known = np.where(block.vocabulary[place] == hashes, place + 1, 0)
    begins = first + np.arange(n + 1)
    text = np.zeros(begins[-1] + block.depth + 1, np.int64)
    text[np.arange(len(hashes)) + np.repeat(np.arange(n), np.diff(first))] = known
    suffixes = suffix_array(text, max(1, block.depth))
    length, low, high, window = search(text, suffixes, block)

    edge = np.zeros(len(text) + 1, np.int64)
    hit, source = _spread(window[0], window[1])
    hit = suffixes[hit]
    edge += np.bincount(hit, minlength=len(edge)) - np.bincount(hit + block.needs[source], minlength=len(edge))
    document = np.searchsorted(begins, hit, "right") - 1
    pairs = np.unique(document * max(1, len(block.names)) + block.item[source])
    found: dict[int, list] = {}
    for pair in pairs.tolist():
        found.setdefault(pair // len(block.names), []).append(block.names[pair % len(block.names)])

    longest, longest_at = np.zeros(n, np.int64), np.full(n, -1, np.int64)
    hit_suffixes = np.flatnonzero(window[1] > window[0])
    at, source = _spread(low[hit_suffixes], high[hit_suffixes])
    at, size = suffixes[at], length[hit_suffixes][source]
    order = np.lexsort((-at, size))
    where = np.searchsorted(begins, at[order], "right") - 1
    longest[where], longest_at[where] = size[order], at[order] - begins[where]

    for k, spans in enumerate(before):
        if spans:
            old = np.frombuffer(spans, np.int64) + begins[k]
            edge[old[::2]] += 1
            edge[old[1::2]] -= 1
    covered = np.concatenate(([0], np.cumsum(edge) > 0))
    total = np.cumsum(covered)
    turns = np.flatnonzero(np.diff(covered))
    bounds = np.searchsorted(turns, begins)
    out = []
    for k in range(n):
        spans = b"" if bounds[k] == bounds[k + 1] else (turns[bounds[k] : bounds[k + 1]] - begins[k]).astype(np.int64).tobytes()
        out.append((int(first[k + 1] - first[k]), int(total[begins[k + 1]] - total[begins[k]]), found.get(k, []), int(longest[k]), int(longest_at[k]), spans))
    return out


def benchmark_overlaps(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       window: int = WINDOW, keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Verbatim overlaps of each document with the benchmark items.

    A window is ``window`` consecutive words of an item, or the whole item if it
    has fewer. Added columns: ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (ids of the items whose windows occur, as
    sorted distinct strings), ``longest_match`` (words of the longest match that
    holds a window) and ``longest_at`` (its first word; -1 if none). Null and
    word-free texts have no words and no hits, and items without words never
    match. An item without an id counts for hits but is not listed. Equal rows
    stay and get equal results.

    The items reach the driver and the tasks in blocks of about ``block_bytes``
    of text, chosen by a hash of the item.
    """
    plain = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    size = plain.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    spark, out = docs.sparkSession, docs
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "n_hit", "items", "longest_match", "longest_at", "hit_spans")]
    for b in range(blocks):
        part = plain.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b)
        sent = spark.sparkContext.broadcast(item_block([tuple(r) for r in part.collect()], window))
        out = add_columns(out, _FIELDS, _matcher(sent, text, b > 0), keep if b == blocks - 1 else [*dict.fromkeys([*keep, text])])
    return out.withColumn("items", F.array_sort(F.array_distinct(F.filter("items", lambda x: x.isNotNull())))).drop("hit_spans")


def _matcher(sent, text: str, merge: bool):
    def compute(batch: pa.RecordBatch) -> list:
        data, offsets = text_bytes(batch.column(text))
        spans = batch.column("hit_spans").to_pylist() if merge else [None] * batch.num_rows
        rows: list[tuple] = []
        for a, b in slices(offsets, SHARD_BYTES):
            rows += match_shard(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], sent.value, spans[a:b])
        columns = [list(c) for c in zip(*rows, strict=True)]
        if merge:
            columns[2] = [x + y for x, y in zip(columns[2], batch.column("items").to_pylist(), strict=True)]
            old = batch.column("longest_match").to_pylist(), batch.column("longest_at").to_pylist()
            best = [max((n, -p), (m, -q)) for n, p, m, q in zip(columns[3], columns[4], *old, strict=True)]
            columns[3], columns[4] = [x for x, _ in best], [-p for _, p in best]
        kinds = pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.int64(), pa.binary()
        return [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]

    return compute
