"""Token-id files: whole corpora as packed token ids in document order.

Documents are dealt by ranges of their id, so the files follow one another. A
file holds packed blocks (see ``packing``), then the size of each block, the
number of tokens of each document, and a footer that says where these begin.
"""

from __future__ import annotations

import os
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from growthlens.llm.files import new_file, new_folder, open_file
from growthlens.llm.frames import one_task_each, release_memory, remembered, saved
from growthlens.llm.packing import BLOCK, pack, unpack

TOKENIZER = "byte_bpe_50k.json"
END = 0
CACHED = 600_000
FLUSH = 1 << 18
_FOOTER = struct.Struct("<8sQQQ")
_MAGIC = b"TOKPFOR1"
_ODD = re.compile(r"\s ")
# Latin letters and what follows them, if a byte-level tokenizer always cuts there: an ASCII character that is no letter, space or apostrophe.
_LETTERS = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)((?:[\n!-&(-@\[-`{-~].*)?)", re.DOTALL)
# Byte-level models name a byte by its Latin-1 character if that is printable, else by the next character from U+0100 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_NAMES = {byte: 256 + k for k, byte in enumerate(_HIDDEN)}


class _Pieces(dict):
    """Ids, as little-endian 32-bit integers, of the words of a text that was split at spaces.

    A key that begins with a space stands for the rest of it, any other key for
    a space and the key. Missing words are encoded when asked for.
    """

    def __init__(self, tokenizer) -> None:
        self.tokenizer, self.model = tokenizer, tokenizer.model
        before = tokenizer.pre_tokenizer
        special = any(t.content[:1].isalpha() for t in tokenizer.get_added_tokens_decoder().values())
        self.plain = type(before).__name__ == "ByteLevel" and before.use_regex and tokenizer.normalizer is None and not special

    def __missing__(self, word: str) -> bytes:
        found = _LETTERS.fullmatch(word) if self.plain else None
        if found and found[2]:
            return self[found[1]] + self[" " + found[2]]
        if found:
            named = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_NAMES)
            ids = _ids([t.id for t in self.model.tokenize("\u0120" + named)])
        else:
            ids = _ids(self.tokenizer.encode(word[1:] if word[:1] == " " else " " + word, add_special_tokens=False).ids)
        if len(word) < 64:
            if len(self) >= CACHED:
                self.clear()
            self[word] = ids
        return ids


def _ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encode(texts: list[str], pieces: _Pieces) -> list[bytes]:
    """Ids of each text as little-endian 32-bit integers, as the tokenizer of ``pieces`` encodes the whole text.

    Byte-level tokenizers never join characters across a space that follows a
    non-space, so texts are split there and the ids of recent words remembered;
    texts with white space before a space are encoded whole.
    """
    out = []
    for text in texts:
        if _ODD.search(text):
            out.append(_ids(pieces.tokenizer.encode(text, add_special_tokens=False).ids))
            continue
        words = text.split(" ")
        if words[0]:
            words[0] = " " + words[0]
        else:
            del words[0]
        out.append(b"".join(map(pieces.__getitem__, words)))
    return out


def _pieces(source: str) -> _Pieces:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    known = "pieces", hash(source)
    if known not in remembered:
        remembered.clear()
        remembered[known] = _Pieces(Tokenizer.from_str(source))
    return remembered[known]


class _Writer:
    """Packs ids into an open file as they come."""

    def __init__(self, out) -> None:
        self.out, self.sizes, self.lengths, self.waiting, self.held, self.at = out, [], [], [], 0, 0

    def add(self, ids: bytes) -> None:
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= 4 * FLUSH:
            self.flush()

    def flush(self, last: bool = False) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        whole = len(ids) if last else len(ids) // BLOCK * BLOCK
        self.waiting = [ids[whole:].tobytes()]
        self.held = len(self.waiting[0])
        for a in range(0, whole, FLUSH):
            data, sizes = pack(ids[a : min(whole, a + FLUSH)])
            self.out.write(data.tobytes())
            self.sizes.append(sizes)
            self.at += len(data)

    def finish(self) -> None:
        self.flush(last=True)
        sizes = np.concatenate(self.sizes) if self.sizes else np.zeros(0, np.int64)
        self.out.write(sizes.astype("<u2").tobytes())
        self.out.write(np.array(self.lengths, "<u8").tobytes())
        self.out.write(_FOOTER.pack(_MAGIC, self.at, len(sizes), len(self.lengths)))


def read_tokens(address: str):
    """For each document of a token file, in order, its ids; about ``FLUSH`` ids are held at a time."""
    with open_file(address) as file:
        total = file.size()
        magic, packed, blocks, documents = _FOOTER.unpack(file.read_at(_FOOTER.size, total - _FOOTER.size))
        if magic != _MAGIC:
            raise ValueError(f"not a token file: {address}")
        sizes = np.frombuffer(file.read_at(2 * blocks, packed), "<u2").astype(np.int64)
        lengths = np.frombuffer(file.read_at(8 * documents, packed + 2 * blocks), "<u8").astype(np.int64)
        starts = np.concatenate(([0], np.cumsum(sizes)))
        ready, block = np.zeros(0, np.uint32), 0
        for length in lengths.tolist():
            while len(ready) < length:
                more = min(blocks, block + max(FLUSH, length - len(ready)) // BLOCK + 1)
                data = np.frombuffer(file.read_at(int(starts[more] - starts[block]), int(starts[block])), np.uint8)
                ready = np.concatenate((ready, unpack(data, starts[block:more] - starts[block])))
                block = more
            yield ready[:length]
            ready = ready[length:]


def write_token_files(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Write all texts as token files and return one row for each file.

    Columns: ``file`` (order), ``address``, ``keys`` (of its documents, in order),
    ``n_tokens`` and ``start`` (ids in all files before). Each document ends
    with id 0; null texts are empty. Documents come in ascending order of
    ``key``, null first; equal keys in order of a hash of their text.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast(file.read())
    folder = new_folder(spark, "tokens")
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    dealt = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))

    def write(batches):
        keys, count, writer = [], 0, None
        with new_file(folder, ".tok") as (out, address):
            writer = _Writer(out)
            for batch in batches:
                for a in range(0, batch.num_rows, 512):
                    part = batch.slice(a, 512)
                    for ids in encode(part.column("text").to_pylist(), _pieces(sent.value)):
                        writer.add(ids + END.to_bytes(4, "little"))
                        count += len(ids) // 4 + 1
                    keys.append(pa.array(part.column("key").to_pylist(), pa.int64()))  # a copy, as a slice would keep the whole batch
            writer.finish()
        if keys:
            made = pa.ListArray.from_arrays(pa.array([0, sum(map(len, keys))], pa.int32()), pa.concat_arrays(keys))
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([address]), made, pa.array([count], pa.int64())], names=["file", "address", "keys", "n_tokens"])

    files = saved(dealt.mapInArrow(write, "file bigint, address string, keys array<bigint>, n_tokens bigint"), "token-files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return files.join(starts, "file")


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, start, n_tokens, ids_crc32)`` of every document, from the files that :func:`write_token_files` lists."""
    schema = StructType([StructField(n, LongType()) for n in (key, "start", "n_tokens", "ids_crc32")])

    def read(batches):
        release_memory()  # all texts are encoded by now
        for batch in batches:
            for row in batch.to_pylist():
                lengths, sums = [], []
                for ids in read_tokens(row["address"]):
                    lengths.append(len(ids))
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                n = np.array(lengths, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(row["keys"], pa.int64()), pa.array(np.cumsum(n) - n + row["start"]), pa.array(n), pa.array(sums, pa.int64())], names=schema.names)

    return one_task_each(files, "file").mapInArrow(read, schema)
