"""Web archives: writing, normalising and reading WARC files.

Many tools compress a whole WARC file as one gzip stream, which no reader can
enter in the middle. The normaliser inflates such a stream once, writes every
record as a gzip member of its own and lists the members' offsets in a sidecar
file, so that any record can be read alone afterwards.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from growthlens.llm.files import new_file, new_folder, open_file
from growthlens.llm.frames import one_task_each, saved

CHUNK = 1 << 20
REVISIT_FROM = 1000
_GZIP = 16 + zlib.MAX_WBITS
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = ["WARC/1.0", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def headers(block: bytes) -> dict[str, str]:
    """Header fields by their names in small letters."""
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def inflate(read: Callable[[int], bytes]) -> Iterator[bytes]:
    """Plain bytes of a gzip file of one or many members, some at a time."""
    member, data = zlib.decompressobj(_GZIP), read(CHUNK)
    while data:
        yield (piece := member.decompress(data, CHUNK))
        while len(piece) == CHUNK and not member.eof:
            yield (piece := member.decompress(member.unconsumed_tail, CHUNK))
        data = b""
        if member.eof:
            data = member.unused_data
            member = zlib.decompressobj(_GZIP)
        data = data or read(CHUNK)


def normalise(read: Callable[[int], bytes], write: Callable[[bytes], object]) -> list[tuple[int, int]]:
    """Rewrite a compressed WARC file with one gzip member per record; returns each member's offset and length.

    Record bodies are passed on piece by piece, so memory does not grow with
    the file or its records. A file that ends within a record is an error.
    """
    source, held, at, members = inflate(read), bytearray(), 0, []

    def fill() -> bool:
        piece = next(source, None)
        held.extend(piece or b"")
        return piece is not None

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not fill():
                if held.strip():
                    raise ValueError("the archive ends within a record")
                return members
        length = int(headers(bytes(held[:end]))["content-length"])
        left, member, size = end + 4 + length + 4, zlib.compressobj(6, zlib.DEFLATED, _GZIP), 0
        while left:
            if not held and not fill():
                raise ValueError("the archive ends within a record")
            piece = member.compress(bytes(held[:left]))
            taken = min(left, len(held))
            del held[:taken]
            left -= taken
            write(piece)
            size += len(piece)
        write(piece := member.flush())
        size += len(piece)
        members.append((at, size))
        at += size


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", revisit_from: int = REVISIT_FROM) -> DataFrame:
    """Write each page as a record of a monolithic gzip WARC file; returns one ``address`` per file.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one
    with the largest key is the response and the others revisit it. Null html
    is an empty payload. Rows that repeat the largest key are responses too.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key).cast("bigint").alias("page"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    long = rows.where((F.octet_length("html") >= revisit_from) & F.col("page").isNotNull()).select("page", "digest")
    first = long.groupBy("digest").agg(F.max("page").alias("refers_to"), F.min("page").alias("least")).where("least < refers_to")
    revisits = long.join(first, "digest").where("page < refers_to").select("page", "digest", "refers_to").distinct()
    folder, date = new_folder(spark, "warc-whole"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        with new_file(folder, ".warc.gz") as (out, address):
            stream = zlib.compressobj(4, zlib.DEFLATED, _GZIP)
            for batch in batches:
                for a in range(0, batch.num_rows, 256):
                    for r in batch.slice(a, 256).to_pylist():
                        out.write(stream.compress(record(r["page"], r["url"], r["html"].encode(), r["digest"], r["refers_to"], date)))
            out.write(stream.flush())
        yield pa.RecordBatch.from_arrays([pa.array([address])], names=["address"])

    return saved(rows.join(revisits, ["page", "digest"], "left").mapInArrow(write, "address string"), "warc-files")


def normalise_archives(files: DataFrame) -> DataFrame:
    """Rewrite each file in ``address`` with a member per record; returns the new ``address`` and its ``index``.

    The index file holds two little-endian 64-bit integers for each record: offset and length.
    """
    folder = new_folder(files.sparkSession, "warc")

    def run(batches):
        for batch in batches:
            for source in batch.column("address").to_pylist():
                with open_file(source) as file, new_file(folder, ".warc.gz") as (out, address):
                    members = normalise(file.read, out.write)
                with new_file(folder, ".offsets") as (out, index):
                    out.write(b"".join(n.to_bytes(8, "little") for m in members for n in m))
                yield pa.RecordBatch.from_arrays([pa.array([address]), pa.array([index])], names=["address", "index"])

    return saved(one_task_each(files, "address").mapInArrow(run, "address string, index string"), "warc-index")


def read_record(data: bytes) -> dict:
    """Page, URL, type, payload, payload size and digest, and the page referred to, of one gzip member."""
    plain = zlib.decompress(data, _GZIP)
    end = plain.index(b"\r\n\r\n")
    head = headers(plain[:end])
    body = plain[end + 4 : end + 4 + int(head["content-length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", head.get(name, ""))) else None
    revisit = head["warc-type"] == "revisit"
    digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex() if revisit else hashlib.sha1(payload).hexdigest()
    size = int(headers(http)["content-length"]) if revisit else len(payload)
    return {"page_id": page("warc-record-id"), "url": head.get("warc-target-uri"), "record_type": head["warc-type"], "payload": payload,
            "payload_bytes": size, "payload_digest": digest, "refers_to": page("warc-refers-to")}


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of normalised archives, read member by member through their index."""
    fields = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint" + ", payload binary" * payloads
    schema = StructType.fromDDL(fields)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds = to_arrow_schema(schema)
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["index"]) as file:
                    offsets = memoryview(file.read()).cast("Q")
                with open_file(row["address"]) as file:
                    for a in range(0, len(offsets), 512):
                        made = [read_record(file.read_at(offsets[k + 1], offsets[k])) for k in range(a, min(len(offsets), a + 512), 2)]
                        yield pa.RecordBatch.from_pylist(made, kinds)

    return one_task_each(files, "address").mapInArrow(run, schema)
