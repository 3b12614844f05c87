"""Archives, token files, mixes, vector search and the pipeline, on rows made up for the test."""

from __future__ import annotations

import hashlib
import io
import os
import random
import weakref
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from growthlens.llm import mixing, neighbours, packing, tokens, warc
from growthlens.llm.frames import one_task_each, release_memory


def test_packing_round_trip():
    draw = np.random.default_rng(1)
    for n in (0, 1, 255, 256, 257, 5000):
        for bits in (1, 7, 16, 32):
            ids = np.where(draw.random(n) < 0.95, draw.integers(0, 2**bits, n), draw.integers(0, 2**32, n)).astype(np.uint32)
            data, sizes = packing.pack(ids)
            assert (packing.unpack(data, np.cumsum(sizes) - sizes)[:n] == ids).all()


def _tokenizer_source() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER), encoding="utf-8") as file:
        return file.read()


def test_words_are_encoded_once_whatever_follows_them():
    from tokenizers import Tokenizer

    # made-up text with accents, contractions, line breaks and the end marker
    text = "one zebra, zebra. zebra\n\nzebra don't caf\u00e9s! caf\u00e9s<|endoftext|> cafe\u0301 x\u00d7y a1 \u4e2d. b_c "
    tokenizer = Tokenizer.from_str(_tokenizer_source())
    pieces = tokens._Pieces(tokenizer)
    assert np.frombuffer(tokens.encode([text], pieces)[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert [p for p in pieces if p.startswith("zebra")] == ["zebra"]


def test_remembered_words_stay_bounded_within_one_text(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED", 50)
    pieces = tokens._pieces(_tokenizer_source())
    pieces.clear()
    text = " ".join(f"word{k}" for k in range(1000))  # made up
    ids = np.frombuffer(tokens.encode([text], pieces)[0], "<u4").tolist()
    assert len(pieces) <= 50
    assert ids == pieces.tokenizer.encode(text, add_special_tokens=False).ids


def test_later_stages_do_not_keep_the_remembered_words():
    pieces = weakref.ref(tokens._pieces(_tokenizer_source()))
    assert pieces() is tokens._pieces(_tokenizer_source())
    release_memory()
    assert pieces() is None


def test_token_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER)
    texts = [None, "", " ", "a  b", "line \n next", "Größe ñandú 日本語 🙂", "tab\t x   y", "x\0 y", " lead", "trail ", "word " * 3000, "it's we'll 123 !?"]
    rows = [(k - 3, t) for k, t in enumerate(texts)]
    got = tokens.read_token_files(tokens.write_token_files(spark.createDataFrame(rows[::-1], "doc_id bigint, text string"), path)).orderBy("doc_id").collect()
    start, encoder = 0, Tokenizer.from_file(path)
    for (key, text), row in zip(rows, got, strict=True):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_normaliser_gives_each_record_a_member():
    draw = random.Random(4)
    payloads = [bytes(draw.choices(b"ab \r\n", k=n)) for n in (0, 1, 5000, 3_000_000, 10)]
    records = [warc.record(k, "http://x/", p, hashlib.sha1(p).hexdigest(), None, "2020-01-01T00:00:00Z") for k, p in enumerate(payloads)]
    whole, out = zlib.compressobj(wbits=31), io.BytesIO()
    data = b"".join(map(whole.compress, records)) + whole.flush()
    members = warc.normalise(io.BytesIO(data).read, out.write)
    read = [warc.read_record(out.getvalue()[a : a + n]) for a, n in members]
    assert [r["payload"] for r in read] == payloads and [r["page_id"] for r in read] == list(range(5))
    with pytest.raises(ValueError):
        warc.normalise(io.BytesIO(zlib.compress(records[2][:-100], wbits=31)).read, out.write)


def test_archives_keep_pages_and_link_copies(spark):
    long = "é" * 600
    rows = [(1, "http://a/", long), (2, None, long), (7, "http://c/ d", long), (3, "u", "short"), (4, "u", "short"), (5, "u", None)]
    files = warc.normalise_archives(warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string")))
    got = {r["page_id"]: r for r in warc.read_archives(files).collect()}
    for key, _, html in rows:
        data = (html or "").encode()
        assert (got[key]["payload_bytes"], got[key]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
    assert {k: r["refers_to"] for k, r in got.items()} == {1: 7, 2: 7, 7: None, 3: None, 4: None, 5: None}
    assert bytes(got[7]["payload"]) == long.encode()


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(8)
    rows = [(k, "w " * draw.randrange(0, 60), draw.choice(["a", "a", "a", "b", "c", None])) for k in range(3000)] + [(5000, None, "b"), (5001, "x " * 900, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(docs)
    got = mixed.collect()
    assert len(got) == len(rows) and {r["copies"] for r in got} <= {0, 1, 2}
    size = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    weight, target, open_ = {"a": 3, "b": 1, "c": 2, None: 3}, {}, {"a", "b", "c", None}
    while True:  # share out, and again without the sources that are full
        left = 1.5 * sum(size.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * size[s]}
        if not full:
            break
        target |= {s: 2 * size[s] for s in full}
        open_ -= full
    target |= share
    for s in size:
        own = [r for r in got if r["source"] == s]
        assert own[0]["target"] == pytest.approx(target[s])
        assert abs(sum(r["size"] * r["copies"] for r in own) - target[s]) < 60
    assert sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(str, got))
    assert mixing.take_mix(docs).count() == sum(r["copies"] for r in got if r["size"])
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_neighbours_reach_the_stated_recall(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:1100] = vectors[100]  # a third of all rows are one vector
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(4000, None), (4020, [0.0] * 16), (4040, [float("nan")] * 16), (4060, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(got) == list(range(0, 3000, 20)) and all(len(x) == 20 for x in got.values())
    exact, hits = vectors.astype(float), 0
    for q, found in got.items():
        score = np.array([(exact[q] * v).sum() for v in exact])
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score))[:20]) & set(found))
    assert hits / (20 * len(got)) >= 0.9
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


@pytest.mark.parametrize("n", [1, 2, 19, 21, 22, 60])
def test_small_tables_give_all_the_candidates_they_have(spark, n):
    draw = np.random.default_rng(n)
    vectors = draw.normal(size=(n, 6))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == ({k: min(20, n - 1) for k in range(n)} if n > 1 else {})


def test_files_are_read_by_a_task_each(spark):
    files = spark.range(7).select(F.concat(F.lit("file:/x/"), "id").alias("address"))
    assert one_task_each(files, "address").groupBy(F.spark_partition_id()).count().where("count = 1").count() == 7


def test_pipeline_stages_keep_columns_named_like_results(spark, small_dir):
    """Such columns come through with their values, and rows that repeat an id leave one."""
    odd = {"toxic": 1, "toxicity": 2, "offending": 3, "n_words": 4, "n_hit": 5, "hit_spans": 6, "items": 7, "copies": 8, "group_id": 9, "digest": 10}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = docs.unionByName(docs.limit(3)).withColumns({name: F.lit(value) for name, value in odd.items()})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
        assert [tuple(r) for r in kept.select(*odd).distinct().collect()] == [tuple(odd.values())], name
        if name == "near_duplicates":
            assert kept.groupBy("doc_id").count().where("count > 1").isEmpty()


def test_pipeline_runs_all_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
    assert corpus_pipeline.run(spark, small_dir).where("n_tokens > 0").count() > 0
    assert docs.where(F.col("doc_id").isNull()).count() == 0


def test_a_source_without_words_is_taken_zero_times(spark):
    rows = [(k, "some words of a text", "full") for k in range(20)] + [(20, None, "empty"), (21, "", "empty"), (22, "  ", "empty")]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert len(got) == len(rows)
    assert all((r["copies"], r["source_size"], r["target"]) == (0, 0, 0) for r in got if r["source"] == "empty")
    assert sum(r["copies"] for r in got) == 30
