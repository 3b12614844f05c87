"""The manifest against a plain recomputation on rows made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from growthlens.llm.manifest import FAN, build_manifest, prove, verify

SCHEMA = "doc_id bigint, source string, text string, rank int, leaf string"
FIELDS = ["doc_id", "source", "text"]


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of ``nodes``, and the digests beside each node's way, as a list per leaf."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = place // FAN * FAN
            beside[k] += [nodes[j] for j in range(run, min(run + FAN, len(nodes))) if j != place]
            at[k] = place // FAN
        nodes = [digest(nodes[k : k + FAN]) for k in range(0, len(nodes), FAN)]
    return nodes[0], beside


def expected(rows: list[tuple]) -> dict:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for s in sources}
    below = {s: climb([leaf_of(r) for r in trees[s]]) for s in sources}
    root, above = climb([below[s][0] for s in sources])
    return {r[0]: (leaf_of(r), below[s][0], root, digest(below[s][1][k] + above[i])) for i, s in enumerate(sources) for k, r in enumerate(trees[s])}


@pytest.fixture(scope="module")
def rows():
    """Sources of 1 to 600 rows, more than sixteen of them, one null, with odd texts and columns named like results."""
    made, key = [], 0
    for source, n in [(None, 3), ("", 1), ("é", 600), ("big", 257), *((f"s{k}", 1 + k) for k in range(16))]:
        for _ in range(n):
            made.append((key * 7 % 10007, source, [None, "", "Ab\nc", "ü" * 500][key % 4], 5, "x"))
            key += 1
    return made


def test_proofs_match_a_plain_recomputation(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    manifest = build_manifest(docs, FIELDS)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    got = {r["doc_id"]: r for r in verify(manifest, changed).collect()}
    want = expected(rows)
    assert len(got) == len(rows) == len(want)
    for row in rows:
        found = got[row[0]]
        assert (found["leaf"], found["subroot"], found["root"], found["proof_sha256"]) == want[row[0]]
        same = row[0] % 3 != 0 or row[2] is None or row[2] == row[2].lower()
        assert found["verified"] is same and (found["folded_root"] == found["root"]) is same


def test_single_requests_get_their_own_proof(spark, rows):
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA), FIELDS)
    some = manifest.leaves.where("tree = '+é' and rank in (0, 17, 599) or tree = '+'")
    beyond = spark.createDataFrame([(None, "+é", 600, "none"), (None, "+", 1, "none"), (None, "+nowhere", 0, "none")], some.schema)
    assert sorted((r["tree"], r["rank"]) for r in prove(manifest, some.unionByName(beyond)).collect()) == [("+", 0), ("+é", 0), ("+é", 17), ("+é", 599)]


def test_no_part_of_the_manifest_is_sent_to_all_tasks(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = verify(build_manifest(docs, FIELDS), docs)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_small_and_repeated_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert build_manifest(empty, FIELDS).root is None
    assert verify(build_manifest(empty, FIELDS), empty).count() == 0
    one = [(5, None, "a", 1, "x")]
    table = spark.createDataFrame(one, SCHEMA)
    (row,) = verify(build_manifest(table, FIELDS), table).collect()
    assert row["verified"] and row["leaf"] == row["subroot"] == row["root"] == leaf_of(one[0]) and row["proof_sha256"] == digest([])
    copies = spark.createDataFrame([(None, "s", None, 1, "x")] * 40 + [(1, "s", "b", 1, "x")] * 3, SCHEMA)
    found = verify(build_manifest(copies, FIELDS), copies).collect()
    assert len(found) == 43 and all(r["verified"] for r in found)
