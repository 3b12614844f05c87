"""Approximate nearest neighbours with learned partitions.

A sample of the vectors is joined into a neighbour graph, which is cut into
balanced parts that keep neighbours together. A small classifier learns the
parts, places every vector of the table, and ranks the parts for each query; the
query is compared exactly with all vectors of its most probable parts. How many
parts are searched follows from the recall measured on the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.llm.frames import add_columns, saved

SAMPLE = 8000
GRAPH = 10
RECALL = 0.96
BLOCK_ROWS = 8192


@dataclass
class Router:
    """Linear classifier of the parts, and how many of them a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, most probable first."""
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")


def nearest(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` other rows with the largest inner product, for each row."""
    k = min(k, len(vectors) - 1)
    out = np.zeros((len(vectors), k), np.int64)
    for a in range(0, len(vectors), 1024):
        score = vectors[a : a + 1024] @ vectors.T
        score[np.arange(len(score)), np.arange(a, a + len(score))] = -np.inf
        out[a : a + 1024] = np.argpartition(-score, k - 1, axis=1)[:, :k] if k else 0
    return out


def balanced(score: np.ndarray, room: int) -> np.ndarray:
    """Part of each row by descending score, with ``room`` rows in each part at most."""
    part, free = np.full(len(score), -1), np.full(score.shape[1], room)
    left = np.arange(len(score))
    while len(left):
        open_ = np.where(free > 0, score[left], -np.inf)
        choice = open_.argmax(1)
        order = np.lexsort((-open_[np.arange(len(left)), choice], choice))
        chosen = choice[order]
        nth = np.arange(len(order)) - np.searchsorted(chosen, chosen)
        fits = order[nth < free[chosen]]
        part[left[fits]] = choice[fits]
        free -= np.bincount(choice[fits], minlength=len(free))
        left = left[part[left] < 0]
    return part


def train_router(vectors: np.ndarray, parts: int, k: int = 20, recall: float = RECALL, seed: int = 0) -> Router:
    """Cut the neighbour graph of ``vectors`` into ``parts`` and learn to tell them apart."""
    draw = np.random.default_rng(seed)
    n = len(vectors)
    if n <= parts:
        return Router(np.zeros((vectors.shape[1], 1)), np.zeros(1), 1)
    near = nearest(vectors, max(k, GRAPH))
    graph = near[:, :GRAPH]
    room = int(np.ceil(1.05 * n / parts))
    part = balanced(vectors @ vectors[draw.choice(n, parts, replace=False)].T, room)
    rows = np.repeat(np.arange(n), graph.shape[1])
    for _ in range(15):
        ties = np.zeros((n, parts))
        np.add.at(ties, (rows, part[graph].ravel()), 1.0)
        np.add.at(ties, (graph.ravel(), part[rows]), 1.0)
        ties[np.arange(n), part] += 0.5
        part = balanced(ties, room)
    goal = np.zeros((n, parts))
    np.add.at(goal, (rows, part[graph].ravel()), 1.0)
    goal[np.arange(n), part] += GRAPH
    goal /= goal.sum(1, keepdims=True)
    scale = 1 / max(1e-12, float(np.sqrt((vectors**2).mean())))
    inputs = np.hstack((vectors * scale, np.ones((n, 1))))
    theta, moment, square = np.zeros((inputs.shape[1], parts)), 0.0, 0.0
    for t in range(1, 201):
        z = inputs @ theta
        p = np.exp(z - z.max(1, keepdims=True))
        gradient = inputs.T @ (p / p.sum(1, keepdims=True) - goal) / n
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta -= 0.05 * (moment / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    router = Router(theta[:-1] * scale, theta[-1], parts)
    order = router.order(vectors)
    place = np.argsort(order, axis=1)
    depth = place[np.repeat(np.arange(n), near.shape[1]), order[near.ravel(), 0]]
    reached = np.cumsum(np.bincount(depth, minlength=parts)) / len(depth)
    router.visits = int(np.searchsorted(reached, recall)) + 1
    return router


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, size)


def search_block(queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, ...]:
    """(query, row, score) of the ``k`` best rows for each query, never the query itself, ties to smaller ids.

    Of equal vectors only the ``k + 1`` smallest ids can be among the best, so
    the others are left out before scoring.
    """
    (asked, wanted), (ids, vectors) = queries, rows
    seen: dict[bytes, int] = {}
    same = np.array([seen.setdefault(v.tobytes(), len(seen)) for v in vectors])
    order = np.lexsort((ids, same))
    nth = np.arange(len(order)) - np.searchsorted(same[order], same[order])
    order = order[nth <= k]
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    found = []
    for a in range(0, len(asked), 256):
        score = wanted[a : a + 256] @ vectors.T
        score[asked[a : a + 256, None] == ids] = -np.inf
        least = np.partition(score, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
        q, r = np.nonzero((score >= least[:, None] - 1e-9 * np.abs(score[np.isfinite(score)]).max(initial=1)) & np.isfinite(score))
        exact = (wanted[a + q] * vectors[r]).sum(1)
        best = np.lexsort((ids[r], -exact, q))
        q, r, exact = q[best], r[best], exact[best]
        top = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((asked[a + q[top]], ids[r[top]], exact[top]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def usable_vectors(rows: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """``(id, vector)`` of the rows that take part, and the number of components.

    Null and zero vectors, those with null or non-finite components, and those
    shorter or longer than most take no part.
    """
    v = F.transform(vector, lambda x: x.cast("double"))
    good = rows.select(F.col(key).cast("bigint").alias("id"), v.alias("vector")).where(
        F.col("id").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0))
    most = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = most["n"] if most else 1
    return good.where(F.size("vector") == size), size


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                       sample: int = SAMPLE, parts: int | None = None, recall: float = RECALL) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows found nearest to each query by inner product.

    The classifier learns from ``sample`` rows at most, chosen by a hash; every
    row is placed. Parts are cut into blocks of bounded size, and so are the
    queries that visit them, so a part or a vector that holds a third of all rows
    spreads over many tasks. Rows that repeat an id can each be found.
    """
    spark = rows.sparkSession
    table, size = usable_vectors(rows, key, vector)
    asked, _ = usable_vectors(queries, key, vector)
    asked = asked.where(F.size("vector") == size)
    picked = table.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    total = table.count()
    known = np.stack(picked["vector"].to_numpy()) if len(picked) else np.zeros((0, size))
    known = np.unique(known, axis=0)
    router = train_router(known, parts or int(min(256, max(16, total // 5000))), k, recall)
    sent = spark.sparkContext.broadcast(router)

    def place(held: np.ndarray | None = None):
        """Each vector's own part or, given how many rows each part holds, the parts to visit: more than usual where they hold few."""

        def compute(batch: pa.RecordBatch) -> list:
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            order = sent.value.order(vectors)
            visits = np.ones(len(order), np.int64)
            if held is not None:
                short = np.cumsum(held[order], axis=1) <= k  # the query itself is no candidate
                visits = np.maximum(sent.value.visits, short.sum(1) + 1)
            return [pa.array([o[:n] for o, n in zip(order, visits, strict=True)], pa.list_(pa.int64())), pa.array([v.tobytes() for v in vectors], pa.binary())]

        return compute

    placed = saved(add_columns(table, "parts array<bigint>, packed binary", place(), ["id"]).select("id", F.col("parts")[0].alias("part"), "packed"), "vector-index")
    held = np.zeros(router.weights.shape[1], np.int64)
    for row in placed.groupBy("part").count().collect():
        held[row["part"]] = row["count"]
    visits = add_columns(asked, "parts array<bigint>, packed binary", place(held), ["id"])
    blocks = placed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("bigint").alias("blocks"))
    crowds = int(asked.count() // BLOCK_ROWS) + 1
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    left = placed.join(F.broadcast(blocks), "part").select("part", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(crowds - 1))).alias("crowd"), "id", "packed")
    right = visits.select("id", "packed", F.explode("parts").alias("part")).join(F.broadcast(blocks), "part").select(
        "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), F.pmod(F.xxhash64("id"), F.lit(crowds)).cast("int").alias("crowd"), "id", "packed")

    def compare(there: pa.Table, here: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not there.num_rows or not here.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        unpack = lambda t: (t.column("id").to_numpy(), _matrix(t.column("packed"), size))
        return pa.table(list(map(pa.array, search_block(unpack(here), unpack(there), k))), names=names)

    keys = ["part", "block", "crowd"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
