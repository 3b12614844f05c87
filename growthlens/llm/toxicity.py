"""Toxicity by multiple-instance learning.

Only whole documents are labelled, yet a few sentences make a document toxic.
Each sentence gets a score from the letter sequences in its words; noisy-or
combines the sentence scores into the document's: it is toxic unless every
sentence is harmless. Training fits the sentence model through that formula, so
the sentence scores then point to the offending sentences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.frames import add_columns, release_memory, slices, text_bytes
from growthlens.llm.words import folded_text, gram_buckets

GRAMS = (4, 5)
BITS = 21
SAMPLE = 12000
FEATURES = 3000
SLICE_BYTES = 1 << 20
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


@dataclass
class ToxicityModel:
    """Weight of each feature bucket and the bias of every sentence."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _instances(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each sentence, and the index of each text's first sentence.

    A sentence ends with a run of the characters .!? or a line break; an empty text has none.
    """
    begins = np.zeros(len(data) + 1, bool)
    ends = _ENDS[data]
    begins[1:-1] = ends[:-1] & ~ends[1:]
    begins[offsets] = True
    starts = np.flatnonzero(begins[:-1])
    return starts, np.searchsorted(starts, offsets)


def _features(data: np.ndarray, offsets: np.ndarray):
    """Byte position and bucket of every letter sequence within a word."""
    folded, goes_on = folded_text(data, offsets)
    for n in GRAMS:
        whole = folded != 0
        for k in range(1, n):
            left = max(0, len(data) - k)
            whole[:left] &= goes_on[k : len(data)]
            whole[left:] = False
        at = np.flatnonzero(whole)
        yield at, gram_buckets(folded, n, BITS)[at]


def _document_counts(train: DataFrame) -> DataFrame:
    """For each feature bucket, the toxic and the harmless documents that hold it."""

    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            toxic = np.array(batch.column("toxic").to_pylist()) == 1
            total = np.zeros((2, 1 << BITS), np.int32)
            for k in range(len(toxic)):
                own = data[offsets[k] : offsets[k + 1]]
                for _, found in _features(own, np.array([0, len(own)])):
                    total[int(toxic[k]), np.unique(found)] += 1
            used = np.flatnonzero(total.any(0))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (used, total[1, used], total[0, used])], names=["bucket", "toxic", "harmless"])
            del total
        release_memory()

    made = train.mapInArrow(run, "bucket bigint, toxic bigint, harmless bigint")
    return made.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))


def train_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
                   sample: int = SAMPLE, features: int = FEATURES) -> ToxicityModel:
    """Learn from ``sample`` labelled documents at most, chosen by a hash of ``key``.

    ``labels`` has ``key`` and ``label`` (1 toxic, 0 harmless; other rows are
    ignored). Being bounded, the sampled labels are broadcast to the documents,
    and the driver receives the ``features`` most telling letter sequences by sentence.
    """
    usable = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).where("key is not null and toxic in (0, 1)")
    chosen = usable.orderBy(F.xxhash64("key"), "key").limit(sample)
    train = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null").join(F.broadcast(chosen), "key").select("text", "toxic")
    sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    toxic, harmless = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not harmless:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -20.0 if not toxic else 20.0)
    lead = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("harmless") + 0.5) / (harmless + 1.0))
    told = _document_counts(train).where("toxic >= 2").orderBy(F.desc(lead * F.sqrt("toxic")), "bucket").limit(features)
    buckets = np.sort(np.array([r["bucket"] for r in told.collect()], np.int64))

    def instances(batch: pa.RecordBatch) -> list:
        data, offsets = text_bytes(batch.column("text"))
        found, counts = [], []
        for k in range(batch.num_rows):
            own = data[offsets[k] : offsets[k + 1]]
            bounds = np.array([0, len(own)])
            starts, _ = _instances(own, bounds)
            pairs = []
            for at, bucket in _features(own, bounds):
                place = np.minimum(np.searchsorted(buckets, bucket), len(buckets) - 1)
                hit = buckets[place] == bucket
                pairs.append((np.searchsorted(starts, at[hit], "right") - 1) * len(buckets) + place[hit])
            found.append(np.unique(np.concatenate(pairs)).tolist())
            counts.append(len(starts))
        return [pa.array(found, pa.list_(pa.int64())), pa.array(counts, pa.int64())]

    rows = add_columns(train, "found array<bigint>, sentences bigint", instances, ["toxic"]).toPandas() if len(buckets) else None
    if rows is None or rows.empty:
        return ToxicityModel(buckets, np.zeros(len(buckets)), -20.0)
    weights, bias = fit_noisy_or(rows["found"].tolist(), rows["sentences"].to_numpy(), rows["toxic"].to_numpy(), len(buckets))
    del rows
    release_memory()
    return ToxicityModel(buckets, weights, bias)


def fit_noisy_or(found: list, sentences: np.ndarray, toxic: np.ndarray, width: int, rounds: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Sentence weights and bias that make the noisy-or of each document's sentences fit its label.

    ``found`` lists, for each document, ``sentence * width + feature`` of what its sentences hold.
    """
    first = np.cumsum(sentences) - sentences
    flat = np.concatenate([np.asarray(f, np.int64) + a * width for f, a in zip(found, first, strict=True)])
    instance, feature = flat // width, flat % width
    used, instance = np.unique(instance, return_inverse=True)
    owner = np.searchsorted(first, used, "right") - 1
    plain = sentences - np.bincount(owner, minlength=len(sentences))
    theta, bias = np.zeros(width), -6.0
    moment, square = np.zeros(width + 1), np.zeros(width + 1)
    for t in range(1, rounds + 1):
        z = bias + np.bincount(instance, theta[feature], len(used))
        safe = np.logaddexp(0, z)
        none = np.bincount(owner, safe, len(sentences)) + plain * np.logaddexp(0, bias)
        pull = np.where(toxic == 1, np.exp(-none) / np.maximum(1e-9, -np.expm1(-none)), -1.0)
        p, rest = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-bias))
        step = pull[owner] * p
        gradient = np.append(np.bincount(feature, step[instance], width), step.sum() + (pull * plain).sum() * rest) / len(sentences)
        gradient[:-1] -= penalty * theta
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.1 * (moment / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
        theta, bias = theta + move[:-1], float(np.clip(bias + move[-1], -20, 20))
    return theta, bias


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), ``toxic`` and ``offending``.

    ``toxic`` says whether the score reaches ``threshold``; ``offending`` lists
    the sentences whose own score does, as (text, score). Null and empty texts
    have no sentence and score 0. Equal texts get equal scores.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        model = sent.value
        table = np.zeros(1 << BITS, np.int32)
        table[model.buckets] = np.arange(1, len(model.buckets) + 1)
        data, offsets = text_bytes(batch.column(text))
        score, guilty = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
        for a, b in slices(offsets, SLICE_BYTES):
            part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            if not len(part):
                continue
            starts, first = _instances(part, bounds)
            pairs = []
            for at, bucket in _features(part, bounds):
                place = table[bucket]
                hit = np.flatnonzero(place)
                pairs.append((np.searchsorted(starts, at[hit], "right") - 1) * (len(model.buckets) + 1) + place[hit])
            pairs = np.unique(np.concatenate(pairs))
            z = model.bias + np.bincount(pairs // (len(model.buckets) + 1), model.weights[pairs % (len(model.buckets) + 1) - 1] if len(pairs) else None, len(starts))
            total = np.concatenate(([0.0], np.cumsum(np.logaddexp(0, z))))
            score[a:b] = -np.expm1(-np.maximum(0, total[first[1:]] - total[first[:-1]]))
            ends = np.append(starts[1:], len(part))
            for s in np.flatnonzero(z >= np.log(threshold / (1 - threshold))):
                row = int(np.searchsorted(first, s, "right") - 1)
                guilty[a + row].append({"text": part[starts[s] : ends[s]].tobytes().decode("utf-8", "replace").strip(), "score": float(1 / (1 + np.exp(-z[s])))})
        kind = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))
        return [pa.array(score), pa.array(score >= threshold), pa.array(guilty, kind)]

    return add_columns(docs, "toxicity double, toxic boolean, offending array<struct<text: string, score: double>>", compute, keep)
