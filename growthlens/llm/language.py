"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1 bits. One binary n-gram classifier
per bit tells the languages with +1 from those with -1; a text gets the language
whose codeword loses least against the classifiers' margins, each bit weighted
by how well its classifier does. Close runners-up are flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.frames import add_columns, slices, text_bytes
from growthlens.llm.words import folded_text, gram_buckets

GRAMS = (1, 2, 3, 4)
BITS = 16
SAMPLE = 8000
SLICE_BYTES = 1 << 20
AMBIGUOUS_BELOW = 0.8
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``codes`` (languages x bits), n-gram weights (buckets x bits), and scale and importance of each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    importance: np.ndarray


def codewords(n: int) -> np.ndarray:
    """Distinct codewords for ``n`` languages: every two-way split up to 5 languages, else seeded random splits."""
    if n < 2:
        return np.zeros((n, 0), np.float32)
    if n <= 5:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest], np.float32).T
    bits, draw = 10 * int(np.ceil(np.log2(n))), np.random.default_rng(n)
    columns: list[np.ndarray] = []
    while len(columns) < bits or len(np.unique(np.stack(columns, 1), axis=0)) < n:
        column = draw.permutation(np.where(np.arange(n) < n // 2, 1.0, -1.0))
        columns.append(column)
    return np.stack(columns, 1).astype(np.float32)


def margins(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean n-gram weight of each text for each bit."""
    out = np.zeros((len(offsets) - 1, weights.shape[1]), np.float64)
    for a, b in slices(offsets, SLICE_BYTES):
        size = np.diff(offsets[a : b + 1])
        full = np.flatnonzero(size)
        if not len(full):
            continue
        part = data[offsets[a] : offsets[b]]
        starts = (offsets[a:b] - offsets[a])[full]
        folded, _ = folded_text(part, offsets[a : b + 1] - offsets[a])
        rows = a + full
        for n in GRAMS:
            out[rows] += np.add.reduceat(weights[gram_buckets(folded, n, BITS)], starts, axis=0, dtype=np.float64)
        out[rows] /= size[full, None]
    return out


def _gram_counts(train: DataFrame, text: str, lang: str) -> DataFrame:
    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(text))
            names = np.array(batch.column(lang).to_pylist(), object)
            for name in sorted(set(names)):
                total = np.zeros(1 << BITS, np.int64)
                for k in np.flatnonzero(names == name):
                    own = data[offsets[k] : offsets[k + 1]]
                    folded, _ = folded_text(own, np.array([0, len(own)]))
                    for n in GRAMS:
                        total += np.bincount(gram_buckets(folded, n, BITS), minlength=1 << BITS)
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(total[used])], names=["lang", "gram", "n"])

    return train.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = SAMPLE) -> LanguageModel:
    """Learn from about ``sample`` texts of each language, chosen by a hash of ``key``.

    Rows without a text or a language are ignored. The driver receives n-gram
    counts (2**16 per language at most) and one margin per sampled text and bit.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    codes = codewords(len(languages))
    if not codes.size:
        return LanguageModel(languages, codes, np.zeros((1 << BITS, 0), np.float32), np.ones(0), np.ones(0))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / counts[k]))])
    chosen = rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("text", "lang")

    seen = np.full((len(languages), 1 << BITS), 0.5)
    table = _gram_counts(chosen, "text", "lang").toPandas()
    seen[np.searchsorted(languages, table["lang"]), table["gram"]] += table["n"]
    seen /= seen.sum(1, keepdims=True)
    weights = np.stack([np.log(seen[c > 0].mean(0) / seen[c < 0].mean(0)) for c in codes.T], 1).astype(np.float32)

    def measure(batch: pa.RecordBatch) -> list:
        return [pa.array(margins(*text_bytes(batch.column("text")), weights).tolist(), pa.list_(pa.float64()))]

    got = add_columns(chosen, "margins array<double>", measure, ["lang"]).toPandas()
    margin = np.stack(got["margins"].to_numpy())
    right = codes[np.searchsorted(languages, got["lang"])] * margin
    scale = 4 / np.maximum(1e-6, np.median(np.abs(margin), axis=0))
    return LanguageModel(languages, codes, weights, scale, np.maximum(0.01, (right > 0).mean(0) * 2 - 1))


def decode(margin: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Probability-like score of each language from the loss of its codeword."""
    agreement = margin[:, None, :] * model.scale * model.codes[None]
    loss = (np.logaddexp(0, -agreement) * model.importance).sum(2)
    score = np.exp(loss.min(1, keepdims=True) - loss)
    return score / score.sum(1, keepdims=True)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each whole text.

    Null texts, texts without any letter and all texts of a model without
    languages give ``und`` with score 0. Equal texts get equal results.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        model = sent.value
        column = batch.column(text)
        data, offsets = text_bytes(column)
        names, best, unsure = [], np.zeros(len(column)), np.zeros(len(column), bool)
        lettered = [pa_text is not None and any(map(str.isalpha, pa_text)) for pa_text in column.to_pylist()]
        if not model.languages:
            return [pa.array([UNDETERMINED] * len(column)), pa.array(best), pa.array(unsure)]
        score = decode(margins(data, offsets, model.weights), model)
        order = np.sort(score, 1)
        top = score.argmax(1)
        for k, ok in enumerate(lettered):
            names.append(model.languages[top[k]] if ok else UNDETERMINED)
        best = np.where(lettered, order[:, -1], 0.0)
        unsure = np.array(lettered) & (order[:, -1] < AMBIGUOUS_BELOW)
        return [pa.array(names, pa.string()), pa.array(best), pa.array(unsure)]

    return add_columns(docs, "lang_pred string, score double, ambiguous boolean", compute, keep)
