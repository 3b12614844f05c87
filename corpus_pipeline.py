"""From raw documents to training files: filter, deduplicate, decontaminate, mix and tokenise.

``STAGES`` lists the stages in order. Each takes the documents that the stage
before kept and returns those it keeps, with the same columns; the last one
writes the token files and returns where each document lies in them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm import duplicates, leaks, mixing, tokens, toxicity
from growthlens.llm.frames import saved
from growthlens.sources.tables import table_path


def under_private_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with numbered column names, which no operator's own columns can meet, and what each column is called there."""
    names = {c: f"column_{k}" for k, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold; one label in four is left for measuring.

    Null and empty texts are not toxic. Equal texts share their fate, and a table without labels of both kinds keeps or loses all.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    model = toxicity.train_toxicity(docs.select("doc_id", "text"), labels)
    rows, names = under_private_names(docs)
    return toxicity.score_toxicity(rows, model, text=names["text"]).where("not toxic").select(*names.values()).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id.

    Null texts are no copies of each other. Of rows that share an id any one stays; rows without an id all do.
    """
    ids = docs.select("doc_id", "text")
    # Both lists are written first, so that their size is known before the documents are joined.
    extra = saved(duplicates.near_duplicates(ids).where("doc_id <> group_id").select("doc_id").distinct(), "near-copies")
    shared = saved(ids.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared-ids")
    kept = docs.join(extra, "doc_id", "left_anti")
    once = kept.join(shared, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(shared, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a benchmark item. Null and empty texts repeat none."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    rows, names = under_private_names(docs)
    return leaks.benchmark_overlaps(rows, items, text=names["text"]).where("n_hit = 0").select(*names.values()).toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources come near their target weights. Texts without a word are left out."""
    return mixing.take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix, and the place, size and checksum of each document in them. Null texts are empty."""
    return tokens.read_token_files(tokens.write_token_files(docs, f"{os.environ['TOKENIZER_DIR']}/{tokens.TOKENIZER}"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again by the next."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
