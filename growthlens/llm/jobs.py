"""Ready-made jobs ``(spark, data_dir) -> DataFrame`` over whole tables of training data."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm import duplicates, language, leaks, mixing, neighbours, pages, quality, substrings, tokens, toxicity, warc
from growthlens.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(key: str, folds: int) -> Column:
    """Fold of a row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four of five folds; ``held_out`` marks the fifth."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train_languages(docs.where(_fold("doc_id", 5) != 0))
    found = language.identify_languages(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item, and the items they come from."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = leaks.benchmark_overlaps(docs, _read(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match", "longest_at",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = pages.extract_pages(_read(spark, data_dir, "pages").select("page_id", "url", "html"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds; ``held_out`` marks the rest."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    labels = _read(spark, data_dir, "labels").where(_fold("doc_id", 4) != 2)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels), keep=["doc_id"])
    return scored.select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
        F.col("toxic").cast("int").alias("predicted"), F.size("offending").alias("n_offending"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150 % of all documents, with sources weighted 3, 1, 2 in turn, takes of each document."""
    mixed = mixing.mix_sources(_read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document as token ids and read back where each lies, how long it is and its checksum."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    written = tokens.write_token_files(_read(spark, data_dir, "documents"), f"{folder}/{tokens.TOKENIZER}")
    return tokens.read_token_files(written)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page as a WARC record, give each record its own gzip member, and read them all back."""
    written = warc.write_archives(_read(spark, data_dir, "pages"))
    return warc.read_archives(warc.normalise_archives(written), payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    rows = _read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where(F.col("vec_id") % 20 == 0))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies that each document belongs to; ``keep`` marks the one document to keep of each group."""
    found = duplicates.near_duplicates(_read(spark, data_dir, "documents"))
    return found.withColumn("keep", F.col("doc_id") == F.col("group_id"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that also occur elsewhere."""
    found = substrings.remove_repeats(_read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document's text and whether it is worth keeping, by rules that vote."""
    return quality.judge_quality(_read(spark, data_dir, "documents")).drop("votes")
