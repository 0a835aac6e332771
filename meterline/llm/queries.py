"""The operators over whole tables of a corpus folder: documents, pages, embeddings, labels and benchmark.

Each function takes (spark, folder) and returns one row per input row. Long
results such as texts are reported as digests; the operators return them whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import decontamination, language, mixing, near_duplicates, near_vectors, page_text, passages, personal_data, quality, sharding
from meterline.session import prepare

#: Shards that a corpus is dealt into.
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def text_digests(rows: DataFrame, key: str, order: list[str], line: str) -> DataFrame:
    """Per key (a long), sha256 of its lines in order, joined by newlines. Texts are streamed, never held whole."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for k, text in zip(batch[key].to_pylist(), batch[line].to_pylist()):
                if k != current:
                    if current is not None:
                        done.append((current, state.hexdigest()))
                    current, state = k, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(text.encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], [key, "sha256"])
        if current is not None:
            yield pa.record_batch([pa.array([current]), pa.array([state.hexdigest()])], [key, "sha256"])

    dealt = rows.select(key, *order, line).repartition(key).sortWithinPartitions(key, *order)
    return dealt.select(key, line).mapInArrow(digests, f"{key} long, sha256 string")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies each embedding has, and the group it belongs to."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.extracted(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the labels is held out to measure accuracy."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    profiles = language.learned_profiles(docs.where("not held_out"))
    return language.identified(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, and a digest of the rest."""
    docs = passages.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", digest(F.col("kept_text")).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources takes from each document."""
    docs = mixing.sized(_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text")
    return mixing.mixed(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat a benchmark item, and which items."""
    docs = decontamination.benchmark_hits(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    docs = docs.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), digest(F.array_join("items", ",")).alias("items_sha256"))
    return docs.withColumn("contaminated", F.col("n_hit") > 0)


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_data.personal_data(_table(spark, folder, "documents"))
    counts = (F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.FIXED)
    return found.select("doc_id", *counts, digest(personal_data.listed(F.col("base"))).alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is unfit for training, and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.classified(docs, _table(spark, folder, "labels"))
    return scored.select("doc_id", "unfit", (F.col("unfit") < 0.5).alias("kept"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and the place in it of every document."""
    rows = sharding.measured(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    placed = sharding.sharded(rows, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
