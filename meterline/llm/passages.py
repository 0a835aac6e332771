"""Exact substring deduplication: passages of 50 words that an earlier document also holds.

1. Every window of 50 words names one of its 16-word phrases, chosen by hash, so
   equal windows name the same phrase. Phrases that several documents name recur.
2. Documents are dealt into shards. Each shard compiles the recurring phrases
   of its documents into an Aho-Corasick automaton and streams the documents
   through it, which locates every occurrence.
3. Only windows that name a located phrase can recur. The first document of
   each is found by its hash, and in all later ones its words are removed.

Documents with equal texts are represented by the first one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import BROADCAST_ROWS, saved
from meterline.llm.words import as_bytes, mixed, window_hashes, word_hashes

WINDOW, PHRASE = 50, 16
#: UTF-8 bytes of text that one automaton serves.
SHARD_BYTES = 16_000_000
#: Code points below the surrogates; a phrase is spelt with one for each word.
ALPHABET = 0xD7FF
#: Low bits of a phrase's hash that give way to its place in the text.
PLACES = np.uint64(2**32 - 1)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from docs (doc_id, text) every word in a 50-word window that starts in a document with a smaller doc_id too.

    Adds n_words, n_removed and kept_text (the words kept, joined by one space)
    to docs; columns of these names are replaced. Words lie between white space
    and are compared as they are. Windows are judged on the input. Null texts
    have no words; repeats within one document stay, as do those among rows that
    share a doc_id.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    texts = docs.select("doc_id", "text").where(F.octet_length("text") >= 2 * WINDOW - 1)
    same = [F.xxhash64("text").alias("key"), F.xxhash64(F.lit(1), "text").alias("key2"), F.octet_length("text").alias("size")]
    keys = saved(texts.select("doc_id", *same), "text-keys")
    first = keys.groupBy("key", "key2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = saved(keys.join(first, ["key", "key2"]).where("doc_id > first").select("doc_id").distinct(), "copies")
    texts = texts.join(_narrow(copies), "doc_id", "left_anti")

    shards = 1 + (keys.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    named = texts.mapInArrow(_phrases, "phrase binary, doc_id long")
    recurring = named.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.collect_set(shard).alias("shards"))
    phrases = saved(recurring.where("low < high").select("phrase", F.explode("shards").alias("shard")), "phrases")

    parts = phrases.select("shard", "phrase", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    parts = parts.unionByName(texts.select(shard.alias("shard"), F.lit(None).cast("binary").alias("phrase"), "doc_id", "text"))
    streams = parts.repartition("shard").sortWithinPartitions("shard", F.col("doc_id").isNotNull())
    windows = saved(streams.mapInArrow(_located, "hash long, hash2 int, doc_id long, at int"), "windows")
    firsts = windows.groupBy("hash", "hash2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = windows.join(firsts, ["hash", "hash2"]).where("doc_id > first").select("doc_id", "at")
    runs = later.repartition("doc_id").sortWithinPartitions("doc_id", "at").mapInArrow(_runs, "doc_id long, start int, end int")
    runs = runs.unionByName(copies.select("doc_id", F.lit(0).alias("start"), F.lit(2**31 - 1).alias("end")))
    removed = saved(runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_removed")), "removed")

    out = docs.join(_narrow(removed, F.sum(F.size("_removed"))), "doc_id", "left")
    out = out.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "kept_text": F.lit("").cast("string")})
    return out.mapInArrow(_kept, out.schema).drop("_removed")


def _narrow(rows: DataFrame, size: Column | None = None) -> DataFrame:
    """Rows marked to be broadcast if they are few; `size` counts what takes up space."""
    return F.broadcast(rows) if (rows.agg(F.count("*") if size is None else size).first()[0] or 0) <= BROADCAST_ROWS else rows


def _spelt(words: np.ndarray) -> np.ndarray:
    """One 16-bit code point for each word."""
    return (words % np.uint64(ALPHABET)).astype(np.uint16)


def _chosen(words: np.ndarray) -> np.ndarray:
    """For every window of words, where the phrase it names starts."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64)
    grams = window_hashes(_spelt(words).astype(np.uint64), PHRASE)
    least = (grams & ~PLACES) | np.arange(len(grams), dtype=np.uint64)  # the leftmost of equal ones
    width, wanted = 1, WINDOW - PHRASE + 1
    while width < wanted:  # minima over runs of `width` phrases
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & PLACES).astype(np.int64)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        phrases, sizes = [], []
        for i in range(batch.num_rows):
            words = word_hashes(as_bytes(batch["text"], i))
            starts = np.unique(_chosen(words))
            sizes.append(len(starts))
            if len(starts):
                phrases.append(sliding_window_view(_spelt(words), PHRASE)[starts])
        if phrases:
            flat = pa.py_buffer(np.concatenate(phrases).tobytes())
            column = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * PHRASE), sum(sizes), [None, flat]).cast(pa.binary())
            yield pa.record_batch([column, pa.array(np.repeat(np.asarray(batch["doc_id"]), sizes))], ["phrase", "doc_id"])


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows whose phrase the shard's automaton finds; a shard's phrases come before its texts."""
    current, automaton, ready = None, None, False
    for batch in batches:
        shards, phrases, ids = (batch[c].to_pylist() for c in ("shard", "phrase", "doc_id"))
        found = []
        for i in range(batch.num_rows):
            if shards[i] != current:
                current, automaton, ready = shards[i], ahocorasick.Automaton(ahocorasick.STORE_LENGTH), False
            if ids[i] is None:
                automaton.add_word(phrases[i].decode("utf-16-le"))
                continue
            if not ready:
                automaton.make_automaton()
                ready = True
            words = word_hashes(as_bytes(batch["text"], i))
            if len(words) < WINDOW or not len(automaton):
                continue
            ends = [end for end, _ in automaton.iter(_spelt(words).tobytes().decode("utf-16-le"))]
            located = np.zeros(len(words), bool)
            located[np.array(ends, np.int64) - PHRASE + 1] = True
            at = np.flatnonzero(located[_chosen(words)])
            if len(at):
                hashes = window_hashes(words, WINDOW)[at]
                other = window_hashes(mixed(words), WINDOW)[at] >> np.uint64(33)
                found.append((hashes.view(np.int64), other.astype(np.int32), np.full(len(at), ids[i]), at.astype(np.int32)))
        if found:
            yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)], ["hash", "hash2", "doc_id", "at"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words covered by runs of consecutive windows."""
    for batch in batches:
        ids, at = np.asarray(batch["doc_id"]), np.asarray(batch["at"])
        new = np.flatnonzero((ids[1:] != ids[:-1]) | (at[1:] > at[:-1] + 1)) + 1
        starts = np.concatenate([[0], new])[: len(ids)]
        ends = np.concatenate([new, [len(ids)]])[: len(starts)] - 1
        yield pa.record_batch([pa.array(ids[starts]), pa.array(at[starts]), pa.array(at[ends] + np.int32(WINDOW))], ["doc_id", "start", "end"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, texts = [], [], []
        for text, runs in zip(batch["text"], batch["_removed"]):
            words = (text.as_py() or "").encode().split()
            kept = np.ones(len(words), bool)
            if len(words) >= WINDOW:
                for run in runs.as_py() or ():
                    kept[run["start"] : run["end"]] = False
            counts.append(len(words))
            removed.append(len(words) - int(kept.sum()))
            texts.append(b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)]).decode())
        new = {"n_words": counts, "n_removed": removed, "kept_text": texts}
        yield pa.record_batch([pa.array(new[f.name], f.type) if f.name in new else batch[f.name] for f in batch.schema], schema=batch.schema)
