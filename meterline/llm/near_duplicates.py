"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures, confirmed on full shingle sets.

A document is the set of its distinct 5-word shingles. Its signature has 28
MinHash symbols of 16 bits, cut into 7 chunks of 4. Two signatures that differ
in at most 13 symbols have, by the pigeonhole principle, a chunk with at most
one difference, so every document is filed under each chunk with each one of
its symbols left out: all pairs within that signature distance share a key.
(At a similarity of 0.75 a pair shares none with probability 0.0001.)

Copies of one set are joined first and represented by one document. Then links
are confirmed on full sets: each document against the leader it shares most
keys with, and then whatever shares a key but is still in different components.
There, keys with few documents give pairs. A key with many, as in a large group
of near copies, sends their texts to one task, which intersects all sets by
matrix products and returns a spanning forest instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.graph import components, forest
from meterline.llm.tables import join_narrow, saved
from meterline.llm.words import LOWER, as_bytes, mixed, window_hashes, word_hashes

SHINGLE = 5
CHUNKS, CHUNK = 7, 4
SYMBOLS = CHUNKS * CHUNK
#: Pairs that share a key but differ in more symbols are not compared in full: at a
#: similarity of 0.75 that happens to one pair in 100,000.
FARTHEST = 17
#: Documents of a key that are compared in pairs, and documents of a larger one that
#: a task holds; still larger ones are dealt out by pairs of such blocks.
FEW, BLOCK = 32, 2048
#: Documents compared with one copy of their leader's text.
FOLLOWERS = 512

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _rng.integers(0, 2**64, SYMBOLS, dtype=np.uint64)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group the rows of docs (doc_id, text) whose shingle sets have a Jaccard similarity of percent / 100.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links) and kept (whether the document is that one). Words lie between white
    space, with A-Z lower-cased. A text of fewer than 5 words is one shingle; a
    null or blank text has none and links with nothing. Equal texts always
    share a component. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    features = saved(docs.mapInArrow(_features, "doc_id long, n_shingles long, set_a long, set_b long, marks binary"), "features")
    same = ["n_shingles", "set_a", "set_b"]
    classes = saved(features.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "classes")
    marks = features.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id").select("doc_id", "marks")

    keys = saved(marks.mapInArrow(_keys, "key long, doc_id long"), "keys")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    buckets = saved(keys.join(shared, "key"), "buckets")

    votes = buckets.where("doc_id <> leader").groupBy("doc_id", "leader").count()
    nearest = votes.groupBy("doc_id").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("leader"))
    tried = saved(nearest.select(F.col("leader").alias("a"), F.col("doc_id").alias("b")), "leaders")
    links = saved(_confirmed(docs, tried, percent), "links")

    groups = components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("grp"))
    placed = buckets.join(groups, "doc_id", "left").withColumn("grp", F.coalesce("grp", "doc_id"))
    mixed_keys = placed.groupBy("key").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low <> high")
    rest = saved(placed.join(mixed_keys.select("key"), "key"), "mixed-keys")
    few = rest.where(F.col("n") <= FEW).join(marks, "doc_id").repartition("key").sortWithinPartitions("key")
    pairs = saved(few.mapInArrow(_close_pairs, "a long, b long").distinct().join(tried, ["a", "b"], "left_anti"), "pairs")
    links = links.unionByName(_confirmed(docs, pairs, percent)).unionByName(_intersected(docs, rest.where(F.col("n") > FEW), percent))

    roots = components(links).withColumnsRenamed({"node": "first_id", "component": "root"})
    ids = classes.join(roots, "first_id", "left").select(*same, F.coalesce("root", "first_id").alias("component_id"))
    found = features.drop("marks").join(ids, same, "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def shingles(data: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    words = word_hashes(LOWER[data])
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def signature(found: np.ndarray) -> np.ndarray:
    """16 bits of the least value under each of the hash functions."""
    least = np.full(SYMBOLS, 2**64 - 1, np.uint64)
    for part in range(0, len(found), 4096):
        values = (found[part : part + 4096, None] ^ _MASKS) * _FACTORS
        np.minimum(least, (values ^ (values >> np.uint64(32))).min(axis=0), out=least)
    return (mixed(least) >> np.uint64(48)).astype(np.uint16)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, xors, marks = [], [], [], []
        for i in range(batch.num_rows):
            found = shingles(as_bytes(batch["text"], i))
            spread = mixed(found + np.uint64(1))
            sizes.append(len(found))
            sums.append(spread.sum(dtype=np.uint64))
            xors.append(np.bitwise_xor.reduce(spread * _FACTORS[0]))
            marks.append(signature(found).tobytes())
        longs = (np.array(x, np.uint64).view(np.int64) for x in (sums, xors))
        yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), *map(pa.array, longs), pa.array(marks, pa.binary())], ["doc_id", "n_shingles", "set_a", "set_b", "marks"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key for each chunk and each symbol of it that is left out."""
    for batch in batches:
        marks = np.frombuffer(b"".join(batch["marks"].to_pylist()), np.uint16).reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
        ids = np.asarray(batch["doc_id"])
        for chunk in range(CHUNKS):
            for left_out in range(CHUNK):
                key = np.full(len(ids), chunk * CHUNK + left_out, np.uint64)
                for k in range(CHUNK):
                    if k != left_out:
                        key = (key << np.uint64(16)) ^ marks[:, chunk, k]
                yield pa.record_batch([pa.array(mixed(key).view(np.int64)), pa.array(ids)], ["key", "doc_id"])


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a < b) of rows sorted by key that share it, lie in different groups and have close signatures."""
    kept: list[pa.RecordBatch] = []  # the last key may go on in the next batch
    for batch in chain(batches, [None]):
        kept += [batch] if batch is not None else []
        if not (table := pa.Table.from_batches(kept) if kept else None):
            continue
        rows = table.combine_chunks().to_batches()[0]
        keys, ids, group = (np.asarray(rows[c]) for c in ("key", "doc_id", "grp"))
        marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint16).reshape(-1, SYMBOLS)
        whole = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
        kept = [rows.slice(whole)]
        at, lag = np.arange(whole), 1
        while len(at := at[at + lag < whole]) and len(at := at[keys[at] == keys[at + lag]]):
            x, y = at[group[at] != group[at + lag]], at[group[at] != group[at + lag]] + lag
            close = (marks[x] != marks[y]).sum(axis=1) <= FARTHEST
            a, b = ids[x[close]], ids[y[close]]
            yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            lag += 1


def _intersected(docs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all similar documents of each key (key, doc_id, n)."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cell = [F.col("key"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")]
    dealt = saved(dealt.select("doc_id", *cell), "large-keys")

    def intersect(table: pa.Table) -> pa.Table:
        column = table["text"].combine_chunks()
        sets = [shingles(as_bytes(column, k)) for k in range(table.num_rows)]
        sizes = np.array([len(x) for x in sets])
        _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(sets)), sizes), count[place] > 1
        row, place = row[shared], np.unique(place[shared], return_inverse=True)[1]
        order = np.argsort(place, kind="stable")
        row, place = row[order], place[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
            part = slice(*np.searchsorted(place, [first, first + 4096]))
            held = np.zeros((len(sets), 4096), np.float32)
            held[row[part], place[part] - first] = 1
            common += held @ held.T
        links = np.zeros((0, 2), np.int64)
        for first in range(0, len(sets), 256):  # in a dense group, all similar pairs at once would take a gigabyte
            part = common[first : first + 256]
            i, j = np.nonzero(100 * part >= percent * (sizes[first : first + 256, None] + sizes - part))
            links = forest(np.concatenate([links[:, 0], i + first]), np.concatenate([links[:, 1], j]), len(sets))
        ids = table["doc_id"].to_numpy()
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    texts = join_narrow(docs, dealt, "doc_id")
    return texts.groupBy("key", "i", "j").applyInArrow(intersect, "a long, b long")


def _confirmed(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    Rows are grouped by a, whose text is sent once for every FOLLOWERS partners.
    """
    counts = pairs.groupBy("a").agg(F.ceil(F.count("*") / FOLLOWERS).cast("int").alias("parts"))
    dealt = saved(pairs.join(counts, "a").select("a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), F.col("b").alias("doc_id")), "followers")
    leaders = saved(dealt.select("a", "part", F.col("a").alias("doc_id")).distinct(), "leading")
    texts = join_narrow(docs, dealt, "doc_id").withColumn("follows", F.lit(True))
    texts = texts.unionByName(join_narrow(docs, leaders, "doc_id").withColumn("follows", F.lit(False)))
    ordered = texts.repartition("a", "part").sortWithinPartitions("a", "part", "follows")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = None
        for batch in batches:
            a, b, follows = batch["a"].to_pylist(), batch["doc_id"].to_pylist(), batch["follows"].to_pylist()
            linked = []
            for i in range(batch.num_rows):
                found = shingles(as_bytes(batch["text"], i))
                if not follows[i]:
                    leader = found
                    continue
                both = np.concatenate([leader, found])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= percent * (len(both) - common):
                    linked.append((a[i], b[i]))
            yield pa.record_batch([pa.array([x[k] for x in linked], pa.int64()) for k in (0, 1)], ["a", "b"])

    return ordered.mapInArrow(compare, "a long, b long")
