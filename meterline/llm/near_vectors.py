"""Near-duplicate embeddings by random projections.

Each pass deals the vectors into buckets by the sides of random hyperplanes on
which they lie, and compares all vectors of a bucket, however many there are.
Vectors at a small angle rarely lie on different sides, so some pass puts them
into one bucket. Links are verified by their exact cosine and united across passes.

A crowded bucket is cut into blocks, and each pair of blocks is compared on its
own. Links found by several passes count once without listing the pairs: every
vector carries its bucket in each pass, so it is known which pairs an earlier
pass has compared. A pair of blocks returns one count per vector and a spanning
forest, never the pairs of a dense group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.graph import components, forest
from meterline.llm.tables import saved

#: Vectors of a bucket that are compared with as many others at a time.
BLOCK = 8192
#: Rows and columns of the matrices of cosines.
TILE = 1024
#: Longest prefix that names a bucket.
MOST_BITS = 20
#: Chance that no pass compares a pair exactly at the threshold.
MISSED = 0.001
#: More than the error of a cosine in single precision.
ROUNDING = 1e-4


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link the rows of vectors (vec_id, embedding) whose cosine, in double precision, is at least `cosine`.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept (whether the vector is that one).
    Vectors that are null, zero or hold a null or non-finite number link with
    nothing; vectors of different lengths never link. Equal vectors are
    compared once and count as linked with each other. The number of passes
    follows from the length of the buckets' prefixes, to keep the recall however
    crowded some directions are.
    """
    ids = vectors.select("vec_id", "embedding")
    double = "double" in ids.schema["embedding"].dataType.simpleString()
    kind = np.float64 if double else np.float32
    packed = saved(ids.mapInArrow(lambda batches: _packed(batches, kind), "vec_id long, v binary"), "vectors")
    distinct = packed.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = saved(distinct, "distinct-vectors")
    prefix = prefix_for(distinct, kind, cosine)
    passes = passes_for(prefix, cosine)

    keyed = distinct.mapInArrow(lambda batches: _keyed(batches, kind, prefix, passes), "v binary, id long, copies long, keys array<long>")
    keyed = saved(keyed, "keyed-vectors")
    buckets = keyed.select(F.posexplode("keys").alias("pass", "key")).groupBy("pass", "key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    crowded = saved(buckets.where("blocks > 1"), "crowded-buckets")

    rows = keyed.select("*", F.posexplode("keys").alias("pass", "key")).join(F.broadcast(crowded), ["pass", "key"], "left")
    blocks = F.coalesce("blocks", F.lit(1))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    rows = rows.select("v", "id", "copies", "keys", "pass", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    pairs = rows.groupBy("pass", "key", "low", "high")
    found = saved(pairs.applyInArrow(lambda table: _compared(table, kind, cosine), "id long, n long, linked long"), "vector-links")

    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    roots = components(found.where("linked is not null").select(F.col("id").alias("a"), F.col("linked").alias("b")))
    per_vector = distinct.join(counts, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
    per_vector = per_vector.select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = packed.join(per_vector, "v", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def prefix_for(distinct: DataFrame, kind: type, cosine: float) -> int:
    """Bits a bucket that make all passes cheapest, by the sizes of the buckets in the first pass.

    Vectors that point in similar directions share many bits. Then longer
    prefixes need more passes but hardly give smaller buckets.
    """
    keyed = distinct.mapInArrow(lambda batches: _keyed(batches, kind, MOST_BITS, 1), "v binary, id long, copies long, keys array<long>")
    full = keyed.groupBy(F.col("keys")[0].alias("key")).agg(F.count("*").alias("n"))
    prefixes = full.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(MOST_BITS))))
    buckets = prefixes.groupBy("bits", F.expr("key & (shiftleft(1L, bits) - 1)").alias("key")).agg(F.sum("n").cast("double").alias("n"))
    # handing a vector to a task takes about as long as comparing it with half a block
    work = buckets.groupBy("bits").agg(F.sum(F.col("n") * (F.col("n") + BLOCK)).alias("work")).collect()
    return min(((r.work * passes_for(r.bits, cosine), r.bits) for r in work), default=(0, 0))[1]


def passes_for(prefix: int, cosine: float) -> int:
    """Passes after which a pair at the threshold has shared a bucket with probability 1 - MISSED."""
    together = (1 - math.acos(cosine) / math.pi) ** prefix
    return 1 if together == 1 else math.ceil(math.log(MISSED) / math.log(1 - together))


def _packed(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[pa.RecordBatch]:
    """The numbers of each usable vector as bytes; null for the others."""
    for batch in batches:
        out = []
        for value in batch["embedding"]:
            v = np.array([np.nan]) if value.as_py() is None else value.values.to_numpy(zero_copy_only=False).astype(kind)
            out.append(v.tobytes() if len(v) and np.isfinite(v).all() and v.any() else None)
        yield pa.record_batch([batch["vec_id"], pa.array(out, pa.binary())], ["vec_id", "v"])


def _units(values: list[bytes], kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 in double precision, padded with zeros, and their sizes."""
    sizes = np.array([len(v) for v in values], np.int64)
    width = int(sizes.max(initial=0))
    x = np.frombuffer(b"".join(v.ljust(width, b"\0") for v in values), kind).reshape(len(values), -1).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True)), sizes


def _keyed(batches: Iterator[pa.RecordBatch], kind: type, prefix: int, passes: int) -> Iterator[pa.RecordBatch]:
    """Add the bucket of each vector in every pass."""
    weights = np.int64(1) << np.arange(prefix, dtype=np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        x, _ = _units(batch["v"].to_pylist(), kind)
        keys = np.zeros((len(x), passes), np.int64)
        for k in range(passes if prefix else 0):
            planes = np.random.default_rng([k, 11]).standard_normal((x.shape[1], prefix))
            keys[:, k] = ((x @ planes) > 0) @ weights
        yield pa.record_batch([batch["v"], batch["id"], batch["copies"], pa.array(list(keys), pa.list_(pa.int64()))], ["v", "id", "copies", "keys"])


def _compared(table: pa.Table, kind: type, cosine: float) -> pa.Table:
    """Links between two blocks of a bucket, or within one."""
    table = table.sort_by("block")
    turn, low, high = (table[c][0].as_py() for c in ("pass", "low", "high"))
    block, copies, ids = (table[c].to_numpy() for c in ("block", "copies", "id"))
    x, sizes = _units(table["v"].to_pylist(), kind)
    rough = x.astype(np.float32)
    keys = np.stack(table["keys"].to_numpy())
    total = len(ids)
    border = int(np.searchsorted(block, high)) if low < high else 0
    n, label, tree = np.zeros(total, np.int64), np.arange(total), np.zeros((0, 2), np.int64)
    for top in range(border, total, TILE):
        for left in range(0, border or min(top + TILE, total), TILE):
            right = min(left + TILE, border or total)
            near = rough[top : top + TILE] @ rough[left:right].T
            i, j = np.nonzero(near >= cosine - ROUNDING)
            sure = near[i, j] >= cosine + ROUNDING
            i, j = i + top, j + left
            new = (j < i) & (sizes[i] == sizes[j])
            i, j, sure = i[new], j[new], sure[new]
            for k in range(turn):  # drop the pairs that an earlier pass has compared
                if not len(i):
                    break
                new = keys[i, k] != keys[j, k]
                i, j, sure = i[new], j[new], sure[new]
            unsure = np.flatnonzero(~sure)
            for some in np.split(unsure, range(TILE, len(unsure), TILE)):
                sure[some] = np.einsum("ij,ij->i", x[i[some]], x[j[some]]) >= cosine
            i, j = i[sure], j[sure]
            n += np.bincount(i, copies[j], total).astype(np.int64) + np.bincount(j, copies[i], total).astype(np.int64)
            apart = label[i] != label[j]
            if apart.any():
                tree = forest(np.concatenate([tree[:, 0], i[apart]]), np.concatenate([tree[:, 1], j[apart]]), total)
                label[tree[:, 0]] = tree[:, 1]
    some = np.flatnonzero(n)
    return pa.table({
        "id": np.concatenate([ids[some], ids[tree[:, 0]]]),
        "n": np.concatenate([n[some], np.zeros(len(tree), np.int64)]),
        "linked": pa.array(np.concatenate([np.zeros(len(some), np.int64), ids[tree[:, 1]]]), mask=np.arange(len(some) + len(tree)) < len(some)),
    })
