"""Deal documents into shards of equal weight: vector bin packing over bytes, words and rows.

Documents with equal texts form a group. Small groups are bundled by the hash
of their text into a fixed number of bundles; a group too heavy for that is
split by doc_id into pieces. So the packing itself sees a bounded number of
items, whatever the corpus: each, heaviest first, goes to the shard where the
dot product of its weights with the shard's residual capacity is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.tables import saved

WEIGHTS = ("bytes", "words", "rows")
#: Bundles per shard, and the part of a shard that one group may fill before it is split.
BUNDLES, LARGEST = 256, 0.25
#: Bytes that a stored document takes beside its text.
OVERHEAD = 16


def measured(docs: DataFrame) -> DataFrame:
    """Add size (UTF-8 bytes plus OVERHEAD), words, and text_crc32 and text_key, which equal texts share.

    A null text counts as empty. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({
        "size": F.octet_length(text).cast("long") + OVERHEAD,
        "words": F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
        "text_crc32": F.crc32(text),
        "text_key": F.xxhash64(text),
    })


def sharded(rows: DataFrame, shards: int) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (0, 1, ... within each shard) to measured rows.

    Shards are close to equal in bytes, words and rows. Equal texts share a
    shard unless they weigh more than a small part of one. The result depends
    on the rows alone; repeated rows are dealt like others, ties in doc_id may
    swap slots. No rows give no rows. Columns named shard or slot are replaced.
    """
    weights = {"bytes": F.sum("size"), "words": F.sum("words"), "rows": F.count("*")}
    rows = saved(rows.drop("shard", "slot"), "measured")
    totals = rows.agg(*(x.alias(k) for k, x in weights.items())).first()
    bundles = shards * BUNDLES
    limits = {k: max(1.0, (totals[k] or 0) * LARGEST / shards) for k in WEIGHTS}

    # At most shards / LARGEST groups exceed each of the three limits, so this table is small enough to broadcast.
    over = F.greatest(*(F.col(f"_{k}") / limits[k] for k in WEIGHTS))
    groups = rows.groupBy("text_key").agg(*(x.alias(f"_{k}") for k, x in weights.items()), F.count("*").alias("_n"))
    heavy = groups.where((over > 1) & (F.col("_n") > 1)).select(F.col("text_key").alias("_key"), F.ceil(over).cast("long").alias("_pieces"))
    split = rows.join(F.broadcast(heavy), F.col("text_key") == F.col("_key"), "left")
    piece = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), "_pieces")
    split = split.withColumn("_bundle", F.coalesce(piece, F.pmod("text_key", F.lit(bundles))))

    items = split.groupBy("_key", "_bundle").agg(*(x.alias(k) for k, x in weights.items())).orderBy("_key", "_bundle").collect()
    chosen = packed(np.array([[item[k] for k in WEIGHTS] for item in items], float).reshape(-1, len(WEIGHTS)), shards)
    filled, plan = [0] * shards, []
    for item, shard in zip(items, chosen.tolist()):
        plan.append((item["_key"], item["_bundle"], shard, filled[shard]))
        filled[shard] += item["rows"]
    plan = rows.sparkSession.createDataFrame(plan, "_k long, _b long, _shard int, _first long")
    placed = split.join(F.broadcast(plan), F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_bundle") == F.col("_b")))
    inside = F.row_number().over(Window.partitionBy("_shard", "_first").orderBy("doc_id", "text_key"))
    return placed.withColumns({"shard": F.col("_shard"), "slot": F.col("_first") + inside - 1}).drop("_key", "_pieces", "_bundle", "_k", "_b", "_shard", "_first")


def packed(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item (a row of weights), the heaviest placed first."""
    shares = items / np.maximum(items.sum(axis=0), 1) * shards
    room = np.ones((shards, items.shape[1]))
    chosen = np.zeros(len(items), int)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        chosen[i] = shard = int(np.argmax(room @ shares[i]))
        room[shard] -= shares[i]
    return chosen
