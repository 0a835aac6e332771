"""Mix sources to target weights: a hash-random order within each source, cut where its budget ends.

Every document has a random but repeatable key. Keys are cut into equal ranges;
the words of each (source, range) are summed, the sums accumulated over the
ranges of a source, and only the range in which the budget ends is looked at
row by row. So a source with most of the corpus is never sorted in one place,
and each source needs no more than its cut point.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.tables import BROADCAST_ROWS, saved

WORD = r"[^\x20\x09-\x0D]+"
#: Rows that one range of keys holds on average, over all sources; of very many rows, as many as there are ranges.
RANGE_ROWS = 1_000


def sized(docs: DataFrame) -> DataFrame:
    """Add size, the number of words between white space (0 for null); a column of that name is replaced."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add target to one row per source (source, source_size): its share of all words by weight.

    Weights repeat over the sources in code-point order, null last. A target
    stops at `most` times the source's size; the rest is shared again by weight
    until none is above. That is min(most * size, level * weight) for the one
    level at which the targets sum to all words. With the sources in the order
    in which they reach their limit, taking any first few as limited gives a
    level that is too low or right, so the highest of these is it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*(F.lit(float(w)) for w in weights))[F.pmod(place, F.lit(len(weights)))]
    rows = sources.withColumn("_w", weight).withColumn("_cap", F.col("source_size") * float(most))
    by_limit = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    so_far = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(so_far), F.lit(0.0))
    weight_left = F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(so_far), F.lit(0.0))
    rows = rows.withColumn("_level", left / weight_left)
    target = F.least(F.col("_cap"), F.max("_level").over(everything) * F.col("_w"))
    return rows.withColumn("target", target).drop("_w", "_cap", "_level")


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 17) -> DataFrame:
    """Add source_size, target and copies to sized documents: how often the mix takes each one.

    A source's documents are taken in random order, whole, over and over until
    its words come nearest to its target; so the copies of two documents of one
    source differ by one at most, and none exceeds `most`. Equal rows get equal
    copies. A null source is a source; documents without words may get any
    number up to `most`. Columns named source_size, target or copies are replaced.
    """
    key = F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed))
    docs = docs.drop("source_size", "target", "copies").withColumn("_key", key)
    rows = docs.count()
    ranges = max(1, rows // max(RANGE_ROWS, isqrt(rows)))
    docs = docs.withColumn("_range", F.floor((F.col("_key") / 2.0**64 + 0.5) * ranges))
    narrow = saved(docs.select("source", "size", "_key", "_range"), "mix-keys")
    sums = narrow.groupBy("source", "_range").agg(F.sum("size").alias("words"))
    sources = targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    sources = saved(sources.withColumn("whole", whole).withColumn("rest", F.expr("target - whole * source_size")), "mix-sources")

    so_far = Window.partitionBy("source").orderBy("_range")
    at = _by_source(sums, sources).withColumn("before", F.sum("words").over(so_far) - F.col("words"))
    at = at.where("before <= rest and rest < before + words").select("source", F.col("_range").alias("last_range"), "before", "rest")
    middle = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("_key")) - F.col("size") / 2
    in_last = _by_source(narrow, at).where("_range = last_range").withColumn("middle", middle).where("middle <= rest")
    last_keys = in_last.groupBy("source").agg(F.max("_key").alias("last_key"))
    cuts = _by_source(_by_source(sources, at.drop("before", "rest")), last_keys)
    cuts = saved(cuts.select("source", "source_size", "target", "whole", "last_range", "last_key"), "mix-cuts")

    once_more = F.expr("_range < last_range or (_range = last_range and _key <= last_key)")
    out = _by_source(docs, F.broadcast(cuts) if cuts.count() <= BROADCAST_ROWS else cuts)
    copies = F.least(F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("int"), F.lit(most))  # documents without words fit in any rest
    return out.withColumn("copies", copies).drop("_key", "_range", "whole", "last_range", "last_key")


def _by_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Left join on source, where null equals null."""
    per_source = per_source.withColumnRenamed("source", "_source")
    return rows.join(per_source, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
