"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, folder) and returns documents; its result is
written before the next one starts, so a failed stage restarts from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import decontamination, mixing, near_duplicates, quality, sharding
from meterline.llm.queries import SHARDS
from meterline.llm.tables import BROADCAST_ROWS, saved
from meterline.session import prepare


def keep_fit(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier finds unfit for training."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.classified(docs, labels).where("unfit < 0.5").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of its rows if it is repeated."""
    copies = saved(near_duplicates.near_duplicates(docs).where("not kept").select("doc_id"), "near-copies")
    if copies.count() <= BROADCAST_ROWS:
        copies = F.broadcast(copies)
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = saved(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.benchmark_hits(docs, benchmark).where(F.size("hits") == 0).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often as its weight asks; repeated documents become repeated rows."""
    taken = mixing.mixed(mixing.sized(docs)).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard and slot of every row, with shards of equal weight."""
    return sharding.sharded(sharding.measured(docs), SHARDS).select(*docs.columns, "shard", "slot")


STAGES = [
    ("quality", keep_fit),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = prepare(spark).read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
