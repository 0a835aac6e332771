"""Silver: typed, validated, deduplicated trips, and the quarantine.

Bronze rows get a typed pickup time and one boolean flag per named rule (one
projection, no shuffle). Rows whose flags are all true are deduplicated on
(vendor, pickup time) and conformed to the silver schema; every other row goes
to quarantine with its flags.

Silver is partitioned by pickup day, so that new trips can be merged by
rewriting only the days that they touch. The row kept for a key is the least of
all its rows, so it doesn't matter in which order rows arrive, or how often. The
quarantine is partitioned by the feed its rows came from: the bronze table, or a
micro-batch of the stream. A partition is replaced as a whole, so either job may
be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.rules import trip_rules
from meterline.operators.quality import conform, dedupe, failing, passing, tag, with_timestamp
from meterline.plans.bronze import read_bronze
from meterline.plans.layout import Layout
from meterline.schema import BRONZE_SCHEMA, DEDUP_KEYS, DEDUP_ORDER, RULE_NAMES, SILVER_SCHEMA, SOURCE_FILE_COLUMN, TRIP_FIELDS
from meterline.session import path_exists, prepare
from meterline.sinks.tables import replace_partitions, write_quarantine

#: Partition columns of silver and quarantine, and the feed of all rows that come from the bronze table.
DAY_COLUMN, FEED_COLUMN, BRONZE_FEED = "_pickup_day", "_feed", "bronze"


@dataclass
class RefineRun:
    silver: DataFrame
    quarantine: DataFrame


def tagged_rows(bronze: DataFrame, rules: dict[str, Column] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Bronze trip fields (and ``keep`` columns) with a typed pickup time and one flag per rule."""
    typed = with_timestamp(bronze.select(*TRIP_FIELDS, *(keep or [])))
    return tag(typed, rules or trip_rules())


def split(tagged: DataFrame, names: list[str], on_unknown: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """(silver rows, quarantine rows) of tagged bronze rows."""
    clean = conform(dedupe(passing(tagged, names).select(*TRIP_FIELDS), DEDUP_KEYS, DEDUP_ORDER), SILVER_SCHEMA)
    return clean, failing(tagged, names, on_unknown)


def refine(
    spark: SparkSession,
    layout: Layout,
    rules: dict[str, Column] | None = None,
    on_unknown: str = "quarantine",
) -> RefineRun:
    """Rebuild silver and quarantine from all of bronze and all merged stream records; returns both as stored.

    Each table is written once and switched as a whole, so a run that fails on
    a rule or a row leaves it as it was.
    """
    prepare(spark)
    rules = rules or trip_rules()
    clean, bad = split(tagged_rows(all_records(spark, layout), rules, keep=[FEED_COLUMN]), list(rules), on_unknown)
    replace_partitions(clean.withColumn(DAY_COLUMN, pickup_day()), layout.silver, DAY_COLUMN)
    write_quarantine(bad, layout.quarantine, FEED_COLUMN)
    return RefineRun(read_silver(spark, layout), read_quarantine(spark, layout, rules))


def all_records(spark: SparkSession, layout: Layout, without_files: DataFrame | None = None) -> DataFrame:
    """Bronze rows and merged stream records with the feed of each, perhaps without some files (file_path)."""
    rows = read_bronze(spark, layout)
    if without_files is not None:
        rows = rows.join(without_files.select(F.col("file_path").alias(SOURCE_FILE_COLUMN)), SOURCE_FILE_COLUMN, "left_anti")
    records = rows.select(*TRIP_FIELDS, F.lit(BRONZE_FEED).alias(FEED_COLUMN))
    return records.unionByName(read_stream_records(spark, layout)) if path_exists(spark, layout.stream_records) else records


def merge(spark: SparkSession, layout: Layout, records: DataFrame, feed: str) -> list[str]:
    """Merge records (trip fields as in bronze) of a new feed into silver and quarantine; returns the days rewritten.

    A new row may replace the stored one of its key; no key ever leaves silver.
    Merging the same records again changes nothing.
    """
    prepare(spark)
    new, bad = split(tagged_rows(records).withColumn(FEED_COLUMN, F.lit(feed)), RULE_NAMES)
    new = new.withColumn(DAY_COLUMN, pickup_day())
    days = [row[0] for row in new.select(DAY_COLUMN).distinct().collect()]
    if days:
        if path_exists(spark, layout.silver):
            new = new.unionByName(stored_silver(spark, layout).where(F.col(DAY_COLUMN).isin(days)))
        merged = dedupe(new, [*DEDUP_KEYS, DAY_COLUMN], DEDUP_ORDER)
        replace_partitions(merged, layout.silver, DAY_COLUMN, clear=[])
    write_quarantine(bad, layout.quarantine, FEED_COLUMN, clear=[feed])
    return days


def pickup_day() -> Column:
    return F.date_format("pickup_datetime", "yyyy-MM-dd")


def stored_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """Silver with its partition column, the pickup day."""
    return spark.read.schema(T.StructType([*SILVER_SCHEMA.fields, T.StructField(DAY_COLUMN, T.StringType())])).parquet(layout.silver)


def read_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    return stored_silver(spark, layout).drop(DAY_COLUMN)


def read_quarantine(spark: SparkSession, layout: Layout, rules: dict[str, Column] | list[str] = RULE_NAMES) -> DataFrame:
    """Quarantined rows with one flag per rule."""
    flags = [T.StructField(name, T.BooleanType()) for name in rules]
    fields = [T.StructField(f.name, f.dataType) for f in SILVER_SCHEMA.fields]
    return spark.read.schema(T.StructType([*fields, *flags, T.StructField(FEED_COLUMN, T.StringType())])).parquet(layout.quarantine).drop(FEED_COLUMN)


def read_stream_records(spark: SparkSession, layout: Layout) -> DataFrame:
    """Well-formed records of the stream that were merged, with the feed that each belongs to."""
    fields = T.StructType([*BRONZE_SCHEMA.fields, T.StructField(FEED_COLUMN, T.StringType())])
    return spark.read.schema(fields).parquet(layout.stream_records)
