"""Silver and gold kept current by what a run changed, instead of being rebuilt.

Each run is a numbered correction. It first stores, in a folder of its own, the
files that it is about and the silver rows that they add, replace or remove.
Then it applies these changes to silver (rewriting only the days concerned) and
to the sums behind gold, which it stores last. A correction without such sums
was cut short; the next run applies it again first, which changes nothing twice.

``rebuild`` starts the series, and starts it anew after a full refresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.metrics import corrected_groupings, gold_groupings
from meterline.operators.quality import dedupe, failing, passing
from meterline.plans import bronze, silver
from meterline.plans.gold import write_gold
from meterline.plans.layout import Layout
from meterline.schema import BATCH_COLUMN, DEDUP_KEYS, DEDUP_ORDER, RULE_NAMES, SOURCE_FILE_COLUMN, TRIP_FIELDS
from meterline.session import names_in, path_exists, prepare
from meterline.sinks.tables import replace_partitions, write_quarantine


def _path(layout: Layout, number: int, part: str) -> str:
    return f"{layout.corrections}/{number}/{part}"


def _numbers(spark: SparkSession, layout: Layout, part: str) -> list[int]:
    """Corrections that have stored a part completely."""
    known = sorted(int(name) for name in names_in(spark, layout.corrections) if name.isdigit())
    return [n for n in known if path_exists(spark, f"{_path(layout, n, part)}/_SUCCESS")]


def _store(df: DataFrame, layout: Layout, number: int, part: str) -> DataFrame:
    df.write.mode("overwrite").parquet(_path(layout, number, part))
    return df.sparkSession.read.schema(df.schema).parquet(_path(layout, number, part))


def rebuild(spark: SparkSession, layout: Layout) -> int:
    """Rebuild silver, quarantine and gold from all of bronze; returns the correction's number."""
    prepare(spark)
    number = max(_numbers(spark, layout, "changes"), default=0) + 1
    silver.refine(spark, layout)
    _store(_ledger_files(spark, layout).withColumn("withdrawn", F.lit(False)), layout, number, "files")
    _store(spark.createDataFrame([], _changes_schema(spark, layout)), layout, number, "changes")
    write_gold(_store(gold_groupings(silver.read_silver(spark, layout)), layout, number, "sums"), layout)
    return number


def add_new(spark: SparkSession, layout: Layout) -> int | None:
    """Add the bronze rows of all files that no correction has added yet; returns its number, or None without new files.

    Only these rows are read, and the days of silver that their trips fall on.
    """
    _finish_last(spark, layout)
    files = _new_files(spark, layout)
    if files.isEmpty():
        return None
    number = _numbers(spark, layout, "changes")[-1] + 1
    files = _store(files.withColumn("withdrawn", F.lit(False)), layout, number, "files")
    new = _days(dedupe(passing(silver.tagged_rows(_rows_of(spark, layout, files)), RULE_NAMES)))
    stored = _of_days(spark, layout, new)
    pairs = _side_by_side(new.select(*DEDUP_KEYS, silver.DAY_COLUMN), stored, new)
    _store(pairs.where(F.col("before").isNull() | (F.col("after") < F.col("before"))), layout, number, "changes")
    _finish_last(spark, layout)
    return number


def withdraw(spark: SparkSession, layout: Layout, files: DataFrame) -> int | None:
    """Take files (file_path, ingest_batch) back out of every layer; returns the correction's number, or None without files.

    A trip that only they reported leaves silver. One that they had displaced
    comes back: the first of the remaining records of its key.
    """
    _finish_last(spark, layout)
    files = files.join(_ledger_files(spark, layout).select("file_path"), "file_path", "left_semi")
    if files.isEmpty():
        return None
    number = _numbers(spark, layout, "changes")[-1] + 1
    files = _store(files.select("file_path", BATCH_COLUMN).withColumn("withdrawn", F.lit(True)), layout, number, "files")
    keys = _days(passing(silver.tagged_rows(_rows_of(spark, layout, files)), RULE_NAMES)).select(*DEDUP_KEYS, silver.DAY_COLUMN).distinct()
    others = files.drop("withdrawn").unionByName(_new_files(spark, layout))
    rest = passing(silver.tagged_rows(silver.all_records(spark, layout, without_files=others)), RULE_NAMES)
    rest = _days(dedupe(rest.join(keys, DEDUP_KEYS, "left_semi").select(*TRIP_FIELDS)))
    pairs = _side_by_side(keys, _of_days(spark, layout, keys), rest)
    _store(pairs.where(~F.col("before").eqNullSafe(F.col("after"))), layout, number, "changes")
    _finish_last(spark, layout)
    return number


def read_changes(spark: SparkSession, layout: Layout, number: int) -> DataFrame:
    """Silver rows that a correction changed: key, and the other fields before and after (NULL where there is no row)."""
    return spark.read.parquet(_path(layout, number, "changes"))


def read_sums(spark: SparkSession, layout: Layout, number: int) -> DataFrame:
    """The groupings behind gold as they stood after a correction."""
    return spark.read.parquet(_path(layout, number, "sums"))


def _ledger_files(spark: SparkSession, layout: Layout) -> DataFrame:
    ledger = spark.read.parquet(layout.ingest_ledger)
    return ledger.groupBy("file_path").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN), F.max("withdrawn").alias("gone")).where("not gone").drop("gone")


def _new_files(spark: SparkSession, layout: Layout) -> DataFrame:
    """Files in bronze that no correction has dealt with."""
    done = [spark.read.parquet(_path(layout, n, "files")).select("file_path") for n in _numbers(spark, layout, "changes")]
    return _ledger_files(spark, layout).join(reduce(DataFrame.unionByName, done), "file_path", "left_anti")


def _rows_of(spark: SparkSession, layout: Layout, files: DataFrame) -> DataFrame:
    """Bronze rows of some files, read from their batches alone."""
    batches = [row[0] for row in files.select(BATCH_COLUMN).distinct().collect()]
    named = files.select(F.col("file_path").alias(SOURCE_FILE_COLUMN))
    return bronze.read_batches(spark, layout, batches).join(named, SOURCE_FILE_COLUMN, "left_semi")


def _days(trips: DataFrame) -> DataFrame:
    return trips.withColumn(silver.DAY_COLUMN, silver.pickup_day())


def _of_days(spark: SparkSession, layout: Layout, trips: DataFrame) -> DataFrame:
    """Silver on the pickup days of some trips."""
    days = [row[0] for row in trips.select(silver.DAY_COLUMN).distinct().collect()]
    return silver.stored_silver(spark, layout).where(F.col(silver.DAY_COLUMN).isin(days))


def _side_by_side(keys: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    on = [*DEDUP_KEYS, silver.DAY_COLUMN]
    for name, rows in (("before", before), ("after", after)):
        keys = keys.join(rows.select(*on, F.struct(*DEDUP_ORDER).alias(name)), on, "left")
    return keys


def _changes_schema(spark: SparkSession, layout: Layout):
    stored = silver.stored_silver(spark, layout)
    return _side_by_side(stored.select(*DEDUP_KEYS, silver.DAY_COLUMN), stored, stored).schema


def _finish_last(spark: SparkSession, layout: Layout) -> None:
    """Apply the newest correction to bronze, silver, quarantine and gold, unless that is done."""
    prepare(spark)
    number = _numbers(spark, layout, "changes")[-1]
    if number in _numbers(spark, layout, "sums"):
        return
    files, changes = spark.read.parquet(_path(layout, number, "files")), read_changes(spark, layout, number)
    withdrawn = files.first()["withdrawn"]
    if withdrawn:
        bronze.withdraw(spark, layout, files)
        known = silver.all_records(spark, layout, without_files=_new_files(spark, layout))
        rejected = failing(silver.tagged_rows(known, keep=[silver.FEED_COLUMN]), RULE_NAMES)
        write_quarantine(rejected, layout.quarantine, silver.FEED_COLUMN)
    else:
        feed = f"correction-{number}"
        rejected = failing(silver.tagged_rows(_rows_of(spark, layout, files)), RULE_NAMES).withColumn(silver.FEED_COLUMN, F.lit(feed))
        write_quarantine(rejected, layout.quarantine, silver.FEED_COLUMN, clear=[feed])

    on, days = [*DEDUP_KEYS, silver.DAY_COLUMN], [row[0] for row in changes.select(silver.DAY_COLUMN).distinct().collect()]
    after = changes.where("after is not null").select(*on, "after.*")
    if days:
        untouched = _of_days(spark, layout, changes).join(changes, on, "left_anti")
        replace_partitions(untouched.unionByName(after).select(untouched.columns), layout.silver, silver.DAY_COLUMN, clear=days)

    before = changes.where("before is not null").select(*on, "before.*")
    sums = read_sums(spark, layout, _numbers(spark, layout, "sums")[-1])
    new = _store(corrected_groupings(sums, gold_groupings(after), gold_groupings(before)), layout, number, "draft")
    stale = new.where("_stale").select("_set", "vendor_id", "payment_type").collect()
    fresh = new.where("not _stale").drop("_stale")
    trips = silver.read_silver(spark, layout)
    for group, column in ((1, "vendor_id"), (2, "payment_type")):
        values = [row[column] for row in stale if row["_set"] == group]
        if values:
            wanted = F.col(column).isin([v for v in values if v is not None]) | (F.col(column).isNull() & F.lit(None in values))
            fresh = fresh.unionByName(gold_groupings(trips.where(wanted)).where(F.col("_set") == group))
    write_gold(_store(fresh, layout, number, "sums"), layout)
