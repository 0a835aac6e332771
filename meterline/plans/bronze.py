"""Bronze: landed JSON-lines files to the bronze table and dead letters.

The landing manifest says which files belong to which ingest run ("batch"). Its
rows for the run are broadcast to the parsed rows up to BROADCAST_FILES, so the
feed is not shuffled. All parsed rows are staged once, so the good and bad
branches see a single parse of every column. Bronze and dead letters keep
successive batches together in folders, so that they have few files however many
batches there are. A run replaces whole folders, into which it carries over the
rows of other batches, so that any run may be repeated:

- ``ingest`` replaces the batches it is given, by all their files.
- ``ingest_new`` takes only files that no run has taken. Where a batch has older
  rows, they are carried over from the bronze table; no old file is read again.

The ledger lists every file taken, with its counts, and is written last. A
listed file that is absent, or that Spark hides because its name starts with
"_" or ".", is reported and stays pending. What a run costs follows its own
files and batches, not all history.
"""

from __future__ import annotations

import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators.lenient import number
from meterline.operators.parse import corrupt, well_formed
from meterline.plans.layout import Layout
from meterline.schema import BATCH_COLUMN, CORRUPT_COLUMN, FEED_SCHEMA, SOURCE_FILE_COLUMN, TRIP_FIELDS
from meterline.session import path_exists, prepare
from meterline.sinks.tables import append, replace_partitions, stage, write_dead_letters
from meterline.sources.json_feed import read_json, relative_file

#: Files of a run whose paths and batches are sent to every executor (some 100 MB at most).
BROADCAST_FILES = 500_000
#: Paths that are looked up at once, and how many files at most are looked up one by one.
LOOKUPS, LISTED_FROM = 32, 1000
#: The partition column of bronze and dead letters, and how many of a batch number's lowest bits it leaves out.
FOLDER_COLUMN, FOLDER_BITS = "_batches", 8
#: Spark skips files and folders with such names.
HIDDEN = re.compile(r"(?:^|/)(?:\.|_(?![^/]*=))")

# Bookkeeping columns of bronze: the file a row came from, and the batch partition.
ORIGIN = [T.StructField(SOURCE_FILE_COLUMN, T.StringType()), T.StructField(BATCH_COLUMN, T.LongType())]
FILES_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField(BATCH_COLUMN, T.LongType())])
DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField(SOURCE_FILE_COLUMN, T.StringType()),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
        T.StructField(BATCH_COLUMN, T.LongType()),
    ]
)


@dataclass
class IngestRun:
    """Outcome of one bronze run: the staged parse, its counts, and listed files that could not be read."""

    staged: DataFrame
    files: int
    bronze_rows: int
    dead_letters: int
    unread_files: DataFrame

    @property
    def parsed_rows(self) -> int:
        return self.bronze_rows + self.dead_letters


def batch_files(manifest: DataFrame, batches: list[int] | None = None) -> DataFrame:
    """Files of the batch channel (optionally of some batches): file_path, ingest_batch."""
    files = manifest.where(F.col("channel") == F.lit("batch")).select("file_path", F.col(BATCH_COLUMN).cast("long"))
    if batches is not None:
        files = files.where(F.col(BATCH_COLUMN).isin([int(b) for b in batches]))
    return files


def readable(spark: SparkSession, landing_root: str, files: list[Row]) -> tuple[list[Row], list[Row]]:
    """The files (rows with a file_path) that exist and that Spark does not hide, and the others.

    More than LISTED_FROM files are found by listing their folders instead of one by one.
    """
    root = landing_root.rstrip("/")

    def found(path: str) -> bool:
        return not HIDDEN.search(path) and path_exists(spark, f"{root}/{path}")

    with ThreadPoolExecutor(LOOKUPS) as pool:
        if len(files) <= LISTED_FROM:
            known = list(pool.map(found, (row["file_path"] for row in files)))
        else:
            folders = sorted({row["file_path"].rpartition("/")[0] for row in files})
            there = [f for f, ok in zip(folders, pool.map(found, folders)) if ok]
            listed = set(landing_listing(spark, landing_root, there).select("file_path").toArrow()["file_path"].to_pylist()) if there else set()
            known = [row["file_path"] in listed for row in files]
    return [f for f, ok in zip(files, known) if ok], [f for f, ok in zip(files, known) if not ok]


def landing_listing(spark: SparkSession, landing_root: str, folders: list[str] | None = None) -> DataFrame:
    """Path and size of every readable file under the landing root, or under some of its folders; no contents are read."""
    paths = [landing_root] if folders is None else [f"{landing_root.rstrip('/')}/{folder}" for folder in folders]
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return found.select(relative_file(F.col("_metadata.file_path"), landing_root).alias("file_path"), F.col("length").alias("bytes"))


def parse_batches(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    batches: list[int] | None = None,
    schema: T.StructType = FEED_SCHEMA,
) -> DataFrame:
    """Parsed rows of batch files, each with its ``ingest_batch`` and ``_source_file``.

    Without ``batches`` the whole landing root is scanned; with them, only the
    files those runs own are listed and read.
    """
    files = batch_files(manifest, batches)
    paths = None if batches is None else readable(spark, landing_root, files.collect())[0]
    return _parse(spark, landing_root, files, paths, schema)


def _parse(spark: SparkSession, landing_root: str, files: DataFrame, paths: list[Row] | None, schema: T.StructType) -> DataFrame:
    raw = read_json(spark, landing_root, schema, None if paths is None else [row["file_path"] for row in paths])
    owned = files.withColumnRenamed("file_path", SOURCE_FILE_COLUMN)
    if (owned.count() if paths is None else len(paths)) <= BROADCAST_FILES:
        owned = F.broadcast(owned)
    return raw.join(owned, SOURCE_FILE_COLUMN, "inner").select(*schema.fieldNames(), SOURCE_FILE_COLUMN, BATCH_COLUMN)


def stage_batches(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    path: str,
    batches: list[int] | None = None,
    schema: T.StructType = FEED_SCHEMA,
) -> DataFrame:
    """Parse batch files and stage every row and column at ``path`` (replaced), read back.

    A raw JSON scan decides corruption by the columns a query reads, and Spark
    refuses scans that read only the marker; every consumer of a parse should
    read this staged copy instead.
    """
    return stage(spark, parse_batches(spark, landing_root, manifest, batches, schema), path)


def ingest(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    layout: Layout,
    batches: list[int] | None = None,
    schema: T.StructType = FEED_SCHEMA,
) -> IngestRun:
    """Parse batch files into bronze and dead letters; returns the run's counts.

    Steps: parse → stage (all rows, all columns, replaced each run) → well-formed
    rows replace their batches in bronze → corrupt lines, if any, replace their
    batches' dead letters as JSON objects wrapping the raw line → one ledger
    row per file of the run (parsed rows, bronze rows, dead letters).
    """
    prepare(spark)
    files = _without_withdrawn(spark, batch_files(manifest, batches), layout)
    schema = _raw_schema(schema, added_fields(spark, layout))
    if batches is None:
        return _land(spark, landing_root, _parse(spark, landing_root, files, None, schema), layout, files)
    taken, unread = readable(spark, landing_root, files.collect())
    taken_files = spark.createDataFrame(taken, files.schema)
    return _land(spark, landing_root, _parse(spark, landing_root, taken_files, taken, schema), layout, taken_files, unread)


def ingest_directory(
    spark: SparkSession,
    source: str,
    layout: Layout,
    batch_id: int | None = None,
    schema: T.StructType = FEED_SCHEMA,
) -> IngestRun:
    """Ingest every JSON-lines file under ``source`` as one batch, without a manifest.

    With ``batch_id`` the run replaces that batch (rerunning it is harmless);
    without one a new id (milliseconds since the epoch) is taken, so each call
    adds a batch.
    """
    prepare(spark)
    bid = int(batch_id) if batch_id is not None else int(time.time() * 1000)
    parsed = read_json(spark, source, _raw_schema(schema, added_fields(spark, layout))).withColumn(BATCH_COLUMN, F.lit(bid).cast("long"))
    return _land(spark, source, parsed, layout, None)


def _land(
    spark: SparkSession,
    landing_root: str,
    parsed: DataFrame,
    layout: Layout,
    files: DataFrame | None,
    unread: list[Row] | None = None,
    carry_over: list[int] | None = None,
) -> IngestRun:
    """Stage a parse, then write bronze, dead letters and ledger rows for its batches.

    ``files`` lists the run's files; without it they are those that the staged
    parse saw (files that yielded no row are then not counted). ``unread`` are
    files already found missing; if None, those without rows are looked up.
    Batches in ``carry_over`` keep their rows of other files.
    """
    staged = stage(spark, parsed, layout.staging)
    counts = staged.groupBy(F.col(SOURCE_FILE_COLUMN).alias("file_path"), BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("parsed_rows"), F.count_if(F.col(CORRUPT_COLUMN).isNull()).alias("bronze_rows")
    ).cache()
    if files is None:
        files = counts.select("file_path", BATCH_COLUMN)
    elif unread is None:
        silent = files.join(counts.select("file_path"), "file_path", "left_anti").collect()
        unread = readable(spark, landing_root, silent)[1]
        if unread:
            files = files.join(F.broadcast(spark.createDataFrame(unread, files.schema).select("file_path")), "file_path", "left_anti")
    ledger = files.join(counts.drop(BATCH_COLUMN), "file_path", "left").select(
        "file_path", BATCH_COLUMN, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("parsed_rows", "bronze_rows"))
    ).withColumns({"dead_letters": F.expr("parsed_rows - bronze_rows"), "withdrawn": F.lit(False), "ingested_at": F.current_timestamp()})
    batches = ledger.groupBy(BATCH_COLUMN).agg(*(F.sum(c).alias(c) for c in ("bronze_rows", "dead_letters")), F.count(F.lit(1)).alias("files")).collect()

    good = well_formed(staged).select(*TRIP_FIELDS, *_typed(added_fields(spark, layout)), SOURCE_FILE_COLUMN, BATCH_COLUMN)
    bad = corrupt(staged).select(SOURCE_FILE_COLUMN, CORRUPT_COLUMN, BATCH_COLUMN)
    numbers = [row[BATCH_COLUMN] for row in batches]
    _replace_bronze(spark, layout, good, numbers, files, carry_over)
    _replace_dead_letters(spark, layout, bad, numbers, files, carry_over)
    append(spark, ledger, layout.ingest_ledger)
    counts.unpersist()
    return IngestRun(
        staged=staged,
        files=sum(row["files"] for row in batches),
        bronze_rows=sum(row["bronze_rows"] for row in batches),
        dead_letters=sum(row["dead_letters"] for row in batches),
        unread_files=spark.createDataFrame(unread or [], FILES_SCHEMA),
    )


def _folder() -> Column:
    return F.coalesce(F.shiftright(BATCH_COLUMN, FOLDER_BITS), F.lit(-1)).cast("long")


def _folders(batches: list[int | None]) -> list[int]:
    return sorted({-1 if b is None else b >> FOLDER_BITS for b in batches})


def _kept(spark: SparkSession, stored: DataFrame, batches: list[int | None], files: DataFrame, carry_over: list[int] | None) -> DataFrame:
    """Rows in the folders of some batches that stay when these are replaced: those of other batches and, in batches to carry over, of other files."""
    carried = set(carry_over or [])
    replaced = spark.createDataFrame([(b, b in carried) for b in batches], "_batch long, _carried boolean")
    rows = stored.where(F.col(FOLDER_COLUMN).isin(_folders(batches))).join(F.broadcast(replaced), F.col(BATCH_COLUMN).eqNullSafe(F.col("_batch")), "left").where("_carried is null or _carried")
    if carried:
        taken = files.select(F.col("file_path").alias(SOURCE_FILE_COLUMN), F.lit(True).alias("_taken")).distinct()
        rows = rows.join(taken, SOURCE_FILE_COLUMN, "left").where("_carried is null or _taken is null")
    return rows.select(*stored.columns)


def _replace_bronze(spark: SparkSession, layout: Layout, rows: DataFrame | None, batches: list[int | None], files: DataFrame, carry_over: list[int] | None) -> None:
    """Replace the rows of some batches, or of these files in the batches to carry over, by new ones if there are any."""
    parts = [] if rows is None else [rows.withColumn(FOLDER_COLUMN, _folder())]
    if path_exists(spark, layout.bronze):
        parts.append(_kept(spark, _stored_bronze(spark, layout), batches, files, carry_over))
    replace_partitions(reduce(DataFrame.unionByName, parts), layout.bronze, FOLDER_COLUMN, clear=_folders(batches))


def _replace_dead_letters(
    spark: SparkSession, layout: Layout, rows: DataFrame | None, batches: list[int | None], files: DataFrame | None = None, carry_over: list[int] | None = None
) -> None:
    """The same for dead letters. Nothing is written where there are none."""
    parts, older = [] if rows is None else [rows.withColumn(FOLDER_COLUMN, _folder())], path_exists(spark, layout.dead_letters)
    if older:
        parts.append(_kept(spark, _stored_dead_letters(spark, layout), batches, files, carry_over))
    if not parts:
        return
    letters = reduce(DataFrame.unionByName, parts)
    full = [row[0] for row in letters.select(FOLDER_COLUMN).distinct().collect()]
    if full:
        write_dead_letters(letters.hint("rebalance", FOLDER_COLUMN), layout.dead_letters, partition_by=[FOLDER_COLUMN])
    nothing = spark.createDataFrame([], DEAD_LETTER_SCHEMA)
    for folder in set(_folders(batches)) - set(full) if older else ():
        if path_exists(spark, path := f"{layout.dead_letters}/{FOLDER_COLUMN}={folder}"):
            nothing.write.mode("overwrite").json(path)


def pending_files(spark: SparkSession, manifest: DataFrame, layout: Layout) -> DataFrame:
    """Batch files (file_path, ingest_batch) that no run has taken yet."""
    files = batch_files(manifest)
    if path_exists(spark, layout.ingest_ledger):
        files = files.join(spark.read.parquet(layout.ingest_ledger).select("file_path"), "file_path", "left_anti")
    return files


def pending_batches(spark: SparkSession, manifest: DataFrame, layout: Layout) -> list[int]:
    """Batches with a file that no run has taken yet; only their ids reach the driver."""
    return sorted(int(r[0]) for r in pending_files(spark, manifest, layout).select(BATCH_COLUMN).distinct().collect())


def ingest_new(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    layout: Layout,
    schema: T.StructType = FEED_SCHEMA,
) -> IngestRun | None:
    """Ingest exactly the files that no run has taken, late ones of known batches included.

    Only these files are read. A run that was cut short can simply be repeated:
    its files are not in the ledger yet, and what it has written of them is
    replaced. Returns None, and changes no table, when no file is new.
    """
    prepare(spark)
    new = pending_files(spark, manifest, layout)
    taken, unread = readable(spark, landing_root, new.collect())
    if not taken:
        return None
    files = spark.createDataFrame(taken, new.schema)
    known: list[int] = []
    if path_exists(spark, layout.ingest_ledger):
        batches = spark.read.parquet(layout.ingest_ledger).select(BATCH_COLUMN).distinct()
        known = [row[0] for row in batches.join(files, BATCH_COLUMN, "left_semi").collect()]
    schema = _raw_schema(schema, added_fields(spark, layout))
    return _land(spark, landing_root, _parse(spark, landing_root, files, taken, schema), layout, files, unread, known)


def _without_withdrawn(spark: SparkSession, files: DataFrame, layout: Layout) -> DataFrame:
    if not path_exists(spark, layout.ingest_ledger):
        return files
    return files.join(spark.read.parquet(layout.ingest_ledger).where("withdrawn").select("file_path"), "file_path", "left_anti")


def withdraw(spark: SparkSession, layout: Layout, files: DataFrame) -> None:
    """Take files (file_path, ingest_batch) back out of bronze and the dead letters, for good: no later run takes them.

    Only their batches are rewritten, and doing it again changes nothing.
    """
    batches = [row[0] for row in files.select(BATCH_COLUMN).distinct().collect()]
    _replace_bronze(spark, layout, None, batches, files, batches)
    _replace_dead_letters(spark, layout, None, batches, files, batches)
    none = {c: F.lit(0).cast("long") for c in ("parsed_rows", "bronze_rows", "dead_letters")}
    append(spark, files.select("file_path", BATCH_COLUMN).withColumns(none | {"withdrawn": F.lit(True), "ingested_at": F.current_timestamp()}), layout.ingest_ledger)


def add_recovered(spark: SparkSession, layout: Layout, rows: DataFrame, per_file: DataFrame, letters: DataFrame, batches: list[int]) -> None:
    """Append rows recovered from dead letters, then keep only ``letters`` as dead letters of the given batches.

    ``per_file`` counts the recovered rows of each file. Files that hold more
    rows than the ledger says have been completed by an earlier attempt.
    """
    newest = spark.read.parquet(layout.ingest_ledger).groupBy(F.col("file_path").alias(SOURCE_FILE_COLUMN)).agg(
        F.max_by(F.struct("parsed_rows", "bronze_rows", "dead_letters"), "ingested_at").alias("then")
    )
    stored = read_batches(spark, layout, batches).groupBy(SOURCE_FILE_COLUMN).agg(F.count(F.lit(1)).alias("stored"))
    files = per_file.join(newest, SOURCE_FILE_COLUMN).join(stored, SOURCE_FILE_COLUMN, "left").cache()
    missing = files.where(F.coalesce("stored", F.lit(0)) <= F.col("then.bronze_rows")).select(SOURCE_FILE_COLUMN)
    ledger = files.select(
        F.col(SOURCE_FILE_COLUMN).alias("file_path"), BATCH_COLUMN, "then.parsed_rows", (F.col("then.bronze_rows") + F.col("found")).alias("bronze_rows"),
        (F.col("then.dead_letters") - F.col("found")).alias("dead_letters"), F.lit(False).alias("withdrawn"), F.current_timestamp().alias("ingested_at"),
    )
    files.count()  # holds the counts from before the rows are added
    unknown = [F.lit(None).cast(f.dataType).alias(f.name) for f in added_fields(spark, layout)]
    found = rows.join(missing, SOURCE_FILE_COLUMN, "left_semi").select(*TRIP_FIELDS, *unknown, SOURCE_FILE_COLUMN, BATCH_COLUMN, _folder().alias(FOLDER_COLUMN))
    append(spark, found.hint("rebalance", FOLDER_COLUMN), layout.bronze, [FOLDER_COLUMN])
    _replace_dead_letters(spark, layout, letters.join(_listed(spark, batches), BATCH_COLUMN, "left_semi").select(*letters.columns), batches)
    append(spark, ledger, layout.ingest_ledger)
    files.unpersist()


def unlisted_files(spark: SparkSession, landing_root: str, manifest: DataFrame) -> DataFrame:
    """Landed files that the manifest does not list (bronze would skip them): path and size.

    Uses the file listing only (no file contents are read) and an anti-join
    with the manifest on the relative path.
    """
    return landing_listing(spark, landing_root).join(manifest.select("file_path"), "file_path", "left_anti")


def read_ledger(spark: SparkSession, layout: Layout) -> DataFrame:
    """Per batch: files taken, parsed rows, bronze rows and dead letters, by the newest ingest of each file."""
    counts = ["parsed_rows", "bronze_rows", "dead_letters"]
    newest = spark.read.parquet(layout.ingest_ledger).groupBy("file_path").agg(F.max(F.struct("ingested_at", BATCH_COLUMN, *counts)).alias("run"))
    return newest.select("run.*").groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("files"), *(F.sum(c).alias(c) for c in counts))


def read_bronze(spark: SparkSession, layout: Layout) -> DataFrame:
    """The bronze table: trip fields as received, fields added later, source file and ingest batch."""
    return _stored_bronze(spark, layout).drop(FOLDER_COLUMN)


def read_batches(spark: SparkSession, layout: Layout, batches: list[int]) -> DataFrame:
    """Bronze rows of some batches; only their folders are read."""
    rows = _stored_bronze(spark, layout).where(F.col(FOLDER_COLUMN).isin(_folders(batches))).drop(FOLDER_COLUMN)
    return rows.join(_listed(spark, batches), BATCH_COLUMN, "left_semi").select(*rows.columns)


def _listed(spark: SparkSession, batches: list[int]) -> DataFrame:
    return F.broadcast(spark.createDataFrame([(b,) for b in batches], f"{BATCH_COLUMN} long"))


def _stored_bronze(spark: SparkSession, layout: Layout) -> DataFrame:
    fields = [*FEED_SCHEMA.fields[:-1], *added_fields(spark, layout), *ORIGIN, T.StructField(FOLDER_COLUMN, T.LongType())]
    return spark.read.schema(T.StructType(fields)).parquet(layout.bronze)


def added_fields(spark: SparkSession, layout: Layout) -> list[T.StructField]:
    """Fields that bronze carries beyond the trip fields (see ``add_fields``)."""
    if not path_exists(spark, f"{layout.bronze_fields}/_SUCCESS"):
        return []
    return list(spark.read.parquet(layout.bronze_fields).schema.fields)


def _raw_schema(schema: T.StructType, added: list[T.StructField]) -> T.StructType:
    """The read schema with added fields as text, so that none of their values makes a line corrupt."""
    return T.StructType([*(T.StructField(f.name, T.StringType()) for f in added), *schema.fields])


def _typed(added: list[T.StructField]) -> list[Column]:
    """Added fields as their types: text as it is, numbers where the text spells one, else NULL."""
    return [F.col(f.name) if isinstance(f.dataType, T.StringType) else number(F.col(f.name)).cast(f.dataType).alias(f.name) for f in added]


def add_fields(spark: SparkSession, landing_root: str, layout: Layout, fields: list[T.StructField]) -> DataFrame:
    """Add text and number fields of the feed to bronze, for all history and all later files; returns bronze.

    Every file taken is read again, and each stored row finds its record among
    the equal ones of its file. No row is lost or changed: where a file is gone,
    or a row came from a dead letter, the new fields are NULL.
    """
    prepare(spark)
    stored = read_bronze(spark, layout)
    ledger = spark.read.parquet(layout.ingest_ledger).groupBy("file_path").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN), F.max("withdrawn").alias("gone"))
    files = ledger.where("not gone").select("file_path", BATCH_COLUMN)
    taken, _ = readable(spark, landing_root, files.collect())
    parsed = _parse(spark, landing_root, files, taken, _raw_schema(FEED_SCHEMA, fields))
    # staged whole, so that corruption is judged by all columns
    records = well_formed(stage(spark, parsed, layout.staging)).select(*TRIP_FIELDS, *_typed(fields), SOURCE_FILE_COLUMN, BATCH_COLUMN)

    def counted(rows: DataFrame) -> DataFrame:
        alike = [BATCH_COLUMN, SOURCE_FILE_COLUMN, "_trip"]
        rows = rows.withColumn("_trip", F.struct(*TRIP_FIELDS))
        return rows.withColumn("_n", F.row_number().over(Window.partitionBy(*alike).orderBy(F.lit(1))))

    new = counted(records).select(BATCH_COLUMN, SOURCE_FILE_COLUMN, "_trip", "_n", *(f.name for f in fields))
    names = [c for c in stored.columns if c not in {f.name for f in fields} | {SOURCE_FILE_COLUMN, BATCH_COLUMN}]
    wide = counted(stored.drop(*(f.name for f in fields))).join(new, [BATCH_COLUMN, SOURCE_FILE_COLUMN, "_trip", "_n"], "left")
    wide = wide.select(*names, *(f.name for f in fields), SOURCE_FILE_COLUMN, BATCH_COLUMN, _folder().alias(FOLDER_COLUMN))
    replace_partitions(wide, layout.bronze, FOLDER_COLUMN, clear=[])
    kept = [f for f in added_fields(spark, layout) if f.name in names]
    spark.createDataFrame([], T.StructType([*kept, *fields])).write.mode("overwrite").parquet(layout.bronze_fields)
    return read_bronze(spark, layout)


def read_dead_letter_table(spark: SparkSession, layout: Layout) -> DataFrame:
    """Dead letters parsed back from JSON: source file, raw line and batch.

    The reader's own corrupt-record column is renamed, since the stored field
    shares its default name and would otherwise be read as NULL. Dead letters
    are only written when there are any, so a missing folder reads as empty.
    """
    if not path_exists(spark, layout.dead_letters):
        return spark.createDataFrame([], DEAD_LETTER_SCHEMA)
    return _stored_dead_letters(spark, layout).drop(FOLDER_COLUMN)


def _stored_dead_letters(spark: SparkSession, layout: Layout) -> DataFrame:
    fields = T.StructType([*DEAD_LETTER_SCHEMA.fields, T.StructField(FOLDER_COLUMN, T.LongType())])
    return spark.read.schema(fields).option("columnNameOfCorruptRecord", "_unreadable_dead_letter").json(layout.dead_letters)
