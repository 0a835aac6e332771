"""Versioned tables as plain Parquet: snapshots, history, updates, compaction, expiry.

A versioned table stores one row per key per write that touched it, with three
ordinary columns: ``version`` (write number, rising), ``op`` (``append``, ``update``,
``restore`` or ``remove``) and ``written_at`` (commit time, the same for all rows
of a version). A key's values as of version V are its row with the highest
version at or below V; if that row's op is ``remove``, the key doesn't exist at V.
Updates append whole new rows, so older versions stay readable. Copies of a row
count once.
These columns are not partition columns, so compaction can merge versions.

Per-key work (snapshots, expiry) touches at most one row per version for a
key, so grouping by key never concentrates more than the table's number of
versions in one group.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.schema import RETENTION_HOURS
from meterline.session import checkpoint_root
from meterline.sinks.tables import SourceIsDestination, append, reads_from

KEY = "trip_id"
VERSION = "version"
OP = "op"
WRITTEN_AT = "written_at"
BOOKKEEPING = [VERSION, OP, WRITTEN_AT]
REMOVE, RESTORE = "remove", "restore"


def snapshot(df: DataFrame, version: int | None = None, key: str = KEY) -> DataFrame:
    """The table as of ``version`` (latest when None): each key's newest row at or below it.

    Keys with no row at or below the version do not exist yet. Computed as a
    grouped ``max`` of a struct led by the version, which Spark pre-aggregates
    in every map task before the shuffle on the key.
    """
    rows = df if version is None else df.where(F.col(VERSION) <= F.lit(version))
    rest = [c for c in df.columns if c not in (key, VERSION)]
    newest = rows.groupBy(key).agg(F.max(F.struct(F.col(VERSION), *[F.col(c) for c in rest])).alias("_row"))
    newest = newest.where(F.col(f"_row.{OP}") != F.lit(REMOVE)) if OP in rest else newest
    return newest.select(key, *[F.col(f"_row.{c}").alias(c) for c in [VERSION] + rest]).select(*df.columns)


def snapshots(df: DataFrame, versions: list[int], key: str = KEY) -> DataFrame:
    """The table as of each listed version, in one table with a column ``as_of``.

    A row holds from its version until the key's next one, so one pass over the
    table finds the listed versions at which it is current. Of copies of a row,
    only the last one holds.
    """
    following = F.lead(VERSION).over(Window.partitionBy(key).orderBy(VERSION))
    listed = F.array(*(F.lit(int(v)).cast("long") for v in sorted(set(versions)))) if versions else F.array().cast("array<long>")
    current = lambda v: (v >= F.col(VERSION)) & (F.col("_next").isNull() | (v < F.col("_next")))
    rows = df.withColumn("_next", following).where(F.col(OP) != F.lit(REMOVE))
    return rows.withColumn("as_of", F.explode(F.filter(listed, current))).select("as_of", *df.columns)


def changes(df: DataFrame, first: int | None = None, last: int | None = None, key: str = KEY) -> DataFrame:
    """The change feed of versions ``first`` to ``last`` (both included; all by default).

    change is insert (the key didn't exist), update_before and update_after (the
    values before and after), or delete (the values before). Version and commit
    time are those of the write that made the change. Values written before
    ``first`` are found too.
    """
    values = [c for c in df.columns if c not in (key, *BOOKKEEPING)]
    rows = df if last is None else df.where(F.col(VERSION) <= F.lit(last))
    before = F.lag(F.struct(VERSION, OP, *values)).over(Window.partitionBy(key).orderBy(VERSION))
    rows = rows.withColumn("_before", before).where(F.col("_before").isNull() | (F.col(f"_before.{VERSION}") < F.col(VERSION)))  # copies count once
    if first is not None:
        rows = rows.where(F.col(VERSION) >= F.lit(first))

    def change(name: str, prefix: str = "") -> Column:
        return F.struct(F.lit(name).alias("change"), *(F.col(f"{prefix}{c}").alias(c) for c in values))

    old, new = change("update_before", "_before."), change("update_after")
    existed = F.coalesce(F.col(f"_before.{OP}") != F.lit(REMOVE), F.lit(False))
    removed = F.col(OP) == F.lit(REMOVE)
    nothing = F.filter(F.array(new), lambda _: F.lit(False))
    made = (
        F.when(removed & existed, F.array(change("delete", "_before."))).when(removed, nothing)
        .when(existed, F.array(old, new)).otherwise(F.array(change("insert")))
    )
    return rows.select(key, VERSION, WRITTEN_AT, F.explode(made).alias("_change")).select(key, VERSION, "_change.change", WRITTEN_AT, *(f"_change.{c}" for c in values))


def restore(spark: SparkSession, path: str, version: int, written_at: dt.datetime, key: str = KEY) -> int | None:
    """Return the table at ``path`` to an earlier version, as a new version; returns its number.

    The new version has a row for every key with a row above ``version``: its
    values as of then (``restore``), or nulls if it didn't exist (``remove``).
    None, and no write, if there is no such key.
    """
    table = spark.read.parquet(path)
    number = next_version(table)
    values = [c for c in table.columns if c not in (key, *BOOKKEEPING)]
    then = F.max(F.when(F.col(VERSION) <= F.lit(version), F.struct(VERSION, OP, *values)))
    keys = table.groupBy(key).agg(F.max(VERSION).alias("_top"), then.alias("_then")).where(F.col("_top") > F.lit(version))
    existed = F.coalesce(F.col(f"_then.{OP}") != F.lit(REMOVE), F.lit(False))
    stamps = {VERSION: F.lit(number).cast("long"), OP: F.when(existed, RESTORE).otherwise(REMOVE), WRITTEN_AT: F.lit(written_at).cast("timestamp")}
    rows = keys.withColumns(stamps | {c: F.when(existed, F.col(f"_then.{c}")) for c in values}).select(*table.columns)
    return _append_staged(spark, rows, path, number)


def history(df: DataFrame) -> DataFrame:
    """One row per version present: operation, commit time and rows written."""
    return df.groupBy(VERSION).agg(
        F.max(OP).alias(OP), F.max(WRITTEN_AT).alias(WRITTEN_AT), F.count(F.lit(1)).alias("rows")
    )


def version_counts(df: DataFrame, key: str = KEY, measure: str = "fare_amount") -> DataFrame:
    """Per version present: rows written, keys existing and keys whose value is negative.

    Each row holds from its version until the key's next version. A row adds
    +1 (and +1 if negative) at its version and the same amount back at the next
    version, so a running sum over versions gives the snapshot counts without
    materialising any snapshot. One shuffle on the key (to find the next
    version), one aggregation by version, then a running sum over the
    versions, of which there is one row each.
    """
    w = Window.partitionBy(key).orderBy(VERSION)
    neg = F.coalesce((F.col(measure) < 0).cast("long"), F.lit(0))
    live = (F.col(OP) != F.lit(REMOVE)).cast("int")
    spans = df.select(VERSION, OP, neg.alias("_neg"), live.alias("_live"), F.lead(VERSION).over(w).alias("_next"))
    events = spans.select(
        F.explode(
            F.array(
                F.struct(F.col(VERSION).alias("v"), F.lit(1).alias("own"), F.col("_live").alias("live"), F.col("_neg").alias("neg"), F.col(OP).alias("op")),
                F.struct(F.col("_next").alias("v"), F.lit(0).alias("own"), (-F.col("_live")).alias("live"), (-F.col("_neg")).alias("neg"), F.lit(None).cast("string").alias("op")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("v").isNotNull())
    per_version = events.groupBy("v").agg(
        F.sum("own").alias("rows_written"), F.sum("live").alias("_dlive"), F.sum("neg").alias("_dneg"), F.max("op").alias(OP)
    )
    running = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_version.select(
        F.col("v").alias(VERSION),
        OP,
        F.col("rows_written").cast("long"),
        F.sum("_dlive").over(running).cast("long").alias("snapshot_rows"),
        F.sum("_dneg").over(running).cast("long").alias("negative_fares"),
    )


def next_version(df: DataFrame) -> int:
    """The number the next write will carry: highest version + 1 (0 for an empty table)."""
    top = df.agg(F.max(VERSION)).first()[0]
    return 0 if top is None else int(top) + 1


def append_version(spark: SparkSession, rows: DataFrame, path: str, version: int, op: str, written_at: dt.datetime) -> None:
    """Commit ``rows`` (value columns, key included) as one version of the table at ``path``."""
    stamped = rows.select(
        rows.columns[0],
        F.lit(version).cast("long").alias(VERSION),
        F.lit(op).alias(OP),
        F.lit(written_at).cast("timestamp").alias(WRITTEN_AT),
        *rows.columns[1:],
    )
    append(spark, stamped, path)


def update(
    spark: SparkSession,
    path: str,
    where: str | Column,
    assignments: dict[str, Column],
    written_at: dt.datetime,
    key: str = KEY,
) -> int | None:
    """``UPDATE ... SET ... WHERE`` as a new version appended to the table at ``path``.

    Matching uses each key's latest values; NULLs never match. Rows of the new
    version hold the whole updated row. Returns the new version number, or
    None when nothing matched, in which case nothing is written.
    """
    table = spark.read.parquet(path)
    version = next_version(table)
    latest = snapshot(table, key=key)
    cond = F.expr(where) if isinstance(where, str) else where
    changed = latest.where(F.coalesce(cond, F.lit(False))).withColumns(assignments)
    changed = changed.withColumns(
        {VERSION: F.lit(version).cast("long"), OP: F.lit("update"), WRITTEN_AT: F.lit(written_at).cast("timestamp")}
    ).select(*table.columns)
    return _append_staged(spark, changed, path, version)


def _append_staged(spark: SparkSession, rows: DataFrame, path: str, version: int) -> int | None:
    """Append the rows of a new version, if there are any; returns its number.

    They are first materialised in the shared checkpoint folder, so the append
    never reads the table it is writing to.
    """
    checkpoint_root(spark)
    staged = rows.checkpoint(eager=True)
    if staged.isEmpty():
        return None
    append(spark, staged, path)
    return version


def update_named(
    spark: SparkSession,
    name: str,
    where: str | Column,
    assignments: dict[str, Column],
    written_at: dt.datetime,
    key: str = KEY,
) -> int | None:
    """``update`` for a catalog table, by its name."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
    location = described.where("col_name = 'Location'").first()["data_type"]
    version = update(spark, location, where, assignments, written_at, key)
    spark.catalog.refreshTable(name)
    return version


def version_metrics(spark: SparkSession, path: str, version: int) -> DataFrame:
    """Rows, files and bytes holding one version of the table at ``path``."""
    df = spark.read.parquet(path).where(F.col(VERSION) == F.lit(version))
    per_file = df.groupBy(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_file.agg(
        F.lit(version).cast("long").alias(VERSION),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"),
    )


def file_profile(spark: SparkSession, path: str) -> DataFrame:
    """Number and total size of the Parquet data files under ``path``.

    Uses the file listing only (no file contents are read).
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )
    return files.agg(F.count(F.lit(1)).cast("long").alias("files"), F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"))


def compact(
    spark: SparkSession,
    src: str,
    dst: str,
    target_bytes: int = 128 * 1024 * 1024,
    key: str = KEY,
    sort: bool = True,
) -> DataFrame:
    """Rewrite the table's small files as about ``size / target_bytes`` large ones at ``dst``.

    Rows are unchanged. With ``sort`` they are range-partitioned and sorted by
    version and key, so each output file covers a narrow version range and
    Parquet min/max statistics let ``version <= V`` snapshots skip row groups;
    this costs one shuffle of the table. Without it the read partitions are
    merged as they are (``coalesce``, no shuffle), for tables too large to
    re-sort. The source is never overwritten.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise SourceIsDestination("compaction writes to a new location")
    size = file_profile(spark, src).first()["bytes"]
    parts = max(1, math.ceil(size / target_bytes))
    table = spark.read.parquet(src)
    if reads_from(table, dst):
        raise SourceIsDestination("compaction writes to a new location")
    if sort:
        laid_out = table.repartitionByRange(parts, VERSION, key).sortWithinPartitions(VERSION, key)
    else:
        laid_out = table.coalesce(parts)
    laid_out.write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def retention_horizon(df: DataFrame, now: dt.datetime | None = None, retention_hours: int = RETENTION_HOURS) -> int | None:
    """Highest version committed at or before ``now`` minus the retention window.

    ``now`` defaults to the newest commit time. None when no version is that old.
    """
    bounds = df.agg(F.max(WRITTEN_AT).alias("newest")).first()
    if bounds["newest"] is None:
        return None
    cutoff = (now or bounds["newest"]) - dt.timedelta(hours=retention_hours)
    row = df.where(F.col(WRITTEN_AT) <= F.lit(cutoff)).agg(F.max(VERSION)).first()
    return None if row[0] is None else int(row[0])


def expire(df: DataFrame, horizon: int | None, key: str = KEY) -> DataFrame:
    """Drop rows that only snapshots older than ``horizon`` need.

    A row is dropped when its key has a later row at or below the horizon, or
    when it removed its key by then; every snapshot at or after the horizon is
    unchanged.
    """
    if horizon is None:
        return df
    # The key's next strictly later version (a range frame over integer versions),
    # so copies of one (key, version) row never count as later rows of each other.
    later = Window.partitionBy(key).orderBy(VERSION).rangeBetween(1, Window.unboundedFollowing)
    nxt = F.min(VERSION).over(later)
    needed = (F.col("_next").isNull() | (F.col("_next") > F.lit(horizon))) & ((F.col(OP) != F.lit(REMOVE)) | (F.col(VERSION) > F.lit(horizon)))
    return df.withColumn("_next", nxt).where(needed).drop("_next")
