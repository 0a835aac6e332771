"""Lifecycle jobs over a versioned trip table (``trip_versions.parquet`` in a data folder).

Read-only jobs (snapshots, history, counts) work on the table as given. Jobs
that write (update, compaction, expiry) first store a copy in a fresh folder
under the session's shared checkpoint root and never modify the source.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import versioned
from meterline.schema import RETENTION_HOURS
from meterline.session import prepare, work_dir
from meterline.sinks.tables import append, split_by

VERSIONS = "trip_versions.parquet"
SNAPSHOT_COLUMNS = ["trip_id", "version", "vendor_id", "pickup_datetime", "passenger_count", "trip_distance", "fare_amount", "payment_type"]
#: Versions that snapshots are compared at, and the state before the first update.
COMPARED_VERSIONS, BEFORE_FIRST_UPDATE = (0, 4, 5, 9), 4
# Commit time given to updates made by these jobs.
UPDATE_TIME = dt.datetime(2024, 2, 6, 12, 0, 0, tzinfo=dt.timezone.utc)


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{VERSIONS}")


def store(spark: SparkSession, df: DataFrame, name: str = "versioned") -> str:
    """Write the table once to a new folder; returns its path."""
    path = work_dir(spark, name)
    df.write.parquet(path)
    return path


def store_by_version(spark: SparkSession, df: DataFrame, name: str = "versioned") -> str:
    """Write the table as its history happened: one append per version, oldest first.

    Each version becomes its own small files, as a table written commit by
    commit is. The rows are first split by version, so that each append reads
    only its own and the table is scanned once whatever its number of versions.
    """
    path = work_dir(spark, name)
    for _, rows in split_by(spark, df, versioned.VERSION):
        append(spark, rows, path)
    return path


def snapshot_as_of(spark: SparkSession, data_dir: str, at: Sequence[int] = COMPARED_VERSIONS) -> DataFrame:
    """The table as it stood at each of several versions, by default around both updates."""
    return versioned.snapshots(versions(spark, data_dir), list(at)).select("as_of", *SNAPSHOT_COLUMNS)


def version_changes(spark: SparkSession, data_dir: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Every insert, and every update with the values before and after it."""
    return versioned.changes(versions(spark, data_dir), first, last)


def version_restore(spark: SparkSession, data_dir: str, version: int = BEFORE_FIRST_UPDATE) -> DataFrame:
    """Return the table to an earlier version; what that changed, one row per trip written since."""
    path = store(spark, versions(spark, data_dir))
    number = versioned.restore(spark, path, version, UPDATE_TIME)
    written = spark.read.parquet(path).where(F.lit(False) if number is None else F.col(versioned.VERSION) == F.lit(number))
    change = F.when(F.col(versioned.OP) == F.lit(versioned.REMOVE), "removed").otherwise("reverted").alias("change")
    return written.select("trip_id", "version", change, *SNAPSHOT_COLUMNS[2:])


def snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's current state."""
    return versioned.snapshot(versions(spark, data_dir)).select(*SNAPSHOT_COLUMNS)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return versioned.history(versions(spark, data_dir)).select("version", "op", "written_at", F.col("rows").cast("long"))


def version_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return versioned.version_counts(versions(spark, data_dir))


def _update(spark: SparkSession, data_dir: str, assignments: dict, where: str) -> DataFrame:
    path = store(spark, versions(spark, data_dir))
    number = versioned.update(spark, path, where, assignments, UPDATE_TIME)
    table = spark.read.parquet(path)
    if number is None:
        return table.where(F.lit(False))
    return table.where(F.col(versioned.VERSION) == F.lit(number))


def conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """UPDATE ... SET fare_amount = -fare_amount WHERE fare_amount < 0, as a new version."""
    return _update(spark, data_dir, {"fare_amount": -F.col("fare_amount")}, "fare_amount < 0")


def fare_rescale_update(spark: SparkSession, data_dir: str, factor: float = 1.0) -> DataFrame:
    """Multiply negative fares by ``factor`` (1.0 leaves them as they are) as a new version."""
    return _update(spark, data_dir, {"fare_amount": F.col("fare_amount") * F.lit(factor)}, "fare_amount < 0")


def version_write_metrics(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Rows, files and bytes of one version (the latest by default) of the table stored commit by commit."""
    df = versions(spark, data_dir)
    path = store_by_version(spark, df)
    number = version if version is not None else versioned.next_version(df) - 1
    return versioned.version_metrics(spark, path, number)


def table_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """File count and size of the table stored commit by commit, before and after compaction."""
    df = versions(spark, data_dir)
    src = store_by_version(spark, df)
    dst = work_dir(spark, "compacted")
    versioned.compact(spark, src, dst)
    before = versioned.file_profile(spark, src).select(F.lit("before").alias("stage"), "files", "bytes")
    after = versioned.file_profile(spark, dst).select(F.lit("after").alias("stage"), "files", "bytes")
    return before.unionByName(after)


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table rewritten from its many small files into few large ones, read back."""
    df = versions(spark, data_dir)
    src = store_by_version(spark, df)
    return versioned.compact(spark, src, work_dir(spark, "compacted")).select(*df.columns)


def expire_versions(spark: SparkSession, data_dir: str, retention_hours: int = RETENTION_HOURS) -> DataFrame:
    """Rows still needed by snapshots from the retention horizon on, written to a new folder."""
    df = versions(spark, data_dir)
    horizon = versioned.retention_horizon(df, retention_hours=retention_hours)
    path = work_dir(spark, "expired")
    versioned.expire(df, horizon).write.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


# Expected-result SQL (DuckDB dialect) stating what each job returns, over the table
# registered as the view trip_versions. Tests compare the jobs with it. Times are
# returned as UTC wall-clock timestamps, as Spark hands them to Python.
_NEWEST_AT_OR_BELOW = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY version DESC) AS rn
  FROM trip_versions WHERE version <= {v}
) WHERE rn = 1
"""
_SNAPSHOT_SELECT = "SELECT trip_id, version, vendor_id, pickup_datetime, passenger_count, trip_distance, fare_amount, payment_type FROM ({rows})"
SNAPSHOTS_SQL = """
SELECT as_of, trip_id, version, vendor_id, pickup_datetime, passenger_count, trip_distance, fare_amount, payment_type
FROM (
  SELECT v.as_of, t.*, row_number() OVER (PARTITION BY v.as_of, t.trip_id ORDER BY t.version DESC) AS rn
  FROM (VALUES (0::BIGINT), (4), (5), (9)) v(as_of) JOIN trip_versions t ON t.version <= v.as_of
) WHERE rn = 1
"""
VERSION_CHANGES_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY version) AS n FROM (SELECT DISTINCT * FROM trip_versions)
)
SELECT trip_id, version, CASE n WHEN 1 THEN 'insert' ELSE 'update_after' END AS change, written_at AT TIME ZONE 'UTC' AS written_at,
       vendor_id, pickup_datetime, passenger_count, trip_distance, fare_amount, payment_type
FROM numbered
UNION ALL
SELECT a.trip_id, a.version, 'update_before', a.written_at AT TIME ZONE 'UTC',
       b.vendor_id, b.pickup_datetime, b.passenger_count, b.trip_distance, b.fare_amount, b.payment_type
FROM numbered a JOIN numbered b ON a.trip_id = b.trip_id AND a.n = b.n + 1
"""
VERSION_RESTORE_SQL = """
WITH as_of AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY version DESC) AS rn FROM trip_versions WHERE version <= 4
)
SELECT t.trip_id, (SELECT max(version) + 1 FROM trip_versions) AS version,
       CASE WHEN a.trip_id IS NULL THEN 'removed' ELSE 'reverted' END AS change,
       a.vendor_id, a.pickup_datetime, a.passenger_count, a.trip_distance, a.fare_amount, a.payment_type
FROM (SELECT DISTINCT trip_id FROM trip_versions WHERE version > 4) t LEFT JOIN as_of a ON a.trip_id = t.trip_id AND a.rn = 1
"""
SNAPSHOT_LATEST_SQL = _SNAPSHOT_SELECT.format(rows=_NEWEST_AT_OR_BELOW.format(v="(SELECT max(version) FROM trip_versions)"))
VERSION_HISTORY_SQL = """
SELECT version, max(op) AS op, max(written_at) AT TIME ZONE 'UTC' AS written_at, CAST(count(*) AS BIGINT) AS rows
FROM trip_versions GROUP BY version
"""
VERSION_ROW_COUNTS_SQL = """
WITH written AS (
  SELECT version, max(op) AS op, CAST(count(*) AS BIGINT) AS rows_written FROM trip_versions GROUP BY version
), as_of AS (
  SELECT w.version AS at_version, t.trip_id, t.fare_amount,
         row_number() OVER (PARTITION BY w.version, t.trip_id ORDER BY t.version DESC) AS rn
  FROM written w JOIN trip_versions t ON t.version <= w.version
)
SELECT w.version, w.op, w.rows_written,
       CAST(count(a.trip_id) AS BIGINT) AS snapshot_rows,
       CAST(count(*) FILTER (WHERE a.fare_amount < 0) AS BIGINT) AS negative_fares
FROM written w JOIN as_of a ON a.at_version = w.version AND a.rn = 1
GROUP BY w.version, w.op, w.rows_written
"""
_UPDATED_NEGATIVE_FARES = """
SELECT trip_id, (SELECT max(version) + 1 FROM trip_versions) AS version, 'update' AS op,
       TIMESTAMP '2024-02-06 12:00:00' AS written_at, vendor_id, pickup_datetime,
       passenger_count, trip_distance, {fare} AS fare_amount, payment_type
FROM ({latest}) WHERE fare_amount < 0
"""
SIGN_FLIP_UPDATE_SQL = _UPDATED_NEGATIVE_FARES.format(
    fare="-fare_amount", latest=_NEWEST_AT_OR_BELOW.format(v="(SELECT max(version) FROM trip_versions)")
)
UNIT_RESCALE_UPDATE_SQL = _UPDATED_NEGATIVE_FARES.format(
    fare="fare_amount * 1.0", latest=_NEWEST_AT_OR_BELOW.format(v="(SELECT max(version) FROM trip_versions)")
)
_VERSION_COLUMNS = (
    "trip_id, version, op, written_at AT TIME ZONE 'UTC' AS written_at, vendor_id, pickup_datetime, "
    "passenger_count, trip_distance, fare_amount, payment_type"
)
ALL_VERSION_ROWS_SQL = f"SELECT {_VERSION_COLUMNS} FROM trip_versions"
ROWS_KEPT_AFTER_EXPIRY_SQL = """
WITH horizon AS (
  SELECT max(version) AS h FROM trip_versions
  WHERE written_at <= (SELECT max(written_at) FROM trip_versions) - INTERVAL 168 HOUR
), spans AS (
  SELECT *, min(version) OVER (PARTITION BY trip_id ORDER BY version
                               RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_version
  FROM trip_versions
)
SELECT trip_id, version, op, written_at AT TIME ZONE 'UTC' AS written_at, vendor_id, pickup_datetime,
       passenger_count, trip_distance, fare_amount, payment_type
FROM spans, horizon WHERE horizon.h IS NULL OR next_version IS NULL OR next_version > horizon.h
"""
