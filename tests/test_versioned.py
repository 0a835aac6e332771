"""Versioned tables: snapshots, counts, updates, compaction and expiry."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from meterline.operators import versioned
from meterline.plans import history
from meterline.sinks.tables import SourceIsDestination, save_named, split_by

COLS = "trip_id long, version long, op string, written_at timestamp, fare_amount double"


def _t(day):
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def _table(spark, rows):
    return spark.createDataFrame(rows, COLS)


def _brute_snapshot(rows, v):
    newest = {}
    for r in sorted(rows, key=lambda r: r[1]):
        if r[1] <= v:
            newest[r[0]] = r
    return newest


# Made-up history: appends at versions 0-2, an update of trip 1 at 3, a new trip at 4, update of 2 at 6.
HISTORY = [
    (1, 0, "append", _t(0), -5.0),
    (2, 0, "append", _t(0), 7.0),
    (3, 1, "append", _t(3), None),
    (4, 2, "append", _t(6), -1.0),
    (1, 3, "update", _t(9), 5.0),
    (5, 4, "append", _t(12), 2.0),
    (2, 6, "update", _t(18), -7.0),
]


@pytest.mark.parametrize("v", [-1, 0, 1, 3, 5, 6, 99])
def test_snapshot_matches_brute_force(spark, v):
    snap = versioned.snapshot(_table(spark, HISTORY), v)
    want = _brute_snapshot(HISTORY, v)
    assert {r.trip_id: (r.version, r.fare_amount) for r in snap.collect()} == {k: (r[1], r[4]) for k, r in want.items()}


def test_version_counts_match_brute_force(spark):
    got = {r.version: (r.op, r.rows_written, r.snapshot_rows, r.negative_fares) for r in versioned.version_counts(_table(spark, HISTORY)).collect()}
    versions = sorted({r[1] for r in HISTORY})
    for v in versions:
        snap = _brute_snapshot(HISTORY, v)
        neg = sum(1 for r in snap.values() if r[4] is not None and r[4] < 0)
        written = [r for r in HISTORY if r[1] == v]
        assert got[v] == (written[0][2], len(written), len(snap), neg)
    assert set(got) == set(versions)


def test_five_small_appends_without_key(spark, tmp_root):
    path = tmp_root + "/t"
    rows = spark.createDataFrame([(7, 1.0), (7, 1.0)], "trip_id long, fare_amount double")
    for v in range(5):
        versioned.append_version(spark, rows, path, v, "append", _t(v))
    table = spark.read.parquet(path)
    counts = {r.version: r.snapshot_rows for r in versioned.version_counts(table.withColumn("trip_id", F.monotonically_increasing_id())).collect()}
    assert (counts[0], counts[2], counts[4]) == (2, 6, 10)
    dst = tmp_root + "/compacted"
    compacted = versioned.compact(spark, path, dst)
    assert compacted.count() == 10
    assert versioned.file_profile(spark, dst).first().files < versioned.file_profile(spark, path).first().files
    with pytest.raises(SourceIsDestination):
        versioned.compact(spark, path, path)


def test_update_is_a_new_version_and_keeps_history(spark, tmp_root):
    path = tmp_root + "/t"
    _table(spark, HISTORY).write.parquet(path)
    number = versioned.update(spark, path, "fare_amount < 0", {"fare_amount": -F.col("fare_amount")}, _t(30))
    assert number == 7
    table = spark.read.parquet(path)
    new = {r.trip_id: (r.op, r.fare_amount) for r in table.where("version = 7").collect()}
    assert new == {2: ("update", 7.0), 4: ("update", 1.0)}
    latest = versioned.snapshot(table)
    assert latest.where("fare_amount < 0").count() == 0
    assert versioned.snapshot(table, 6).where("fare_amount < 0").count() == 2
    assert versioned.update(spark, path, "fare_amount < 0", {"fare_amount": -F.col("fare_amount")}, _t(31)) is None
    assert spark.read.parquet(path).agg(F.max("version")).first()[0] == 7


def test_expire_keeps_every_snapshot_from_the_horizon(spark):
    table = _table(spark, HISTORY)
    horizon = versioned.retention_horizon(table, retention_hours=168)
    assert horizon == 3
    kept = versioned.expire(table, horizon)
    kept_rows = [tuple(r) for r in kept.collect()]
    assert len(kept_rows) == len(HISTORY) - 1
    for v in range(horizon, 8):
        a = {r.trip_id: r.version for r in versioned.snapshot(kept, v).collect()}
        b = {r.trip_id: r.version for r in versioned.snapshot(table, v).collect()}
        assert a == b
    assert versioned.retention_horizon(table, retention_hours=24 * 365) is None
    assert versioned.expire(table, None).count() == len(HISTORY)


def test_history_lists_each_version(spark):
    hist = {r.version: (r.op, r.rows) for r in versioned.history(_table(spark, HISTORY)).collect()}
    assert hist == {v: (next(r[2] for r in HISTORY if r[1] == v), len(list(g))) for v, g in itertools.groupby(sorted(HISTORY, key=lambda r: r[1]), key=lambda r: r[1])}


def test_expire_treats_copies_of_a_row_as_one(spark):
    copies = HISTORY + [HISTORY[0]]
    kept = versioned.expire(_table(spark, copies), 3)
    trip_1 = sorted(r.version for r in kept.where("trip_id = 1").collect())
    assert trip_1 == [3]
    trip_2 = sorted(r.version for r in kept.where("trip_id = 2").collect())
    assert trip_2 == [0, 6]


def test_command_line_compact_and_expire(spark, tmp_root):
    from meterline.__main__ import main

    src = tmp_root + "/t"
    for v in range(4):
        _table(spark, [r for r in HISTORY if r[1] == v]).write.mode("append").parquet(src)
    main(["compact", "--table", src, "--to", tmp_root + "/c"])
    assert sorted(map(tuple, spark.read.parquet(tmp_root + "/c").collect())) == sorted(map(tuple, spark.read.parquet(src).collect()))
    full = tmp_root + "/full"
    _table(spark, HISTORY).write.parquet(full)
    main(["expire", "--table", full, "--to", tmp_root + "/e", "--retention-hours", "168"])
    kept = spark.read.parquet(tmp_root + "/e")
    assert kept.count() == len(HISTORY) - 1
    assert kept.where("trip_id = 1 AND version = 0").count() == 0


def test_compaction_without_sort_keeps_rows_and_merges_files(spark, tmp_root):
    src = tmp_root + "/t"
    for v in range(4):
        _table(spark, [r for r in HISTORY if r[1] == v]).write.mode("append").parquet(src)
    out = versioned.compact(spark, src, tmp_root + "/c", sort=False)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, spark.read.parquet(src).collect()))
    assert versioned.file_profile(spark, tmp_root + "/c").first().files < versioned.file_profile(spark, src).first().files


def test_version_metrics_and_file_profile(spark, tmp_root):
    from meterline.plans.history import store_by_version

    path = store_by_version(spark, _table(spark, HISTORY))
    for v in sorted({r[1] for r in HISTORY}):
        m = versioned.version_metrics(spark, path, v).first()
        assert m.rows == sum(1 for r in HISTORY if r[1] == v)
        assert m.files >= 1 and m.bytes > 0
    missing = versioned.version_metrics(spark, path, 99).first()
    assert (missing.rows, missing.files, missing.bytes) == (0, 0, 0)
    before = versioned.file_profile(spark, path).first()
    assert before.files >= len({r[1] for r in HISTORY})
    versioned.compact(spark, path, tmp_root + "/c")
    after = versioned.file_profile(spark, tmp_root + "/c").first()
    assert after.files < before.files and after.bytes > 0


def test_update_by_catalog_name(spark, tmp_root):
    save_named(_table(spark, HISTORY), "trips_by_name", tmp_root + "/t")
    assert versioned.update_named(spark, "trips_by_name", "trip_id = 5", {"fare_amount": F.lit(3.5)}, _t(30)) == 7
    assert [r.fare_amount for r in spark.table("trips_by_name").where("version = 7").collect()] == [3.5]
    assert spark.table("trips_by_name").count() == len(HISTORY) + 1


def test_split_rows_are_read_from_their_own_folder(spark):
    parts = dict(split_by(spark, _table(spark, HISTORY), "version"))
    assert list(parts) == [0, 1, 2, 3, 4, 6]
    for version, rows in parts.items():
        assert sorted(r.trip_id for r in rows.collect()) == sorted(r[0] for r in HISTORY if r[1] == version)
        assert all(f"version_part={version}/" in name for name in rows.select("_metadata.file_path").distinct().toPandas()["file_path"])


def test_table_stored_commit_by_commit(spark, tmp_root):
    _table(spark, HISTORY).coalesce(1).write.parquet(f"{tmp_root}/{history.VERSIONS}")
    latest = history.version_write_metrics(spark, tmp_root).first()
    assert (latest.version, latest.rows, latest.files) == (6, 1, 1) and latest.bytes > 0
    files = {r.stage: r.files for r in history.table_file_profile(spark, tmp_root).collect()}
    assert files == {"before": 6, "after": 1}
