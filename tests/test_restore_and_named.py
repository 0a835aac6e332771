"""Restoring a versioned table, and updating a named table without a key; all rows are made up."""

import datetime as dt

from meterline.operators import named, versioned
from meterline.session import unique_name

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
SCHEMA = "trip_id long, version long, op string, written_at timestamp, vendor_id string, fare_amount double"


def test_restore_removes_later_trips_and_keeps_history(spark, tmp_root):
    path = tmp_root + "/t"
    rows = [(1, 0, "append", NOON, "a", 5.0), (2, 0, "append", NOON, None, -1.0), (2, 1, "update", NOON, "b", 1.0), (3, 2, "append", NOON, "c", -7.0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    table = lambda: spark.read.parquet(path)
    at = lambda v=None: sorted((r.trip_id, r.vendor_id, r.fare_amount) for r in versioned.snapshot(table(), v).collect())
    before = [at(v) for v in range(3)]
    assert versioned.restore(spark, path, 0, NOON) == 3
    assert at() == before[0] == [(1, "a", 5.0), (2, None, -1.0)]
    assert [at(v) for v in range(3)] == before
    assert sorted((r.as_of, r.trip_id) for r in versioned.snapshots(table(), [2, 3]).collect()) == [(2, 1), (2, 2), (2, 3), (3, 1), (3, 2)]
    counts = {r.version: (r.rows_written, r.snapshot_rows, r.negative_fares) for r in versioned.version_counts(table()).collect()}
    assert counts == {0: (2, 2, 1), 1: (1, 2, 0), 2: (1, 3, 1), 3: (2, 2, 1)}
    feed = [(r.trip_id, r.change, r.fare_amount) for r in versioned.changes(table(), 3).orderBy("trip_id", "change").collect()]
    assert feed == [(2, "update_after", -1.0), (2, "update_before", 1.0), (3, "delete", -7.0)]
    assert versioned.restore(spark, path, 3, NOON) is None
    kept = versioned.expire(table(), 3)
    assert sorted((r.trip_id, r.version) for r in kept.collect()) == [(1, 0), (2, 3)]
    assert versioned.restore(spark, path, 2, NOON) == 4 and at() == before[2]  # a restore can be undone
    assert [r.change for r in versioned.changes(table(), 4).where("trip_id = 3").collect()] == ["insert"]


def test_updates_of_a_named_table_keep_repeats_and_earlier_versions(spark, tmp_root):
    rows = [("a", -2.0), ("a", -2.0), ("a", None), (None, float("nan")), ("b", 3.0)]
    name = unique_name("fares")
    for folder in ("old", "new"):  # an existing table is replaced
        named.save(spark.createDataFrame(rows, "vendor string, fare double").repartition(3), name, f"{tmp_root}/{folder}")
    read = lambda v=None: sorted(map(repr, map(tuple, named.read(spark, name, v).collect())))
    first = read()
    fare = named.F.col("fare")
    assert named.update(spark, name, "fare < 0", {"fare": fare * -3}) == 1
    assert read() == sorted(map(repr, [("a", 6.0, 1), ("a", 6.0, 1), ("a", None, 0), (None, float("nan"), 0), ("b", 3.0, 0)]))
    assert named.update(spark, name, "fare < 0", {"fare": fare}) is None
    assert named.update(spark, name, "fare = 6", {"fare": fare + 1}) == 2
    assert read(0) == first and len(read(1)) == 5 and read(2).count("('a', 7.0, 2)") == 2
