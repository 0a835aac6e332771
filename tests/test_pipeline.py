"""Bronze → silver → gold over a small made-up messy batch."""

import pytest
from pyspark.sql import functions as F

from helpers import MESSY_BATCH, manifest, write_file
from meterline.plans import bronze, silver
from meterline.plans.layout import Layout
from meterline.sinks.tables import SchemaMismatch, SourceIsDestination, append, replace
from meterline.sources.tables import read_dead_letters


@pytest.fixture
def landed(spark, tmp_root):
    write_file(tmp_root, "landing/batch/f1.json", MESSY_BATCH)
    return tmp_root + "/landing", manifest(spark, [("batch/f1.json", "batch", 1)])


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_rerun_replaces_only_its_batch(spark, tmp_root):
    write_file(tmp_root, "in/a.json", MESSY_BATCH[:2])
    write_file(tmp_root, "in/b.json", MESSY_BATCH[2:])
    files = manifest(spark, [("a.json", "batch", 1), ("b.json", "batch", 2)])
    layout = Layout(tmp_root + "/lake")
    bronze.ingest(spark, tmp_root + "/in", files, layout)
    before = _rows(bronze.read_bronze(spark, layout), ["ingest_batch", "vendor_id", "fare_amount"])
    bronze.ingest(spark, tmp_root + "/in", files, layout, batches=[2])
    bronze.ingest(spark, tmp_root + "/in", files, layout, batches=[1])
    assert _rows(bronze.read_bronze(spark, layout), ["ingest_batch", "vendor_id", "fare_amount"]) == before
    assert bronze.read_dead_letter_table(spark, layout).count() == 1


def test_unknown_rules_quarantined_by_default_and_dropped_on_request(spark, tmp_root):
    # made-up trips: undecided rules, a repeated key and an empty vendor
    lines = [
        '{"vendor_id":"1","pickup_datetime":"2024-01-01 10:00:00","passenger_count":1,"trip_distance":1.0,"fare_amount":null,"payment_type":"1"}',
        '{"vendor_id":null,"pickup_datetime":"2024-01-01 10:00:00","passenger_count":1,"trip_distance":1.0,"fare_amount":null,"payment_type":"1"}',
        '{"vendor_id":"1","pickup_datetime":"2024-01-01 11:00:00","passenger_count":1,"trip_distance":1.0,"fare_amount":11,"payment_type":"5"}',
        '{"vendor_id":"1","pickup_datetime":"2024-01-01 11:00:00","passenger_count":1,"trip_distance":1.0,"fare_amount":10,"payment_type":null}',
        '{"vendor_id":"","pickup_datetime":"2024-01-01 12:00:00","passenger_count":6,"trip_distance":1.0,"fare_amount":10,"payment_type":null}',
    ]
    write_file(tmp_root, "in/a.json", lines)
    files = manifest(spark, [("a.json", "batch", 1)])
    for mode, expected_quarantine in (("quarantine", 2), ("drop", 1)):
        layout = Layout(f"{tmp_root}/lake-{mode}")
        bronze.ingest(spark, tmp_root + "/in", files, layout)
        run = silver.refine(spark, layout, on_unknown=mode)
        assert run.quarantine.count() == expected_quarantine
        assert _rows(run.silver, ["vendor_id", "fare_amount", "payment_type"]) == sorted([("", 10.0, None), ("1", 10.0, None)], key=repr)


def test_sinks_refuse_mismatch_and_self_overwrite(spark, tmp_root):
    path = tmp_root + "/t"
    append(spark, spark.createDataFrame([(1, "a")], "x int, y string"), path)
    with pytest.raises(SchemaMismatch):
        append(spark, spark.createDataFrame([("1", "a")], "x string, y string"), path)
    assert spark.read.parquet(path).count() == 1
    with pytest.raises(SourceIsDestination):
        replace(spark.read.parquet(path), path)
    assert spark.read.parquet(path).count() == 1


def test_pending_ingest_reads_only_new_batches(spark, tmp_root):
    write_file(tmp_root, "in/a.json", MESSY_BATCH[:3])
    layout = Layout(tmp_root + "/lake")
    first = manifest(spark, [("a.json", "batch", 1)])
    run = bronze.ingest_new(spark, tmp_root + "/in", first, layout)
    assert run.bronze_rows == 3
    assert bronze.ingest_new(spark, tmp_root + "/in", first, layout) is None
    write_file(tmp_root, "in/b.json", MESSY_BATCH[3:])
    write_file(tmp_root, "in/empty.json", [""])
    second = manifest(spark, [("a.json", "batch", 1), ("b.json", "batch", 2), ("empty.json", "batch", 3)])
    assert bronze.pending_batches(spark, second, layout) == [2, 3]
    run = bronze.ingest_new(spark, tmp_root + "/in", second, layout)
    assert (run.parsed_rows, run.bronze_rows, run.dead_letters) == (7, 6, 1)
    assert bronze.read_bronze(spark, layout).count() == 9
    ledger = {r.ingest_batch: (r.files, r.parsed_rows) for r in bronze.read_ledger(spark, layout).collect()}
    assert ledger == {1: (1, 3), 2: (1, 7), 3: (1, 0)}
    assert bronze.pending_batches(spark, second, layout) == []


def test_clean_batch_writes_no_dead_letters_and_reads_empty(spark, tmp_root):
    write_file(tmp_root, "in/a.json", MESSY_BATCH[:2])
    layout = Layout(tmp_root + "/lake")
    run = bronze.ingest(spark, tmp_root + "/in", manifest(spark, [("a.json", "batch", 1)]), layout)
    assert run.dead_letters == 0
    assert bronze.read_dead_letter_table(spark, layout).count() == 0
    assert read_dead_letters(spark, layout.dead_letters).count() == 0


def test_command_line_refresh_then_nothing_pending(spark, tmp_root, landed, capsys):
    from meterline.__main__ import main

    root, files = landed
    files.write.parquet(tmp_root + "/manifest")
    main(["refresh", "--landing", root, "--manifest", tmp_root + "/manifest", "--root", tmp_root + "/lake"])
    main(["ingest-pending", "--landing", root, "--manifest", tmp_root + "/manifest", "--root", tmp_root + "/lake"])
    out = capsys.readouterr().out
    assert "vendor_revenue_summary" in out and out.rstrip().endswith("nothing pending")
    assert silver.read_silver(spark, Layout(tmp_root + "/lake")).count() == 3


def test_directory_ingest_without_manifest(spark, tmp_root):
    write_file(tmp_root, "raw/part1.json", MESSY_BATCH)
    layout = Layout(tmp_root + "/lake")
    run = bronze.ingest_directory(spark, tmp_root + "/raw", layout, batch_id=5)
    assert (run.parsed_rows, run.bronze_rows, run.dead_letters) == (10, 9, 1)
    bronze.ingest_directory(spark, tmp_root + "/raw", layout, batch_id=5)
    assert bronze.read_bronze(spark, layout).count() == 9
    bronze.ingest_directory(spark, tmp_root + "/raw", layout)
    assert bronze.read_bronze(spark, layout).count() == 18
    assert bronze.read_dead_letter_table(spark, layout).count() == 2
    assert silver.refine(spark, layout).silver.count() == 3


def test_command_line_directory_ingest(spark, tmp_root, capsys):
    from meterline.__main__ import main

    write_file(tmp_root, "raw/part1.json", MESSY_BATCH)
    main(["ingest-dir", "--source", tmp_root + "/raw", "--root", tmp_root + "/lake", "--batch-id", "9"])
    assert capsys.readouterr().out.strip() == "ingested 9 rows, 1 dead letters"
