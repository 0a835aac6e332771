"""Incremental file ingest: resume, replay and checkpoint pairing."""

import os
import shutil

import pytest

from helpers import write_file
from meterline.streaming import ingest as streaming

# Made up for the tests: two files of two trips each, the second with a cut-off line.
FILE_1 = [
    '{"vendor_id":"7","pickup_datetime":"2024-01-28 06:12:44","passenger_count":1,"trip_distance":11.3,"fare_amount":41.6,"payment_type":"2"}',
    '{"vendor_id":"6","pickup_datetime":"2024-01-28 06:59:02","passenger_count":5,"trip_distance":0.9,"fare_amount":7.1,"payment_type":"1"}',
]
FILE_2 = [
    "{broken",
    '{"vendor_id":"6","pickup_datetime":"2024-01-29 17:20:36","passenger_count":3,"trip_distance":4.4,"fare_amount":19.9,"payment_type":"4"}',
    '{"vendor_id":"7","pickup_datetime":"2024-01-29 18:05:11","passenger_count":2,"trip_distance":2.2,"fare_amount":12.7,"payment_type":"1"}',
]


def test_second_run_reads_only_new_files(spark, tmp_root):
    land, sink, ck = tmp_root + "/land", tmp_root + "/sink", tmp_root + "/ck"
    dl, dl_ck = tmp_root + "/dl", tmp_root + "/dl_ck"
    write_file(land, "s/f1.json", FILE_1)
    streaming.ingest_stream(spark, land, sink, ck, dead_letters=(dl, dl_ck))
    assert streaming.read_sink(spark, sink).count() == 2
    write_file(land, "s/f2.json", FILE_2)
    streaming.ingest_stream(spark, land, sink, ck, dead_letters=(dl, dl_ck))
    rows = streaming.read_sink(spark, sink).collect()
    assert len(rows) == 4
    assert sorted(r.source_file for r in rows) == ["s/f1.json"] * 2 + ["s/f2.json"] * 2
    ledger = {r.source_file: r.rows for r in streaming.ingest_ledger(streaming.read_sink(spark, sink)).collect()}
    assert ledger == {"s/f1.json": 2, "s/f2.json": 2}
    dead = streaming.read_sink(spark, dl).collect()
    assert [(r.source_file, r._corrupt_record) for r in dead] == [("s/f2.json", "{broken")]


def test_uncommitted_batch_is_redone_without_duplicates(spark, tmp_root):
    land, sink, ck = tmp_root + "/land", tmp_root + "/sink", tmp_root + "/ck"
    write_file(land, "f1.json", FILE_1)
    write_file(land, "f2.json", FILE_2)
    streaming.ingest_stream(spark, land, sink, ck, max_files_per_trigger=1)
    assert streaming.read_sink(spark, sink).count() == 4
    commits = os.path.join(ck, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # restart from a copy of the checkpoint without its last commit record, as a
    # stop between writing that batch and committing it would leave it
    crashed = tmp_root + "/ck_crashed"
    shutil.copytree(ck, crashed, ignore=lambda d, names: [n for n in names if d == commits and n in (str(last), f".{last}.crc")])
    streaming.ingest_stream(spark, land, sink, crashed, max_files_per_trigger=1)
    assert os.path.exists(os.path.join(crashed, "commits", str(last)))
    assert streaming.read_sink(spark, sink).count() == 4


def test_mismatched_checkpoint_is_rejected(spark, tmp_root):
    land, sink, ck = tmp_root + "/land", tmp_root + "/sink", tmp_root + "/ck"
    write_file(land, "f1.json", FILE_1)
    streaming.ingest_stream(spark, land, sink, ck)
    with pytest.raises(streaming.CheckpointMismatch):
        streaming.ingest_stream(spark, land, sink, tmp_root + "/new_ck")
    with pytest.raises(streaming.CheckpointMismatch):
        streaming.ingest_stream(spark, land, tmp_root + "/new_sink", ck)
    assert streaming.read_sink(spark, sink).count() == 2


def test_batch_writes_into_a_stream_sink_are_refused(spark, tmp_root):
    from meterline.sinks.tables import StreamSinkWrite, append, replace

    land, sink, ck = tmp_root + "/land", tmp_root + "/sink", tmp_root + "/ck"
    write_file(land, "f1.json", FILE_1)
    streaming.ingest_stream(spark, land, sink, ck)
    rows = streaming.read_sink(spark, sink)
    with pytest.raises(StreamSinkWrite):
        append(spark, rows, sink)
    with pytest.raises(StreamSinkWrite):
        replace(rows.limit(1), sink)
    assert streaming.read_sink(spark, sink).count() == 2


def test_command_line_stream_run(spark, tmp_root):
    from meterline.__main__ import main
    from meterline.plans.layout import Layout

    write_file(tmp_root + "/land", "f2.json", FILE_2)
    main(["stream", "--landing", tmp_root + "/land", "--root", tmp_root + "/lake", "--dead-letters"])
    layout = Layout(tmp_root + "/lake")
    assert streaming.read_sink(spark, layout.stream_bronze).count() == 2
    assert streaming.read_sink(spark, layout.stream_dead_letters).count() == 1


def test_a_new_file_with_an_old_timestamp_is_read(spark, tmp_root):
    land, sink, ck = tmp_root + "/land", tmp_root + "/sink", tmp_root + "/ck"
    write_file(land, "f1.json", FILE_1)
    streaming.ingest_stream(spark, land, sink, ck)
    late = write_file(land, "f2.json", FILE_2)
    month_ago = os.path.getmtime(late) - 30 * 86400
    os.utime(late, (month_ago, month_ago))
    streaming.ingest_stream(spark, land, sink, ck)
    assert streaming.read_sink(spark, sink).count() == 4
