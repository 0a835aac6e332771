"""The JSON-lines reader: which lines parse, which become dead letters."""

from pyspark.sql import Row
from pyspark.sql import functions as F

from helpers import manifest, write_file
from meterline.plans import bronze
from meterline.plans.bronze import parse_batches, stage_batches
from meterline.schema import CORRUPT_COLUMN
from meterline.session import path_exists
from meterline.sources.json_feed import read_json, relative_file


def _parse(spark, root, lines):
    write_file(root, "landing/a.json", lines)
    staged = stage_batches(spark, root, manifest(spark, [("landing/a.json", "batch", 1)]), root + "/_stage")
    return staged.orderBy(F.monotonically_increasing_id()).collect()


def test_line_outcomes(spark, tmp_root):
    # Made-up feed lines, many deliberately broken, each with the outcome the reader must give.
    ok = '"vendor_id":"7","pickup_datetime":"2024-01-23 04:17:36"'
    cases = {
        # integer field: text, quoted digits, empty text, 2.0 and 3e9 are corrupt
        '{"passenger_count":"x"}': "corrupt",
        '{"passenger_count":"2"}': "corrupt",
        '{"passenger_count":""}': "corrupt",
        '{"passenger_count":2.0}': "corrupt",
        '{"passenger_count":3000000000}': "corrupt",
        # double field: quoted number is corrupt, NaN / Infinity parse
        '{"fare_amount":"1.5"}': "corrupt",
        '{"fare_amount":NaN}': "ok",
        '{"fare_amount":Infinity}': "ok",
        # string field takes other JSON values as text
        '{"vendor_id":7}': "ok",
        '{"vendor_id":{"z":1}}': "ok",
        # extra, missing, wrong-case fields and {} are fine
        '{"Vendor_Id":"1","extra":1}': "ok",
        "{}": "ok",
        # not an object
        "null": "corrupt",
        "42": "corrupt",
        '{"vendor_id":"1"': "corrupt",
        # single quotes are accepted
        "{'vendor_id':'1'}": "ok",
        "{" + ok + "} trailing junk": "ok",
    }
    lines = list(cases)
    rows = _parse(spark, tmp_root, lines)
    by_raw = {}
    for r in rows:
        if r[CORRUPT_COLUMN] is not None:
            by_raw[r[CORRUPT_COLUMN]] = "corrupt"
    assert len(rows) == len(lines)
    for line, want in cases.items():
        got = by_raw.get(line, "ok")
        assert got == want, (line, got)


def test_arrays_blank_lines_and_values(spark, tmp_root):
    # made-up lines for the test
    lines = [
        '[{"vendor_id":"1","fare_amount":1.5},{"vendor_id":"2","fare_amount":2.5}]',
        "[]",
        "",
        '{"vendor_id":" 01 ","passenger_count":3,"trip_distance":1,"fare_amount":-2,"payment_type":1}',
    ]
    rows = _parse(spark, tmp_root, lines)
    assert all(r[CORRUPT_COLUMN] is None for r in rows)
    assert sorted(r["vendor_id"] for r in rows) == [" 01 ", "1", "2"]
    last = [r for r in rows if r["vendor_id"] == " 01 "][0]
    assert (last["passenger_count"], last["trip_distance"], last["fare_amount"], last["payment_type"]) == (3, 1.0, -2.0, "1")


def test_source_file_and_batch_attached(spark, tmp_root):
    # made-up files; "bad" is a deliberately broken line
    write_file(tmp_root, "in/x/one.json", ['{"vendor_id":"1"}', "bad"])
    write_file(tmp_root, "in/y/two.json", ['{"vendor_id":"2"}'])
    write_file(tmp_root, "in/y/stream.json", ['{"vendor_id":"3"}'])
    m = manifest(spark, [("in/x/one.json", "batch", 5), ("in/y/two.json", "batch", 6), ("in/y/stream.json", "stream", None)])
    staged = stage_batches(spark, tmp_root, m, tmp_root + "/_stage")
    got = sorted(((r["_source_file"], r["ingest_batch"], r[CORRUPT_COLUMN]) for r in staged.collect()), key=repr)
    assert got == sorted([("in/x/one.json", 5, None), ("in/x/one.json", 5, "bad"), ("in/y/two.json", 6, None)], key=repr)


def test_selected_batches_read_only_their_files(spark, tmp_root):
    write_file(tmp_root, "a.json", ['{"vendor_id":"1"}'])
    write_file(tmp_root, "b.json", ['{"vendor_id":"2"}'])
    m = manifest(spark, [("a.json", "batch", 1), ("b.json", "batch", 2)])
    parsed = parse_batches(spark, tmp_root, m, batches=[2])
    assert [r["vendor_id"] for r in parsed.select("vendor_id", CORRUPT_COLUMN).collect()] == ["2"]
    assert all("a.json" not in f for f in parsed.inputFiles())


def test_full_parse_regardless_of_columns_read(spark, tmp_root):
    # a type error in a column a later step does not read must still mark the line corrupt
    # (made-up lines for the test)
    write_file(tmp_root, "a.json", ['{"vendor_id":"1","passenger_count":"x"}', '{"vendor_id":"2"}'])
    m = manifest(spark, [("a.json", "batch", 1)])
    staged = stage_batches(spark, tmp_root, m, tmp_root + "/_stage")
    assert staged.where(F.col(CORRUPT_COLUMN).isNotNull()).select("vendor_id").count() == 1
    assert read_json(spark, tmp_root).count() == 2


def test_file_names_with_special_characters(spark, tmp_root):
    rel = "in dir+1/a b+c%d.json"
    write_file(tmp_root, rel, ['{"vendor_id":"1"}'])
    staged = stage_batches(spark, tmp_root, manifest(spark, [(rel, "batch", 3)]), tmp_root + "/_stage")
    assert [(r["_source_file"], r["ingest_batch"]) for r in staged.collect()] == [(rel, 3)]


def test_unlisted_files_are_reported(spark, tmp_root):
    from meterline.plans.bronze import unlisted_files

    write_file(tmp_root, "in/a.json", ['{"vendor_id":"1"}'])
    write_file(tmp_root, "in/stray/b.json", ['{"vendor_id":"2"}'])
    m = manifest(spark, [("a.json", "batch", 1)])
    got = [(r.file_path, r.bytes) for r in unlisted_files(spark, tmp_root + "/in", m).collect()]
    assert got == [("stray/b.json", len('{"vendor_id":"2"}'))]


def test_plain_paths_are_not_decoded_by_patterns(spark, tmp_root, capsys):
    write_file(tmp_root, "a+b.json", ['{"vendor_id":"1"}'])
    rows = read_json(spark, tmp_root)
    rows.explain()
    assert "regexp" not in capsys.readouterr().out
    assert [r["_source_file"] for r in rows.collect()] == ["a+b.json"]


def test_many_files_are_found_by_their_folders(spark, tmp_root, monkeypatch):
    there = ["a.json", "in dir+1/b%c.json", "in dir+1/d.json", "in dir+1/deeper/e.json"]
    for path in [*there, "in dir+1/_hidden.json", "_hidden/f.json"]:
        write_file(tmp_root, path, ["{}"])
    missing = ["in dir+1/_hidden.json", "_hidden/f.json", "in dir+1/gone.json", "gone/g.json"]
    rows = [Row(file_path=path) for path in [*missing, *there]]
    one_by_one = bronze.readable(spark, tmp_root, rows)
    looked_up = []
    monkeypatch.setattr(bronze, "path_exists", lambda spark, path: looked_up.append(path) or path_exists(spark, path))
    monkeypatch.setattr(bronze, "LISTED_FROM", 3)
    assert bronze.readable(spark, tmp_root, rows) == one_by_one == (rows[4:], rows[:4])
    assert not [path for path in looked_up if path.endswith(".json")]


def test_one_task_reads_many_small_files(spark, tmp_root):
    for i in range(640):
        write_file(tmp_root, f"landing/{i}.json", ["{}"])
    assert read_json(spark, tmp_root).rdd.getNumPartitions() <= 8


def test_file_paths_are_relative_to_the_landing_root(spark):
    def relative(uri, root):
        return spark.range(1).select(relative_file(F.lit(uri), root)).first()[0]

    assert relative("file:///in/a/b.json", "/in") == relative("file:///in/a/b.json", "file:///in/") == "a/b.json"
    assert relative("file:///in/in/b.json", "/in") == "in/b.json"
    assert relative("file:///in/a%20+b.json", "/in") == "a +b.json"
    assert relative("file:///my%20in/a.json", "/my in") == "a.json"
    assert relative("hdfs://host:8020/in/a.json", "hdfs://host:8020/in") == "a.json"
    assert relative("file:///other/a.json", "/in") is None
