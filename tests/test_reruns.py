"""Nothing is lost and nothing old is kept: late, missing and corrected files, failed runs, very large sums."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from helpers import MESSY_BATCH, manifest, write_file
from meterline.operators.metrics import distribution, revenue_shares
from meterline.plans import bronze, silver
from meterline.plans.layout import Layout
from meterline.session import checkpoint_root, names_in


def test_unreadable_files_are_named_and_stay_pending(spark, tmp_root):
    layout, land = Layout(tmp_root + "/lake"), tmp_root + "/in"
    for name in ("a.json", "_hidden.json"):
        write_file(land, name, MESSY_BATCH[:2])
    files = manifest(spark, [("a.json", "batch", 1), ("_hidden.json", "batch", 2), ("absent.json", "batch", 3)])
    run = bronze.ingest(spark, land, files, layout)
    assert sorted(r.file_path for r in run.unread_files.collect()) == ["_hidden.json", "absent.json"]
    assert bronze.pending_batches(spark, files, layout) == [2, 3]


def test_rerunning_a_changed_file_leaves_no_old_rows(spark, tmp_root):
    layout, land = Layout(tmp_root + "/lake"), tmp_root + "/in"
    files = manifest(spark, [("a.json", "batch", 1), ("b.json", "batch", 2)])
    counts = lambda: (bronze.read_bronze(spark, layout).count(), bronze.read_dead_letter_table(spark, layout).count())
    write_file(land, "b.json", MESSY_BATCH[:1])
    write_file(land, "a.json", [MESSY_BATCH[0], MESSY_BATCH[4]])
    bronze.ingest(spark, land, files, layout)
    assert counts() == (2, 1)
    write_file(land, "a.json", MESSY_BATCH[:2])
    bronze.ingest(spark, land, files, layout, batches=[1])
    assert counts() == (3, 0)
    write_file(land, "a.json", [MESSY_BATCH[4]])
    bronze.ingest(spark, land, files, layout, batches=[1])
    assert counts() == (1, 1)


@pytest.mark.parametrize("bad", [0, 1, 2])
def test_an_array_with_a_bad_element_is_one_dead_letter(spark, tmp_root, bad):
    trips = [MESSY_BATCH[0]] * 3
    trips[bad] = trips[bad].replace("2.75", '"far"')
    write_file(tmp_root, "in/a.json", ["[" + ",".join(trips) + "]"])
    run = bronze.ingest(spark, tmp_root + "/in", manifest(spark, [("a.json", "batch", 1)]), Layout(tmp_root + "/lake"))
    assert (run.bronze_rows, run.dead_letters) == (0, 1)


def test_a_failed_refine_leaves_silver_readable(spark, tmp_root):
    layout, land = Layout(tmp_root + "/lake"), tmp_root + "/in"
    write_file(land, "a.json", MESSY_BATCH)
    bronze.ingest(spark, land, manifest(spark, [("a.json", "batch", 1)]), layout)
    silver.refine(spark, layout)
    with pytest.raises(PySparkException):  # the only rule lets a missing vendor through
        silver.refine(spark, layout, rules={"any": F.col("trip_distance") > 0})
    assert silver.read_silver(spark, layout).count() == 3
    assert silver.read_quarantine(spark, layout).count() == 5


def test_revenue_above_a_trillion_is_exact(spark):
    trips = spark.range(2_000_000).select(F.when(F.col("id") % 2 == 0, "1").otherwise("2").alias("payment_type"), F.lit(1500000.25).alias("fare_amount"))
    expected = [("1", 1500000250000.0, 50.0), ("2", 1500000250000.0, 50.0)]
    assert sorted(map(tuple, revenue_shares(trips).collect())) == expected
    assert [r.revenue for r in distribution(trips).collect()] == [1500000250000.0] * 2


def test_checkpoint_folder_is_required_on_a_cluster():
    class Conf:
        get = staticmethod(lambda key, default=None: default)

    class Session:
        conf = Conf()
        sparkContext = type("Context", (), {"master": "spark://host:7077", "getCheckpointDir": lambda self: None})()

    with pytest.raises(RuntimeError):
        checkpoint_root(Session())


def test_successive_batches_share_a_folder_and_are_replaced_one_by_one(spark, tmp_root):
    layout, land = Layout(tmp_root + "/lake"), tmp_root + "/in"
    names = [f"{k}.json" for k in range(5)]
    for name in names:
        write_file(land, name, MESSY_BATCH[:5])
    files = manifest(spark, [(name, "batch", 1000 + k) for k, name in enumerate(names)])
    bronze.ingest(spark, land, files, layout)
    assert [len([n for n in names_in(spark, table) if "=" in n]) for table in (layout.bronze, layout.dead_letters)] == [1, 1]
    write_file(land, names[2], MESSY_BATCH[:2])
    bronze.ingest(spark, land, files, layout, batches=[1002])
    for table, counts in ((bronze.read_bronze(spark, layout), [4, 4, 2, 4, 4]), (bronze.read_dead_letter_table(spark, layout), [1, 1, 0, 1, 1])):
        found = {row["ingest_batch"]: row["count"] for row in table.groupBy("ingest_batch").count().collect()}
        assert [found.get(1000 + k, 0) for k in range(5)] == counts
