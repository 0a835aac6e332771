"""Adding to a table value by value."""

from meterline.sinks import tables


def test_many_values_share_few_appends_in_their_order(spark, tmp_root, monkeypatch):
    monkeypatch.setattr(tables, "APPENDS", 3)
    added, append = [], tables.append
    monkeypatch.setattr(tables, "append", lambda spark, rows, path: (added.append([r.batch for r in rows.collect()]), append(spark, rows, path)))
    rows = spark.createDataFrame([(b, x) for x in range(2) for b in (5, 3, 9, 1, 7, 8, None)], "batch long, x long")
    tables.append_each(spark, rows, tmp_root + "/added", "batch")
    assert added == [[1, 1, 3, 3], [5, 5, 7, 7], [8, 8, 9, 9]]
    assert spark.read.parquet(tmp_root + "/added").count() == 12
