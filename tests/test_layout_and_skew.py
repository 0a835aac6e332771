"""Frequent values among very many, and how much of a clustered table a filter can skip; all rows are made up."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterline.operators.clustering import compact_clustered
from meterline.operators.skew import frequent_values
from meterline.sinks.tables import SourceIsDestination


def test_frequent_values_among_very_many(spark):
    n = 400_000
    part = F.col("id") % 1000
    rows = spark.range(n).select(
        F.when(part < 11, "hot").when(part < 21, "just not").when(part < 40, None).otherwise(F.col("id").cast("string")).alias("text"),
        F.when(part < 15, -0.0).when(part < 30, 0.0).when(part < 60, float("nan")).otherwise(F.col("id") + 0.5).alias("number"),
        F.array("id").alias("ignored"),
    )
    got = {(r.column_name, r.text_value, repr(r.number_value)): (r.rows, r.share) for r in frequent_values(rows).collect()}
    assert got == {
        ("text", "hot", "None"): (4400, 0.011), ("text", None, "None"): (7600, 0.019),
        ("number", None, "0.0"): (12000, 0.03), ("number", None, "nan"): (12000, 0.03),
    }
    assert frequent_values(rows.limit(0)).count() == 0


def test_a_filter_on_either_column_skips_most_row_groups(spark, tmp_root):
    src, dst = tmp_root + "/small", tmp_root + "/clustered"
    hour = F.timestamp_seconds(F.lit(1_704_067_200) + (F.rand(1) * 30 * 86400).cast("long"))
    rows = spark.range(60_000).select(
        "id", F.when(F.col("id") % 500 == 0, F.timestamp_seconds(F.col("id"))).otherwise(hour).alias("at"),  # some outlying times
        F.when(F.rand(2) < 0.12, 237).otherwise((F.rand(3) * 265).cast("int") + 1).alias("zone"),
    )
    rows.repartition(40).write.parquet(src)
    copy = compact_clustered(spark, src, dst, ["at", "zone"], target_bytes=300_000, blocks=24)
    assert copy.exceptAll(spark.read.parquet(src)).count() == 0 and copy.count() == 60_000
    groups = []
    for path in glob.glob(dst + "/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        for g in range(meta.num_row_groups):
            found = {meta.row_group(g).column(c).path_in_schema: meta.row_group(g).column(c).statistics for c in range(3)}
            groups.append((found["at"].min.date(), found["at"].max.date(), found["zone"].min, found["zone"].max))
    assert len(glob.glob(dst + "/*.parquet")) < 10 and len(groups) >= 64
    for day in {g[0] for g in groups if g[0].year == 2024}:
        assert sum(first <= day <= last for first, last, _, _ in groups) < len(groups) / 3
    for zone in range(1, 266):
        assert sum(low <= zone <= high for _, _, low, high in groups) < len(groups) / 3
    with pytest.raises(SourceIsDestination):
        compact_clustered(spark, src, src, ["at"])
