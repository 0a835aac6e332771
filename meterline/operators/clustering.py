"""Tables laid out by two columns at once, so that a filter on either one skips most of the data."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.versioned import file_profile
from meterline.sinks.tables import SourceIsDestination, reads_from

#: Bits of a column's rank in the order; a column is cut into 2 ** BITS ranges of about equal rows.
BITS = 7


def z_order(df: DataFrame, columns: list[str], bits: int = BITS) -> tuple[DataFrame, Column]:
    """Rows with the ranks of the given numeric or time columns (``_rank0``, ...), and their order along a Z-curve.

    Ranks come from approximate quantiles, so outlying values and hot ones don't
    leave other ranges empty. NULL and NaN rank last.
    """
    ranks = [f"_rank{i}" for i in range(len(columns))]
    numbers = df.withColumns({r: F.col(c).cast("double") for r, c in zip(ranks, columns)})
    cuts = numbers.approxQuantile(ranks, [i / 2**bits for i in range(1, 2**bits)], 0.25 / 2**bits)
    for rank, points in zip(ranks, cuts):
        splits = [float("-inf"), *sorted(set(points)), float("inf")]
        found = Bucketizer(splits=splits, inputCol=rank, outputCol="_range", handleInvalid="keep").transform(numbers)
        numbers = found.withColumn(rank, F.least(F.col("_range"), F.lit(2**bits - 1)).cast("long")).drop("_range")

    def bit(rank: str, i: int, place: int) -> Column:
        return F.shiftleft(F.shiftright(F.col(rank), i).bitwiseAND(F.lit(1)), place)

    mixed = [bit(rank, i, i * len(ranks) + k) for i in range(bits) for k, rank in enumerate(ranks)]
    return numbers, reduce(Column.bitwiseOR, mixed)


def compact_clustered(spark: SparkSession, src: str, dst: str, columns: list[str], target_bytes: int = 128 * 1024 * 1024, blocks: int = 16) -> DataFrame:
    """Rewrite a table's files as about ``size / target_bytes`` large ones at ``dst``, clustered by several columns.

    Rows are unchanged. Files and, within them, about ``blocks`` row groups hold
    rows that lie close in all the columns, so the lowest and highest values
    that Parquet stores for each let a filter on any of them skip the others.
    """
    table = spark.read.parquet(src)
    if src.rstrip("/") == dst.rstrip("/") or reads_from(table, dst):
        raise SourceIsDestination("compaction writes to a new location")
    files = max(1, round(file_profile(spark, src).first()["bytes"] / target_bytes))
    ranked, place = z_order(table, columns)
    order = ["_place", *columns]  # the columns split a hot place further
    laid_out = ranked.withColumn("_place", place).repartitionByRange(files, *order).sortWithinPartitions(*order)
    writer = laid_out.select(*table.columns).write.mode("errorifexists")
    writer.option("parquet.block.size", max(1, target_bytes // blocks)).parquet(dst)
    return spark.read.parquet(dst)
