"""Named tables without a key: saved, updated and read by name, with every version readable.

The first write numbers the rows, so that equal rows stay apart. An update adds
the changed rows under their numbers as a new version, in a partition of its
own; older versions stay as they are. Readers leave out rows that a later
version replaces. Only the numbers of changed rows are needed for that, which
Spark broadcasts where they are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.versioned import VERSION

ROW = "_row"


def save(df: DataFrame, name: str, path: str) -> None:
    """Create or replace the table ``name``, stored at ``path``, with these rows as version 0."""
    numbered = df.withColumns({ROW: F.monotonically_increasing_id(), VERSION: F.lit(0).cast("long")})
    numbered.write.mode("overwrite").option("path", path).partitionBy(VERSION).saveAsTable(name)


def versions(spark: SparkSession, name: str) -> list[int]:
    """The versions of a table, from its list of partitions."""
    return sorted(int(row[0].split("=")[1]) for row in spark.sql(f"SHOW PARTITIONS {name}").collect())


def read(spark: SparkSession, name: str, version: int | None = None) -> DataFrame:
    """The table as of a version (the latest by default); ``version`` tells which write a row is from."""
    return _numbered(spark, name, version).drop(ROW)


def _numbered(spark: SparkSession, name: str, version: int | None) -> DataFrame:
    table = spark.table(name)
    rows = table if version is None else table.where(F.col(VERSION) <= F.lit(version))
    changed = rows.where(F.col(VERSION) > 0).groupBy(ROW).agg(F.max(VERSION).alias("_newest"))
    current = rows.join(changed, ROW, "left").where(F.col("_newest").isNull() | (F.col("_newest") == F.col(VERSION)))
    return current.select(table.columns)


def update(spark: SparkSession, name: str, where: str | Column, assignments: dict[str, Column]) -> int | None:
    """``UPDATE name SET ... WHERE ...`` as a new version; returns its number, or None if no row matches.

    Equal rows are updated alike; a condition that is NULL doesn't match.
    """
    number = versions(spark, name)[-1] + 1
    matches = F.coalesce(F.expr(where) if isinstance(where, str) else where, F.lit(False))
    changed = _numbered(spark, name, None).where(matches).withColumns(assignments | {VERSION: F.lit(number).cast("long")})
    changed.write.mode("append").partitionBy(VERSION).saveAsTable(name)
    return number if versions(spark, name)[-1] == number else None
