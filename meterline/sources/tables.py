"""Stored-table readers: by path, by catalog name, and dead letters as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schema import CORRUPT_COLUMN
from meterline.session import path_exists


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table's current contents. Row order is not defined.

    Passing the schema (partition columns included) skips inference and fixes
    the types of partition columns.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name."""
    return spark.table(name)


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Dead letters as plain lines, each unwrapped to its original raw line.

    A dead letter is stored as a JSON object holding the raw line under
    ``_corrupt_record``; ``raw_line`` is that text exactly. Dead letters are
    only written when there are any, so a missing folder reads as empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], "raw_line string, dead_letter string")
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return text.select(
        F.get_json_object("value", f"$.{CORRUPT_COLUMN}").alias("raw_line"),
        F.col("value").alias("dead_letter"),
    )
