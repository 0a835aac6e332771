"""Table writers: staging, schema-checked append, guarded replace, dead letters,
quarantine and catalog tables. All write Parquet except dead letters, which are
kept as JSON for inspection.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.session import names_in, path_exists, work_dir

#: Writes in which ``append_each`` adds a table, at most.
APPENDS = 128


class SchemaMismatch(ValueError):
    """An append whose columns or types differ from the stored table's."""


class SourceIsDestination(ValueError):
    """A replace whose rows are read from the location being replaced."""


class StreamSinkWrite(ValueError):
    """A batch write into the folder of a streaming file sink."""


def _refuse_stream_sink(spark: SparkSession, path: str) -> None:
    # A streaming file sink lists its files in _spark_metadata; files written
    # beside that log would be invisible to readers of the sink, or corrupt it.
    if path_exists(spark, f"{path.rstrip('/')}/_spark_metadata"):
        raise StreamSinkWrite(f"{path} is a streaming sink; batch writes into it are refused")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _normal(path: str) -> str:
    p = path
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
            break
    return p.rstrip("/")


def reads_from(df: DataFrame, path: str) -> bool:
    """Whether any file behind ``df`` lies under ``path``.

    A target that does not exist yet cannot be read from, so the file list
    (metadata Spark's driver holds for the scan anyway) is only consulted when
    the target already exists.
    """
    if not path_exists(df.sparkSession, path):
        return False
    target = _normal(path) + "/"
    return any(_normal(f).startswith(target) or _normal(f) == target[:-1] for f in df.inputFiles())


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write every row and column once, replacing the staging table, and read it back.

    Later branches then share one parse instead of re-reading the source.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def split_by(spark: SparkSession, df: DataFrame, column: str) -> Iterator[tuple[object, DataFrame]]:
    """(value, its rows) for each value of an integer column, in rising order; NULL is left out.

    The rows are written once, in a folder per value, so reading one value's
    rows never scans the others. For columns of few values, such as batches.
    """
    path, part = work_dir(spark, "split"), f"{column}_part"
    df.withColumn(part, F.col(column)).hint("rebalance", part).write.partitionBy(part).parquet(path)
    schema = T.StructType([*df.schema.fields, T.StructField(part, df.schema[column].dataType)])
    stored = spark.read.schema(schema).parquet(path)
    for row in stored.select(part).where(F.col(part).isNotNull()).distinct().orderBy(part).collect():
        yield row[part], stored.where(F.col(part) == F.lit(row[part])).drop(part)


def append_each(spark: SparkSession, df: DataFrame, path: str, column: str) -> None:
    """Append the rows of one value of an integer column after the other, in rising order; NULL is left out.

    With more than APPENDS values, several successive ones share an append,
    which writes them in their order: the number of writes, each of which lists
    the table, doesn't grow with the number of values.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    shared = values.select(column, F.ntile(APPENDS).over(Window.orderBy(column)).alias("_append"))
    for _, rows in split_by(spark, df.join(F.broadcast(shared), column), "_append"):
        append(spark, rows.select(*df.columns).orderBy(column), path)


def append(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows to a table, creating it on first use.

    The stored schema is compared column by column (name and type, in order)
    before anything is written; a mismatch raises ``SchemaMismatch``.
    """
    _refuse_stream_sink(spark, path)
    if path_exists(spark, path):
        stored = spark.read.parquet(path).schema
        if not _same_shape(stored, df.schema, partition_by or []):
            raise SchemaMismatch(
                f"append to {path} refused: table has {_shape(stored)}, rows have {_shape(df.schema)}"
            )
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _same_shape(stored: T.StructType, incoming: T.StructType, partition_by: list[str]) -> bool:
    """Data columns must match in order, name and type; partition columns by name.

    Partition values are inferred back from folder names, so an integer
    partition column may read back as int or bigint.
    """
    data_stored = [c for c in _shape(stored) if c[0] not in partition_by]
    data_incoming = [c for c in _shape(incoming) if c[0] not in partition_by]
    if data_stored != data_incoming:
        return False
    kinds_stored = {n: t for n, t in _shape(stored) if n in partition_by}
    kinds_incoming = {n: t for n, t in _shape(incoming) if n in partition_by}
    if set(kinds_stored) != set(kinds_incoming):
        return False
    return all(
        kinds_stored[n] == kinds_incoming[n] or {kinds_stored[n], kinds_incoming[n]} <= {"int", "bigint"}
        for n in kinds_stored
    )


def replace(df: DataFrame, path: str, partition_by: list[str] | None = None, per_partition: bool = False) -> None:
    """Replace a table's contents (or, with ``per_partition``, only the partitions written).

    Overwriting the location the rows are read from would destroy them before
    they are read, so that case raises ``SourceIsDestination`` and writes nothing.
    """
    _refuse_stream_sink(df.sparkSession, path)
    if reads_from(df, path):
        raise SourceIsDestination(f"refusing to overwrite {path}: the rows are read from it")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if per_partition:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str, clear: Iterable[object] | None = None) -> list[object]:
    """Write a table partitioned by a column, replacing the partitions that get rows; returns their values.

    All others are emptied, or only those listed in ``clear``. The new files are
    moved into place once all of them are written: the rows may be read from the
    same table, and a failed write leaves it as it was. Rows are dealt out by
    partition, so each one gets few files.
    """
    spark = df.sparkSession
    _refuse_stream_sink(spark, path)
    written = Observation(f"partitions of {path}")
    observed = df.observe(written, F.collect_set(column).alias("values")).hint("rebalance", column)
    observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    values = _observed_values(written, df)
    full, stored = {f"{column}={value}" for value in values}, set(names_in(spark, path))
    wanted = {n for n in stored if n.startswith(f"{column}=")} if clear is None else {f"{column}={value}" for value in clear} & stored
    nothing = spark.createDataFrame([], df.drop(column).schema)
    for name in sorted(wanted - full):
        nothing.write.mode("overwrite").parquet(f"{path}/{name}")
    return values


def _observed_values(written: Observation, df: DataFrame) -> list[object]:
    try:
        return list(written.get["values"])
    except Py4JJavaError:  # a plan that turns out to have no rows may end without metrics
        if df.isEmpty():
            return []
        raise


def write_dead_letters(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write corrupt rows as JSON dead letters, replacing only the partitions present.

    Each dead letter is a JSON object that wraps the raw line (NULL fields are
    omitted). Callers skip the write when there are no corrupt rows.
    """
    writer = df.write.mode("overwrite" if partition_by else "append")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.json(path)


def write_quarantine(df: DataFrame, path: str, feed_column: str, clear: Iterable[object] | None = None) -> None:
    """Replace the quarantined rows of every feed, or only of those in ``df`` and in ``clear``.

    The table exists afterwards even when there are no failing rows.
    """
    replace_partitions(df, path, feed_column, clear)


def save_named(df: DataFrame, name: str, path: str) -> None:
    """Create or replace a catalog table ``name`` stored at ``path``."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
