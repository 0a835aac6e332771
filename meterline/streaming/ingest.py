"""Incremental ingest of landed JSON-lines files with Structured Streaming.

The file source picks up files under a landing root, oldest first, each once.
Rows parse exactly as in the batch bronze job. Well-formed rows are appended to
a Parquet sink under a checkpoint; with ``trigger(availableNow=True)`` a run
takes every file waiting at its start, in as many micro-batches as it likes,
and stops. The file sink logs each committed batch in ``_spark_metadata``:
readers of the sink see only committed batches, and a batch that was written
but not recorded in the checkpoint is redone on restart without adding rows.

A sink and its checkpoint are a pair. A new checkpoint on an old sink would
skip batches, so ``ingest_stream`` records the pairing and refuses a mismatch.
Corrupt lines are dropped by the bronze stream; ``dead_letter_stream`` keeps
them in a second query with its own checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterline.operators.parse import corrupt, well_formed
from meterline.schema import CORRUPT_COLUMN, FEED_SCHEMA, SOURCE_FILE_COLUMN, TRIP_FIELDS
from meterline.session import path_exists, prepare
from meterline.sources.json_feed import read_json_stream

PAIR_MARKER = "_meterline_pair"


class CheckpointMismatch(RuntimeError):
    """A checkpoint and a sink that were not created together."""


class StreamTimeout(RuntimeError):
    """A streaming run in which no micro-batch ended within the time limit."""


def bronze_stream(spark: SparkSession, landing_root: str, schema: T.StructType = FEED_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """Well-formed stream rows: ``source_file`` and the six trip fields (stateless)."""
    raw = read_json_stream(spark, landing_root, schema, max_files_per_trigger)
    return well_formed(raw).select(F.col(SOURCE_FILE_COLUMN).alias("source_file"), *TRIP_FIELDS)


def dead_letter_stream(spark: SparkSession, landing_root: str, schema: T.StructType = FEED_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """Corrupt stream lines: ``source_file``, the raw line and every field that did parse.

    All fields are kept so that the scan parses every column: whether a line is
    corrupt must not depend on which columns a query reads.
    """
    raw = read_json_stream(spark, landing_root, schema, max_files_per_trigger)
    fields = [c for c in schema.fieldNames() if c != CORRUPT_COLUMN]
    return corrupt(raw).select(F.col(SOURCE_FILE_COLUMN).alias("source_file"), CORRUPT_COLUMN, *fields)


def write_stream(stream: DataFrame, sink: str, checkpoint: str) -> DataStreamWriter:
    """An append-mode Parquet sink under ``checkpoint`` that drains waiting files and stops."""
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .trigger(availableNow=True)
    )


def drain(writer: DataStreamWriter, timeout_s: float = 600.0) -> StreamingQuery:
    """Start the query and wait for it to stop by itself; raise on failure, or if no micro-batch ends for ``timeout_s`` seconds.

    A long backlog may take as many micro-batches, and as much time, as it needs.
    """
    query, ended = writer.start(), None
    while not query.awaitTermination(timeout_s):
        before, ended = ended, (query.lastProgress or {}).get("batchId")
        if ended == before:
            query.stop()
            raise StreamTimeout(f"no micro-batch of the stream ended within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
    return query


def _read_marker(spark: SparkSession, path: str) -> str | None:
    return spark.read.text(path).first()[0] if path_exists(spark, path) else None


def check_pair(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Refuse a checkpoint/sink pair that was not created together.

    On first use both folders get the same random pair id (in a ``_``-prefixed
    folder, which Parquet readers skip). Later runs require the ids to match,
    so a sink with a new or foreign checkpoint (or the reverse) is rejected,
    while a pair moved or copied together stays valid.
    """
    ck_marker = f"{checkpoint.rstrip('/')}/{PAIR_MARKER}"
    sink_marker = f"{sink.rstrip('/')}/{PAIR_MARKER}"
    ck_id = _read_marker(spark, ck_marker)
    sink_id = _read_marker(spark, sink_marker)
    if ck_id is not None or sink_id is not None:
        if ck_id != sink_id:
            raise CheckpointMismatch(f"sink {sink} and checkpoint {checkpoint} were not created together")
        return
    if path_exists(spark, f"{sink.rstrip('/')}/_spark_metadata") or path_exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
        raise CheckpointMismatch(f"sink {sink} or checkpoint {checkpoint} was already used without its partner")
    pair = spark.createDataFrame([(uuid.uuid4().hex,)], "pair string").coalesce(1)
    pair.write.text(ck_marker)
    spark.read.text(ck_marker).write.text(sink_marker)


def run_stream(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str, timeout_s: float = 600.0) -> StreamingQuery:
    """Check the sink/checkpoint pair, then drain every waiting file into the sink."""
    prepare(spark)
    check_pair(spark, sink, checkpoint)
    return drain(write_stream(stream, sink, checkpoint), timeout_s)


def ingest_stream(
    spark: SparkSession,
    landing_root: str,
    sink: str,
    checkpoint: str,
    schema: T.StructType = FEED_SCHEMA,
    dead_letters: tuple[str, str] | None = None,
    max_files_per_trigger: int | None = 1000,
    timeout_s: float = 600.0,
) -> None:
    """One incremental run: new files' well-formed rows appended to ``sink``.

    A backlog is drained in micro-batches of at most ``max_files_per_trigger``
    files, so each batch (and its commit) stays bounded however many files
    wait. With ``dead_letters=(path, checkpoint)`` the corrupt lines of the
    same files go to a second sink under their own checkpoint.
    """
    run_stream(spark, bronze_stream(spark, landing_root, schema, max_files_per_trigger), sink, checkpoint, timeout_s)
    if dead_letters is not None:
        dl_sink, dl_checkpoint = dead_letters
        run_stream(spark, dead_letter_stream(spark, landing_root, schema, max_files_per_trigger), dl_sink, dl_checkpoint, timeout_s)


def read_sink(spark: SparkSession, sink: str, schema: T.StructType | None = None) -> DataFrame:
    """The sink as a batch table: only files of committed micro-batches.

    Pass the stream's schema to read a sink that has no batch yet.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(sink)


def ingest_ledger(sink_rows: DataFrame) -> DataFrame:
    """Rows ingested per source file of a stream sink."""
    return sink_rows.groupBy("source_file").agg(F.count(F.lit(1)).cast("long").alias("rows"))
