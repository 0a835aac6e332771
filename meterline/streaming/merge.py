"""Streams whose micro-batches are written by a job that may be repeated, and the merge of the stream into silver.

Spark hands a micro-batch to the job again, under the same number, if a run
stopped before the checkpoint recorded it. Each micro-batch therefore has a
folder of its own, which a repetition replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.metrics import hourly_revenue
from meterline.plans import gold, silver
from meterline.plans.layout import Layout
from meterline.schema import TRIP_FIELDS
from meterline.session import path_exists, prepare
from meterline.sinks.tables import replace_partitions
from meterline.streaming.ingest import bronze_stream, check_pair, drain


def write_micro_batch(rows: DataFrame, number: int, table: str, column: str = "_micro_batch", prefix: str = "") -> str:
    """Write a micro-batch as its own partition of a table, replacing what an earlier attempt left; returns its value."""
    value = f"{prefix}{number}"
    rows.write.mode("overwrite").parquet(f"{table}/{column}={value}")
    return value


def run_micro_batches(
    spark: SparkSession, stream: DataFrame, write: Callable[[DataFrame, int], None], table: str, checkpoint: str, timeout_s: float = 600.0
) -> None:
    """Hand every waiting micro-batch to ``write(rows, number)`` and stop.

    The checkpoint records a micro-batch once its write has returned. ``table``
    is where the writes go; it and the checkpoint must have been created together.
    """
    prepare(spark)
    check_pair(spark, table, checkpoint)
    writer = stream.writeStream.foreachBatch(write)
    drain(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True), timeout_s)


def merge_stream(spark: SparkSession, landing_root: str, layout: Layout, max_files_per_trigger: int | None = 1000, timeout_s: float = 600.0) -> None:
    """One incremental run: merge the trips of new stream files into silver, then rebuild both gold tables.

    A trip that silver knows keeps whichever of its rows a refinement of both
    feeds would keep; failing records join the quarantine. The records are also
    stored, so later refinements include them. The outcome depends neither on the
    order of the files nor on how runs and restarts split them.
    """
    stream = bronze_stream(spark, landing_root, max_files_per_trigger=max_files_per_trigger)

    def merge(rows: DataFrame, number: int) -> None:
        _merge(spark, rows, number, layout)

    run_micro_batches(spark, stream, merge, layout.stream_records, layout.merge_checkpoint, timeout_s)
    gold.publish(spark, layout)


def _merge(spark: SparkSession, rows: DataFrame, number: int, layout: Layout) -> list[str]:
    """Store a micro-batch and merge it into silver; returns the days rewritten.

    The records are read back by the caller's session, as the stream's own one plans without adaptive execution.
    """
    feed = write_micro_batch(rows.select(*TRIP_FIELDS), number, layout.stream_records, silver.FEED_COLUMN, "stream-")
    records = silver.read_stream_records(spark, layout)
    return silver.merge(spark, layout, records.where(F.col(silver.FEED_COLUMN) == F.lit(feed)).drop(silver.FEED_COLUMN), feed)


def update_hourly_revenue(spark: SparkSession, landing_root: str, layout: Layout, max_files_per_trigger: int | None = 1000, timeout_s: float = 600.0) -> None:
    """One incremental run: bring the table of trips and revenue per pickup hour and vendor up to date with new stream files.

    The stream's trips are kept as a silver table of their own, one per key. A
    micro-batch rewrites the pickup days that it touches there, and these days
    of the hourly table, so a trip counts once however late or often it comes.
    """
    trips = layout.stream_only

    def update(rows: DataFrame, number: int) -> None:
        days = _merge(spark, rows, number, trips)
        if days:
            touched = silver.stored_silver(spark, trips).where(F.col(silver.DAY_COLUMN).isin(days))
            hours = hourly_revenue(touched).withColumn(silver.DAY_COLUMN, F.date_format("pickup_hour", "yyyy-MM-dd"))
            replace_partitions(hours, layout.hourly_revenue, silver.DAY_COLUMN, clear=[])

    stream = bronze_stream(spark, landing_root, max_files_per_trigger=max_files_per_trigger)
    run_micro_batches(spark, stream, update, trips.stream_records, trips.merge_checkpoint, timeout_s)


def read_hourly_revenue(spark: SparkSession, layout: Layout) -> DataFrame:
    """pickup_hour, vendor_id, trips and revenue; empty before the first trip."""
    schema = f"pickup_hour timestamp, vendor_id string, trips long, revenue double, {silver.DAY_COLUMN} string"
    if not path_exists(spark, layout.hourly_revenue):
        return spark.createDataFrame([], schema).drop(silver.DAY_COLUMN)
    return spark.read.schema(schema).parquet(layout.hourly_revenue).drop(silver.DAY_COLUMN)
