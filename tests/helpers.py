"""Builders for small landed feeds written by the tests themselves."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ingest_batch", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("sender", T.StringType()),
    ]
)


def write_file(root: str, rel: str, lines: list[str]) -> str:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines))
    return path


def manifest(spark: SparkSession, files: list[tuple[str, str, int | None]]):
    """Landing manifest rows (file_path, channel, ingest_batch) with made-up times and senders."""
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(p, ch, b, base + dt.timedelta(hours=i), "test-gw") for i, (p, ch, b) in enumerate(files)]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def trip(vendor: str | None, pickup: str, passengers: int, distance: float, fare: float, payment: str = "1") -> str:
    """A feed line; without a vendor the field is missing."""
    fields = {"vendor_id": vendor, "pickup_datetime": pickup, "passenger_count": passengers, "trip_distance": distance, "fare_amount": fare, "payment_type": payment}
    return json.dumps({k: v for k, v in fields.items() if v is not None}, separators=(",", ":"))


# Made up for the tests: three good trips (0, 1, 3), a line cut off (4), a second row for
# the key of trip 1 (6), and one line that breaks each of the five rules.
MESSY_BATCH = [
    trip("6", "2024-01-19 23:41:07", 1, 2.75, 14.2, "2"),
    trip("7", "2024-01-20 00:03:55", 3, 9.6, 38.4),
    trip("6", "2024-01-20 00:20:41", 2, 0.0, 7.3, "4"),
    trip("7", "2024-01-20 01:12:30", 4, 0.8, 6.6),
    trip("7", "2024-01-20 01:19:02", 1, 5.1, 21.5)[:52],
    trip("6", "2024-01-20 01:44:10", 9, 3.3, 16.9, "2"),
    trip("7", "2024-01-20 00:03:55", 5, 9.6, 12.0),
    trip("7", "2024-01-20 02:05:28", 2, 4.4, 0.0, "3"),
    trip("6", "2024-02-30 10:00:00", 1, 1.2, 8.1),
    trip(None, "2024-01-20 02:47:18", 5, 6.4, 27.7),
]
