"""The trip preset: feed schema, silver schema, quality rule names and payment labels.

Everything here is a plain value so that jobs can be parameterised with another
preset; the trip preset is the default everywhere.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"
SOURCE_FILE_COLUMN = "_source_file"
BATCH_COLUMN = "ingest_batch"

# The six trip fields of the JSON feed, in order. Bronze keeps the time as text.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.StringType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
    ]
)
TRIP_FIELDS = [f.name for f in BRONZE_SCHEMA.fields]

# Read schema of the feed: the six fields plus the marker the reader fills for bad lines.
FEED_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])

# Declared silver schema; vendor, pickup time and fare are required.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.StringType(), False),
        T.StructField("pickup_datetime", T.TimestampType(), False),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType(), False),
        T.StructField("payment_type", T.StringType()),
    ]
)

# Text pattern of pickup times in the feed.
PICKUP_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Names of the five silver quality rules, in declaration order.
RULE_NAMES = [
    "vendor_id_not_null",
    "pickup_datetime_not_null",
    "fare_amount_positive",
    "passenger_count_valid",
    "trip_distance_positive",
]

# Silver deduplication key and the order that picks the surviving row.
DEDUP_KEYS = ["vendor_id", "pickup_datetime"]
DEDUP_ORDER = ["passenger_count", "trip_distance", "fare_amount", "payment_type"]

# Payment codes and their readable labels; anything else is Unknown.
PAYMENT_LABELS = {"1": "Credit Card", "2": "Cash", "3": "No Charge", "4": "Dispute"}
UNKNOWN_LABEL = "Unknown"

# Measures are taken to this many decimal places before exact sums and means.
MEASURE_SCALE = 6

# Default retention window of the versioned table, in hours (7 days).
RETENTION_HOURS = 168
