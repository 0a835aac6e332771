"""Exploration jobs over a stored trip table (``trip_records.parquet`` in a data folder).

Each job takes the session and the folder that holds the table, reads only
the columns it needs (Parquet column pruning) and, where it filters, lets the
condition reach the scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.scalars import label
from meterline.operators import metrics, named, skew
from meterline.operators.clustering import compact_clustered
from meterline.operators.versioned import file_profile
from meterline.session import prepare, unique_name, work_dir
from meterline.sinks.tables import save_named
from meterline.sources.tables import read_named, read_table

TRIPS = "trip_records.parquet"
#: Files that trips are stored in before compaction, and row groups of a file after it.
SMALL_FILES, BLOCKS = 64, 32


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trip table, all columns."""
    prepare(spark)
    return read_table(spark, f"{data_dir.rstrip('/')}/{TRIPS}")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips(spark, data_dir)


def filter_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with more than two passengers (NULL counts excluded)."""
    return metrics.select_rows(trips(spark, data_dir), F.col("passenger_count") > 2)


def filter_pushdown(spark: SparkSession, data_dir: str, condition: str = "fare_amount > 200") -> DataFrame:
    """Trips matching a SQL condition; the comparison is pushed into the Parquet scan."""
    return metrics.select_rows(trips(spark, data_dir), condition)


def negative_fare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a fare below zero, the target of a sign-fixing update."""
    return metrics.select_rows(trips(spark, data_dir), F.col("fare_amount") < 0)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.row_count(trips(spark, data_dir))


def pickup_zone_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per pickup zone: shows the hot zone the partial aggregation absorbs."""
    return metrics.key_counts(trips(spark, data_dir), ["pu_location_id"])


def key_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per payment code, NULL its own group."""
    return metrics.key_counts(trips(spark, data_dir), ["payment_type"])


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded fare sum per payment code over uncleaned trips."""
    return metrics.sum_by(trips(spark, data_dir), ["payment_type"], "fare_amount", "sum_fare_amount")


def limit_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any n trips."""
    return metrics.first_rows(trips(spark, data_dir), n)


def rounded_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance to one place and money to whole dollars, half-up."""
    places = {"trip_distance": 1, "fare_amount": 0, "tip_amount": 0, "total_amount": 0}
    return metrics.rounded_trips(trips(spark, data_dir), places)


def payment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct payment code (NULL included) with its readable label."""
    codes = trips(spark, data_dir).select("payment_type").distinct()
    return codes.select("payment_type", label("payment_type").alias("payment_label"))


def column_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip as a percentage of fare per trip."""
    return metrics.tip_percent(trips(spark, data_dir))


def catalog_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trips as a named table at an explicit location (twice), read it back by name."""
    df = trips(spark, data_dir)
    name = unique_name("trip_records")
    location = work_dir(spark, "catalog")
    save_named(df, name, location)
    save_named(df, name, location)
    return read_named(spark, name)


def skewed_values(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Values that more than a share of all trips hold, in any column."""
    return skew.frequent_values(trips(spark, data_dir), share)


def clustered_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trips as many small files, rewrite them clustered by pickup time and zone, and read the copy."""
    src, dst = work_dir(spark, "small-files"), work_dir(spark, "clustered")
    trips(spark, data_dir).repartition(SMALL_FILES).write.parquet(src)
    size = file_profile(spark, src).first()["bytes"]
    return compact_clustered(spark, src, dst, ["pickup_datetime", "pu_location_id"], target_bytes=max(1, min(size // 4, 128 * 1024 * 1024)), blocks=BLOCKS)


def named_table_update(spark: SparkSession, data_dir: str, factor: float = 1.0) -> DataFrame:
    """Save the trips as a named table, multiply its negative fares by ``factor`` by that name, and read it by name."""
    name = unique_name("monthly_trips")
    named.save(trips(spark, data_dir), name, work_dir(spark, "monthly-trips"))
    named.update(spark, name, "fare_amount < 0", {"fare_amount": F.col("fare_amount") * F.lit(factor)})
    return named.read(spark, name)


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips back through the catalog name they were saved under."""
    df = trips(spark, data_dir)
    name = unique_name("trips_by_name")
    save_named(df, name, work_dir(spark, "catalog"))
    return read_named(spark, name)


# Expected-result SQL (DuckDB dialect) stating what each job returns, over the table
# registered as the view trip_records. Tests compare the jobs with it. Times are
# returned as UTC wall-clock timestamps, as Spark hands them to Python.
_TRIP_COLUMNS = (
    "vendor_id, pickup_datetime AT TIME ZONE 'UTC' AS pickup_datetime, "
    "dropoff_datetime AT TIME ZONE 'UTC' AS dropoff_datetime, passenger_count, trip_distance, "
    "pu_location_id, do_location_id, payment_type, fare_amount, tip_amount, total_amount"
)
ALL_TRIPS_SQL = f"SELECT {_TRIP_COLUMNS} FROM trip_records"
TRIPS_ABOVE_TWO_PASSENGERS_SQL = f"SELECT {_TRIP_COLUMNS} FROM trip_records WHERE passenger_count > 2"
TRIPS_ABOVE_200_FARE_SQL = f"SELECT {_TRIP_COLUMNS} FROM trip_records WHERE fare_amount > 200"
NEGATIVE_FARE_TRIPS_SQL = f"SELECT {_TRIP_COLUMNS} FROM trip_records WHERE fare_amount < 0"
UPDATED_TRIPS_SQL = f"SELECT {_TRIP_COLUMNS}, CAST(coalesce(fare_amount < 0, false) AS BIGINT) AS version FROM trip_records"
TRIP_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM trip_records"
TRIPS_PER_PICKUP_ZONE_SQL = (
    "SELECT pu_location_id, CAST(count(*) AS BIGINT) AS count FROM trip_records GROUP BY pu_location_id"
)
TRIPS_PER_PAYMENT_CODE_SQL = (
    "SELECT payment_type, CAST(count(*) AS BIGINT) AS count FROM trip_records GROUP BY payment_type"
)
PAYMENT_CODE_LABELS_SQL = """
SELECT DISTINCT payment_type,
       CASE payment_type WHEN '1' THEN 'Credit Card' WHEN '2' THEN 'Cash'
                         WHEN '3' THEN 'No Charge' WHEN '4' THEN 'Dispute'
                         ELSE 'Unknown' END AS payment_label
FROM trip_records
"""
TIP_PERCENT_SQL = """
SELECT fare_amount, tip_amount,
       CASE WHEN fare_amount = 0 THEN NULL ELSE tip_amount / fare_amount * 100 END AS tip_pct
FROM trip_records
"""
# Half-up rounding of each value's shortest decimal text, as the job rounds.
ROUNDED_TRIPS_SQL = """
SELECT vendor_id, pickup_datetime AT TIME ZONE 'UTC' AS pickup_datetime,
       dropoff_datetime AT TIME ZONE 'UTC' AS dropoff_datetime, passenger_count,
       CAST(round(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS trip_distance,
       pu_location_id, do_location_id, payment_type,
       CAST(round(CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(38, 10)), 0) AS DOUBLE) AS fare_amount,
       CAST(round(CAST(CAST(tip_amount AS VARCHAR) AS DECIMAL(38, 10)), 0) AS DOUBLE) AS tip_amount,
       CAST(round(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 10)), 0) AS DOUBLE) AS total_amount
FROM trip_records
"""
_VALUE_COUNTS = """
SELECT '{column}' AS column_name, {text} AS text_value, {number} AS number_value, {time} AS time_value,
       CAST(count(*) AS BIGINT) AS rows, count(*) / (SELECT count(*) FROM trip_records) AS share
FROM trip_records GROUP BY 2, 3, 4 HAVING count(*) > 0.01 * (SELECT count(*) FROM trip_records)
"""
_NO_VALUE = {"text": "CAST(NULL AS VARCHAR)", "number": "CAST(NULL AS DOUBLE)", "time": "CAST(NULL AS TIMESTAMP)"}
SKEWED_VALUES_SQL = " UNION ALL ".join(
    [_VALUE_COUNTS.format(column=c, **_NO_VALUE | {"text": c}) for c in ("vendor_id", "payment_type")]
    + [_VALUE_COUNTS.format(column=c, **_NO_VALUE | {"time": f"{c} AT TIME ZONE 'UTC'"}) for c in ("pickup_datetime", "dropoff_datetime")]
    + [
        _VALUE_COUNTS.format(column=c, **_NO_VALUE | {"number": f"CAST({c} AS DOUBLE) + 0.0"})
        for c in ("passenger_count", "trip_distance", "pu_location_id", "do_location_id", "fare_amount", "tip_amount", "total_amount")
    ]
)
