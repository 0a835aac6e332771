"""Quality operators on small made-up rows."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from meterline.functions.rules import trip_rules
from meterline.operators.quality import conform, dedupe, duplicate_keys, failing, passing, reason_counts, tag
from meterline.schema import RULE_NAMES, SILVER_SCHEMA

SCHEMA = "vendor_id string, pickup_datetime timestamp, passenger_count int, trip_distance double, fare_amount double, payment_type string"
T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def test_dedupe_keeps_first_by_order_with_nulls_first(spark):
    # made-up trips sharing keys
    rows = [
        ("1", T0, 2, 1.0, 11.0, "1"),
        ("1", T0, 2, 1.0, 10.0, "2"),
        ("1", T0, 2, 1.0, 10.0, None),
        ("1", T0, 1, 9.0, 99.0, "1"),
        ("2", T0, 3, 1.0, 5.0, "1"),
        ("2", T0, 3, 1.0, 5.0, "1"),
        (" 2", T0, 1, 1.0, 1.0, "1"),
    ]
    got = {(r.vendor_id, r.passenger_count, r.fare_amount, r.payment_type) for r in dedupe(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("1", 1, 99.0, "1"), ("2", 3, 5.0, "1"), (" 2", 1, 1.0, "1")}


def test_dedupe_ignores_partitioning_and_a_hot_key(spark):
    hot = [("7", T0, (i % 6) + 1, float(i % 50) + 0.5, float(i % 97) + 1.0, str(i % 5)) for i in range(3000)]
    cold = [(str(i), T0 + dt.timedelta(seconds=i), 1, 1.0, 2.0, "1") for i in range(1000)]
    df = spark.createDataFrame(hot + cold, SCHEMA)
    results = [sorted(map(tuple, dedupe(df.repartition(n)).collect()), key=repr) for n in (1, 3, 16)]
    assert results[0] == results[1] == results[2]
    survivor = [r for r in results[0] if r[0] == "7"][0]
    assert survivor[2:] == min(r[2:] for r in hot)


def test_conform_rejects_null_in_required_column(spark):
    ok = spark.createDataFrame([("1", T0, 1, 1.0, 2.0, None)], SCHEMA)
    assert conform(ok).schema.fieldNames() == SILVER_SCHEMA.fieldNames()
    assert conform(ok).count() == 1
    bad = spark.createDataFrame([("1", T0, 1, 1.0, None, "1")], SCHEMA)
    with pytest.raises(PySparkException, match="fare_amount"):
        conform(bad).collect()


def test_split_partitions_rows_and_counts_reasons(spark):
    rows = [
        ("1", T0, 1, 1.0, 2.0, "1"),
        (None, T0, 1, 1.0, 2.0, "1"),
        ("1", None, 0, 1.0, 2.0, "1"),
        ("1", T0, None, 1.0, 2.0, "1"),
        ("1", T0, 1, float("nan"), None, "1"),
    ]
    tagged = tag(spark.createDataFrame(rows, SCHEMA), trip_rules())
    assert tagged.columns[-5:] == RULE_NAMES
    good, bad = passing(tagged, RULE_NAMES), failing(tagged, RULE_NAMES)
    assert good.count() + bad.count() == len(rows)
    assert failing(tagged, RULE_NAMES, on_unknown="drop").count() == 3
    reasons = {r.rule: (r.failed, r.unknown) for r in reason_counts(bad, RULE_NAMES).collect()}
    assert reasons == {
        "vendor_id_not_null": (1, 0),
        "pickup_datetime_not_null": (1, 0),
        "fare_amount_positive": (0, 1),
        "passenger_count_valid": (1, 1),
        "trip_distance_positive": (1, 0),
    }


def test_duplicate_keys_reports_conflicting_fares(spark):
    rows = [("1", T0, 1, 1.0, 10.0, "1"), ("1", T0, 1, 1.0, 11.0, "1"), ("1", T0, 1, 1.0, 10.0, "1"), ("2", T0, 1, 1.0, 3.0, "1")]
    got = [(r.vendor_id, r.rows, r.distinct_fares) for r in duplicate_keys(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [("1", 3, 2)]
