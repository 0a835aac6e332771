"""Revenue beyond the range of 64-bit integers and of exact decimals."""

import pytest
from pyspark.sql import functions as F

from meterline.operators import metrics

TRIP = "vendor_id string, payment_type string, trip_distance double, passenger_count int, fare_amount double"


def test_trillions_in_one_payment_code_are_exact(spark):
    fares = spark.range(2_000_000).select(F.lit("1").alias("payment_type"), F.lit(1_000_000.01).alias("fare_amount"))
    rest = spark.createDataFrame([("2", 0.25)], "payment_type string, fare_amount double")
    got = [(r.payment_type, r.trip_count, r.revenue, r["revenue_share_%"]) for r in metrics.distribution(fares.unionByName(rest)).collect()]
    assert got == [("1", 2_000_000, 2_000_000_020_000.0, 100.0), ("2", 1, 0.25, 0.0)]


@pytest.mark.parametrize("fare", [1e19, 1e20, 1e27, 1e31, 1e40, 1e300])
def test_a_very_large_fare_stays_in_the_revenue(spark, fare):
    rows = [("1", "1", 1.0, 1, fare), ("1", "1", 3.0, 1, fare), ("1", "2", 2.0, 1, 5.25), ("2", "2", 2.0, 2, 7.5), ("2", "2", 2.0, 2, float("nan"))]
    trips = spark.createDataFrame(rows, TRIP)
    vendors = {r.vendor_id: r for r in metrics.summarize(trips).collect()}
    assert vendors["1"].total_revenue == pytest.approx(2 * fare)
    assert vendors["1"].avg_fare == pytest.approx(2 * fare / 3)
    assert vendors["1"].max_fare == pytest.approx(fare)
    assert vendors["1"].avg_distance_miles == 2.0
    assert (vendors["2"].total_revenue, vendors["2"].avg_fare, vendors["2"].max_fare) == (7.5, 7.5, 7.5)
    payments = {r.payment_type: r for r in metrics.distribution(trips).collect()}
    assert payments["1"].revenue == pytest.approx(2 * fare)
    assert (payments["2"].revenue, payments["1"]["revenue_share_%"], payments["2"]["revenue_share_%"]) == (12.75, 100.0, 0.0)
    assert metrics.total(trips).first()[0] == pytest.approx(2 * fare)


def test_no_trips_have_no_revenue(spark):
    none = spark.createDataFrame([], TRIP)
    assert metrics.total(none).first()[0] is None
    assert metrics.summarize(none).count() == metrics.distribution(none).count() == 0
