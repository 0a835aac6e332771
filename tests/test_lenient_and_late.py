"""Recovered dead letters, late trips and hourly revenue, on made-up lines."""

import datetime as dt
import math

from helpers import manifest
from meterline.operators import lenient
from meterline.plans import bronze, silver
from meterline.operators.quality import passing
from meterline.session import prepare
from meterline.streaming import merge

LINES = {
    '{"passenger_count": "2", "fare_amount": " 7.50 ", "payment_type": 1, "x": [1]}': (2, None, 7.5, "1"),
    "{'passenger_count': 2.0, 'trip_distance': '-1e2'} rest": (2, -100.0, None, None),
    '{"fare_amount": "1", "fare_amount": 2, "payment_type": {"a": 1}}': (None, None, 2.0, '{"a":1}'),
    '{"trip_distance": "NaN", "passenger_count": null}': (None, math.nan, None, None),
    '{"passenger_count": "NaN"}': None,
    '{"passenger_count": 2.5}': None,
    '{"passenger_count": "99999999999"}': None,
    '{"fare_amount": "x", "fare_amount": 2}': None,
    '{"fare_amount": ""}': None,
    '{"fare_amount": "null"}': None,
    '{"fare_amount": "07"}': None,
    '{"fare_amount": "1,5"}': None,
    '{"fare_amount": true}': None,
    '[{"fare_amount": "1"}]': None,
    '{"fare_amount": "1"': None,
    "12": None,
}


def test_lines_are_read_more_leniently(spark):
    rows = prepare(spark).createDataFrame([(line,) for line in LINES], "line string").select("line", lenient.recovered("line").alias("t"))
    got = {r.line: r.t and (r.t.passenger_count, r.t.trip_distance, r.t.fare_amount, r.t.payment_type) for r in rows.collect()}
    assert {k: repr(v) for k, v in got.items()} == {k: repr(v) for k, v in LINES.items()}
