"""Scalar functions and quality rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.rules import in_range, not_null, positive
from meterline.functions.scalars import half_up_ratio, label, pattern_shape, percent, rounded, typed_timestamp
from meterline.schema import PICKUP_PATTERN


def _one(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_pattern_shape():
    assert pattern_shape("yyyy-MM-dd HH:mm:ss") == r"^[0-9]{4}\-[0-9]{2}\-[0-9]{2}\ [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def test_typed_timestamp_accepts_only_the_exact_shape(spark):
    # made-up pickup texts, all but the first deliberately malformed
    values = [
        "2024-01-31 08:05:09",
        "2024-01-31T08:05:09",
        "2024-01-31",
        "2024-02-30 10:00:00",
        "2024-01-31 08:05:09.5",
        "2024-1-31 8:05:09",
        " 2024-01-31 08:05:09",
        "2024-01-31 08:05:09 ",
        "2024-01-31 08:05:09+01:00",
        "",
        "not a time",
        "２０２４-01-31 08:05:09",
        None,
    ]
    got = _one(spark, values, T.StringType(), typed_timestamp)
    assert got[0] == dt.datetime(2024, 1, 31, 8, 5, 9)
    assert got[1:] == [None] * (len(values) - 1)


def test_typed_timestamp_casts_only_what_the_pattern_reads(spark, capsys):
    # made-up texts: a line break at the end, leap days, hour 24, second 60, first and last year
    values = ["2024-01-31 08:05:09\n", "2024-02-29 00:00:00", "2023-02-29 00:00:00", "2024-01-31 24:00:00", "2024-01-31 23:59:60", "0000-01-01 00:00:00", "9999-12-31 23:59:59"]
    texts = spark.createDataFrame([(v,) for v in values], "v string")
    read = F.when(F.col("v").rlike(pattern_shape(PICKUP_PATTERN)), F.try_to_timestamp("v", F.lit(PICKUP_PATTERN)))
    typed = texts.select(typed_timestamp("v").alias("cast"), read.alias("read"))
    assert typed.where(~F.col("cast").eqNullSafe(F.col("read"))).count() == 0
    typed.select("cast").explain()
    assert "gettimestamp" not in capsys.readouterr().out.lower()


def test_positive_rule(spark):
    values = [1.5, 0.0, -1.0, float("nan"), float("inf"), float("-inf"), None, 1e-9]
    got = _one(spark, values, T.DoubleType(), positive)
    assert got == [True, False, False, False, False, False, None, True]


def test_range_and_presence_rules(spark):
    assert _one(spark, [0, 1, 6, 7, -1, None], T.IntegerType(), lambda c: in_range(c, 1, 6)) == [False, True, True, False, False, None]
    assert _one(spark, ["", " ", "x", None], T.StringType(), not_null) == [True, True, True, False]


def test_rounding_is_half_up_on_shortest_decimal(spark):
    assert _one(spark, [2.25, -2.5, 2.675, 1.005, 0.5], T.DoubleType(), lambda c: rounded(c, 1)) == [2.3, -2.5, 2.7, 1.0, 0.5]
    assert _one(spark, [2.5, -2.5, 0.49], T.DoubleType(), lambda c: rounded(c, 0)) == [3.0, -3.0, 0.0]


def test_half_up_ratio_exact_at_ties(spark):
    df = spark.createDataFrame([(1, 16), (5, 1000), (-5, 1000), (2, 3), (1, 0), (0, 7)], "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio("n * 100", "d", 1)).collect()]
    assert got == [6.3, 0.5, -0.5, 66.7, None, 0.0]


def test_percent_and_labels(spark):
    df = spark.createDataFrame([(10.0, 2.0), (0.0, 1.0), (-4.0, 1.0)], "fare double, tip double")
    got = [r[0] for r in df.select(percent("tip", "fare")).collect()]
    assert got[0] == pytest.approx(20.0) and got[1] is None and got[2] == pytest.approx(-25.0)
    codes = ["1", "2", "3", "4", "5", " 1", "01", "card", None]
    assert _one(spark, codes, T.StringType(), label) == [
        "Credit Card", "Cash", "No Charge", "Dispute", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown",
    ]
