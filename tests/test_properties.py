"""Property tests against plain-Python brute force (hypothesis builds the rows)."""

import datetime as dt
import math
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterline.functions.scalars import half_up_ratio
from meterline.operators import versioned
from meterline.operators.quality import dedupe

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**9), 10**9)), min_size=1, max_size=60))
def test_half_up_ratio_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio("n", "d", 2)).collect()]
    for (n, d), g in zip(pairs, got):
        if d == 0:
            assert g is None
            continue
        q = Fraction(n * 100, d)
        units = math.floor(abs(q) + Fraction(1, 2)) * (1 if q >= 0 else -1)
        assert g == units / 100


row = st.tuples(
    st.sampled_from(["1", "2", " 2"]),
    st.integers(0, 2),
    st.one_of(st.none(), st.integers(1, 3)),
    st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.25])),
    st.one_of(st.none(), st.sampled_from([5.0, 7.5, 10.0])),
    st.one_of(st.none(), st.sampled_from(["1", "2", "10"])),
)


def _first(rows):
    # ascending with NULLs first, column by column
    return min(rows, key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r[2:]))


@SETTINGS
@given(st.lists(row, min_size=1, max_size=80))
def test_dedupe_survivor_matches_brute_force(spark, rows):
    data = [(v, T0 + dt.timedelta(seconds=s), pc, td, fa, pt) for v, s, pc, td, fa, pt in rows]
    df = spark.createDataFrame(
        data, "vendor_id string, pickup_datetime timestamp, passenger_count int, trip_distance double, fare_amount double, payment_type string"
    )
    got = {(r[0], r[1]): tuple(r) for r in dedupe(df).collect()}
    groups = {}
    for r in data:
        groups.setdefault((r[0], r[1]), []).append(r)
    assert got == {k: _first(v) for k, v in groups.items()}


history_rows = st.lists(
    st.tuples(st.integers(1, 6), st.integers(0, 7), st.one_of(st.none(), st.sampled_from([-3.0, -0.5, 0.0, 2.0]))),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


def _as_of(rows, v):
    newest = {}
    for r in sorted(rows, key=lambda r: r[1]):
        if r[1] <= v:
            newest[r[0]] = r
    return newest


@SETTINGS
@given(history_rows)
def test_versioned_jobs_match_brute_force(spark, rows):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(k, v, "append", base + dt.timedelta(days=3 * v), f) for k, v, f in rows]
    df = spark.createDataFrame(data, "trip_id long, version long, op string, written_at timestamp, fare_amount double")
    versions = sorted({r[1] for r in rows})
    counts = {r.version: (r.rows_written, r.snapshot_rows, r.negative_fares) for r in versioned.version_counts(df).collect()}
    for v in versions:
        snap = _as_of(rows, v)
        neg = sum(1 for r in snap.values() if r[2] is not None and r[2] < 0)
        assert counts[v] == (sum(1 for r in rows if r[1] == v), len(snap), neg)
    horizon = versioned.retention_horizon(df, retention_hours=168)
    kept = versioned.expire(df, horizon)
    for v in versions:
        if horizon is None or v >= horizon:
            a = {r.trip_id: r.version for r in versioned.snapshot(kept, v).collect()}
            assert a == {k: r[1] for k, r in _as_of(rows, v).items()}
