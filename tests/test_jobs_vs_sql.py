"""Exploration and lifecycle jobs against their expected-result SQL, run in DuckDB."""

import datetime as dt
import math

import duckdb
import pytest

from meterline.plans import explore, history

CASES = {
    "table_scan": (explore.table_scan, explore.ALL_TRIPS_SQL),
    "catalog_sink": (explore.catalog_sink, explore.ALL_TRIPS_SQL),
    "filter_by_column": (explore.filter_by_column, explore.TRIPS_ABOVE_TWO_PASSENGERS_SQL),
    "filter_pushdown": (explore.filter_pushdown, explore.TRIPS_ABOVE_200_FARE_SQL),
    "negative_fare_rows": (explore.negative_fare_rows, explore.NEGATIVE_FARE_TRIPS_SQL),
    "row_count": (explore.row_count, explore.TRIP_COUNT_SQL),
    "pickup_zone_frequency": (explore.pickup_zone_frequency, explore.TRIPS_PER_PICKUP_ZONE_SQL),
    "key_frequency": (explore.key_frequency, explore.TRIPS_PER_PAYMENT_CODE_SQL),
    "payment_labels": (explore.payment_labels, explore.PAYMENT_CODE_LABELS_SQL),
    "column_arithmetic": (explore.column_arithmetic, explore.TIP_PERCENT_SQL),
    "rounded_measures": (explore.rounded_measures, explore.ROUNDED_TRIPS_SQL),
    "skewed_values": (explore.skewed_values, explore.SKEWED_VALUES_SQL),
    "clustered_compaction": (explore.clustered_compaction, explore.ALL_TRIPS_SQL),
    "snapshot_as_of": (history.snapshot_as_of, history.SNAPSHOTS_SQL),
    "version_changes": (history.version_changes, history.VERSION_CHANGES_SQL),
    "version_restore": (history.version_restore, history.VERSION_RESTORE_SQL),
    "named_table_update": (explore.named_table_update, explore.UPDATED_TRIPS_SQL),
    "snapshot_latest": (history.snapshot_latest, history.SNAPSHOT_LATEST_SQL),
    "version_history": (history.version_history, history.VERSION_HISTORY_SQL),
    "version_row_counts": (history.version_row_counts, history.VERSION_ROW_COUNTS_SQL),
    "conditional_update": (history.conditional_update, history.SIGN_FLIP_UPDATE_SQL),
    "fare_rescale_update": (history.fare_rescale_update, history.UNIT_RESCALE_UPDATE_SQL),
    "compact_table": (history.compact_table, history.ALL_VERSION_ROWS_SQL),
    "expire_versions": (history.expire_versions, history.ROWS_KEPT_AFTER_EXPIRY_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("trip_records", "trip_versions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_expected_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    got = job(spark, folder).collect()
    want = con.execute(sql).fetchall()
    assert len(got) == len(want)
    assert _bag(got) == _bag(want)


def test_grouped_sum_close_to_sql(spark, tables):
    folder, con = tables
    got = {r[0]: r[1] for r in explore.grouped_sum(spark, folder).collect()}
    want = dict(con.execute("SELECT payment_type, sum(fare_amount) FROM trip_records GROUP BY 1").fetchall())
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k], rel=1e-12, abs=1e-6)


def test_limit_rows_is_a_sub_multiset(spark, tables):
    folder, con = tables
    got = _bag(explore.limit_rows(spark, folder).collect())
    everything = _bag(con.execute("SELECT * FROM trip_records").fetchall())
    assert len(got) == 20
    pool = {}
    for r in everything:
        pool[r] = pool.get(r, 0) + 1
    for r in got:
        assert pool.get(r, 0) > 0
        pool[r] -= 1


def test_snapshots_at_any_versions_equal_sql(spark, tables):
    folder, con = tables
    listed = "(VALUES (0::BIGINT), (4), (5), (9))"
    assert listed in history.SNAPSHOTS_SQL
    for at in ([-1], [40, -1, 6, 11], [3, 3]):
        got = history.snapshot_as_of(spark, folder, at).collect()
        values = ", ".join(f"({v}::BIGINT)" for v in set(at))
        assert _bag(got) == _bag(con.execute(history.SNAPSHOTS_SQL.replace(listed, f"(VALUES {values})")).fetchall())
    assert history.snapshot_as_of(spark, folder, []).count() == 0


def test_the_newest_change_per_trip_is_the_latest_snapshot(spark, tables):
    folder, _ = tables
    feed = history.version_changes(spark, folder).where("change <> 'update_before'")
    newest = {}
    for r in feed.drop("written_at", "change").collect():
        newest[r.trip_id] = max(newest.get(r.trip_id, r), r, key=lambda x: x.version)
    assert _bag(newest.values()) == _bag(history.snapshot_latest(spark, folder).collect())


def test_a_later_range_of_changes_still_shows_older_values(spark, tables):
    folder, _ = tables
    everything = _bag(history.version_changes(spark, folder).where("version between 5 and 9").collect())
    assert _bag(history.version_changes(spark, folder, 5, 9).collect()) == everything
