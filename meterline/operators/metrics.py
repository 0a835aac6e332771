"""Revenue metrics and exploration aggregates.

Money and distances are taken to six decimal places as exact decimals before
they are summed, so totals do not depend on the order Spark adds rows in, and
means are rounded half-up from the exact sum and count. Every aggregation is a
grouped hash/sort aggregate with a partial step in each map task, so a hot key
(one vendor or payment type with most rows) is pre-reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.scalars import half_up_ratio, half_up_units, label, large_measure, measure, percent, rounded, scaled_units
from meterline.schema import MEASURE_SCALE


def _units(c: str) -> Column:
    """Sum of a measure in its smallest unit (10^-6), exact."""
    return scaled_units(F.sum(measure(c)), MEASURE_SCALE)


def _large(c: str) -> Column:
    """Sum of the values too large for exact addition; NULL when there are none."""
    return F.sum(large_measure(c))


def _counted(c: str) -> Column:
    """Number of finite values."""
    return F.count(F.coalesce(measure(c).cast("double"), large_measure(c)))


def _with_large(units: str, large: str) -> Column:
    """An exact sum in its smallest unit and a sum of large values added up, as a double; NULL without large values."""
    return F.coalesce(F.col(units).cast("double") / F.lit(float(10**MEASURE_SCALE)), F.lit(0.0)) + F.col(large)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats counted."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def _measure_aggs() -> list[Column]:
    """Sums and counts behind both gold tables: exact micro-unit integers, and doubles for large values."""
    return [
        F.count(F.lit(1)).alias("_rows"),
        _units("fare_amount").alias("_fare"),
        _large("fare_amount").alias("_large_fare"),
        _counted("fare_amount").alias("_n_fare"),
        _units("trip_distance").alias("_dist"),
        _large("trip_distance").alias("_large_dist"),
        _counted("trip_distance").alias("_n_dist"),
        _units("passenger_count").alias("_pax"),
        F.count(measure("passenger_count")).alias("_n_pax"),
        F.max(measure("fare_amount")).alias("_max"),
        F.max(large_measure("fare_amount")).alias("_large_max"),
    ]


def vendor_columns(grouped: DataFrame, key: str = "vendor_id", places: int = 2) -> DataFrame:
    """The vendor summary's columns from per-key exact sums (``_measure_aggs``)."""
    unit = 10**MEASURE_SCALE
    fare, dist = _with_large("_fare", "_large_fare"), _with_large("_dist", "_large_dist")
    return grouped.select(
        key,
        F.col("_rows").cast("long").alias("total_trips"),
        F.coalesce(fare, half_up_ratio("_fare", str(unit), places)).alias("total_revenue"),
        F.coalesce(fare / F.col("_n_fare"), half_up_ratio("_fare", f"_n_fare * {unit}", places)).alias("avg_fare"),
        F.coalesce(dist / F.col("_n_dist"), half_up_ratio("_dist", f"_n_dist * {unit}", places)).alias("avg_distance_miles"),
        half_up_ratio("_pax", f"_n_pax * {unit}", places).alias("avg_passengers"),
        F.greatest(F.round(F.col("_max"), places).cast("double"), F.col("_large_max")).alias("max_fare"),
    )


def payment_columns(grouped: DataFrame, key: str = "payment_type", places: int = 2) -> DataFrame:
    """The payment distribution's columns from per-key exact sums (``_measure_aggs``)."""
    shared = share_of_total(grouped, "_fare", "_large_fare", places)
    return shared.select(
        key,
        F.col("_rows").cast("long").alias("trip_count"),
        F.coalesce(_with_large("_fare", "_large_fare"), half_up_ratio("_fare", str(10**MEASURE_SCALE), places)).alias("revenue"),
        F.col("revenue_share_%"),
        label(key).alias("payment_label"),
    )


def summarize(df: DataFrame, key: str = "vendor_id", places: int = 2, sort: bool = True) -> DataFrame:
    """Per key: trips, fare sum, mean fare, mean distance, mean passengers, max fare.

    Sums are exact micro-unit integers; every rounded value is computed from
    those named columns in one projection. With ``sort`` rows come out ordered
    by revenue, highest first (skip it before writing: storage keeps no order).
    """
    out = vendor_columns(df.groupBy(key).agg(*_measure_aggs()), key, places)
    return ordered(out, "total_revenue", [key]) if sort else out


def hourly_revenue(df: DataFrame, places: int = 2) -> DataFrame:
    """Per pickup hour and vendor: trips and exact revenue, rounded half-up."""
    hour = F.date_trunc("HOUR", "pickup_datetime").alias("pickup_hour")
    grouped = df.groupBy(hour, "vendor_id").agg(F.count(F.lit(1)).alias("trips"), _units("fare_amount").alias("_fare"), _large("fare_amount").alias("_large_fare"))
    revenue = F.coalesce(_with_large("_fare", "_large_fare"), half_up_ratio("_fare", str(10**MEASURE_SCALE), places))
    return grouped.select("pickup_hour", "vendor_id", "trips", revenue.alias("revenue"))


def gold_groupings(df: DataFrame, vendor_key: str = "vendor_id", payment_key: str = "payment_type") -> DataFrame:
    """Both gold groupings from one scan: ``GROUPING SETS ((vendor), (payment))``.

    ``_set`` tells the rows apart (1: per vendor, 2: per payment code). The
    result holds one row per vendor and per payment code; pass it to
    ``vendor_columns`` / ``payment_columns`` after selecting its set.
    """
    return df.groupingSets([[vendor_key], [payment_key]], vendor_key, payment_key).agg(
        F.grouping_id().alias("_set"), *_measure_aggs()
    )


def corrected_groupings(groups: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """``gold_groupings`` after rows were added to and removed from their table, from the groupings of these rows alone.

    Sums and counts are added up and taken back; groups without rows vanish.
    ``_stale`` marks vendors whose largest fare may be gone, and groups that lost
    a value too large for exact sums: these must be computed anew from their
    rows. Payment codes have no largest fare in gold, so theirs isn't kept right.
    """
    keys, largest = ["_set", "vendor_id", "payment_type"], ["_max", "_large_max"]
    sums = [c for c in groups.columns if c not in keys + largest]
    gone = {f"_gone{c}": F.col(c) for c in largest} | {c: F.lit(None).cast(groups.schema[c].dataType) for c in largest} | {c: -F.col(c) for c in sums}
    kept = [df.withColumns({f"_gone{c}": F.lit(None).cast(groups.schema[c].dataType) for c in largest}) for df in (groups, added)]
    everything = kept[0].unionByName(kept[1]).unionByName(removed.withColumns(gone))
    out = everything.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums), *(F.max(c).alias(c) for c in largest), *(F.max(f"_gone{c}").alias(f"_gone{c}") for c in largest), F.min("_large_dist").alias("_least_dist"))
    stale = ((F.col("_set") == 1) & F.coalesce(F.col("_gone_max") >= F.col("_max"), F.lit(False))) | F.col("_gone_large_max").isNotNull() | F.coalesce(F.col("_least_dist") < 0, F.lit(False))
    return out.where("_rows > 0").select(*keys, *(F.col(c).cast(groups.schema[c].dataType).alias(c) for c in groups.columns if c not in keys), stale.alias("_stale"))


def share_of_total(grouped: DataFrame, units: str, large: str, places: int = 2, name: str = "revenue_share_%") -> DataFrame:
    """Add each group's rounded measure as a percentage of the unrounded total.

    ``units`` names an exact micro-unit sum per group, ``large`` the sum of the
    values too large for it. The group value is first rounded half-up to
    ``places``; the total is one row, aggregated from the groups in parallel
    and joined to each of them. With a large value anywhere, shares are
    computed in doubles.
    """
    cents = half_up_units(units, str(10 ** (MEASURE_SCALE - places)), 0)
    totals = F.broadcast(grouped.agg(F.sum(units).alias("_total"), F.sum(large).alias("_large_total")))
    staged = grouped.select("*", cents.alias("_rounded"), F.coalesce(large, F.lit(0.0)).alias("_own")).join(totals)
    rough = F.round(F.lit(100) * F.try_divide(_with_large(units, "_own"), _with_large("_total", "_large_total")), places)
    share = F.coalesce(rough, half_up_ratio(f"_rounded * {10**MEASURE_SCALE}", "_total", places))
    return staged.withColumn(name, share).drop("_rounded", "_own", "_total", "_large_total")


def revenue_shares(df: DataFrame, key: str = "payment_type", places: int = 2) -> DataFrame:
    """Per key: rounded revenue and its share of the unrounded total revenue."""
    return distribution(df, key, places, sort=False).select(key, "revenue", "revenue_share_%")


def distribution(df: DataFrame, key: str = "payment_type", places: int = 2, sort: bool = True) -> DataFrame:
    """Per payment code: trips, revenue, share of total revenue and label.

    NULL is its own group. The share divides the rounded group revenue by the
    unrounded total, so shares need not add up to 100. Labels are added after grouping, so several codes can be Unknown.
    """
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), _units("fare_amount").alias("_fare"), _large("fare_amount").alias("_large_fare")
    )
    out = payment_columns(grouped, key, places)
    return ordered(out, "revenue", [key]) if sort else out


def total(df: DataFrame, column: str = "fare_amount") -> DataFrame:
    """Unrounded sum of a measure (each value taken to six places); NULL when empty."""
    sums = df.agg(_units(column).alias("_units"), F.sum(measure(column)).cast("double").alias("_exact"), _large(column).alias("_large"))
    return sums.select(F.coalesce(_with_large("_units", "_large"), "_exact").alias("total_revenue"))


def sum_by(df: DataFrame, keys: list[str], column: str, name: str | None = None) -> DataFrame:
    """Plain double sum of a column per key, no cleaning, NULL keys grouped."""
    return df.groupBy(*keys).agg(F.sum(column).alias(name or f"sum_{column}"))


def key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key (NULL its own group), to spot a hot key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def ordered(df: DataFrame, column: str, tiebreak: list[str] | None = None) -> DataFrame:
    """Sort by ``column`` descending, then by ``tiebreak`` ascending."""
    return df.orderBy(F.desc(column), *[F.asc_nulls_first(c) for c in tiebreak or []])


def first_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """Any n rows (or the first n by ``order_by``)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def select_rows(df: DataFrame, cond: str | Column) -> DataFrame:
    """Rows matching a condition given as a Column or as SQL text.

    Either form is planned by Catalyst, so simple comparisons reach the Parquet
    scan as pushed filters and row groups that cannot match are skipped.
    """
    return df.where(F.expr(cond) if isinstance(cond, str) else cond)


def tip_percent(df: DataFrame) -> DataFrame:
    """Tip as a percentage of fare per trip; NULL when the fare is 0."""
    return df.select("fare_amount", "tip_amount", percent("tip_amount", "fare_amount").alias("tip_pct"))


def rounded_trips(df: DataFrame, places: dict[str, int]) -> DataFrame:
    """Every row with the given columns rounded half-up to their places; others unchanged."""
    return df.withColumns({c: rounded(c, p) for c, p in places.items()})
