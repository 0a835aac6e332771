"""Quality-rule predicates.

Each rule is a boolean ``Column``. A rule over a NULL value is NULL (undecided),
except the presence rules, which are never NULL. Rules are plain built-in
expressions, so tagging stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_null(c: str | Column) -> Column:
    """True unless the value is NULL; empty or odd text counts as present."""
    return _col(c).isNotNull()


def positive(c: str | Column) -> Column:
    """True for a finite value above 0; false for 0, negatives, NaN and infinities.

    Spark orders NaN above every number, so ``NaN > 0`` holds; the upper bound
    ``< +inf`` excludes both NaN and infinity. NULL stays NULL.
    """
    v = _col(c)
    return (v > F.lit(0)) & (v < F.lit(float("inf")))


def in_range(c: str | Column, lo: int, hi: int) -> Column:
    """True when lo <= value <= hi; NULL for a NULL value."""
    return _col(c).between(lo, hi)


def trip_rules() -> dict[str, Column]:
    """The five silver rules of the trip preset, in declaration order.

    They expect ``pickup_datetime`` already typed as a timestamp.
    """
    return {
        "vendor_id_not_null": not_null("vendor_id"),
        "pickup_datetime_not_null": not_null("pickup_datetime"),
        "fare_amount_positive": positive("fare_amount"),
        "passenger_count_valid": in_range("passenger_count", 1, 6),
        "trip_distance_positive": positive("trip_distance"),
    }


__all__ = ["not_null", "positive", "in_range", "trip_rules"]
