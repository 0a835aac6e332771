"""Scalar column functions: typed times, exact decimals, half-up rounding, labels.

All are compositions of built-in functions; none runs Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schema import MEASURE_SCALE, PAYMENT_LABELS, PICKUP_PATTERN, UNKNOWN_LABEL

# Exact decimal type measures are taken to before summing.
MEASURE_TYPE = T.DecimalType(38, MEASURE_SCALE)
INTEGER_DECIMAL = T.DecimalType(38, 0)
# Values from here on are summed as doubles, so that exact sums of the others never overflow.
LARGE = 1e20


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pattern_shape(pattern: str) -> str:
    """Regular expression for the exact text shape of a numeric datetime pattern.

    Each run of pattern letters becomes that many ASCII digits and every other
    character must appear literally: ``yyyy-MM-dd HH:mm:ss`` accepts only
    ``2024-01-31 08:05:09``-shaped text, with nothing before or after.
    """
    parts = []
    for run in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]+", pattern):
        text = run.group(0)
        if text[0].isalpha():
            parts.append("[0-9]{%d}" % len(text))
        else:
            parts.append(re.escape(text))
    return "^" + "".join(parts) + "$"


def typed_timestamp(c: str | Column, pattern: str = PICKUP_PATTERN) -> Column:
    """Text to timestamp when it has exactly the pattern's shape and a real date, else NULL.

    The shape check rejects unpadded fields, fractions, offsets, separators
    other than the pattern's and surrounding blanks; reading the text then
    rejects impossible dates such as 30 February. No value fails the job.
    Text in the default pattern's shape is cast, which is faster than to read it
    by a pattern; a cast would forgive a line break at the end, so lengths are compared.
    Times are read in the session time zone, which ``meterline.session.prepare`` pins to UTC.
    """
    v = _col(c)
    shaped = v.rlike(pattern_shape(pattern))
    if pattern == PICKUP_PATTERN:
        return F.when(shaped & (F.length(v) == len(pattern)), v.try_cast("timestamp"))
    return F.when(shaped, F.try_to_timestamp(v, F.lit(pattern)))


def measure(c: str | Column) -> Column:
    """A double taken to ``MEASURE_SCALE`` decimal places (half-up) as an exact decimal.

    NaN, infinities and values from ``LARGE`` on, which ``large_measure`` gives, are NULL.
    """
    v = _col(c)
    return F.when(F.abs(v) < F.lit(LARGE), v.try_cast(MEASURE_TYPE))


def large_measure(c: str | Column) -> Column:
    """A finite value of ``LARGE`` or more, as a double; NULL for all others."""
    v = _col(c).cast("double")
    return F.when((F.abs(v) >= F.lit(LARGE)) & (F.abs(v) < F.lit(float("inf"))), v)


def half_up_units(num: str, den: str, places: int) -> Column:
    """num / den rounded half-up (away from zero) to ``places`` decimals, as integer units.

    ``num`` and ``den`` are SQL expressions (usually column names) with
    integer values. The result is ``(2|num| * 10^places + |den|) / (2|den|)``
    without its remainder and with the sign restored: exact division of
    decimals, so no intermediate rounding can move a value across a tie and no
    64-bit integer limits it. A zero or NULL denominator gives NULL.
    Each input appears once per branch, which keeps generated code small;
    compute inputs into named columns first when they are themselves complex.
    """
    n = f"CAST(({num}) AS DECIMAL(38, 0))"
    d = f"CAST(({den}) AS DECIMAL(38, 0))"
    top, bottom = f"(abs({n}) * {2 * 10**places} + abs({d}))", f"(abs({d}) * 2)"
    units = f"CAST(({top} - {top} % {bottom}) / {bottom} AS DECIMAL(38, 0))"
    return F.expr(f"CASE WHEN {d} = 0 THEN NULL WHEN ({n} < 0) <> ({d} < 0) THEN -{units} ELSE {units} END")


def half_up_ratio(num: str, den: str, places: int) -> Column:
    """``half_up_units`` as a double with ``places`` decimals."""
    return half_up_units(num, den, places).cast("double") / F.lit(float(10**places))


def scaled_units(c: Column, scale: int = MEASURE_SCALE) -> Column:
    """An exact decimal with ``scale`` places as an integer count of its smallest unit."""
    return (c * F.lit(10**scale)).cast(INTEGER_DECIMAL)


def rounded(c: str | Column, places: int) -> Column:
    """Round half-up (away from zero) to ``places`` decimals.

    On doubles Spark rounds the value's shortest decimal form, so 2.25 gives
    2.3 and -2.5 gives -3; on decimals the rounding is exact.
    """
    return F.round(_col(c), places)


def percent(part: str | Column, whole: str | Column) -> Column:
    """part / whole x 100, unrounded; NULL when whole is 0 or NULL."""
    return F.try_divide(_col(part), _col(whole)) * F.lit(100)


def label(c: str | Column, mapping: dict[str, str] = PAYMENT_LABELS, default: str = UNKNOWN_LABEL) -> Column:
    """Map exact code text to a label; unmapped text and NULL give ``default``."""
    v = _col(c)
    out = None
    for code, name in mapping.items():
        out = F.when(v == F.lit(code), F.lit(name)) if out is None else out.when(v == F.lit(code), F.lit(name))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
