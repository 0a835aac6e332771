"""A second, more lenient reading of lines that don't parse against the feed's schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schema import BRONZE_SCHEMA

#: A number as JSON spells it, and the words that the feed's reader takes for numbers.
JSON_NUMBER = r"^ *-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)? *$"
SPECIAL_NUMBERS = ("NaN", "INF", "+INF", "-INF", "Infinity", "+Infinity", "-Infinity")


def number(text: Column) -> Column:
    """The number that a text spells, else NULL."""
    special = F.when(text == "NaN", "NaN").when(text.startswith("-"), "-Infinity").otherwise("Infinity")
    return F.when(text.rlike(JSON_NUMBER), F.trim(text).cast("double")).when(text.isin(*SPECIAL_NUMBERS), special.cast("double"))


def _fits(field: T.StructField, text: Column) -> Column:
    if isinstance(field.dataType, T.StringType):
        return F.lit(True)
    value = number(text)
    whole = value.between(-(2**31), 2**31 - 1) & (F.floor(value) == value) & ~text.isin(*SPECIAL_NUMBERS)
    return text.isNull() | F.coalesce(whole if isinstance(field.dataType, T.IntegerType) else value.isNotNull(), F.lit(False))


def recovered(line: str) -> Column:
    """The trip fields of a line as a struct, or NULL if even this reading fails.

    The line must hold one object. Numbers may be given as text, with spaces
    around them, and a whole number may end in .0. Every value of a repeated
    number field must fit; the last value of any repeated field counts.
    """
    entries = F.map_entries(F.from_json(line, "map<string,string>"))  # the map keeps repeated names

    def values(field: T.StructField) -> Column:
        return F.transform(F.filter(entries, lambda e: e["key"] == F.lit(field.name)), lambda e: e["value"])

    fits = entries.isNotNull()
    fields = []
    for field in BRONZE_SCHEMA.fields:
        fits = fits & F.forall(values(field), lambda text: _fits(field, text))
        last = F.try_element_at(values(field), F.lit(-1))
        fields.append((last if isinstance(field.dataType, T.StringType) else number(last).cast(field.dataType)).alias(field.name))
    return F.when(fits, F.struct(*fields))
