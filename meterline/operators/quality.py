"""Quality operators: rule tagging, pass/fail split, deduplication, schema conformance.

Tagging and splitting are narrow (no shuffle). Deduplication is an aggregation,
so a hot key is first reduced inside each map task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.scalars import typed_timestamp
from meterline.schema import DEDUP_KEYS, DEDUP_ORDER, PICKUP_PATTERN, SILVER_SCHEMA


def with_timestamp(df: DataFrame, column: str = "pickup_datetime", pattern: str = PICKUP_PATTERN) -> DataFrame:
    """Retype a text column in place as a timestamp (NULL where it does not match)."""
    return df.withColumn(column, typed_timestamp(column, pattern))


def tag(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add one boolean column per named rule, in declaration order, in one projection."""
    return df.withColumns(rules)


def all_true(names: list[str]) -> Column:
    """True when every flag is true; NULL when none is false but one is NULL."""
    return reduce(lambda a, b: a & b, [F.col(n) for n in names])


def passing(df: DataFrame, names: list[str]) -> DataFrame:
    """Rows whose flags are all true, without the flags. A NULL flag does not pass."""
    return df.where(all_true(names)).drop(*names)


def failing(df: DataFrame, names: list[str], on_unknown: str = "quarantine") -> DataFrame:
    """Rows that did not pass, with their flags.

    ``on_unknown="quarantine"`` (default) also keeps rows with an undecided
    (NULL) rule and no false one, so every row lands on exactly one side.
    ``on_unknown="drop"`` keeps only rows with a false rule: rows with an
    undecided rule then reach neither side.
    """
    ok = all_true(names)
    if on_unknown == "quarantine":
        return df.where(~F.coalesce(ok, F.lit(False)))
    if on_unknown == "drop":
        return df.where(~ok)
    raise ValueError(f"on_unknown must be 'quarantine' or 'drop', not {on_unknown!r}")


def dedupe(df: DataFrame, keys: list[str] = DEDUP_KEYS, order_by: list[str] = DEDUP_ORDER) -> DataFrame:
    """One row per key: the first by ``order_by`` ascending, NULLs first.

    The survivor is the minimum of a struct of the ordering columns, which Spark
    compares field by field with NULL lowest. ``min`` is computed partially in
    every map task, so a key holding a large share of the rows never reaches a
    single task whole. Columns outside keys and ordering must be determined by
    them (true for the trip preset, whose ordering covers every other column).
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    pick = F.min(F.struct(*[F.col(c) for c in order_by + rest])).alias("_first")
    out = df.groupBy(*keys).agg(pick)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order_by + rest]).select(*df.columns)


def conform(df: DataFrame, schema: T.StructType = SILVER_SCHEMA) -> DataFrame:
    """Columns in declared order and types; NULL in a required column is rejected.

    The check runs on values, since Parquet reads every column back as nullable.
    It is a lazy ``raise_error`` inside the projection, so it costs no extra pass:
    the first action over a row with NULL in a required column fails with a
    message naming that column, and nothing is returned.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL value in required column {f.name}")).cast(f.dataType)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def duplicate_keys(df: DataFrame, keys: list[str] = DEDUP_KEYS, measure: str = "fare_amount") -> DataFrame:
    """Keys held by two or more rows, with the row count and the number of distinct measures."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(measure).alias("distinct_fares"))
        .where(F.col("rows") >= 2)
    )


def reason_counts(quarantine: DataFrame, names: list[str], by: list[str] | None = None) -> DataFrame:
    """Per rule (and per ``by`` group): rows it failed (false) and rows it could not decide (NULL).

    One aggregation pass computes all counts (partially in every map task);
    each result row is then unpivoted into one row per rule.
    """
    by = by or []
    aggs = []
    for n in names:
        aggs.append(F.count_if(F.col(n) == F.lit(False)).alias(f"{n}__failed"))
        aggs.append(F.count_if(F.col(n).isNull()).alias(f"{n}__unknown"))
    wide = quarantine.groupBy(*by).agg(*aggs) if by else quarantine.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("rule"), F.col(f"{n}__failed").alias("failed"), F.col(f"{n}__unknown").alias("unknown"))
                for n in names
            ]
        )
    ).alias("r")
    return wide.select(*by, rows).select(
        *by, "r.rule", F.col("r.failed").cast("long").alias("failed"), F.col("r.unknown").cast("long").alias("unknown")
    )
