"""Values that many rows share: the keys that would overload one task in a join or a grouping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.session import prepare

#: Candidates that a sketch names and values that it tracks, per 1 / share. A sketch misjudges a count by at most
#: 3.5 / tracked of all rows, which leaves every value above the share among the candidates.
NAMED, TRACKED = 4, 100
#: Where a value of each type stands.
TEXT, NUMBER, TIME = "text_value", "number_value", "time_value"


def frequent_values(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Every value that more than ``share`` of all rows hold in a column, with its exact number of rows.

    One pass sketches all columns: the frequent values of each, found without
    shuffling its keys, whatever their number. A second pass counts only these
    candidates. Columns of text, numbers and times are covered. NULL is a value;
    so are NaN, and 0.0, which -0.0 equals.
    """
    prepare(df.sparkSession)
    columns = {f.name: kind for f in df.schema.fields if (kind := _kind(f.dataType))}
    plain = df.select(*(_plain(c, kind).alias(f"v{i}") for i, (c, kind) in enumerate(columns.items())))
    named, tracked = int(NAMED / share), int(TRACKED / share)
    sketches = plain.agg(F.count(F.lit(1)).alias("rows"), *(F.expr(f"approx_top_k({v}, {named}, {tracked})").alias(v) for v in plain.columns)).first()
    total = sketches["rows"]

    def counted(value: str, name: str, kind: str) -> Column:
        wanted = [row["item"] for row in sketches[value] or []]
        typed = [F.col(value).alias(k) if k == kind else F.lit(None).cast(t).alias(k) for k, t in ((TEXT, "string"), (NUMBER, "double"), (TIME, "timestamp"))]
        return F.when(F.col(value).isNull() | F.col(value).isin(wanted), F.struct(F.lit(name).alias("column_name"), *typed))

    cells = F.array(*(counted(v, name, kind) for v, (name, kind) in zip(plain.columns, columns.items())))
    counts = plain.select(F.explode(F.array_compact(cells)).alias("cell")).groupBy("cell.column_name", *(f"cell.{k}" for k in (TEXT, NUMBER, TIME))).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") > F.lit(share) * F.lit(total)).withColumn("share", F.col("rows") / F.lit(total))


def _kind(kind: T.DataType) -> str | None:
    if isinstance(kind, T.StringType):
        return TEXT
    if isinstance(kind, T.NumericType):
        return NUMBER
    return TIME if isinstance(kind, (T.TimestampType, T.TimestampNTZType, T.DateType)) else None


def _plain(column: str, kind: str) -> Column:
    if kind == NUMBER:
        return F.col(column).cast("double") + F.lit(0.0)  # turns -0.0 into 0.0
    return F.col(column).cast("timestamp") if kind == TIME else F.col(column)
