"""Intermediate tables and size-checked joins shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import work_dir

#: Rows of (id, few longs) that may be sent to every executor: some tens of MB.
BROADCAST_ROWS = 500_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_narrow(big: DataFrame, narrow: DataFrame, on: str) -> DataFrame:
    """Inner join of wide rows with a stored narrow table of ids.

    Up to BROADCAST_ROWS narrow rows are broadcast, so the wide rows (whole
    texts) stay where they are; above that both sides are shuffled on the key.
    """
    if narrow.count() <= BROADCAST_ROWS:
        narrow = F.broadcast(narrow)
    return big.join(narrow, on)
