"""Splitting a parsed feed into well-formed records and corrupt lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.schema import CORRUPT_COLUMN


def well_formed(df: DataFrame, marker: str = CORRUPT_COLUMN) -> DataFrame:
    """Rows that parsed, without the marker column. Works on streams too."""
    return df.where(F.col(marker).isNull()).drop(marker)


def corrupt(df: DataFrame, marker: str = CORRUPT_COLUMN) -> DataFrame:
    """Rows that failed to parse, keeping the raw line in the marker column."""
    return df.where(F.col(marker).isNotNull())
