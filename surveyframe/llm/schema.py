"""Schemas of tables that a Python stage adds columns to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def widened(df: DataFrame, ddl: str) -> StructType:
    """The schema of ``df`` followed by the columns that ``ddl`` names."""
    return StructType([*df.schema.fields, *StructType.fromDDL(ddl).fields])
