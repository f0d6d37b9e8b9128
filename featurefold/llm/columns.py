"""Small helpers for tables whose further columns an operator must leave alone."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(df: DataFrame) -> str:
    """A column name that no column of the table has."""
    return "_" * (1 + max(map(len, df.columns), default=0))
