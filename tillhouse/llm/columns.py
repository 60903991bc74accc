"""Helpers for working safely with arbitrary column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of all columns, of any type. Unlike a random number, it is stable across task retries."""
    return xxhash64(
        lit(seed), *(quoted_col(name).cast("string") for name in df.columns)
    )
