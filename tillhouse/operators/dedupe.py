"""Deduplication by key.

These operators use aggregations instead of window functions: each task pre-aggregates its rows before the shuffle, so
a key with millions of duplicates shuffles one row per task. When the work is split into many `tasks`, this applies to
the `hot` values of the first key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.literals import Sql
from tillhouse.operators.projection import aggregate
from tillhouse.operators.skew import NO_HOT_KEYS, HotKeys, reduce_by_key


def _remaining_columns_struct(df: DataFrame, *excluded: str) -> Sql:
    return f"struct({', '.join(name for name in df.columns if name not in excluded)})"


def keep_first(
    df: DataFrame, *keys: str, by: Sql = "_ord", **aggregations: Sql
) -> DataFrame:
    """Return the row with the lowest `by` for each key. Null keys form one group.

    `aggregations` are computed over all rows in each group and returned as additional columns.
    """
    first_row = f"min_by({_remaining_columns_struct(df, *keys, *aggregations)}, {by})"
    return aggregate(df, *keys, _kept=first_row, **aggregations).selectExpr(
        *keys, "_kept.*", *aggregations
    )


def deduplicate_by_arrival(
    df: DataFrame, key: str, hot: HotKeys, tasks: int
) -> DataFrame:
    """Return the first row to arrive for each key, using at least `tasks` tasks."""
    return reduce_by_key(
        df, key, hot, tasks, lambda input_df: keep_first(input_df, key)
    )


def keep_latest(
    df: DataFrame, *keys: str, by: Sql, hot: HotKeys = NO_HOT_KEYS, tasks: int = 1
) -> DataFrame:
    """Return the row with the highest `by` for each key, breaking ties by earliest arrival."""
    latest_row = f"max_by({_remaining_columns_struct(df, *keys)}, struct({by}, ~_ord))"

    def select_latest(input_df: DataFrame) -> DataFrame:
        return aggregate(input_df, *keys, _kept=latest_row).selectExpr(*keys, "_kept.*")

    return (
        reduce_by_key(df, keys[0], hot, tasks, select_latest)
        if keys
        else select_latest(df)
    )
