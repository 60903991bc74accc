"""Positional joins: match the nth row of one table to the nth row of another when they share no row-level key.

Both sides are unioned and shuffled once. Numbering and pairing then only need sorts within those
partitions, whereas numbering the tables separately and joining them would shuffle each one twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.joins import union_by_name
from tillhouse.operators.projection import with_columns

SIDE_COLUMN = "_is_right"


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both DataFrames, adding a boolean `SIDE_COLUMN` that is true for rows from `right`."""
    return union_by_name(
        [
            with_columns(left, **{SIDE_COLUMN: "false"}),
            with_columns(right, **{SIDE_COLUMN: "true"}),
        ]
    )


def pair_sides(unioned_df: DataFrame, slot: Sequence[str], **taken: str) -> DataFrame:
    """Return each left row with values from the matching right row, or nulls if there is no match.

    `slot` lists the columns to match on, usually a key and a row number, and must be unique within each side.
    `taken` maps each output column to its source column in the right row.
    """
    window = f"PARTITION BY {', '.join(slot)} ORDER BY {SIDE_COLUMN}"
    paired_df = with_columns(
        unioned_df,
        **{name: f"lead({source}) OVER ({window})" for name, source in taken.items()},
    )
    return paired_df.filter(f"NOT {SIDE_COLUMN}").drop(SIDE_COLUMN)
