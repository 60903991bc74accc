"""Gapless row numbering, globally or within groups, without a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc

from tillhouse.functions.literals import Sql, literal_list
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.operators.skew import explicit_partition_count, salt_count
from tillhouse.runtime import ZSTD_PARQUET_OPTIONS, materialize, materialize_for_tasks

# `monotonically_increasing_id` stores the row position in the lower 33 bits and the partition id in the upper bits.
_POSITION_BITS = 33


def number_rows(
    rows: DataFrame,
    column: str,
    order_by: Sequence[Sql] = (),
    *,
    start: int = 1,
    skip: Sql | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers from `start`, in ascending `order_by` order or arbitrary order if omitted.

    Each partition is numbered independently, then offset by the row count of the preceding partitions; only one
    count per partition is collected. The rows are materialized in between, so retries cannot renumber them. Rows
    matching `skip` get null and do not consume a number. Without `order_by` there is no shuffle; with it, the rows
    are sorted into at least `tasks` range partitions. Either way they are read back in about that many tasks.
    """
    sort_exprs = [F.expr(expr) for expr in order_by]
    if sort_exprs:
        num_partitions = explicit_partition_count(rows.sparkSession, tasks)
        rows = (
            rows.repartitionByRange(num_partitions, *sort_exprs)
            if num_partitions
            else rows.repartitionByRange(*sort_exprs)
        )
    if skip:
        sort_exprs.insert(0, F.expr(skip))
    if sort_exprs:
        rows = rows.sortWithinPartitions(*sort_exprs)
    indexed_df = with_columns(
        rows, **{column: f"if({skip or 'false'}, NULL, monotonically_increasing_id())"}
    )
    materialized_df = materialize_for_tasks(
        indexed_df, tasks, **(ZSTD_PARQUET_OPTIONS if tasks > 1 else {})
    )

    partition_id = f"int(shiftright({column}, {_POSITION_BITS}))"
    position = f"{column} % {1 << _POSITION_BITS}"
    if len(materialized_df.inputFiles()) <= 1:
        return with_columns(materialized_df, **{column: f"{start} + {position}"})
    row_counts = dict(
        materialized_df.filter(f"{column} IS NOT NULL")
        .groupBy(F.expr(partition_id))
        .count()
        .collect()
    )
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    return with_columns(
        materialized_df,
        **{column: f"get(array({literal_list(offsets)}), {partition_id}) + {position}"},
    )


def number_in_groups(
    rows: DataFrame,
    levels: Mapping[str, Sequence[str]],
    order_by: Sequence[Sql],
    *,
    huge: bool = False,
    tasks: int = 1,
) -> DataFrame:
    """Assign zero-based row numbers within groups, at one or more nested levels.

    `levels` maps each new column to its grouping columns; each list must be a prefix of the longest. Rows
    are ordered by the longest list, then by `order_by`, which must break all ties.

    By default the rows are partitioned by the first grouping column, so later steps on that key can reuse the
    shuffle. This puts each key in one task. With `huge`, intended for a few hot keys, the rows are instead sorted
    globally and numbered by their offset from the first row of their group. Both strategies use at least
    `tasks` partitions.
    """
    group_keys = max(levels.values(), key=len)
    if not huge:
        windows = {
            name: f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join([*group_keys[len(keys) :], *order_by])}"
            for name, keys in levels.items()
        }
        row_numbers = {
            name: f"row_number() OVER ({window}) - 1"
            for name, window in windows.items()
        }
        num_partitions = explicit_partition_count(rows.sparkSession, tasks)
        return with_columns(
            (
                rows.repartition(num_partitions, group_keys[0])
                if num_partitions
                else rows.repartition(group_keys[0])
            ),
            **row_numbers,
        )

    num_salts = salt_count(rows.sparkSession)
    numbered_df = indexed_df = number_rows(
        rows, "_place", [*group_keys, *order_by], tasks=tasks
    )
    for name, keys in levels.items():
        group_expr = f"struct({', '.join(keys)})"
        bounds_df = aggregate(
            with_columns(indexed_df, _group=group_expr),
            "_group",
            _first="min(_place)",
            _last="max(_place)",
        )
        # Replicate each group's start offset for every salt its rows use, to avoid skew in this join too.
        offsets_df = materialize(
            with_columns(
                bounds_df,
                _salt=f"explode(sequence(_first, least(_last, _first + {num_salts - 1})))",
            )
        )
        joined_df = numbered_df.join(
            offsets_df,
            F.expr(
                f"{group_expr} = _group AND _place % {num_salts} = _salt % {num_salts}"
            ),
        )
        numbered_df = with_columns(joined_df, **{name: "_place - _first"}).drop(
            *offsets_df.columns
        )
    return numbered_df.drop("_place")


def top_values(
    rows: DataFrame, column: str, k: int, count_as: str = "occurrences"
) -> DataFrame:
    """Return a column's `k` most frequent values with their ranks. Null counts as a value and sorts last in ties."""
    counts_df = aggregate(rows, column, **{count_as: "count(*)"})
    top_k_df = counts_df.orderBy(desc(count_as), asc_nulls_last(column)).limit(k)
    position = (
        f"row_number() OVER (ORDER BY {count_as} DESC, {column} NULLS LAST) AS position"
    )
    return project(top_k_df, position, column, count_as)
