"""Skew handling: size shuffles by row count and detect hot keys with too many rows for one task.

Hot keys only affect how work is partitioned. Every operator that accepts them returns the same rows whether the
set is complete, empty or wrong.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tillhouse.functions.literals import Sql, is_in

# The 64-bit hashes of hot key values. Hashes have a fixed size, handle null, and do not expose raw values.
HotKeys = frozenset[int]
NO_HOT_KEYS: HotKeys = frozenset()

HOT_ROWS_SETTING = "spark.tillhouse.hotKeyRows"
_DEFAULT_HOT_ROWS = 50_000
TASK_ROWS_SETTING = "spark.tillhouse.taskRows"
_DEFAULT_TASK_ROWS = 500_000
_HOT_KEY_SAMPLE_HITS = 100
_MAX_HOT_KEYS = 4096
_MAX_SALTS = 4096


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def task_count(spark: SparkSession, rows: int) -> int:
    """How many tasks it takes to sort so many rows, at `spark.tillhouse.taskRows` each."""
    return max(1, ceil(rows / get_rows_per_task(spark)))


def explicit_partition_count(spark: SparkSession, tasks: int) -> int | None:
    """Return the partition count needed for `tasks` tasks, or None if Spark's default provides enough.

    Spark only coalesces partitions, and does so by compressed size, which is far below the memory needed to sort
    them. The count is never below the session's shuffle partitions, as a join would otherwise reshuffle the data.
    """
    num_partitions = get_shuffle_partitions(spark)
    return (
        max(tasks, num_partitions)
        if tasks > min(num_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def spread(rows: DataFrame, tasks: int, *keys: Sql) -> DataFrame:
    """Repartition by `keys` into at least `tasks` partitions, unless Spark's default partitioning is sufficient."""
    num_partitions = explicit_partition_count(rows.sparkSession, tasks)
    return (
        rows.repartition(num_partitions, *map(expr, keys)) if num_partitions else rows
    )


def salt_count(spark: SparkSession) -> int:
    """Return the number of salts per hot key, chosen to reach nearly every shuffle partition."""
    return min(4 * get_shuffle_partitions(spark), _MAX_SALTS)


def find_hot_keys(
    rows: DataFrame, *columns: str, **derived_columns: Sql
) -> dict[str, HotKeys]:
    """For each existing or derived column, find the values with more rows than an average shuffle partition.

    The threshold is at least `spark.tillhouse.hotKeyRows` and is otherwise capped at `spark.tillhouse.taskRows`,
    regardless of partition size. Frequencies are estimated from a small random sample, as in range
    partitioning, so `rows` should be cheap to scan: a stored table or a projection of one.
    """
    spark = rows.sparkSession
    min_hot_rows = int(spark.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / min_hot_rows)
    num_partitions = get_shuffle_partitions(spark)
    keys = {**{name: name for name in columns}, **derived_columns}
    hashes = ", ".join(f"xxhash64({key})" for key in keys.values())
    sample_counts = (
        rows.sample(fraction, seed=0)
        .selectExpr(f"posexplode(array({hashes})) AS (place, hash)")
        .rollup("place", "hash")
        .agg(expr("count(*) AS seen"))
        .filter(f"place IS NOT NULL AND seen >= {min_hot_rows * fraction}")
        .orderBy(desc("seen"))
        .take((max(num_partitions, _MAX_HOT_KEYS) + 1) * len(keys))
    )
    threshold = min(
        max((row.seen for row in sample_counts), default=0) / num_partitions,
        get_rows_per_task(spark) * fraction,
    )
    hot = [
        row for row in sample_counts if row.hash is not None and row.seen > threshold
    ]
    return {
        name: frozenset(row.hash for row in hot if row.place == index)
        for index, name in enumerate(keys)
    }


def is_hot(key: str, hot: HotKeys) -> Sql:
    return is_in(f"xxhash64({key})", sorted(hot))


def hot_keys_present(rows: DataFrame, key: str, hot: HotKeys) -> HotKeys:
    """Return the subset of hot keys that occur in `rows`."""
    if not hot:
        return hot
    hashes_df = rows.filter(is_hot(key, hot)).selectExpr(f"xxhash64({key})").distinct()
    return frozenset(value for (value,) in hashes_df.collect())


def split_by_hot_keys(
    rows: DataFrame,
    key: str,
    hot: HotKeys,
    transform: Callable[[DataFrame, HotKeys], DataFrame],
) -> DataFrame:
    """Apply `transform` separately to rows with and without hot keys, and union the results.

    `transform` receives the hot keys of its subset, so only hot rows incur the cost of skew handling.
    """
    if not hot:
        return transform(rows, NO_HOT_KEYS)
    is_hot_key = is_hot(key, hot)
    return transform(rows.filter(f"NOT {is_hot_key}"), NO_HOT_KEYS).unionByName(
        transform(rows.filter(is_hot_key), hot)
    )


def reduce_by_key(
    rows: DataFrame,
    key: str,
    hot: HotKeys,
    tasks: int,
    reducer: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge rows that share `key` in at least `tasks` tasks. `reducer` must be safe to reapply to its own output.

    An aggregation's shuffle is limited to the session's partition count, regardless of input size. If more tasks are
    needed, the rows are repartitioned first, and only hot keys are pre-aggregated before that shuffle.
    """
    if explicit_partition_count(rows.sparkSession, tasks):
        rows = split_by_hot_keys(
            rows, key, hot, lambda df, hot_keys: reducer(df) if hot_keys else df
        )
    return reducer(spread(rows, tasks, key))
