"""Skew-aware joins for lookups, referential integrity checks and filtering out existing keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.functions.literals import literal
from tillhouse.operators.dedupe import deduplicate_by_arrival
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.operators.skew import NO_HOT_KEYS, HotKeys, is_hot, salt_count, spread

_MAX_BROADCAST_KEYS = 500_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    hot: HotKeys,
    spread_by: str,
    tasks: int = 1,
) -> DataFrame:
    """Join `df` to a lookup with few rows per key, salting hot keys to distribute them across tasks.

    `how` is inner, left, left_semi or left_anti. The salt is a hash of `spread_by`, a column that varies
    within a key, so partitioning is deterministic across task retries. Only lookup rows with hot keys are replicated.

    A shuffle join runs in at least `tasks` tasks. Only `lookup_df` is explicitly repartitioned; `df` follows
    its partitioning, so `df` is not shuffled if the lookup is broadcast.
    """
    if not hot:
        return df.join(spread(lookup_df, tasks, key), key, how)
    num_salts = f"if({is_hot(key, hot)}, {salt_count(df.sparkSession)}, 1)"
    salted_df = with_columns(df, _salt=f"pmod(hash({spread_by}), {num_salts})")
    replicated_df = with_columns(
        lookup_df, _salt=f"explode(sequence(0, {num_salts} - 1))"
    )
    return salted_df.join(
        spread(replicated_df, tasks, key, "_salt"), [key, "_salt"], how
    ).drop("_salt")


def attach_first_matches(
    df: DataFrame,
    key: str,
    *lookup_dfs: DataFrame,
    hot: HotKeys = NO_HOT_KEYS,
    tasks: int = 1,
) -> DataFrame:
    """Left-join the first-arriving row per key from each lookup, so duplicate lookup keys cannot cause fan-out.

    `df` should have few rows per key. A deduplicated lookup is already partitioned and sorted by the key, so a
    sort-merge join adds no work on that side, whereas a broadcast would collect all of it on the driver. The joins
    run in at least `tasks` tasks; `hot` identifies the skewed keys in the lookups.
    """
    for lookup_df in lookup_dfs:
        df = df.join(
            deduplicate_by_arrival(lookup_df, key, hot, tasks)
            .drop("_ord")
            .hint("merge"),
            key,
            "left",
        )
    return df


def build_key_filter(keys_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a scan-stage filter that drops rows whose key is not in `keys_df`, which should be a plain scan.

    The filter broadcasts one 8-byte hash per row of `keys_df`, and is a no-op if there are too many rows. Hash
    collisions can also let extra rows through, so it reduces the cost of a later join but does not replace it.
    """
    if keys_df.count() > _MAX_BROADCAST_KEYS:
        return lambda df: df
    hashes_df = broadcast(project(keys_df, _wanted=f"xxhash64({key})"))
    return lambda df: df.join(
        hashes_df, expr(f"xxhash64({key}) = _wanted"), "left_semi"
    )


def lookup_surrogate_keys(
    df: DataFrame,
    key_maps: Mapping[str, DataFrame],
    hot: Mapping[str, HotKeys],
    spread_by: str,
    tasks: int = 1,
) -> DataFrame:
    """Add a surrogate key for each business key. Unmatched rows are kept with a null surrogate key.

    `key_maps` maps each business key column to a DataFrame of business and surrogate keys. No broadcast is forced:
    dimensions grow over time, so Spark chooses the join strategy from their measured size.
    """
    for column, key_map in key_maps.items():
        df = salted_join(df, key_map, column, "left", hot[column], spread_by, tasks)
    return df


def flag_parent_exists(
    df: DataFrame,
    parent_df: DataFrame,
    key: str,
    flag_column: str,
    hot: HotKeys,
    spread_by: str,
    tasks: int = 1,
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether the key exists in `parent_df`, which must be unique on `key`."""
    joined_df = salted_join(
        df,
        project(parent_df, key, **{flag_column: "true"}),
        key,
        "left",
        hot,
        spread_by,
        tasks,
    )
    return with_columns(joined_df, **{flag_column: f"{flag_column} IS NOT NULL"})


def count_orphans(child_df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphaned child rows by foreign key column and missing id.

    `parents` maps each foreign key column to its parent table. Null foreign keys are ignored.
    """
    join_keys = ["column_name", "missing_id"]
    child_keys = child_df.unpivot([], list(parents), *join_keys).filter(
        "missing_id IS NOT NULL"
    )
    parent_keys = union_by_name(
        project(df, column_name=literal(key), missing_id=key)
        for key, df in parents.items()
    )
    return aggregate(child_keys, *join_keys, child_rows="count(*)").join(
        parent_keys, join_keys, "left_anti"
    )


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, *keys: str, tasks: int = 1
) -> DataFrame:
    """Return the rows whose keys are not in `existing_df`, using null-safe equality.

    An anti-join cannot broadcast its left side, so on its own it would shuffle a whole stored table for
    every small batch. Semi-joining `existing_df` to the batch's keys first avoids that shuffle. A batch that
    needs multiple `tasks` is too large for this, so it is joined once, on a hash that sorts faster than its keys.
    """
    existing_df = project(existing_df, **{f"_known_{key}": key for key in keys})
    if tasks > 1:
        left_hash, right_hash = (
            f"xxhash64({', '.join(f'string({prefix}{key})' for key in keys)})"
            for prefix in ("", "_known_")
        )
        # Avoid `<=>` here, as Spark would use these columns as additional join keys.
        key_matches = (
            f"coalesce({key} = _known_{key}, {key} IS NULL AND _known_{key} IS NULL)"
            for key in keys
        )
        return df.join(
            spread(existing_df, tasks, right_hash),
            expr(" AND ".join([f"{left_hash} = {right_hash}", *key_matches])),
            "left_anti",
        )
    condition = expr(" AND ".join(f"{key} <=> _known_{key}" for key in keys))
    return df.join(
        existing_df.join(project(df, *keys), condition, "left_semi"),
        condition,
        "left_anti",
    )
