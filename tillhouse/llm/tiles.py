"""Pairwise comparison within groups that may be too large for a single task.

Each group is split into blocks of bounded size, and each pair of blocks to compare forms a tile. Tiles are distributed
across the cluster. Member pairs exist only as array indices within a tile, which emits at most one row per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.functions.literals import Sql
from tillhouse.llm.arrays import run_offsets
from tillhouse.operators.joins import salted_join
from tillhouse.operators.projection import with_columns
from tillhouse.operators.skew import find_hot_keys

_OUTPUT_BYTES = 1 << 20
_OUTPUT_PARTS = 1000


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, salt_by: str
) -> DataFrame:
    """Join to a lookup table with one row per key, salting any hot keys detected in `df`."""
    return salted_join(df, lookup_df, key, how, find_hot_keys(df, key)[key], salt_by)


def replicate_to_tiles(members: DataFrame, num_blocks: Sql) -> DataFrame:
    """Replicate each member to the tiles (`low`, `high`) that pair its `block` with blocks 0 to `num_blocks` - 1."""
    replicated = with_columns(
        members, partner=f"explode(sequence(0L, {num_blocks} - 1))"
    )
    return with_columns(
        replicated, low="least(block, partner)", high="greatest(block, partner)"
    ).drop("partner")


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffer, current_key = [], None
    for batch in batches:
        key_columns = [batch[name].to_numpy() for name in keys]
        for start, end in pairwise(run_offsets(*key_columns).tolist()):
            key = [column[start] for column in key_columns]
            if buffer and key != current_key:
                yield buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], dict | None],
    schema: str,
) -> DataFrame:
    """Apply `func` to each tile, identified by the integer columns `keys`. `func` returns a dict of columns or None.

    Unlike `applyInArrow`, this transfers many tiles per Arrow batch, which matters when most have two or three rows.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        for tile in _iter_groups(batches, keys):
            if (columns := func(tile)) is not None:
                results.append(pa.record_batch(columns))
                buffered_bytes += results[-1].get_total_buffer_size()
            if buffered_bytes >= _OUTPUT_BYTES or len(results) >= _OUTPUT_PARTS:
                yield pa.concat_batches(results)
                results, buffered_bytes = [], 0
        if results:
            yield pa.concat_batches(results)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
