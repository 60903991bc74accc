"""Start streaming queries that write micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime import scratch_scope
from tillhouse.store import Store


def start_stream(
    source: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to `process_batch`.

    The query triggers every `trigger_interval` if set; otherwise it processes all available data and stops.
    Checkpoints are kept in the store under `name`, so restarting the same stream resumes where it left off.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = source.writeStream.option(
        "checkpointLocation", f"{store.root}/streams/{name}"
    )
    return (
        writer.trigger(**trigger).foreachBatch(scratch_scope()(process_batch)).start()
    )
