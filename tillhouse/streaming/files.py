"""Streaming ingestion of incoming files into staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.staging import stage_new_files
from tillhouse.sources.decoding import ReadOptions
from tillhouse.sources.folder import DropFolder
from tillhouse.store import Store
from tillhouse.streaming.batches import start_stream


def stream_files(
    source: DropFolder | DataFrame,
    store: Store,
    options: ReadOptions = ReadOptions(),
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that stages each new file once and records it in `file_loads`.

    `source` is a folder to poll, or a streaming DataFrame with `file_path` and `content` columns.
    """
    if not isinstance(source, DropFolder):
        return start_stream(
            source,
            store,
            "files",
            lambda batch, _: stage_new_files(store, batch, options),
            every,
        )
    # Spark's file source skips empty files and names that start with `_`, so list the folder on each trigger instead.
    trigger_stream = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_stream(
        trigger_stream,
        store,
        "listings",
        lambda *_: stage_new_files(store, source, options),
        every,
    )
