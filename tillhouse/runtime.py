"""Spark session defaults, shared scratch storage and helpers for running independent steps concurrently."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import datetime, timezone
from functools import partial, reduce
from math import ceil
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Recommended tuning settings. They do not affect results, so any other session also works.
SPARK_TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Write options for large tables of IDs, which compress poorly with Spark's default codec.
ZSTD_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_SCOPED_FOLDERS: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def session_builder(app_name: str = "tillhouse") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_TUNING_CONFIG)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_posix()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under `spark.checkpoint.dir`. It lasts until its scope, or else the application, ends."""
    folder = TemporaryFolder(spark, _shared_folder(spark), f"tillhouse-{purpose}")
    if (scoped_folders := _SCOPED_FOLDERS.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release scratch directories created in this context on exit. Results must be stored elsewhere by then."""
    folders: list[TemporaryFolder] = []
    token = _SCOPED_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in folders:
            folder.release()


def materialize(
    rows: DataFrame,
    *partition_by: str,
    spark: SparkSession | None = None,
    **options: str,
) -> DataFrame:
    """Write `rows` to shared scratch storage and return a DataFrame that reads them back.

    This truncates the lineage, tolerates executor loss, and gives the optimizer an accurate size for join
    planning. `spark` overrides the session used for reading; `options` are passed to the writer.
    """
    spark = spark or rows.sparkSession
    path = f"{create_scratch_dir(spark, 'rows')}/data"
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_for_tasks(rows: DataFrame, tasks: int, **options: str) -> DataFrame:
    """Materialize rows written by `tasks` tasks, keeping similar parallelism for a later sort without a shuffle.

    Spark packs files into tasks by compressed size, but gives every scan one task per core. The files are
    therefore distributed round-robin across several scans.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'rows')}/data"
    rows.write.options(**options).parquet(path)
    reader = spark.read.schema(rows.schema)
    full_df = reader.parquet(path)
    num_scans = ceil(tasks / spark.sparkContext.defaultParallelism)
    if num_scans == 1:
        return full_df
    files = sorted(f"{path}/{uri.rpartition('/')[2]}" for uri in full_df.inputFiles())
    scan_dfs = [
        reader.parquet(*files[i::num_scans]) for i in range(min(num_scans, len(files)))
    ]
    return reduce(lambda acc, df: acc.union(df), scan_dfs or [full_df])


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build()` and release any intermediate scratch storage it used."""
    path = f"{create_scratch_dir(spark, 'result')}/data"
    with scratch_scope():
        result_df = build()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of idle cores, and return their results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item concurrently and return the results in order."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
