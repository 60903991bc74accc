"""Shared settings and helpers for the predefined queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.core import CoreView
from tillhouse.plans.dimensions import build_dimension
from tillhouse.rules import Rules
from tillhouse.runtime import map_concurrently, create_scratch_dir
from tillhouse.sources.decoding import ReadOptions
from tillhouse.sources.exports import SOURCE_FILES, ExportFolder
from tillhouse.store import Store
from tillhouse.tables import Table, TableSource

# The as-of time and the cutoff between earlier and later data are fixed to keep queries reproducible.
AS_OF = datetime(2025, 7, 1)
CUTOFF = datetime(2024, 7, 1)

_read_options = ReadOptions()


def trust_pickles(trusted: bool = True) -> None:
    """Set whether queries in this process may load pickles, which can execute arbitrary code. Initially disabled."""
    global _read_options
    _read_options = ReadOptions(trust_pickles=trusted)


def read_options() -> ReadOptions:
    return _read_options


def core_view(
    spark: SparkSession, data_dir: str, rules: Rules = Rules.WEEKLY
) -> CoreView:
    return CoreView(ExportFolder(spark, data_dir), rules, AS_OF)


def source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportFolder(spark, data_dir).read(SOURCE_FILES)


def new_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_dir(spark, "store"))


def seed_dimensions(store: Store, core: TableSource, *dimensions: Table) -> None:
    """Build the dimensions required by a fact table and write them to a new store concurrently."""
    map_concurrently(
        store.spark,
        lambda dimension: store.replace(dimension, build_dimension(core, dimension)),
        dimensions,
    )
