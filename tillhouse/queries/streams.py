"""Streaming queries that run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.setting import (
    core_view,
    new_store,
    read_options,
    seed_dimensions,
)
from tillhouse.reports.verification import summarize_file_loads
from tillhouse.sources.exports import SOURCE_FILES, ExportFolder
from tillhouse.streaming.daily_counts import DAILY_ORDER_COUNTS, stream_daily_counts
from tillhouse.streaming.files import stream_files
from tillhouse.streaming.orders import stream_orders
from tillhouse.tables import (
    CORE_ORDERS,
    FACT_ORDERS,
    FACT_SALES,
    FILE_LOADS,
    RAW_ORDERS,
)


def stream_orders_to_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders into the core layer, keeping each order from the earliest load that produces it."""
    exports = ExportFolder(spark, data_dir)
    store = new_store(spark)
    stream_orders(exports.stream(RAW_ORDERS), exports, store).awaitTermination()
    return store.read(CORE_ORDERS)


def stream_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append delivery facts as orders arrive."""
    exports = ExportFolder(spark, data_dir)
    store = new_store(spark)
    seed_dimensions(store, core_view(spark, data_dir), *FACT_ORDERS.parents)
    stream_orders(
        exports.stream(RAW_ORDERS), exports, store, deliveries=True
    ).awaitTermination()
    return store.read(FACT_ORDERS)


def stream_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sales facts as orders arrive, ignoring later duplicates of an order."""
    exports = ExportFolder(spark, data_dir)
    store = new_store(spark)
    seed_dimensions(store, core_view(spark, data_dir), *FACT_SALES.parents)
    stream_orders(
        exports.stream(RAW_ORDERS), exports, store, sales=True
    ).awaitTermination()
    return store.read(FACT_SALES)


def stream_file_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage files as they arrive and summarize the loads by department, target table and status."""
    store = new_store(spark)
    stream_files(
        ExportFolder(spark, data_dir).stream(SOURCE_FILES), store, read_options()
    ).awaitTermination()
    return summarize_file_loads(store.read(FILE_LOADS))


def stream_daily_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct order count and latest arrival for each order date."""
    store = new_store(spark)
    stream_daily_counts(
        ExportFolder(spark, data_dir).stream(RAW_ORDERS), store
    ).awaitTermination()
    return store.read(DAILY_ORDER_COUNTS).drop("batch_id")
