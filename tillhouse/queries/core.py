"""Queries that load individual core tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.jobs.core import load_entities, load_entity, load_line_items, load_orders
from tillhouse.plans.core import CoreView
from tillhouse.queries.setting import core_view, new_store
from tillhouse.rules import Rules
from tillhouse.runtime import run_concurrently
from tillhouse.store import Store
from tillhouse.tables import Table


def _load_entity(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    store = new_store(spark)
    load_entity(store, core_view(spark, data_dir), table)
    return store.read(table)


def core_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one typed row per product, with its price."""
    return _load_entity(spark, data_dir, tables.CORE_PRODUCTS)


def core_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per campaign, with its discount as a percentage from 0 to 100."""
    return _load_entity(spark, data_dir, tables.CORE_CAMPAIGNS)


def core_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per customer, with job, bank and card token."""
    return _load_entity(spark, data_dir, tables.CORE_USERS)


def core_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per merchant id."""
    return _load_entity(spark, data_dir, tables.CORE_MERCHANTS)


def core_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per staff id."""
    return _load_entity(spark, data_dir, tables.CORE_STAFF)


def _load_orders(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    store = new_store(spark)
    load_orders(store, core_view(spark, data_dir, rules))
    return store.read(tables.CORE_ORDERS)


def core_orders_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders with ISO dates, deduplicated to the latest row per order."""
    return _load_orders(spark, data_dir, Rules.WEEKLY)


def core_orders_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders in any supported date format, deduplicated to the first row per order."""
    return _load_orders(spark, data_dir, Rules.BATCH)


def load_orders_and_lines(store: Store, core: CoreView) -> None:
    """Load orders and line items. Under the batch rules, load products first so line items can be validated."""
    orders_job = partial(load_orders, store, core)
    line_items_job = partial(load_line_items, store, core)
    if core.rules is Rules.WEEKLY:
        run_concurrently(store.spark, orders_job, line_items_job)
    else:
        run_concurrently(
            store.spark,
            orders_job,
            partial(load_entity, store, core, tables.CORE_PRODUCTS),
        )
        line_items_job()


def core_line_items_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load line items paired by sort rank, keeping unmatched prices and unknown products."""
    store = new_store(spark)
    load_line_items(store, core_view(spark, data_dir))
    return store.read(tables.CORE_LINE_ITEMS)


def core_line_items_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load line items paired in ingestion order, enforcing the order and product foreign keys."""
    store = new_store(spark)
    load_orders_and_lines(store, core_view(spark, data_dir, Rules.BATCH))
    return store.read(tables.CORE_LINE_ITEMS)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all core tables and list the columns that failed validation for each rejected row."""
    store = new_store(spark)
    core = core_view(spark, data_dir)
    load_entities(store, core)
    load_orders_and_lines(store, core)
    store.replace(tables.QUARANTINE, store.quarantine(tables.CORE_TABLES))
    return store.read(tables.QUARANTINE).select(
        "table_name", "_ord", "column_name", "reason"
    )
