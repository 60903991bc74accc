"""Queries that load a single dimension or fact table along with its upstream dependencies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.jobs import star
from tillhouse.jobs.core import load_orders
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.projection import aggregate, project
from tillhouse.plans.core import CoreView
from tillhouse.plans.orders import orders_between
from tillhouse.queries.core import load_orders_and_lines
from tillhouse.queries.setting import core_view, new_store, seed_dimensions
from tillhouse.reports.reconciliation import rejected_facts
from tillhouse.rules import Rules
from tillhouse.runtime import map_concurrently, run_concurrently
from tillhouse.sources.exports import ExportFolder
from tillhouse.sources.views import OverlaySource
from tillhouse.store import Store
from tillhouse.tables import (
    CORE_CAMPAIGNS,
    CORE_LINE_ITEMS,
    CORE_ORDERS,
    FACT_ORDERS,
    FACT_SALES,
    Table,
)


def _load_dimension(spark: SparkSession, data_dir: str, dimension: Table) -> DataFrame:
    store = new_store(spark)
    star.load_dimension(store, core_view(spark, data_dir), dimension)
    return store.read(dimension)


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user dimension with surrogate keys in ID order, excluding bank, card and device data."""
    return _load_dimension(spark, data_dir, tables.DIM_USER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension with surrogate keys in ID order."""
    return _load_dimension(spark, data_dir, tables.DIM_PRODUCT)


def dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the merchant dimension with surrogate keys in cleaned ID order."""
    return _load_dimension(spark, data_dir, tables.DIM_MERCHANT)


def dim_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staff dimension with surrogate keys in cleaned ID order."""
    return _load_dimension(spark, data_dir, tables.DIM_STAFF)


def dim_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the campaign dimension, including discounts, with surrogate keys in ID order."""
    return _load_dimension(spark, data_dir, tables.DIM_CAMPAIGN)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch date dimension, extend it to the weekly range and add daily counts of staged order rows."""
    store = new_store(spark)
    star.load_calendar(store, Rules.BATCH)
    star.load_calendar(store, Rules.WEEKLY)
    orders = orders_between(
        ExportFolder(spark, data_dir).read(tables.RAW_ORDERS), *Rules.WEEKLY.calendar
    )
    daily_counts = aggregate(
        project(orders, date="order_day"), "date", placed="count(*)"
    )
    days = store.read(tables.DIM_DATE).join(daily_counts, "date", "left")
    return project(days, *tables.DIM_DATE.columns, staged_orders="zeroifnull(placed)")


def prepare_fact_store(spark: SparkSession, core: CoreView, fact: Table) -> Store:
    """Create a store with the calendar, dimensions, orders and line items needed to build `fact`."""
    store = new_store(spark)
    run_concurrently(
        spark,
        partial(
            load_orders if fact is FACT_ORDERS else load_orders_and_lines, store, core
        ),
        partial(seed_dimensions, store, core, *fact.parents),
        partial(star.load_calendar, store, core.rules),
    )
    return store


def _load_order_facts(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    store = prepare_fact_store(spark, core_view(spark, data_dir, rules), FACT_ORDERS)
    star.load_order_facts(store, store.read(CORE_ORDERS), rules)
    return store.read(FACT_ORDERS)


def fact_orders_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one delivery fact per order under the weekly rules. Dates outside the calendar get a null key."""
    return _load_order_facts(spark, data_dir, Rules.WEEKLY)


def fact_orders_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one delivery fact per order under the batch rules. Rows dated outside the calendar are rejected."""
    return _load_order_facts(spark, data_dir, Rules.BATCH)


def _load_sales_facts(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    store = prepare_fact_store(spark, core_view(spark, data_dir, rules), FACT_SALES)
    star.load_sales_facts(
        store, store.read(CORE_LINE_ITEMS), store.read(CORE_ORDERS), rules
    )
    return store.read(FACT_SALES)


def fact_sales_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one sales fact per line item under the weekly rules, with five dimension keys."""
    return _load_sales_facts(spark, data_dir, Rules.WEEKLY)


def fact_sales_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one sales fact per line item under the batch rules, with surrogate keys in line item ID order."""
    return _load_sales_facts(spark, data_dir, Rules.BATCH)


def fact_campaign_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gross, discount and net amounts of each order attributed to a campaign."""
    core = core_view(spark, data_dir)
    store = prepare_fact_store(spark, core, tables.FACT_CAMPAIGN_RESPONSE)
    star.load_response_facts(
        store, OverlaySource(store, {CORE_CAMPAIGNS: core.read(CORE_CAMPAIGNS)})
    )
    return store.read(tables.FACT_CAMPAIGN_RESPONSE)


def quarantine_rejected_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each rule set's facts into a separate store and return the rows rejected for an invalid date or amount."""

    def load_and_get_rejects(rules: Rules) -> DataFrame:
        core = core_view(spark, data_dir, rules)
        store = prepare_fact_store(spark, core, FACT_SALES)
        orders = store.read(CORE_ORDERS)
        lines = store.read(CORE_LINE_ITEMS)
        if rules is Rules.BATCH:
            other_fact = FACT_ORDERS
            label = "fact_orders_batch"
            load_other_fact = partial(star.load_order_facts, store, orders, rules)
        else:
            other_fact = tables.FACT_CAMPAIGN_RESPONSE
            campaign_overlay = OverlaySource(
                store, {CORE_CAMPAIGNS: core.read(CORE_CAMPAIGNS)}
            )
            label = other_fact.name
            load_other_fact = partial(star.load_response_facts, store, campaign_overlay)
        run_concurrently(
            spark,
            partial(star.load_sales_facts, store, lines, orders, rules),
            load_other_fact,
        )
        labels = {FACT_SALES: f"fact_sales_{rules.value}", other_fact: label}
        return union_by_name(
            rejected_facts(store.rejects(fact), fact, name)
            for fact, name in labels.items()
        )

    audit_store = new_store(spark)
    audit_store.replace(
        tables.FACT_QUARANTINE,
        union_by_name(map_concurrently(spark, load_and_get_rejects, Rules)),
    )
    return audit_store.read(tables.FACT_QUARANTINE)
