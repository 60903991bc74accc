"""End-to-end jobs that build the star schema from source files or staging tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse import tables
from tillhouse.jobs import star
from tillhouse.jobs.backfill import Backfill
from tillhouse.jobs.core import load_entities, load_line_items, load_orders
from tillhouse.jobs.staging import Files, stage_files
from tillhouse.operators.constraints import filter_accepted
from tillhouse.plans.core import CoreView
from tillhouse.reports.changes import restated_responses
from tillhouse.reports.verification import summarize_store
from tillhouse.rules import Rules
from tillhouse.runtime import map_concurrently, run_concurrently
from tillhouse.sources.decoding import ReadOptions
from tillhouse.store import Store
from tillhouse.tables import CORE_LINE_ITEMS, CORE_ORDERS, TableSource


class IncompleteBackfillError(RuntimeError):
    """Raised when some weeks fail to load. The ledger records which ones, and `Backfill.resume` retries them."""


class EmptyCampaignFeedError(RuntimeError):
    """Raised when staging has no valid campaigns, since restating would remove every discount."""


def _load_entities(store: Store, core: CoreView, needs_products: bool) -> None:
    load_entities(store, core)
    if needs_products and store.is_empty(tables.CORE_PRODUCTS):
        raise star.EmptyCatalogueError(
            "the files yield no product; no orders or facts were loaded"
        )


def _load_dimensions(store: Store) -> None:
    # Skip a dimension if both it and its core table are empty: there is no data to load or preserve.
    active_dimensions = [
        dimension
        for dimension in tables.DIMENSIONS
        if not all(
            map(store.is_empty, (dimension, tables.ENTITY_BY_DIMENSION[dimension]))
        )
    ]
    map_concurrently(
        store.spark, partial(star.load_dimension, store, store), active_dimensions
    )


def _load_by_batch_rules(store: Store, core: CoreView, needs_products: bool) -> None:
    def load_orders_then_lines() -> None:
        load_orders(store, core)
        load_line_items(store, core)

    load_core_entities = partial(_load_entities, store, core, needs_products)
    run_concurrently(
        store.spark, load_core_entities, partial(star.load_calendar, store, core.rules)
    )
    run_concurrently(
        store.spark, load_orders_then_lines, partial(_load_dimensions, store)
    )
    orders = store.read(CORE_ORDERS)
    lines = store.read(CORE_LINE_ITEMS)
    run_concurrently(
        store.spark,
        partial(star.load_order_facts, store, orders, core.rules),
        partial(star.load_sales_facts, store, lines, orders, core.rules),
    )


def _load_by_weekly_rules(store: Store, core: CoreView, needs_products: bool) -> None:
    def load_entities_then_dimensions() -> None:
        _load_entities(store, core, needs_products)
        _load_dimensions(store)

    backfill = Backfill(core.staging, store)
    run_concurrently(
        store.spark,
        load_entities_then_dimensions,
        backfill.start,
        partial(star.load_calendar, store, core.rules),
    )
    for fact in tables.FACT_TABLES:
        store.truncate(fact)
    if failed_weeks := backfill.load(backfill.owed_weeks()):
        raise IncompleteBackfillError(f"windows {failed_weeks} could not be loaded")
    star.load_response_facts(store, store)


def _load_layers(store: Store, core: CoreView, *, needs_products: bool) -> None:
    load_fn = (
        _load_by_batch_rules if core.rules is Rules.BATCH else _load_by_weekly_rules
    )
    load_fn(store, core, needs_products)


def rebuild(
    staging: TableSource,
    store: Store,
    rules: Rules = Rules.WEEKLY,
    as_of: datetime | None = None,
) -> DataFrame:
    """Fully rebuild the core tables, dimensions and facts from staging, and return a summary of each table.

    The campaign response fact table is built last, and only under the weekly rules. Partial output from an
    earlier failed run is also overwritten.
    """
    _load_layers(store, CoreView(staging, rules, as_of), needs_products=False)
    skipped_tables = (tables.FACT_CAMPAIGN_RESPONSE,) if rules is Rules.BATCH else ()
    built_tables = [
        table
        for table in (*tables.CORE_TABLES, *tables.STAR_TABLES)
        if table not in skipped_tables
    ]
    return summarize_store(store, built_tables)


def refresh(
    files: Files,
    store: Store,
    rules: Rules = Rules.WEEKLY,
    options: ReadOptions = ReadOptions(),
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the main job: stage all five departments' files, rebuild every table and return a summary of each.

    Raises `EmptyCatalogueError` before loading any orders or facts if the files contain no valid products.
    """
    stage_files(store, files, options=options)
    _load_layers(store, CoreView(store, rules, as_of), needs_products=True)
    return summarize_store(store, tables.WAREHOUSE_TABLES)


def restate_campaigns(store: Store, core: CoreView) -> DataFrame:
    """Reload campaigns to pick up late-arriving records, and rebuild the fact tables that reference campaign keys.

    Orders and line items are unchanged because they reference campaigns by natural key. Returns the orders whose
    previously unknown campaign is now resolved.
    """
    campaigns = core.checked(tables.CORE_CAMPAIGNS)
    if not store.is_empty(tables.DIM_CAMPAIGN) and filter_accepted(campaigns).isEmpty():
        raise EmptyCampaignFeedError(
            "staging yields no campaign; the stored campaigns were left as they are"
        )
    previous_responses_df = store.read(tables.FACT_CAMPAIGN_RESPONSE)
    had_sales = not store.is_empty(tables.FACT_SALES)
    store.replace(tables.CORE_CAMPAIGNS, campaigns, cascade=False)
    star.load_dimension(store, store, tables.DIM_CAMPAIGN)
    if had_sales:
        star.load_sales_facts(
            store, store.read(CORE_LINE_ITEMS), store.read(CORE_ORDERS), core.rules
        )
    star.load_response_facts(store, store)
    return restated_responses(
        previous_responses_df,
        store.read(tables.FACT_CAMPAIGN_RESPONSE),
        store.read(tables.DIM_CAMPAIGN),
    )
