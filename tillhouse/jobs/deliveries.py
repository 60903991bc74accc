"""Incrementally load a delivery of files into an existing warehouse.

Each delivery is staged separately and transformed using only its own files. Existing rows take precedence over
incoming rows, so replays and retries do not create duplicates.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.jobs import star
from tillhouse.jobs.staging import Files, add_to_staging, stage_files
from tillhouse.operators.constraints import filter_accepted, conform_to_schema
from tillhouse.operators.projection import project
from tillhouse.plans.core import CoreView
from tillhouse.reports.changes import orders_since
from tillhouse.rules import Rules
from tillhouse.runtime import (
    materialize,
    run_concurrently,
    create_scratch_dir,
    scratch_scope,
)
from tillhouse.sources.decoding import ReadOptions
from tillhouse.store import Store
from tillhouse.tables import (
    CORE_LINE_ITEMS,
    CORE_ORDERS,
    CORE_TABLES,
    DIMENSIONS,
    FACT_ORDERS,
    FACT_SALES,
)


def _stage_delivery(files: Files, store: Store, options: ReadOptions) -> Store:
    """Stage the files in a separate scratch store and add them to the warehouse's staging for later rebuilds."""
    delivery_store = Store(store.spark, create_scratch_dir(store.spark, "delivery"))
    stage_files(delivery_store, files, options=options)
    add_to_staging(store, delivery_store)
    return delivery_store


def load_delivery(
    files: Files, store: Store, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Insert only a delivery's new order headers, leaving existing orders unchanged.

    Return the stored row for each delivered order, with `outcome` set to `inserted` or `ignored`.
    """
    core = CoreView(_stage_delivery(files, store, options))
    incoming_orders = materialize(
        conform_to_schema(core.checked(CORE_ORDERS), CORE_ORDERS)
    )
    report = store.append(CORE_ORDERS, store.absent(CORE_ORDERS, incoming_orders))
    outcome = f"if(load_no = {report.load_no}, 'inserted', 'ignored')"
    stored_orders = project(
        store.read_with_load_no(CORE_ORDERS), *CORE_ORDERS.columns, outcome=outcome
    )
    return stored_orders.join(filter_accepted(incoming_orders), "order_id", "left_semi")


@scratch_scope()
def deliver(
    files: Files,
    store: Store,
    options: ReadOptions = ReadOptions(),
    as_of: datetime | None = None,
) -> DataFrame:
    """Load a delivery into the entity, dimension, order and line item tables and all three fact tables.

    New dimension and fact rows continue the existing surrogate key sequences, and existing orders can gain line
    items. Only the campaign response fact is rebuilt. Return every stored order fact, annotated with what this
    delivery added to it.
    """
    high_water_marks = store.last_serial(FACT_ORDERS), store.last_serial(FACT_SALES)
    core = CoreView(_stage_delivery(files, store, options), Rules.WEEKLY, as_of)
    run_concurrently(
        store.spark,
        *(
            lambda table=table: store.insert_absent(table, core.checked(table))
            for table in CORE_TABLES
        ),
        *(
            partial(star.extend_dimension, store, core, dimension)
            for dimension in DIMENSIONS
        ),
        partial(star.load_calendar, store, core.rules),
    )
    orders = store.read(CORE_ORDERS)
    line_items = store.read(CORE_LINE_ITEMS)
    run_concurrently(
        store.spark,
        partial(star.load_order_facts, store, orders, core.rules),
        partial(star.load_sales_facts, store, line_items, orders, core.rules),
    )
    star.load_response_facts(store, store)
    return orders_since(store, *high_water_marks)
