"""Full, weekly and incremental warehouse loads."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.jobs import deliveries, history, star, warehouse
from tillhouse.jobs.backfill import Backfill
from tillhouse.jobs.core import load_line_items, load_orders
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.core import CoreView
from tillhouse.plans.weeks import WINDOW_COLUMNS
from tillhouse.queries.setting import (
    AS_OF,
    CUTOFF,
    core_view,
    new_store,
    read_options,
    seed_dimensions,
    source_files,
)
from tillhouse.queries.star import prepare_fact_store
from tillhouse.reports import changes
from tillhouse.reports.verification import with_stored_fact_counts
from tillhouse.rules import Rules
from tillhouse.runtime import map_concurrently, run_concurrently
from tillhouse.sources.exports import ExportFolder
from tillhouse.sources.views import OverlaySource, split_by_ingestion_time
from tillhouse.store import Store
from tillhouse.tables import (
    CORE_CAMPAIGNS,
    CORE_LINE_ITEMS,
    CORE_ORDERS,
    FACT_CAMPAIGN_RESPONSE,
    FACT_SALES,
)

_OUTCOME_COLUMNS = ("status", "fact_orders", "fact_sales", "sale_amount")


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source files into staging, core and star tables, and return a summary of each table."""
    files = source_files(spark, data_dir)
    store = new_store(spark)
    return warehouse.refresh(files, store, options=read_options(), as_of=AS_OF).drop(
        "rejected_rows"
    )


def rebuild_with_batch_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild core and star tables from staging under the batch rules, and count stored and rejected rows."""
    return warehouse.rebuild(
        ExportFolder(spark, data_dir), new_store(spark), Rules.BATCH, AS_OF
    ).drop("amount")


def plan_weekly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day windows containing staged orders, numbered newest first."""
    backfill = Backfill(ExportFolder(spark, data_dir), new_store(spark))
    backfill.plan()
    return backfill.tracker().select(*WINDOW_COLUMNS, "order_count")


def validate_weekly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount each planned window using only ISO dates, and mark it ready or skipped."""
    backfill = Backfill(ExportFolder(spark, data_dir), new_store(spark))
    backfill.start()
    return backfill.tracker().select(
        *WINDOW_COLUMNS, "planned_count", "order_count", "status"
    )


def _start_backfill(spark: SparkSession, data_dir: str) -> Backfill:
    core = core_view(spark, data_dir)
    store = new_store(spark)
    backfill = Backfill(core.staging, store)
    run_concurrently(
        spark, backfill.start, partial(seed_dimensions, store, core, *tables.DIMENSIONS)
    )
    return backfill


def weekly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every ready week, and return the tracker with each week's stored fact counts."""
    backfill = _start_backfill(spark, data_dir)
    backfill.load(backfill.owed_weeks())
    return with_stored_fact_counts(
        backfill.tracker().select(*WINDOW_COLUMNS, "order_count", "status"),
        backfill.store,
    )


def resume_weekly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure halfway through a backfill, then resume using only persisted state.

    The failure is the worst case: a week's orders have been written but not yet recorded in the ledger.
    """
    initial_run = _start_backfill(spark, data_dir)
    midpoint = initial_run.tracker().count() // 2
    pending_weeks = initial_run.owed_weeks()
    initial_run.load([week for week in pending_weeks if week.window_no <= midpoint])
    if remaining_weeks := [week for week in pending_weeks if week.window_no > midpoint]:
        initial_run.store_core(CORE_ORDERS, remaining_weeks[:1])
    status_at_stop = (
        initial_run.tracker()
        .select("window_no", "status")
        .withColumnRenamed("status", "status_at_stop")
    )

    resumed_run = Backfill(initial_run.staging, Store(spark, initial_run.store.root))
    resumed_run.resume()
    final_status = with_stored_fact_counts(
        resumed_run.tracker().select(*WINDOW_COLUMNS, "finished_in_run", "status"),
        resumed_run.store,
    )
    return status_at_stop.join(final_status, "window_no").select(
        "window_no", "status_at_stop", "finished_in_run", *_OUTCOME_COLUMNS
    )


def insert_new_orders(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load the orders ingested before `cutoff`, insert the later ones, and replay that insert."""
    initial_batch, incremental_batch = split_by_ingestion_time(
        ExportFolder(spark, data_dir), cutoff, tables.RAW_ORDERS
    )
    store = new_store(spark)
    for batch in (initial_batch, incremental_batch, incremental_batch):
        load_orders(store, CoreView(batch))
    return store.read_with_load_no(CORE_ORDERS)


def append_new_sales_facts(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load sales facts for orders ingested before `cutoff`, append those for later orders, and replay the append."""
    core = core_view(spark, data_dir)
    store = new_store(spark)

    def load_order_batches() -> list[DataFrame]:
        snapshots = []
        for batch in split_by_ingestion_time(core.staging, cutoff, tables.RAW_ORDERS):
            load_orders(store, CoreView(batch))
            snapshots.append(store.read(CORE_ORDERS))
        return snapshots

    (initial_orders, all_orders), *_ = run_concurrently(
        spark,
        load_order_batches,
        partial(load_line_items, store, core),
        partial(seed_dimensions, store, core, *tables.DIMENSIONS),
    )
    for orders in (initial_orders, all_orders, all_orders):
        star.load_sales_facts(store, store.read(CORE_LINE_ITEMS), orders, Rules.WEEKLY)
    return store.read_with_load_no(FACT_SALES)


def load_delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source files incrementally on top of the staged orders, and report which incoming orders were new."""
    store = new_store(spark)
    load_orders(store, core_view(spark, data_dir))
    return deliveries.load_delivery(
        source_files(spark, data_dir), store, read_options()
    )


def load_delivery_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from staging, load the source files through to the facts, and report additions per order."""
    store = new_store(spark)
    warehouse.rebuild(ExportFolder(spark, data_dir), store, as_of=AS_OF)
    return deliveries.deliver(
        source_files(spark, data_dir), store, read_options(), AS_OF
    )


def track_product_history(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build the product version history as of `cutoff`, then update it with the later loads."""
    store = new_store(spark)
    for batch in split_by_ingestion_time(
        ExportFolder(spark, data_dir), cutoff, tables.RAW_PRODUCTS
    ):
        history.apply_catalogue_loads(store, batch.read(tables.RAW_PRODUCTS))
    return store.read(tables.PRODUCT_HISTORY)


def reload_dimensions_with_new_members(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Reload users and products with members ingested from `cutoff` onward, and report surrogate key and sales changes."""
    core = core_view(spark, data_dir)
    dimensions = (tables.DIM_USER, tables.DIM_PRODUCT)
    source_tables = (
        tables.RAW_PROFILES,
        tables.RAW_JOBS,
        tables.RAW_CARDS,
        tables.RAW_PRODUCTS,
    )
    initial_batch, _ = split_by_ingestion_time(core.staging, cutoff, *source_tables)
    store = prepare_fact_store(spark, CoreView(initial_batch, as_of=AS_OF), FACT_SALES)

    def load_sales_and_get_key_usage() -> DataFrame:
        star.load_sales_facts(
            store, store.read(CORE_LINE_ITEMS), store.read(CORE_ORDERS), Rules.WEEKLY
        )
        return union_by_name(
            changes.key_usage(store, dimension) for dimension in dimensions
        )

    previous_key_usage = load_sales_and_get_key_usage()
    map_concurrently(spark, partial(star.load_dimension, store, core), dimensions)
    return changes.key_changes(previous_key_usage, load_sales_and_get_key_usage())


def late_campaign_restatement(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Rebuild the campaign fact table with campaigns ingested from `cutoff` onward, and list the restated orders."""
    core = core_view(spark, data_dir)
    initial_core = CoreView(
        split_by_ingestion_time(core.staging, cutoff, tables.RAW_CAMPAIGNS)[0],
        as_of=AS_OF,
    )
    store = prepare_fact_store(spark, initial_core, FACT_CAMPAIGN_RESPONSE)
    star.load_response_facts(
        store, OverlaySource(store, {CORE_CAMPAIGNS: initial_core.read(CORE_CAMPAIGNS)})
    )
    return warehouse.restate_campaigns(store, core)
