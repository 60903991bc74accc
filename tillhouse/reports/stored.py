"""Registry of named reports that run against a store's tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse import tables
from tillhouse.analytics.baskets import bought_together
from tillhouse.operators.joins import salted_join
from tillhouse.operators.projection import project
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans import weeks
from tillhouse.plans.core import CoreView
from tillhouse.reports import business, quality, reconciliation, verification
from tillhouse.sources.landing import detect_schema_drift
from tillhouse.store import Store
from tillhouse.tables import Table

Report = Callable[[Store], DataFrame]


def _make_report(report_fn: Callable[..., DataFrame], *input_tables: Table) -> Report:
    return lambda store: report_fn(*map(store.read, input_tables))


def _campaign_performance(store: Store) -> DataFrame:
    campaign_orders = project(
        store.read(tables.CORE_ORDERS).filter("campaign_id IS NOT NULL"),
        "order_id",
        "availed",
    )
    responses = store.read(tables.FACT_CAMPAIGN_RESPONSE).join(
        campaign_orders, "order_id"
    )
    return business.campaign_performance(responses, store.read(tables.DIM_CAMPAIGN))


def _monthly_sales(store: Store) -> DataFrame:
    sales = store.read(tables.FACT_SALES)
    hot_keys = find_hot_keys(sales, "product_key")["product_key"]
    return business.monthly_sales_by_type(
        sales, store.read(tables.DIM_PRODUCT), hot=hot_keys
    )


def _prices_against_catalogue(store: Store) -> DataFrame:
    lines = store.read(tables.CORE_LINE_ITEMS)
    hot_keys = find_hot_keys(lines, "product_id")["product_id"]
    return business.prices_against_catalogue(
        lines, store.read(tables.CORE_PRODUCTS), hot_keys
    )


def _bought_together(store: Store) -> DataFrame:
    sales = store.read(tables.FACT_SALES)
    products = store.read(tables.DIM_PRODUCT)
    hot_keys = find_hot_keys(sales, "product_key")["product_key"]
    return bought_together(
        salted_join(sales, products, "product_key", "inner", hot_keys, "line_item_id")
    )


STORED_REPORTS: dict[str, Report] = {
    "contents": lambda store: verification.summarize_store(
        store, tables.WAREHOUSE_TABLES
    ),
    "file_loads": lambda store: store.read(tables.FILE_LOADS),
    "file_totals": _make_report(verification.summarize_file_loads, tables.FILE_LOADS),
    "schema_drift": _make_report(detect_schema_drift, tables.FILE_LOADS),
    "quarantine": Store.quarantine,
    "rejected_line_reasons": lambda store: quality.rejected_line_reasons(
        store.rejects(tables.CORE_LINE_ITEMS)
    ),
    "order_date_span": lambda store: quality.date_span(
        store.read(tables.RAW_ORDERS), "transaction_date"
    ),
    "backfill_tracker": _make_report(weeks.tracker, tables.WEEK_LEDGER),
    "backfill_progress": _make_report(weeks.summarize_progress, tables.WEEK_LEDGER),
    "cleaning_audit": lambda store: quality.cleaning_audit(CoreView(store)),
    "missing_values": lambda store: quality.missing_values(
        store, tables.STAGING_TABLES
    ),
    "conflicting_ids": quality.conflicting_ids,
    "side_row_fanout": quality.side_row_fanout,
    "line_pairing_gaps": quality.line_pairing_gaps,
    "orphan_references": quality.orphan_references,
    "product_stats": _make_report(verification.product_stats, tables.CORE_PRODUCTS),
    "campaign_stats": _make_report(verification.campaign_stats, tables.CORE_CAMPAIGNS),
    "order_stats": _make_report(verification.order_stats, tables.CORE_ORDERS),
    "line_item_stats": _make_report(
        verification.line_item_stats, tables.CORE_LINE_ITEMS
    ),
    "dimension_stats": lambda store: verification.dimension_stats(
        {d: store.read(d) for d in tables.DIMENSIONS}
    ),
    "sales_stats": _make_report(verification.sales_stats, tables.FACT_SALES),
    "delivery_stats": _make_report(verification.delivery_stats, tables.FACT_ORDERS),
    "campaign_response_stats": _make_report(
        verification.campaign_response_stats, tables.FACT_CAMPAIGN_RESPONSE
    ),
    "campaign_performance": _campaign_performance,
    "monthly_sales_by_product_type": _monthly_sales,
    "sales_by_customer_segment": _make_report(
        business.sales_by_segment, tables.FACT_SALES, tables.DIM_USER
    ),
    "merchant_delivery_scorecard": _make_report(
        business.merchant_scorecard, tables.FACT_ORDERS, tables.DIM_MERCHANT
    ),
    "price_against_catalogue": _prices_against_catalogue,
    "customer_cohort_retention": _make_report(
        business.cohort_retention, tables.FACT_SALES, tables.DIM_USER
    ),
    "products_bought_together": _bought_together,
    "reconcile_staged_revenue": lambda store: reconciliation.staged_revenue(
        CoreView(store)
    ),
}
