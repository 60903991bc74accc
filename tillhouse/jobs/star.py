"""Load the star schema's dimensions, calendar and fact tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tillhouse.operators.constraints import REJECTED, conform_to_schema
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.projection import observe_metrics
from tillhouse.operators.skew import HotKeys, find_hot_keys, task_count
from tillhouse.plans import facts
from tillhouse.plans.dimensions import build_dimension, calendar, dimension_members
from tillhouse.reports import verification
from tillhouse.rules import Rules
from tillhouse.runtime import materialize, run_concurrently, scratch_scope
from tillhouse.store import LoadReport, Store
from tillhouse.tables import (
    CORE_CAMPAIGNS,
    CORE_LINE_ITEMS,
    CORE_ORDERS,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_CAMPAIGN_RESPONSE,
    FACT_ORDERS,
    FACT_SALES,
    Table,
    TableSource,
)

log = logging.getLogger(__name__)

# Above this ratio of existing fact rows to incoming line items, few of the line items are likely to be new.
_MOSTLY_LOADED_THRESHOLD = 0.75


class EmptyCatalogueError(RuntimeError):
    """Raised when there are no core products for sales facts to reference."""


@scratch_scope()
def load_dimension(store: Store, core: TableSource, dimension: Table) -> LoadReport:
    """Overwrite a dimension, reassigning surrogate keys from 1 and truncating the fact tables that reference it.

    An empty core table most likely means a failed feed, so the existing dimension is left unchanged. For products,
    this also raises `EmptyCatalogueError`.
    """
    members_df = build_dimension(core, dimension)
    if members_df.isEmpty():
        if dimension is DIM_PRODUCT:
            raise EmptyCatalogueError(
                "core_products is empty; dim_product was left as it is"
            )
        log.warning("%s: nothing to load; the stored dimension is kept", dimension.name)
        return LoadReport(dimension.name)
    members_df, key_range = observe_metrics(
        members_df,
        min_key=f"min({dimension.serial})",
        max_key=f"max({dimension.serial})",
    )
    return store.replace(dimension, members_df).verified_by(key_range.get)


@scratch_scope()
def extend_dimension(store: Store, core: TableSource, dimension: Table) -> LoadReport:
    """Append new members, continuing the surrogate keys in id order. Existing members and facts are unchanged."""
    new_members_df = store.absent(
        dimension, materialize(dimension_members(core, dimension))
    )
    start = store.last_serial(dimension) + 1
    return store.append(
        dimension,
        number_rows(new_members_df, dimension.serial, [dimension.key], start=start),
    )


def load_calendar(store: Store, rules: Rules) -> LoadReport:
    """Append any calendar dates missing from the date dimension."""
    dates_df = calendar(store.spark, *store.calendar(rules))
    return store.append(
        DIM_DATE, dates_df.join(store.read(DIM_DATE), DIM_DATE.key, "left_anti")
    )


def _order_dimensions(fact: Table) -> list[Table]:
    return [
        dimension for dimension in fact.parents if dimension.key in CORE_ORDERS.columns
    ]


def _find_hot_dimension_keys(orders: DataFrame, fact: Table) -> dict[str, HotKeys]:
    return find_hot_keys(
        orders, *(dimension.key for dimension in _order_dimensions(fact))
    )


def _join_dimension_keys(
    store: Store,
    orders: DataFrame,
    fact: Table,
    hot_keys: dict[str, HotKeys],
    tasks: int,
) -> DataFrame:
    return facts.with_dimension_keys(
        orders, store, _order_dimensions(fact), hot_keys, "order_id", tasks
    )


def _assign_surrogate_keys(
    checked_df: DataFrame,
    fact: Table,
    *,
    start: int = 1,
    ordered: bool = False,
    tasks: int = 1,
) -> DataFrame:
    order_by = [fact.key] if ordered else []
    return number_rows(
        conform_to_schema(checked_df, fact),
        fact.serial,
        order_by,
        start=start,
        skip=REJECTED,
        tasks=tasks,
    )


@scratch_scope()
def _write_facts(
    store: Store, fact: Table, checked_df: DataFrame, rules: Rules, tasks: int = 1
) -> LoadReport:
    if rules is Rules.WEEKLY:
        return store.append(
            fact,
            _assign_surrogate_keys(
                checked_df, fact, start=store.last_serial(fact) + 1, tasks=tasks
            ),
        )
    return _add_verification_totals(
        store,
        fact,
        store.replace(
            fact, _assign_surrogate_keys(checked_df, fact, ordered=True, tasks=tasks)
        ),
    )


def _add_verification_totals(
    store: Store, fact: Table, report: LoadReport
) -> LoadReport:
    stats_fn_by_fact = {
        FACT_ORDERS: verification.delivery_stats,
        FACT_SALES: verification.sales_stats,
        FACT_CAMPAIGN_RESPONSE: verification.campaign_response_stats,
    }
    return report.verified_by(stats_fn_by_fact[fact](store.read(fact)).first().asDict())


def load_order_facts(store: Store, orders: DataFrame, rules: Rules) -> LoadReport:
    """Load delivery facts for `orders`, looking up surrogate keys in the existing dimensions.

    `orders` should be a plain scan. The batch rules overwrite the table and assign keys by order id. The weekly
    rules append only new orders and continue the key sequence.
    """
    hot_keys, row_count = run_concurrently(
        store.spark, lambda: _find_hot_dimension_keys(orders, FACT_ORDERS), orders.count
    )
    tasks = task_count(store.spark, row_count)
    pending_df = orders if rules is Rules.BATCH else store.absent(FACT_ORDERS, orders)
    checked_df = facts.build_order_facts(
        _join_dimension_keys(store, pending_df, FACT_ORDERS, hot_keys, tasks),
        rules,
        store.calendar(rules),
    )
    return _write_facts(store, FACT_ORDERS, checked_df, rules, tasks)


@scratch_scope()
def load_sales_facts(
    store: Store, lines: DataFrame, orders: DataFrame, rules: Rules
) -> LoadReport:
    """Load sales facts for the `lines` that belong to `orders`. See `load_order_facts` for load semantics."""
    order_hot_keys, line_hot_keys, row_count = run_concurrently(
        store.spark,
        lambda: _find_hot_dimension_keys(orders, FACT_SALES),
        lambda: find_hot_keys(lines, "order_id", "product_id"),
        lines.count,
    )
    hot_keys = order_hot_keys | line_hot_keys
    pending_df = lines if rules is Rules.BATCH else store.absent(FACT_SALES, lines)
    if (
        rules is Rules.WEEKLY
        and store.size(FACT_SALES) > _MOSTLY_LOADED_THRESHOLD * row_count
    ):
        pending_df = materialize(pending_df)
        orders, row_count = (
            orders.join(
                pending_df.select("order_id").distinct(), "order_id", "left_semi"
            ),
            pending_df.count(),
        )
    tasks = task_count(store.spark, row_count)
    keyed_orders_df = _join_dimension_keys(store, orders, FACT_SALES, hot_keys, tasks)
    # Join products first, while the rows are narrow. Each order's lines then end up co-located and compress well.
    keyed_lines_df = facts.with_dimension_keys(
        pending_df, store, [DIM_PRODUCT], hot_keys, "line_item_id", tasks
    )
    checked_df = facts.build_sales_facts(
        keyed_lines_df,
        keyed_orders_df,
        rules,
        store.calendar(rules),
        hot_keys["order_id"],
        tasks,
    )
    return _write_facts(store, FACT_SALES, checked_df, rules, tasks)


@scratch_scope()
def load_response_facts(store: Store, core: TableSource) -> LoadReport:
    """Overwrite the campaign response fact table. The result is empty if no order has a campaign."""
    fact = FACT_CAMPAIGN_RESPONSE
    orders = core.read(CORE_ORDERS).filter("campaign_id IS NOT NULL")
    lines = core.read(CORE_LINE_ITEMS)
    campaigns = core.read(CORE_CAMPAIGNS)
    hot_keys, row_count = run_concurrently(
        store.spark, lambda: _find_hot_dimension_keys(orders, fact), lines.count
    )
    tasks = task_count(store.spark, row_count)
    checked_df = facts.response_facts(
        orders,
        lines,
        campaigns,
        store.calendar(Rules.WEEKLY),
        hot_keys["campaign_id"],
        tasks,
    )
    keyed_df = _join_dimension_keys(store, checked_df, fact, hot_keys, tasks)
    return _add_verification_totals(
        store,
        fact,
        store.replace(fact, _assign_surrogate_keys(keyed_df, fact, tasks=tasks)),
    )
