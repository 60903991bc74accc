"""Load the core layer."""

from __future__ import annotations

from tillhouse.operators.projection import observe_metrics
from tillhouse.plans.core import VALIDATED_ENTITY_TABLES, CoreView
from tillhouse.plans.entities import OUTCOME_COUNTS, exclude_dropped_rows
from tillhouse.rules import Rules
from tillhouse.runtime import map_concurrently
from tillhouse.store import LoadReport, Store
from tillhouse.tables import CORE_LINE_ITEMS, CORE_ORDERS, ENTITY_TABLES, Table


def load_entity(store: Store, core: CoreView, table: Table) -> LoadReport:
    """Overwrite one of the five entity tables, truncating the order and line item tables that reference it.

    If validation drops rows, the report includes the count for each rule.
    """
    if table not in VALIDATED_ENTITY_TABLES:
        return store.replace(table, core.checked(table))
    validated_df, observation = observe_metrics(core.screened(table), **OUTCOME_COUNTS)
    return store.replace(table, exclude_dropped_rows(validated_df)).verified_by(
        observation.get
    )


def load_entities(store: Store, core: CoreView) -> list[LoadReport]:
    """Overwrite all five entity tables concurrently."""
    return map_concurrently(
        store.spark, lambda table: load_entity(store, core, table), ENTITY_TABLES
    )


def load_orders(store: Store, core: CoreView) -> LoadReport:
    """Load orders. Batch rules overwrite the table and truncate line items; weekly rules insert only new IDs."""
    write = store.replace if core.rules is Rules.BATCH else store.insert_absent
    return write(CORE_ORDERS, core.checked(CORE_ORDERS))


def load_line_items(store: Store, core: CoreView) -> LoadReport:
    """Load line items using the same write modes as `load_orders`.

    Batch rules check foreign keys against the stored orders and products.
    """
    write = store.replace if core.rules is Rules.BATCH else store.insert_absent
    return write(CORE_LINE_ITEMS, core.checked_lines(parents=store))
