"""Fact table previews, for reporting without running a load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.constraints import filter_accepted
from tillhouse.plans import facts
from tillhouse.plans.core import CoreView
from tillhouse.rules import Rules
from tillhouse.tables import (
    CORE_CAMPAIGNS,
    CORE_LINE_ITEMS,
    CORE_ORDERS,
    FACT_ORDERS,
    FACT_SALES,
    Table,
)


def unkeyed_facts(core: CoreView, fact_table: Table) -> DataFrame:
    """Return a fact table's accepted rows with natural keys instead of surrogate keys, so no dimension is built."""
    if fact_table is FACT_ORDERS:
        return filter_accepted(
            facts.build_order_facts(
                core.read(CORE_ORDERS), core.rules, core.rules.calendar
            )
        )
    if core.rules is Rules.BATCH:
        core.pin(CORE_ORDERS)
    orders = core.read(CORE_ORDERS)
    line_items = core.read(CORE_LINE_ITEMS)
    tasks = core.line_tasks
    if fact_table is FACT_SALES:
        return filter_accepted(
            facts.build_sales_facts(
                line_items,
                orders,
                core.rules,
                core.rules.calendar,
                core.hot_orders,
                tasks,
            )
        )
    campaigns = core.read(CORE_CAMPAIGNS)
    return filter_accepted(
        facts.response_facts(
            orders,
            line_items,
            campaigns,
            Rules.WEEKLY.calendar,
            core.hot_campaigns,
            tasks,
        )
    )
