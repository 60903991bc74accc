"""Reconciliation reports for staged revenue and rejected facts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions import numbers
from tillhouse.functions.dates import date_key
from tillhouse.functions.literals import case_when, literal
from tillhouse.operators.joins import flag_parent_exists, salted_join
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans.core import CoreView
from tillhouse.plans.line_items import parse_amounts
from tillhouse.plans.orders import dated_orders
from tillhouse.tables import (
    CORE_LINE_ITEMS,
    CORE_ORDERS,
    MONEY,
    MONEY_TOTAL,
    RAW_LINE_PRICES,
    RAW_ORDERS,
    Table,
)


def staged_revenue(core: CoreView) -> DataFrame:
    """Return row counts and amounts per price file and weekly load outcome: loaded as sales, or the drop reason."""
    staged = project(
        core.staging.read(RAW_LINE_PRICES),
        "_ord",
        "_source_file",
        "order_id",
        "price",
        "quantity",
    )
    order_ids = project(
        dated_orders(core.staging.read(RAW_ORDERS)), order_id="staged_id"
    ).distinct()
    parsed = parse_amounts(staged, numbers.lenient_quantity("quantity"))
    prices = flag_parent_exists(
        parsed,
        order_ids,
        "order_id",
        "has_order",
        find_hot_keys(staged, "order_id")["order_id"],
        "_ord",
    )

    orders = project(
        core.read(CORE_ORDERS), "order_id", is_dated="transaction_date IS NOT NULL"
    )
    lines = project(core.checked(CORE_LINE_ITEMS), "_ord", "order_id", "rejected")
    statuses = salted_join(
        lines, orders, "order_id", "left", core.hot_orders, "_ord"
    ).drop("order_id")
    outcome_by_condition = {
        "NOT has_order": "no_staged_order",
        "is_priced IS NOT TRUE": "bad_price",
        "rejected": "rejected_line",
        "is_dated IS NULL": "no_core_order",
        "NOT is_dated": "undated_order",
        f"try_cast(value AS {MONEY}) IS NULL": "rejected_fact",
        "true": "loaded",
    }
    joined = with_columns(
        prices.join(statuses, "_ord", "left"),
        source_file="_source_file",
        value=numbers.line_amount(),
    )
    return aggregate(
        with_columns(joined, outcome=case_when(outcome_by_condition.items())),
        "source_file",
        "outcome",
        price_rows="count(*)",
        unvalued_rows="count_if(value IS NULL)",
        amount=f"zeroifnull({numbers.sum_money('value')})",
    )


def rejected_facts(rejects: DataFrame, fact: Table, label: str) -> DataFrame:
    """Return one row per rejected fact and invalid column, with the out-of-range date key or exact amount."""
    violations = project(rejects, "*", "explode(violations) AS (column_name, reason)")
    invalid_value = "unfit_values[column_name]"
    return project(
        violations,
        *("order_id", "column_name", "reason"),
        fact_name=literal(label),
        row_id=fact.key,
        rejected_date_key=f"if(reason = 'outside_calendar', {date_key(f'try_cast({invalid_value} AS date)')}, NULL)",
        rejected_amount=f"if(reason = 'overflow', try_cast({invalid_value} AS {MONEY_TOTAL}), NULL)",
    )
