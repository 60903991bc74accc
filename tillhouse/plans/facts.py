"""Measures and date keys for the three fact tables.

Dimension keys are resolved separately, by `with_dimension_keys`, and pass through these functions like any
other column. This lets a report that needs no keys skip the dimension joins, and lets a load resolve keys
once per order instead of once per line item.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_key, in_date_range
from tillhouse.functions.numbers import discount_amount, line_amount
from tillhouse.operators.constraints import Violation, check, overflow_violation
from tillhouse.operators.joins import lookup_surrogate_keys, salted_join
from tillhouse.operators.projection import with_columns, project
from tillhouse.operators.skew import HotKeys
from tillhouse.plans.line_items import with_order_totals
from tillhouse.rules import DateRange, Rules
from tillhouse.tables import (
    FACT_CAMPAIGN_RESPONSE,
    FACT_ORDERS,
    FACT_SALES,
    MONEY,
    Table,
    TableSource,
)


def with_dimension_keys(
    rows: DataFrame,
    star_schema: TableSource,
    dimensions: Iterable[Table],
    hot: Mapping[str, HotKeys],
    row_id: str,
    tasks: int = 1,
) -> DataFrame:
    """Add each dimension's surrogate key to rows identified by `row_id`. Unmatched ids get a null key."""
    key_maps = {
        dim.key: star_schema.read(dim).select(dim.key, dim.serial) for dim in dimensions
    }
    return lookup_surrogate_keys(rows, key_maps, hot, spread_by=row_id, tasks=tasks)


def _with_date_keys(
    rows: DataFrame, calendar: DateRange, **date_columns: str
) -> DataFrame:
    """Add a date key for each given timestamp column, or null if the date is outside the calendar range."""
    date_keys = {
        key: f"if({in_date_range(col, *calendar)}, {date_key(col)}, NULL)"
        for key, col in date_columns.items()
    }
    return with_columns(rows, **date_keys)


def _calendar_violations(calendar: DateRange, **date_columns: str) -> list[Violation]:
    return [
        Violation(key, "outside_calendar", f"NOT {in_date_range(col, *calendar)}", col)
        for key, col in date_columns.items()
    ]


def build_order_facts(
    orders: DataFrame, rules: Rules, calendar: DateRange
) -> DataFrame:
    """Build one constraint-checked delivery fact per order that has a transaction date."""
    date_columns = {
        "order_date_key": "transaction_date",
        "estimated_arrival_date_key": "estimated_arrival",
    }
    facts = _with_date_keys(
        orders.filter("transaction_date IS NOT NULL"), calendar, **date_columns
    )
    return check(
        facts,
        FACT_ORDERS,
        *(
            _calendar_violations(calendar, **date_columns)
            if rules is Rules.BATCH
            else ()
        ),
    )


def build_sales_facts(
    lines: DataFrame,
    orders: DataFrame,
    rules: Rules,
    calendar: DateRange,
    hot_orders: HotKeys,
    tasks: int = 1,
) -> DataFrame:
    """Build one constraint-checked sales fact per line item of a dated order, with its pre-discount amount."""
    date_columns = {"order_date_key": "transaction_date"}
    dated_orders = _with_date_keys(
        orders.filter("transaction_date IS NOT NULL"), calendar, **date_columns
    )
    facts = with_columns(
        salted_join(
            lines, dated_orders, "order_id", "inner", hot_orders, "line_item_id", tasks
        ),
        quantity_sold="quantity",
        unit_price="price",
        sale_amount=f"try_cast({line_amount()} AS {MONEY})",
    )
    date_violations = (
        _calendar_violations(calendar, **date_columns) if rules is Rules.BATCH else ()
    )
    return check(
        facts,
        FACT_SALES,
        overflow_violation("sale_amount", line_amount()),
        *date_violations,
    )


def response_facts(
    orders: DataFrame,
    lines: DataFrame,
    campaigns: DataFrame,
    calendar: DateRange,
    hot_campaigns: HotKeys,
    tasks: int = 1,
) -> DataFrame:
    """Build one constraint-checked fact per order attributed to a campaign, whether or not the discount was used.

    Discount and net amounts are rounded separately, so their sum can exceed the total by a cent.
    """
    date_columns = {"transaction_date_key": "transaction_date"}
    attributed_orders = with_order_totals(
        orders.filter("campaign_id IS NOT NULL"), lines, tasks
    )
    discounts = project(campaigns, "campaign_id", percentage="discount")
    joined_df = salted_join(
        attributed_orders,
        discounts,
        "campaign_id",
        "left",
        hot_campaigns,
        "order_id",
        tasks,
    )
    facts = with_columns(
        _with_date_keys(joined_df, calendar, **date_columns),
        order_total_amount=f"try_cast(order_total AS {MONEY})",
        reduction=discount_amount("order_total_amount", "percentage", "availed"),
        order_discount_amount=f"CAST(reduction AS {MONEY})",
        order_net_amount=f"CAST(order_total_amount - reduction AS {MONEY})",
    )
    total_overflow = overflow_violation("order_total_amount", "order_total")
    return check(
        facts,
        FACT_CAMPAIGN_RESPONSE,
        total_overflow,
        *_calendar_violations(calendar, **date_columns),
    )
