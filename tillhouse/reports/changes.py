"""Reports that compare two builds of the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.literals import literal
from tillhouse.functions.numbers import sum_money
from tillhouse.operators.joins import salted_join
from tillhouse.operators.projection import aggregate, project
from tillhouse.operators.skew import find_hot_keys, spread, task_count
from tillhouse.plans.line_items import with_order_totals
from tillhouse.tables import (
    CORE_LINE_ITEMS,
    CORE_ORDERS,
    FACT_CAMPAIGN_RESPONSE,
    FACT_ORDERS,
    FACT_SALES,
    Table,
    TableSource,
)


def compare_rule_sets(batch: TableSource, weekly: TableSource) -> DataFrame:
    """Return orders that exist under only one rule set, or whose values or totals differ between the two."""
    value_columns = sorted(name for name in CORE_ORDERS.columns if name != "order_id")

    def read_orders(core: TableSource, name: str) -> DataFrame:
        df = with_order_totals(core.read(CORE_ORDERS), core.read(CORE_LINE_ITEMS))
        return project(
            df,
            "order_id",
            f"struct({', '.join(value_columns)}) AS {name}",
            f"order_total AS {name}_total",
        )

    diff_exprs = ", ".join(
        f"if(batch.{name} <=> weekly.{name}, NULL, '{name}')" for name in value_columns
    )
    return (
        project(
            read_orders(batch, "batch").join(
                read_orders(weekly, "weekly"), "order_id", "full"
            ),
            "order_id",
            presence="CASE WHEN weekly IS NULL THEN 'batch_only' WHEN batch IS NULL THEN 'weekly_only' ELSE 'both' END",
            differing_columns=f"if(presence = 'both', array_compact(array({diff_exprs})), array())",
            batch_total="batch_total",
            weekly_total="weekly_total",
            _agree="batch <=> weekly AND batch_total <=> weekly_total",
        )
        .filter("NOT _agree")
        .drop("_agree")
    )


def key_usage(source: TableSource, dimension: Table) -> DataFrame:
    """Return the current business key, surrogate key and sales row count of each dimension member."""
    sales_counts = aggregate(source.read(FACT_SALES), dimension.serial, sold="count(*)")
    return project(
        source.read(dimension).join(sales_counts, dimension.serial, "left"),
        dimension=literal(dimension.name.removeprefix("dim_")),
        business_id=dimension.key,
        key=dimension.serial,
        sales_rows="zeroifnull(sold)",
    )


def key_changes(old_usage: DataFrame, new_usage: DataFrame) -> DataFrame:
    """Full outer join two `key_usage` results to compare each member's surrogate key and sales row count."""
    join_keys = ["dimension", "business_id"]
    before = project(old_usage, *join_keys, old_key="key", old_sales_rows="sales_rows")
    after = project(new_usage, *join_keys, new_key="key", new_sales_rows="sales_rows")
    counts = {
        name: f"zeroifnull({name})" for name in ("old_sales_rows", "new_sales_rows")
    }
    return project(
        before.join(after, join_keys, "full"),
        *join_keys,
        "old_key",
        "new_key",
        **counts,
    )


def restated_responses(
    before: DataFrame, after: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return the response facts whose campaign key is null in `before` and resolved in `after`."""
    unresolved = project(
        before.filter("campaign_key IS NULL"), "order_id", net_before="order_net_amount"
    )
    hot_keys = find_hot_keys(after, "campaign_key")["campaign_key"]
    num_tasks = task_count(after.sparkSession, after.count())
    restated = after.join(spread(unresolved, num_tasks, "order_id"), "order_id")
    return project(
        salted_join(
            restated,
            campaigns,
            "campaign_key",
            "inner",
            hot_keys,
            "order_id",
            num_tasks,
        ),
        *(
            "order_id",
            "campaign_id",
            "campaign_key",
            "order_total_amount",
            "net_before",
        ),
        discount_after="order_discount_amount",
        net_after="order_net_amount",
    )


def orders_since(
    store: TableSource, last_order_key: int, last_sales_key: int
) -> DataFrame:
    """Return all order facts with sales metrics and net amount. Keys above the given high-water marks count as new."""
    metrics = {
        "sales_rows": "count(*)",
        "new_sales_rows": f"count_if(sales_key > {last_sales_key})",
        "unknown_products": "count_if(product_key IS NULL)",
        "sale_amount": sum_money("sale_amount"),
    }
    sales = aggregate(store.read(FACT_SALES), "order_id", **metrics)
    responses = project(
        store.read(FACT_CAMPAIGN_RESPONSE), "order_id", "order_net_amount"
    )
    return project(
        store.read(FACT_ORDERS)
        .join(sales, "order_id", "left")
        .join(responses, "order_id", "left"),
        *("order_id", "order_date_key", "user_key", "merchant_key", "staff_key"),
        is_new=f"order_key > {last_order_key}",
        **{name: f"zeroifnull({name})" for name in metrics},
        order_net_amount="order_net_amount",
    )
