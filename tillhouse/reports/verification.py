"""Summary metrics used to verify a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse import tables
from tillhouse.functions.literals import Sql, literal, literal_list
from tillhouse.functions.numbers import mean, sum_money
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.projection import aggregate, project
from tillhouse.plans.weeks import window_days
from tillhouse.store import Store
from tillhouse.tables import MONEY, Field, Table

# Maps each dimension to (column for the distinct count, column for the mean).
_PROFILED_COLUMNS = {
    tables.DIM_USER: ("city", None),
    tables.DIM_PRODUCT: ("product_type", "price"),
    tables.DIM_MERCHANT: ("country", None),
    tables.DIM_STAFF: ("job_level", None),
    tables.DIM_CAMPAIGN: (None, "discount"),
}
_AMOUNT_COLUMNS = {
    tables.FACT_SALES: "sale_amount",
    tables.FACT_CAMPAIGN_RESPONSE: "order_net_amount",
}

# The mean delay covers all orders, including early and on-time ones.
_DELAY_METRICS = {
    "delayed_orders": "count_if(is_delayed)",
    "delayed_pct": "try_divide(100 * count_if(is_delayed), count(*))",
    "mean_delay": mean("delay_in_days"),
}
REVENUE_METRICS = {
    "gross_revenue": sum_money("order_total_amount"),
    "discounts": sum_money("order_discount_amount"),
    "net_revenue": sum_money("order_net_amount"),
}


def _min_max_mean(column: str) -> dict[str, Sql]:
    return {
        f"min_{column}": f"min({column})",
        f"max_{column}": f"max({column})",
        f"mean_{column}": mean(column),
    }


def product_stats(products: DataFrame) -> DataFrame:
    return aggregate(
        products,
        products="count(*)",
        product_types="count(DISTINCT product_type)",
        **_min_max_mean("price"),
    )


def campaign_stats(campaigns: DataFrame) -> DataFrame:
    return aggregate(campaigns, campaigns="count(*)", **_min_max_mean("discount"))


def order_stats(orders: DataFrame) -> DataFrame:
    return aggregate(
        orders,
        orders="count(*)",
        users="count(DISTINCT user_id)",
        first_order_at="min(transaction_date)",
        last_order_at="max(transaction_date)",
        **_DELAY_METRICS,
    )


def line_item_stats(lines: DataFrame) -> DataFrame:
    return aggregate(
        lines,
        line_items="count(*)",
        total_quantity="sum(quantity)",
        **_min_max_mean("price"),
    )


def sales_stats(sales: DataFrame) -> DataFrame:
    return aggregate(
        sales,
        sales_rows="count(*)",
        orders="count(DISTINCT order_id)",
        total_quantity="sum(quantity_sold)",
        total_sales=sum_money("sale_amount"),
        mean_unit_price=mean("unit_price"),
    )


def delivery_stats(deliveries: DataFrame) -> DataFrame:
    return aggregate(
        deliveries, orders="count(*)", **_DELAY_METRICS, max_delay="max(delay_in_days)"
    )


def campaign_response_stats(
    responses: DataFrame, campaign: str = "campaign_key"
) -> DataFrame:
    """Summarize campaign responses. `campaign` names the column that identifies the campaign, null if unknown."""
    return aggregate(
        responses,
        responses="count(*)",
        campaigns=f"count(DISTINCT {campaign})",
        **REVENUE_METRICS,
    )


def dimension_stats(dimensions: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each dimension's row count, key range and summary statistics. Unassigned keys are reported as 1 to n."""

    def profile_dimension(dimension: Table, df: DataFrame) -> DataFrame:
        distinct_column, mean_column = _PROFILED_COLUMNS[dimension]
        price_expr = (
            "price" if "price" in dimension.columns else f"CAST(NULL AS {MONEY})"
        )
        key_range = f"min({dimension.serial})", f"max({dimension.serial})"
        if dimension.serial not in df.columns:
            key_range = "min(1L)", "nullif(count(*), 0)"
        return aggregate(
            df,
            dimension=literal(dimension.name),
            row_count="count(*)",
            min_key=key_range[0],
            max_key=key_range[1],
            distinct_values=(
                f"count(DISTINCT {distinct_column})"
                if distinct_column
                else "bigint(NULL)"
            ),
            mean_value=mean(mean_column) if mean_column else "double(NULL)",
            min_price=f"min({price_expr})",
            max_price=f"max({price_expr})",
        )

    return union_by_name(
        profile_dimension(dimension, df) for dimension, df in dimensions.items()
    )


def preview_key_mapping(table: Table, df: DataFrame, num_rows: int) -> DataFrame:
    """Preview the ID to surrogate key mapping of a table keyed in ID order, numbering only the first `num_rows`."""
    label = next(
        (column for column in table.columns if column.endswith("name")), "string(NULL)"
    )
    first_rows = (
        project(df, business_id=table.key, label=label)
        .orderBy("business_id")
        .limit(num_rows)
    )
    key_expr = "bigint(row_number() OVER (ORDER BY business_id)) AS surrogate_key"
    return project(
        first_rows,
        f"{literal(table.name)} AS table_name",
        key_expr,
        "business_id",
        "label",
    )


def get_row_counts(dfs_by_table: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the row count of each table, including 0 for empty tables."""
    return union_by_name(
        aggregate(
            df,
            layer=literal(table.layer),
            table_name=literal(table.name),
            row_count="count(*)",
        )
        for table, df in dfs_by_table.items()
    )


def summarize_store(store: Store, table_defs: Sequence[Table]) -> DataFrame:
    """Return stored and rejected row counts per table, plus the total amount for facts with a monetary column."""
    table_stats = aggregate(
        store.read_across(
            table_defs, *(Field(name, MONEY) for name in _AMOUNT_COLUMNS.values())
        ),
        "table_name",
        stored="count_if(NOT rejected)",
        set_aside="count_if(rejected)",
        money=sum_money(
            f"if(rejected, NULL, coalesce({', '.join(_AMOUNT_COLUMNS.values())}))"
        ),
    )
    values_sql = ", ".join(
        f"({literal_list((t.layer, t.name))}, {t in _AMOUNT_COLUMNS})"
        for t in table_defs
    )
    all_tables = store.spark.sql(
        f"VALUES {values_sql} AS listed(layer, table_name, has_money)"
    )
    return project(
        all_tables.join(table_stats, "table_name", "left"),
        "layer",
        "table_name",
        row_count="zeroifnull(stored)",
        rejected_rows="zeroifnull(set_aside)",
        amount="if(has_money, zeroifnull(money), NULL)",
    )


def summarize_file_loads(file_loads: DataFrame) -> DataFrame:
    """Count files and staged rows by department, target table and status."""
    group_keys = ("department", "target_table", "status")
    return aggregate(
        file_loads, *group_keys, files="count(*)", staged_rows="sum(staged_rows)"
    )


def with_stored_fact_counts(tracker: DataFrame, store: Store) -> DataFrame:
    """Add stored fact counts and the total sale amount for the orders placed in each tracked window."""
    orders = project(
        store.read(tables.CORE_ORDERS), "order_id", day="date(transaction_date)"
    )
    deliveries = project(store.read(tables.FACT_ORDERS), "order_id", fact_orders="1")
    sales = project(
        store.read(tables.FACT_SALES), "order_id", "sale_amount", fact_sales="1"
    )
    sums = {name: f"zeroifnull(sum({name}))" for name in ("fact_orders", "fact_sales")}
    sums["sale_amount"] = f"zeroifnull({sum_money('sale_amount')})"
    per_order = aggregate(
        union_by_name([orders, deliveries, sales]), "order_id", day="max(day)", **sums
    )
    daily_totals = window_days(tracker).join(
        aggregate(per_order, "day", **sums), "day", "left"
    )
    return aggregate(daily_totals, *tracker.columns, **sums)
