"""Sales, delivery and campaign reports.

Where possible, facts are pre-aggregated to one row per dimension member or order before joining, to avoid
skew. `on` is the join key between fact and dimension: the surrogate key for stored tables, or the business
key for facts whose surrogate keys were never resolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import sum_money
from tillhouse.operators.joins import salted_join
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.operators.skew import NO_HOT_KEYS, HotKeys
from tillhouse.reports.verification import REVENUE_METRICS


def _join_dimension(
    df: DataFrame, dimension: DataFrame, on: str, *attributes: str
) -> DataFrame:
    """Left join the dimension's `attributes`, renaming the join key to `_link`. Unmatched rows get nulls."""
    return df.withColumnRenamed(on, "_link").join(
        project(dimension, *attributes, _link=on), "_link", "left"
    )


def campaign_performance(
    responses: DataFrame, campaigns: DataFrame, on: str = "campaign_key"
) -> DataFrame:
    """Return uptake, gross revenue, discount cost and net revenue per campaign.

    `responses` holds campaign response facts joined with the order's `availed` column. Unknown campaigns are
    grouped into one row with null attributes.
    """
    campaign_columns = ("campaign_id", "campaign_name", "discount")
    metrics = {
        "responses": "count(*)",
        "availed_orders": "count_if(availed)",
        **REVENUE_METRICS,
    }
    joined = _join_dimension(
        aggregate(responses, on, **metrics), campaigns, on, *campaign_columns
    )
    return aggregate(
        joined, *campaign_columns, **{name: f"sum({name})" for name in metrics}
    )


def merchant_scorecard(
    deliveries: DataFrame, merchants: DataFrame, on: str = "merchant_key"
) -> DataFrame:
    """Return delivery delay metrics per merchant. Unknown merchants are grouped into one row with null attributes."""
    merchant_columns = ("merchant_id", "name")
    per_merchant = aggregate(
        deliveries,
        on,
        placed="count(*)",
        late="count_if(is_delayed)",
        days_late="sum(delay_in_days)",
        worst="max(delay_in_days)",
    )
    return aggregate(
        _join_dimension(per_merchant, merchants, on, *merchant_columns),
        *merchant_columns,
        orders="sum(placed)",
        delayed_orders="sum(late)",
        delayed_pct="100 * sum(late) / sum(placed)",
        mean_delay="sum(days_late) / sum(placed)",
        max_delay="max(worst)",
    )


def sales_by_segment(
    sales: DataFrame, users: DataFrame, on: str = "user_key"
) -> DataFrame:
    """Return buyer count, order count and revenue by country, account type and gender.

    Each order has one buyer and each buyer has one segment, so successive aggregations replace distinct counts.
    """
    segment_columns = ("country", "user_type", "gender")
    per_order = aggregate(sales, "order_id", on, revenue=sum_money("sale_amount"))
    per_buyer = aggregate(per_order, on, orders="count(*)", revenue="sum(revenue)")
    buyers = _join_dimension(per_buyer, users, on, "user_id", *segment_columns)
    return aggregate(
        buyers,
        *segment_columns,
        buyers="count(user_id)",
        orders="sum(orders)",
        revenue="sum(revenue)",
    )


def monthly_sales_by_type(
    sales: DataFrame,
    products: DataFrame,
    on: str = "product_key",
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Return order count, units and revenue per month and product type. An order may count under several types.

    Distinct order counts cannot be pre-aggregated by product, so the join salts the skewed keys in `hot`.
    """
    sales_with_type = salted_join(
        sales, project(products, on, "product_type"), on, "left", hot, "line_item_id"
    )
    return aggregate(
        with_columns(
            sales_with_type,
            year="int(order_date_key DIV 10000)",
            month="int(order_date_key DIV 100 % 100)",
        ),
        "year",
        "month",
        "product_type",
        orders="count(DISTINCT order_id)",
        units="sum(quantity_sold)",
        revenue=sum_money("sale_amount"),
    )


def prices_against_catalogue(
    lines: DataFrame, products: DataFrame, hot: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Compare the prices paid for each product with its list price. A negative `price_gap` is forgone revenue."""
    list_prices = project(products, "product_id", list_price="price")
    return aggregate(
        salted_join(lines, list_prices, "product_id", "inner", hot, "line_item_id"),
        "product_id",
        "list_price",
        line_items="count(*)",
        lines_below="count_if(price < list_price)",
        lines_above="count_if(price > list_price)",
        price_gap=sum_money("quantity * (price - list_price)"),
    )


def cohort_retention(
    sales: DataFrame, users: DataFrame, on: str = "user_key"
) -> DataFrame:
    """Return monthly retention and revenue for buyer cohorts, grouped by month of first purchase.

    Sales with an unknown user or a null date key are excluded. Sales are aggregated to one row per buyer and month
    before the window that finds the first month, so a guest account with a third of all orders does not cause skew.
    """
    month_expr = (
        "make_date(int(order_date_key DIV 10000), int(order_date_key DIV 100 % 100), 1)"
    )
    dated_sales = project(
        sales.filter("order_date_key IS NOT NULL"),
        on,
        "order_id",
        "sale_amount",
        month=month_expr,
    )
    orders = aggregate(
        dated_sales, "order_id", on, "month", revenue=sum_money("sale_amount")
    )
    monthly = aggregate(
        orders, on, "month", orders="count(*)", revenue="sum(revenue)"
    ).join(users, on, "left_semi")
    with_cohort = with_columns(
        monthly, cohort_month=f"min(month) OVER (PARTITION BY {on})"
    )
    with_offset = with_columns(
        with_cohort, months_since="int(months_between(month, cohort_month))"
    )
    group_keys = ("cohort_month", "months_since")
    totals = aggregate(
        with_offset,
        *group_keys,
        active_buyers="count(*)",
        orders="sum(orders)",
        revenue="sum(revenue)",
    )
    with_size = with_columns(
        totals, cohort_size="max(active_buyers) OVER (PARTITION BY cohort_month)"
    )
    count_columns = ("cohort_size", "active_buyers", "orders")
    return project(
        with_size,
        *group_keys,
        *count_columns,
        retention="active_buyers / cohort_size",
        revenue="revenue",
    )
