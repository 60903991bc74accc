"""Sales, delivery and campaign metrics, estimates and scores, computed directly from staging."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.analytics import accounts, baskets, forecasts
from tillhouse.operators.joins import salted_join
from tillhouse.plans.dimensions import dimension_members
from tillhouse.plans.line_items import with_order_totals
from tillhouse.plans.preview import unkeyed_facts
from tillhouse.queries.setting import CUTOFF, core_view
from tillhouse.reports import business, estimates
from tillhouse.rules import Rules
from tillhouse.sources.exports import ExportFolder


def _orders_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    core = core_view(spark, data_dir)
    return with_order_totals(
        core.read(tables.CORE_ORDERS),
        core.read(tables.CORE_LINE_ITEMS),
        core.line_tasks,
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line item count, units and total value of each order."""
    return _orders_with_totals(spark, data_dir).select(
        "order_id", "line_items", "units", "order_total"
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uptake, gross revenue, discount cost and net revenue per campaign."""
    core = core_view(spark, data_dir)
    responses = unkeyed_facts(core, tables.FACT_CAMPAIGN_RESPONSE)
    return business.campaign_performance(
        responses, dimension_members(core, tables.DIM_CAMPAIGN), "campaign_id"
    )


def monthly_sales_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue by month and product type, under the batch rules."""
    core = core_view(spark, data_dir, Rules.BATCH)
    core.pin(tables.CORE_ORDERS, tables.CORE_PRODUCTS)
    sales = unkeyed_facts(core, tables.FACT_SALES)
    products = dimension_members(core, tables.DIM_PRODUCT)
    return business.monthly_sales_by_type(
        sales, products, "product_id", core.hot_products
    )


def sales_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers, orders and revenue by country, account type and gender."""
    core = core_view(spark, data_dir)
    sales = unkeyed_facts(core, tables.FACT_SALES)
    users = dimension_members(core, tables.DIM_USER)
    return business.sales_by_segment(sales, users, "user_id")


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and spend for customer cohorts defined by first purchase month."""
    core = core_view(spark, data_dir)
    sales = unkeyed_facts(core, tables.FACT_SALES)
    users = dimension_members(core, tables.DIM_USER)
    return business.cohort_retention(sales, users, "user_id")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of catalogue products that co-occur in at least five orders, with their lift."""
    core = core_view(spark, data_dir)
    sales = unkeyed_facts(core, tables.FACT_SALES)
    products = dimension_members(core, tables.DIM_PRODUCT)
    matched_sales = salted_join(
        sales, products, "product_id", "left_semi", core.hot_products, "line_item_id"
    )
    return baskets.bought_together(matched_sales)


def merchant_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and length of delivery delays per merchant."""
    core = core_view(spark, data_dir)
    deliveries = unkeyed_facts(core, tables.FACT_ORDERS)
    merchants = dimension_members(core, tables.DIM_MERCHANT)
    return business.merchant_scorecard(deliveries, merchants, "merchant_id")


def price_against_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices paid for each product with its list price, under the batch rules."""
    core = core_view(spark, data_dir, Rules.BATCH)
    line_items = core.read(tables.CORE_LINE_ITEMS)
    products = core.read(tables.CORE_PRODUCTS)
    return business.prices_against_catalogue(line_items, products, core.hot_products)


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct buyer counts per month and overall, as a cheap pre-load check."""
    return estimates.monthly_buyers(
        ExportFolder(spark, data_dir).read(tables.RAW_ORDERS)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of order value per month."""
    return estimates.order_value_quantiles(_orders_with_totals(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a group of accounts linked by shared cards and devices."""
    exports = ExportFolder(spark, data_dir)
    return accounts.linked_accounts(
        exports.read(tables.RAW_PROFILES), exports.read(tables.RAW_CARDS)
    )


def delay_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the delay probability of each order from `cutoff` onward, training on earlier orders."""
    return forecasts.delay_risk(
        core_view(spark, data_dir).read(tables.CORE_ORDERS), cutoff
    )


def campaign_uptake_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the discount redemption probability of each campaign order from `cutoff` onward."""
    core = core_view(spark, data_dir)
    orders = core.read(tables.CORE_ORDERS)
    campaigns = core.read(tables.CORE_CAMPAIGNS)
    return forecasts.campaign_uptake(
        orders, campaigns, dimension_members(core, tables.DIM_USER), cutoff
    )
