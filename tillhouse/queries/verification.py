"""Load verification queries computed directly from staging. Each reads only the tables and columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.operators.joins import salted_join, union_by_name
from tillhouse.operators.numbering import top_values
from tillhouse.operators.projection import project
from tillhouse.plans.dimensions import dimension_members
from tillhouse.plans.preview import unkeyed_facts
from tillhouse.queries.setting import core_view
from tillhouse.reports import verification
from tillhouse.rules import Rules
from tillhouse.tables import CORE_LINE_ITEMS, CORE_ORDERS, FACT_ORDERS, FACT_SALES


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count, product type count and price range of the cleaned catalogue."""
    return verification.product_stats(
        core_view(spark, data_dir).read(tables.CORE_PRODUCTS)
    )


def campaign_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign count and discount range."""
    return verification.campaign_stats(
        core_view(spark, data_dir).read(tables.CORE_CAMPAIGNS)
    )


def order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, buyer count, date range and delay metrics under the batch rules."""
    return verification.order_stats(
        core_view(spark, data_dir, Rules.BATCH).read(CORE_ORDERS)
    )


def line_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line item count, total quantity and unit price range under the batch rules."""
    return verification.line_item_stats(
        core_view(spark, data_dir, Rules.BATCH).read(CORE_LINE_ITEMS)
    )


def dimension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, key range and summary statistics of each entity dimension."""
    core = core_view(spark, data_dir)
    return verification.dimension_stats(
        {dim: dimension_members(core, dim) for dim in tables.DIMENSIONS}
    )


def sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, order count, units sold, revenue and mean unit price of the batch sales facts."""
    return verification.sales_stats(
        unkeyed_facts(core_view(spark, data_dir, Rules.BATCH), FACT_SALES)
    )


def delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and delay metrics of the batch delivery facts."""
    return verification.delivery_stats(
        unkeyed_facts(core_view(spark, data_dir, Rules.BATCH), FACT_ORDERS)
    )


def campaign_response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross revenue, discounts and net revenue of campaign orders."""
    core = core_view(spark, data_dir)
    campaigns = project(
        dimension_members(core, tables.DIM_CAMPAIGN), "campaign_id", known="campaign_id"
    )
    responses = unkeyed_facts(core, tables.FACT_CAMPAIGN_RESPONSE)
    joined = salted_join(
        responses,
        campaigns,
        "campaign_id",
        "left",
        core.hot_campaigns,
        "order_id",
        core.line_tasks,
    )
    return verification.campaign_response_stats(joined, campaign="known")


def top_product_types(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` most common product types."""
    products = dimension_members(core_view(spark, data_dir), tables.DIM_PRODUCT)
    return top_values(products, "product_type", k, count_as="products")


def first_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of each dimension and the first five of each batch fact table, by surrogate key."""
    core = core_view(spark, data_dir, Rules.BATCH)
    facts = (
        verification.preview_key_mapping(fact, unkeyed_facts(core, fact), 5)
        for fact in (FACT_SALES, FACT_ORDERS)
    )
    dimensions = (
        verification.preview_key_mapping(dim, dimension_members(core, dim), 10)
        for dim in tables.DIMENSIONS
    )
    return union_by_name([*facts, *dimensions])


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and line items in staging, core and facts under the weekly rules to show where rows are dropped."""
    core = core_view(spark, data_dir)
    core.pin(CORE_ORDERS, CORE_LINE_ITEMS)
    return verification.get_row_counts(
        {
            tables.RAW_ORDERS: core.staging.read(tables.RAW_ORDERS),
            **{table: core.read(table) for table in (CORE_ORDERS, CORE_LINE_ITEMS)},
            **{fact: unkeyed_facts(core, fact) for fact in (FACT_ORDERS, FACT_SALES)},
        }
    )
