"""Apply individual cleaning rules to full staging tables to inspect their output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import dates, numbers, text
from tillhouse.operators.projection import project
from tillhouse.plans import entities, orders
from tillhouse.sources.exports import ExportFolder
from tillhouse.tables import RAW_CARDS, RAW_LINE_PRICES, RAW_ORDERS, RAW_PROFILES


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order date into a timestamp, a date key and the stricter ISO date used by weekly loads."""
    return project(
        ExportFolder(spark, data_dir).read(RAW_ORDERS),
        "_ord",
        parsed_at=dates.parse_timestamp("transaction_date"),
        date_key=dates.date_key("parsed_at"),
        iso_day=dates.iso_day("transaction_date"),
    )


def resolve_estimated_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each estimated arrival as a timestamp, along with its source format."""
    resolved = orders.resolve_arrivals(ExportFolder(spark, data_dir).read(RAW_ORDERS))
    return resolved.select("_ord", "estimated_arrival", "basis")


def clean_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged price, and each quantity under both rule sets; values that overflow become null."""
    extracted = project(
        ExportFolder(spark, data_dir).read(RAW_LINE_PRICES),
        "_ord",
        amount=numbers.extract_price("price"),
        strict=numbers.strict_quantity("quantity"),
        lenient=numbers.lenient_quantity("quantity"),
    )
    return project(
        extracted,
        "_ord",
        price=numbers.to_money("amount"),
        price_positive=numbers.is_positive("amount"),
        quantity_batch=numbers.truncate_to_integer("strict"),
        quantity_weekly=numbers.truncate_to_integer("lenient"),
    )


def normalize_profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each profile's gender, account type, name, city and country."""
    return project(
        ExportFolder(spark, data_dir).read(RAW_PROFILES),
        "_ord",
        gender=entities.normalize_gender("gender"),
        user_type=text.clean_category("user_type"),
        **{name: text.clean_attribute(name) for name in ("name", "city", "country")},
    )


def tokenize_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each staged card number with a deterministic token."""
    return entities.tokenize_cards(ExportFolder(spark, data_dir).read(RAW_CARDS))


def scan_orders_by_day_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 11, 1),
    end_date: date = date(2024, 11, 30),
) -> DataFrame:
    """Return staged orders in an inclusive date range, including duplicates and late-arriving rows."""
    orders_in_range = orders.orders_between(
        ExportFolder(spark, data_dir).read(RAW_ORDERS), start_date, end_date
    )
    return orders_in_range.select(
        "_ord", "order_id", "user_id", "transaction_date", "order_day"
    )
