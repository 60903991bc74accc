"""Warehouse table definitions: schemas, length constraints, keys and dependencies."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(38,2)"
PERCENT = "decimal(5,2)"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    name: str
    type: str = "string"
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table's warehouse layer, name and schema.

    `key` is the natural key, `serial` the dense surrogate key, and `parents` are the upstream tables that
    invalidate this one when overwritten. Each file is written in `sorted_by` order, so that a filter on that
    column skips most of its pages.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    serial: str | None = None
    parents: tuple[Table, ...] = ()
    sorted_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def business_columns(self) -> list[str]:
        """All columns except the lineage columns and the surrogate key."""
        return [
            name for name in self.columns if name not in (*LINEAGE_COLUMNS, self.serial)
        ]

    @property
    def text_columns(self) -> list[str]:
        """The columns of a staging table that are read from the source file."""
        return [
            name
            for name in self.columns
            if name in ("raw_index", *self.business_columns)
        ]

    @property
    def ranged_columns(self) -> list[str]:
        """The columns whose min/max statistics are recorded for each load."""
        return [
            name for name in self.columns if name in (self.key, self.serial, "_ord")
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


class TableSource(Protocol):
    """Interface for reading tables as DataFrames, e.g. from a store or a folder of exports."""

    def read(self, table: Table) -> DataFrame: ...


LINEAGE_COLUMNS = ("_ord", "raw_index", "_ingested_at", "_source_file")


def _text_field(name: str, max_length: int = 255) -> Field:
    return Field(name, max_length=max_length)


def _key_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, "bigint") for name in names)


def staging_table(name: str, columns: str) -> Table:
    """Define a staging table of string columns plus lineage columns: arrival order, ingestion time and source file."""
    string_fields = [Field(column) for column in columns.split()]
    fields = (
        Field("_ord", "bigint"),
        *string_fields,
        Field("_ingested_at", TIMESTAMP),
        Field("_source_file"),
    )
    return Table("staging", name, fields)


RAW_PRODUCTS = staging_table(
    "biz_products_raw", "raw_index product_id product_name product_type price"
)
RAW_PROFILES = staging_table(
    "cust_user_profiles_raw",
    "user_id name gender birthdate street city state country device_address creation_date user_type",
)
RAW_JOBS = staging_table(
    "cust_user_jobs_raw", "raw_index user_id name job_title job_level"
)
RAW_CARDS = staging_table(
    "cust_credit_cards_raw", "user_id name credit_card_number issuing_bank"
)
RAW_MERCHANTS = staging_table(
    "ent_merchants_raw",
    "raw_index merchant_id name street state city country contact_number creation_date",
)
RAW_STAFF = staging_table(
    "ent_staff_raw",
    "raw_index staff_id name job_level street state city country contact_number creation_date",
)
RAW_ORDER_MERCHANTS = staging_table(
    "ent_order_merchants_raw", "raw_index order_id merchant_id staff_id"
)
RAW_CAMPAIGNS = staging_table(
    "mkt_campaigns_raw",
    "raw_index campaign_id campaign_name campaign_description discount",
)
RAW_ORDER_CAMPAIGNS = staging_table(
    "mkt_campaign_transactions_raw",
    "raw_index transaction_date campaign_id order_id estimated_arrival availed",
)
RAW_ORDERS = staging_table(
    "ops_orders_raw", "raw_index order_id user_id estimated_arrival transaction_date"
)
RAW_DELAYS = staging_table("ops_order_delays_raw", "raw_index order_id delay_in_days")
RAW_LINE_PRICES = staging_table(
    "ops_order_item_prices_raw", "raw_index order_id price quantity"
)
RAW_LINE_PRODUCTS = staging_table(
    "ops_order_item_products_raw", "raw_index order_id product_name product_id"
)

STAGING_TABLES = (
    RAW_PRODUCTS,
    RAW_PROFILES,
    RAW_JOBS,
    RAW_CARDS,
    RAW_MERCHANTS,
    RAW_STAFF,
    RAW_ORDER_MERCHANTS,
    RAW_CAMPAIGNS,
    RAW_ORDER_CAMPAIGNS,
    RAW_ORDERS,
    RAW_DELAYS,
    RAW_LINE_PRICES,
    RAW_LINE_PRODUCTS,
)

_ADDRESS_FIELDS = (
    _text_field("street"),
    _text_field("city", 100),
    _text_field("state", 100),
    _text_field("country", 100),
)

CORE_USERS = Table(
    "ods",
    "core_users",
    (
        _text_field("user_id"),
        _text_field("name"),
        _text_field("gender", 50),
        Field("birthdate", "date"),
        *_ADDRESS_FIELDS,
        _text_field("device_address"),
        Field("creation_date", TIMESTAMP),
        _text_field("user_type", 50),
        _text_field("job_title"),
        _text_field("job_level", 50),
        _text_field("issuing_bank", 100),
        _text_field("credit_card_token"),
    ),
    key="user_id",
)
CORE_PRODUCTS = Table(
    "ods",
    "core_products",
    (
        _text_field("product_id"),
        _text_field("product_name"),
        _text_field("product_type", 100),
        Field("price", MONEY),
    ),
    key="product_id",
)
CORE_MERCHANTS = Table(
    "ods",
    "core_merchants",
    (
        _text_field("merchant_id"),
        _text_field("name"),
        *_ADDRESS_FIELDS,
        _text_field("contact_number", 50),
        Field("creation_date", TIMESTAMP),
    ),
    key="merchant_id",
)
CORE_STAFF = Table(
    "ods",
    "core_staff",
    (
        _text_field("staff_id"),
        _text_field("name"),
        _text_field("job_level", 50),
        *_ADDRESS_FIELDS,
        _text_field("contact_number", 50),
        Field("creation_date", TIMESTAMP),
    ),
    key="staff_id",
)
CORE_CAMPAIGNS = Table(
    "ods",
    "core_campaigns",
    (
        _text_field("campaign_id"),
        _text_field("campaign_name"),
        Field("campaign_description"),
        Field("discount", PERCENT),
    ),
    key="campaign_id",
)
CORE_ORDERS = Table(
    "ods",
    "core_orders",
    (
        _text_field("order_id"),
        _text_field("user_id"),
        _text_field("merchant_id"),
        _text_field("staff_id"),
        _text_field("campaign_id"),
        Field("transaction_date", TIMESTAMP),
        Field("estimated_arrival", TIMESTAMP),
        Field("actual_arrival", TIMESTAMP),
        Field("delay_in_days", "int"),
        Field("is_delayed", "boolean"),
        Field("availed", "boolean"),
    ),
    key="order_id",
    parents=(CORE_USERS, CORE_MERCHANTS, CORE_STAFF, CORE_CAMPAIGNS),
    sorted_by="transaction_date",
)
CORE_LINE_ITEMS = Table(
    "ods",
    "core_line_items",
    (
        _text_field("line_item_id"),
        _text_field("order_id"),
        _text_field("product_id"),
        Field("quantity", "int"),
        Field("price", MONEY),
    ),
    key="line_item_id",
    parents=(CORE_ORDERS, CORE_PRODUCTS),
)

ENTITY_TABLES = (CORE_USERS, CORE_PRODUCTS, CORE_MERCHANTS, CORE_STAFF, CORE_CAMPAIGNS)
CORE_TABLES = (*ENTITY_TABLES, CORE_ORDERS, CORE_LINE_ITEMS)


def _dimension_table(
    name: str, surrogate_key: str, entity: Table, attributes: str
) -> Table:
    fields = [
        field
        for field in entity.fields
        if field.name in (entity.key, *attributes.split())
    ]
    return Table(
        "dw",
        name,
        (*_key_fields(surrogate_key), *fields),
        key=entity.key,
        serial=surrogate_key,
    )


DIM_USER = _dimension_table(
    "dim_user",
    "user_key",
    CORE_USERS,
    "name gender birthdate street city state country user_type job_title job_level",
)
DIM_PRODUCT = _dimension_table(
    "dim_product", "product_key", CORE_PRODUCTS, "product_name product_type price"
)
DIM_MERCHANT = _dimension_table(
    "dim_merchant", "merchant_key", CORE_MERCHANTS, "name city state country"
)
DIM_STAFF = _dimension_table("dim_staff", "staff_key", CORE_STAFF, "name job_level")
DIM_CAMPAIGN = _dimension_table(
    "dim_campaign", "campaign_key", CORE_CAMPAIGNS, "campaign_name discount"
)

ENTITY_BY_DIMENSION = {
    DIM_USER: CORE_USERS,
    DIM_PRODUCT: CORE_PRODUCTS,
    DIM_MERCHANT: CORE_MERCHANTS,
    DIM_STAFF: CORE_STAFF,
    DIM_CAMPAIGN: CORE_CAMPAIGNS,
}
DIMENSIONS = tuple(ENTITY_BY_DIMENSION)

DIM_DATE = Table(
    "dw",
    "dim_date",
    (
        Field("date_key", "int"),
        Field("date", "date"),
        Field("day_of_week", "int"),
        Field("month", "int"),
        _text_field("month_name", 20),
        Field("quarter", "int"),
        Field("year", "int"),
        Field("is_weekend", "boolean"),
    ),
    key="date_key",
)

FACT_ORDERS = Table(
    "dw",
    "fact_orders",
    (
        *_key_fields("order_key"),
        Field("order_id"),
        Field("order_date_key", "int"),
        Field("estimated_arrival_date_key", "int"),
        *_key_fields("user_key", "merchant_key", "staff_key"),
        Field("delay_in_days", "int"),
        Field("is_delayed", "boolean"),
    ),
    key="order_id",
    serial="order_key",
    parents=(DIM_USER, DIM_MERCHANT, DIM_STAFF),
    sorted_by="order_date_key",
)
FACT_SALES = Table(
    "dw",
    "fact_sales",
    (
        *_key_fields("sales_key"),
        Field("line_item_id"),
        Field("order_id"),
        Field("order_date_key", "int"),
        *_key_fields(
            "user_key", "product_key", "merchant_key", "staff_key", "campaign_key"
        ),
        Field("quantity_sold", "int"),
        Field("unit_price", MONEY),
        Field("sale_amount", MONEY),
    ),
    key="line_item_id",
    serial="sales_key",
    parents=DIMENSIONS,
    sorted_by="order_date_key",
)
FACT_CAMPAIGN_RESPONSE = Table(
    "dw",
    "fact_campaign_response",
    (
        *_key_fields("response_key"),
        Field("order_id"),
        Field("transaction_date_key", "int"),
        *_key_fields("user_key", "merchant_key", "campaign_key"),
        Field("order_total_amount", MONEY),
        Field("order_discount_amount", MONEY),
        Field("order_net_amount", MONEY),
    ),
    key="order_id",
    serial="response_key",
    parents=(DIM_USER, DIM_MERCHANT, DIM_CAMPAIGN),
    sorted_by="transaction_date_key",
)

FACT_TABLES = (FACT_ORDERS, FACT_SALES, FACT_CAMPAIGN_RESPONSE)
STAR_TABLES = (*DIMENSIONS, DIM_DATE, *FACT_TABLES)
WAREHOUSE_TABLES = (*STAGING_TABLES, *CORE_TABLES, *STAR_TABLES)

FILE_CHECKS = Table(
    "audit",
    "file_checks",
    (
        Field("file_path"),
        Field("department"),
        Field("extension"),
        Field("target_table"),
        Field("status"),
        Field("staged_rows", "bigint"),
        Field("error"),
        Field("missing_columns", "array<string>"),
        Field("extra_columns", "array<string>"),
    ),
    key="file_path",
)
FILE_LOADS = Table(
    "audit",
    "file_loads",
    (*_key_fields("file_no"), *FILE_CHECKS.fields, Field("ingested_at", TIMESTAMP)),
    key="file_path",
    serial="file_no",
)
QUARANTINE = Table(
    "audit",
    "quarantine",
    (
        Field("table_name"),
        *_key_fields("_ord"),
        *map(Field, ("column_name", "reason", "value", "record")),
    ),
)
FACT_QUARANTINE = Table(
    "audit",
    "fact_quarantine",
    (
        *map(Field, ("fact_name", "row_id", "order_id", "column_name", "reason")),
        Field("rejected_date_key", "int"),
        Field("rejected_amount", MONEY_TOTAL),
    ),
)
PRODUCT_HISTORY = Table(
    "dw",
    "product_history",
    (
        CORE_PRODUCTS.fields[0],
        Field("version_no", "int"),
        *CORE_PRODUCTS.fields[1:],
        Field("valid_from", TIMESTAMP),
        Field("valid_to", TIMESTAMP),
        Field("is_current", "boolean"),
    ),
)
WEEK_LEDGER = Table(
    "audit",
    "week_ledger",
    (
        Field("window_no", "int"),
        Field("start_day", "date"),
        Field("end_day", "date"),
        Field("order_count", "bigint"),
        Field("status"),
        Field("run_no", "int"),
        Field("recorded_at", TIMESTAMP),
    ),
)


def get_dependent_tables(table: Table) -> list[Table]:
    """Return all direct and transitive dependents of `table`, furthest downstream first."""
    children = [child for child in WAREHOUSE_TABLES if table in child.parents]
    return list(
        dict.fromkeys(
            dependent
            for child in children
            for dependent in (*get_dependent_tables(child), child)
        )
    )
