"""Data quality reports, including the effects of cleaning and line item pairing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tillhouse import tables
from tillhouse.functions.dates import parse_timestamp
from tillhouse.functions.literals import Sql, literal
from tillhouse.functions.numbers import line_amount, sum_money
from tillhouse.functions.text import trim
from tillhouse.operators.joins import count_orphans, union_by_name
from tillhouse.operators.projection import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    project,
)
from tillhouse.plans.core import VALIDATED_ENTITY_TABLES, CoreView
from tillhouse.plans.entities import OUTCOME_COUNTS
from tillhouse.tables import Table, TableSource

# The ID column of each staging table in which an ID should identify a single entity.
ID_COLUMNS = {
    tables.RAW_PRODUCTS: "product_id",
    tables.RAW_PROFILES: "user_id",
    tables.RAW_CAMPAIGNS: "campaign_id",
    tables.RAW_ORDERS: "order_id",
}


def cleaning_audit(core: CoreView) -> DataFrame:
    """Count staged products, campaigns and users by cleaning outcome."""
    audits = (
        aggregate(
            core.screened(table),
            entity=literal(table.name.removeprefix("core_")),
            **OUTCOME_COUNTS,
        )
        for table in VALIDATED_ENTITY_TABLES
    )
    return union_by_name(audits).unpivot("entity", None, "outcome", "row_count")


def missing_values(staging: TableSource, profiled_tables: Iterable[Table]) -> DataFrame:
    """Profile each text column for nulls, blanks, missing-value tokens, padded values and maximum length.

    The categories are mutually exclusive. All tables are profiled in one scan and one small shuffle.
    """
    columns = [
        (table, name)
        for table in profiled_tables
        for name in table.columns
        if name in ("raw_index", *table.business_columns) and name != "feed"
    ]

    def unpivot_columns(table: Table) -> DataFrame:
        stack_args = [
            f"{index}, {name}"
            for index, (source_table, name) in enumerate(columns)
            if source_table is table
        ]
        return project(
            staging.read(table),
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, value)",
        )

    trimmed = with_columns_no_pushdown(
        union_by_name(map(unpivot_columns, dict(columns))), bare=trim("value")
    )
    counts = {
        "row_count": "count(*)",
        "null_count": "count_if(value IS NULL)",
        "blank_count": "count_if(bare = '')",
        "token_count": "count_if(is_token)",
        "padded_count": "count_if(bare != value AND bare != '' AND NOT is_token)",
    }
    flagged = with_columns(
        trimmed,
        is_token="octet_length(bare) <= 4 AND lower(bare) IN ('nan', 'none', 'nat')",
    )
    column_stats = aggregate(
        flagged, "column_no", **counts, max_length="max(length(value))"
    )
    values_sql = ", ".join(
        f"({index}, '{table.name}', '{name}')"
        for index, (table, name) in enumerate(columns)
    )
    all_columns = column_stats.sparkSession.sql(
        f"VALUES {values_sql} AS profiled(column_no, table_name, column_name)"
    )
    filled_counts = {name: f"zeroifnull({name})" for name in counts}
    profile = all_columns.join(column_stats, "column_no", "left")
    return project(
        profile, "table_name", "column_name", **filled_counts, max_length="max_length"
    )


def date_span(staged: DataFrame, column: str) -> DataFrame:
    """Return the earliest and latest date in a string column, and counts of rows with and without a parseable date."""
    return aggregate(
        project(staged, day=f"date({parse_timestamp(column)})"),
        first_day="min(day)",
        last_day="max(day)",
        dated_rows="count(day)",
        undated_rows="count_if(day IS NULL)",
    )


def rejected_line_reasons(validated_lines: DataFrame) -> DataFrame:
    """Return the count and total amount of rejected line items per constraint.

    A line item counts under every constraint it violates. It has no amount if its price or quantity overflows.
    """
    failures = project(
        validated_lines,
        "explode(violations) AS (column_name, reason)",
        worth=line_amount(),
    )
    return aggregate(
        failures,
        "column_name",
        "reason",
        line_items="count(*)",
        amount=f"zeroifnull({sum_money('worth')})",
    )


def conflicting_ids(staging: TableSource) -> DataFrame:
    """Return IDs staged more than once. One version means exact duplicates; with more, deduplication loses values."""

    def get_row_versions(table: Table, key: str) -> DataFrame:
        df = staging.read(table).filter(f"{key} IS NOT NULL")
        versions = aggregate(
            df,
            *table.business_columns,
            sent="count(*)",
            low="min(_ord)",
            high="max(_ord)",
        )
        return project(
            versions,
            "sent",
            "low",
            "high",
            table_name=literal(table.name),
            id_value=key,
        )

    return aggregate(
        union_by_name(
            get_row_versions(table, key) for table, key in ID_COLUMNS.items()
        ),
        "table_name",
        "id_value",
        copies="sum(sent)",
        versions="count(*)",
        first_ord="min(low)",
        last_ord="max(high)",
    ).filter("copies > 1")


def _count_rows_per_order(
    staging: TableSource, order_id_expr: Sql, tables_by_alias: Mapping[str, Table]
) -> DataFrame:
    """Count each order's rows in several tables using a union and one aggregation, which avoids join fan-out."""
    tagged = union_by_name(
        project(staging.read(table), order_id=order_id_expr, source=str(index))
        for index, table in enumerate(tables_by_alias.values())
    )
    counts = {
        name: f"count_if(source = {index})"
        for index, name in enumerate(tables_by_alias)
    }
    return aggregate(tagged.filter("order_id != ''"), "order_id", **counts)


def side_row_fanout(staging: TableSource) -> DataFrame:
    """Return orders that would fan out if joined to all their delay, merchant and campaign rows."""
    tables_by_alias = {
        "order_rows": tables.RAW_ORDERS,
        "delay_rows": tables.RAW_DELAYS,
        "merchant_rows": tables.RAW_ORDER_MERCHANTS,
        "campaign_rows": tables.RAW_ORDER_CAMPAIGNS,
    }
    counts = _count_rows_per_order(staging, "order_id", tables_by_alias)
    fanout_orders = counts.filter(
        "order_rows > 0 AND greatest(delay_rows, merchant_rows, campaign_rows) > 1"
    )
    factors = (
        f"CAST(greatest({name}, 1) AS decimal(38,0))" for name in tables_by_alias
    )
    return with_columns(
        fanout_orders, joined_rows=reduce("try_multiply({}, {})".format, factors)
    )


def line_pairing_gaps(staging: TableSource) -> DataFrame:
    """Return orders whose price and product row counts differ, which makes line item pairing unreliable."""
    tables_by_alias = {
        "price_rows": tables.RAW_LINE_PRICES,
        "product_rows": tables.RAW_LINE_PRODUCTS,
        "order_rows": tables.RAW_ORDERS,
    }
    mismatches = _count_rows_per_order(
        staging, trim("order_id"), tables_by_alias
    ).filter("price_rows != product_rows")
    return project(
        mismatches, "order_id", "price_rows", "product_rows", has_order="order_rows > 0"
    )


def orphan_references(core: TableSource) -> DataFrame:
    """Return foreign keys in core orders and line items that have no parent row. Weekly loads allow these."""

    def find_orphans(child: Table) -> DataFrame:
        orphan_counts = count_orphans(
            core.read(child),
            {parent.key: core.read(parent) for parent in child.parents},
        )
        return project(orphan_counts, f"{literal(child.name)} AS child_table", "*")

    return union_by_name(
        map(find_orphans, (tables.CORE_ORDERS, tables.CORE_LINE_ITEMS))
    )
