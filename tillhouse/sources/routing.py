"""Assign files to departments and route them to staging tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse import tables
from tillhouse.functions.literals import Sql, case_when, literal
from tillhouse.functions.text import matches, rename_index_header, normalize_header
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.projection import with_columns, project
from tillhouse.sources.decoding import (
    EXTENSION,
    FILE_NAME,
    ReadOptions,
    decode_files,
    repartition_for_decoding,
)
from tillhouse.tables import Table


@dataclass(frozen=True)
class Route:
    """A routing rule. Matches a file that has all of `columns` and whose lowercased name contains every
    substring in `name_has` and none in `name_lacks`."""

    table: Table
    name_has: tuple[str, ...] = ()
    name_lacks: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()

    def condition(self, file_name: Sql, columns: Sql) -> Sql:
        predicates = [
            *(
                f"contains({file_name}, {literal(substring)})"
                for substring in self.name_has
            ),
            *(
                f"NOT contains({file_name}, {literal(substring)})"
                for substring in self.name_lacks
            ),
            *(
                f"array_contains({columns}, {literal(column)})"
                for column in self.columns
            ),
        ]
        return " AND ".join(predicates) or "true"


# Routing rules based on each department's naming conventions. The first matching route takes precedence.
ROUTES = {
    "business": (Route(tables.RAW_PRODUCTS),),
    "customer": (
        Route(tables.RAW_CARDS, ("credit_card",)),
        Route(tables.RAW_CARDS, columns=("issuing_bank",)),
        Route(tables.RAW_JOBS, ("job",)),
        Route(tables.RAW_JOBS, columns=("job_title", "job_level")),
        Route(tables.RAW_PROFILES, ("user",)),
        Route(tables.RAW_PROFILES, ("profile",)),
        Route(tables.RAW_PROFILES, columns=("user_id",)),
    ),
    "enterprise": (
        Route(tables.RAW_MERCHANTS, ("merchant",), name_lacks=("order",)),
        Route(tables.RAW_STAFF, ("staff",)),
        Route(tables.RAW_ORDER_MERCHANTS, ("order", "merchant")),
    ),
    "marketing": (
        Route(tables.RAW_ORDER_CAMPAIGNS, ("transactional_campaign_data",)),
        Route(tables.RAW_CAMPAIGNS, ("campaign_data",)),
    ),
    "operations": (
        Route(tables.RAW_LINE_PRICES, ("line_item_data_prices",)),
        Route(tables.RAW_LINE_PRODUCTS, ("line_item_data_products",)),
        Route(tables.RAW_DELAYS, ("order_delays",)),
        Route(tables.RAW_ORDERS, ("order_data",)),
    ),
}
DEPARTMENTS = tuple(ROUTES)


def get_staging_tables(*departments: str) -> list[Table]:
    """Return the distinct staging tables that the given departments load into."""
    return list(
        dict.fromkeys(route.table for name in departments for route in ROUTES[name])
    )


def discover_files(
    files: DataFrame, departments: Iterable[str] = DEPARTMENTS
) -> DataFrame:
    """Return the non-hidden files located directly in a department's folder."""
    in_folder = " OR ".join(
        f"startswith(file_path, {literal(name + '/')})" for name in departments
    )
    return files.filter(in_folder).filter(
        matches("file_path", r"^[^/]++/[^./][^/]*+\z")
    )


def headers_for_matching() -> Sql:
    """Build an expression for the headers used in column matching, normalised for marketing and operations only."""
    normalized = normalize_header("header")
    return f"""
        CASE department
            WHEN 'marketing' THEN transform(headers, header -> {rename_index_header(normalized)})
            WHEN 'operations' THEN transform(headers, header -> {normalized})
            ELSE headers END"""


def with_targets(files: DataFrame) -> DataFrame:
    """Add `department`, `extension` and `target_table` (null if no route matches), based on `file_path` and `headers`."""
    target_cases = (
        (
            f"department = '{department}' AND {route.condition('_name', '_columns')}",
            route.table.name,
        )
        for department, routes in ROUTES.items()
        for route in routes
    )
    return with_columns(
        files,
        department="substring_index(file_path, '/', 1)",
        extension=EXTENSION,
        _name=f"lower({FILE_NAME})",
        _columns="transform(headers, header -> lower(header))",
        target_table=case_when(target_cases),
    ).drop("_name", "_columns")


def route_files(files: DataFrame, options: ReadOptions = ReadOptions()) -> DataFrame:
    """Resolve each discovered file's target table. Files are opened only for departments that route by columns."""
    routed_by_columns = [
        name
        for name, routes in ROUTES.items()
        if any(route.columns for route in routes)
    ]
    routed_by_name = [name for name in ROUTES if name not in routed_by_columns]
    decoded_df = decode_files(
        discover_files(repartition_for_decoding(files), routed_by_columns),
        options,
        records=False,
    )
    headers_df = union_by_name(
        [
            project(decoded_df, "file_path", "headers"),
            project(discover_files(files, routed_by_name), "file_path"),
        ]
    )
    return with_targets(headers_df).drop("headers")
