"""The core layer, exposed as a view over staging."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from tillhouse import tables
from tillhouse.functions.text import trim
from tillhouse.operators.constraints import filter_accepted
from tillhouse.operators.projection import project
from tillhouse.operators.skew import HotKeys, find_hot_keys
from tillhouse.plans import entities, line_items, orders
from tillhouse.rules import Rules
from tillhouse.runtime import materialize, map_concurrently, utc_now
from tillhouse.tables import Table, TableSource

VALIDATED_ENTITY_TABLES = (
    tables.CORE_PRODUCTS,
    tables.CORE_CAMPAIGNS,
    tables.CORE_USERS,
)


class CoreView:
    """Computes core tables from staging on demand. Can be used in place of a store to read core tables.

    `as_of` is the latest valid birth or sign-up timestamp, and defaults to the current time.
    """

    def __init__(
        self,
        staging: TableSource,
        rules: Rules = Rules.WEEKLY,
        as_of: datetime | None = None,
    ):
        self.staging = staging
        self.rules = rules
        self.as_of = as_of or utc_now()
        self._pinned: dict[Table, DataFrame] = {}

    @cached_property
    def _hot_ids(self) -> dict[str, HotKeys]:
        return line_items.find_hot_line_keys(self.staging)

    @property
    def hot_orders(self) -> HotKeys:
        return self._hot_ids["order_id"]

    @property
    def hot_products(self) -> HotKeys:
        return self._hot_ids["product_id"]

    @cached_property
    def hot_campaigns(self) -> HotKeys:
        attributions = self.staging.read(tables.RAW_ORDER_CAMPAIGNS)
        return find_hot_keys(attributions, campaign_id=trim("campaign_id"))[
            "campaign_id"
        ]

    @cached_property
    def line_tasks(self) -> int:
        return line_items.pairing_task_count(self.staging)

    def read(self, table: Table) -> DataFrame:
        """Return the rows that a load would write to the table."""
        if table in self._pinned:
            return self._pinned[table]
        return project(filter_accepted(self.checked(table)), *table.columns)

    def pin(self, *reused_tables: Table) -> None:
        """Materialize tables to scratch storage so that repeated reads do not recompute them."""
        if pending_tables := [
            table for table in reused_tables if table not in self._pinned
        ]:
            dfs = [self.read(table) for table in pending_tables]
            self._pinned.update(
                zip(
                    pending_tables,
                    map_concurrently(dfs[0].sparkSession, materialize, dfs),
                )
            )

    def checked(self, table: Table) -> DataFrame:
        """Return the cleaned rows, each flagged as accepted or rejected by the table's constraints."""
        match table:
            case tables.CORE_MERCHANTS:
                return entities.clean_merchants(self._staged(tables.RAW_MERCHANTS))
            case tables.CORE_STAFF:
                return entities.clean_staff(self._staged(tables.RAW_STAFF))
            case tables.CORE_ORDERS:
                build_orders = (
                    orders.batch_orders
                    if self.rules is Rules.BATCH
                    else orders.weekly_orders
                )
                return build_orders(self._staged(tables.RAW_ORDERS), self.staging)
            case tables.CORE_LINE_ITEMS:
                return self.checked_lines(parents=self)
            case _:
                return entities.exclude_dropped_rows(self.screened(table))

    def checked_lines(self, parents: TableSource) -> DataFrame:
        """Return constraint-checked line items. The batch rules look up their orders and products in `parents`."""
        if self.rules is Rules.BATCH:
            parent_dfs = parents.read(tables.CORE_ORDERS), parents.read(
                tables.CORE_PRODUCTS
            )
            return line_items.batch_line_items(
                self.staging, *parent_dfs, self._hot_ids, self.line_tasks
            )
        order_ids = orders.distinct_staged_ids(
            self._staged(tables.RAW_ORDERS), self.line_tasks
        )
        return line_items.weekly_line_items(
            self.staging, order_ids, self.hot_orders, self.line_tasks
        )

    def screened(self, table: Table) -> DataFrame:
        """Validate one of `VALIDATED_ENTITY_TABLES`, retaining the rows flagged as dropped during cleaning."""
        match table:
            case tables.CORE_PRODUCTS:
                return entities.validate_products(self._staged(tables.RAW_PRODUCTS))
            case tables.CORE_CAMPAIGNS:
                return entities.validate_campaigns(self._staged(tables.RAW_CAMPAIGNS))
            case tables.CORE_USERS:
                source_dfs = map(
                    self._staged,
                    (tables.RAW_PROFILES, tables.RAW_JOBS, tables.RAW_CARDS),
                )
                return entities.validate_users(*source_dfs, self.as_of)
            case _:
                raise ValueError(f"{table.name} is not cleaned from staging")

    def _staged(self, table: Table) -> DataFrame:
        return project(self.staging.read(table), "_ord", *table.business_columns)
