"""Streaming load of orders, their line items and the related fact tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.star import load_calendar, load_order_facts, load_sales_facts
from tillhouse.operators.constraints import filter_accepted, conform_to_schema
from tillhouse.operators.projection import project
from tillhouse.operators.skew import HotKeys, hot_keys_present
from tillhouse.plans.line_items import (
    find_hot_line_keys,
    pairing_task_count,
    weekly_line_items,
)
from tillhouse.plans.orders import first_landed_orders
from tillhouse.rules import Rules
from tillhouse.runtime import materialize, materialize_for_tasks, map_concurrently
from tillhouse.sources.views import prefilter_by_orders
from tillhouse.store import Store
from tillhouse.streaming.batches import start_stream
from tillhouse.tables import (
    CORE_LINE_ITEMS,
    CORE_ORDERS,
    RAW_LINE_PRICES,
    RAW_LINE_PRODUCTS,
    TableSource,
)


@dataclass
class OrderLoader:
    """Inserts new orders from complete loads, optionally with `deliveries` facts, or line items and `sales` facts.

    `staging` provides the other staging tables, which are static.
    """

    staging: TableSource
    store: Store
    deliveries: bool = False
    sales: bool = False

    def load(self, staged_orders: DataFrame) -> None:
        """Insert the new orders in `staged_orders`, which should be a plain scan.

        Orders are written last so that replays are idempotent. A replay before that write detects the same new
        orders and finishes loading their line items and facts; a replay after it finds no new orders.
        """
        validated_orders = first_landed_orders(staged_orders, self.staging)
        writers = [self._store_deliveries] * self.deliveries + [
            self._store_sales
        ] * self.sales
        if not writers:
            self.store.insert_absent(CORE_ORDERS, validated_orders)
            return
        candidates = materialize(validated_orders)
        missing_orders = self.store.absent(CORE_ORDERS, candidates)
        new_orders = (
            candidates if missing_orders is candidates else materialize(missing_orders)
        )
        map_concurrently(
            self.store.spark,
            lambda writer: writer(filter_accepted(new_orders)),
            writers,
        )
        self.store.append(CORE_ORDERS, new_orders)

    @cached_property
    def _hot_orders(self) -> HotKeys:
        return find_hot_line_keys(self.staging)["order_id"]

    def _store_deliveries(self, orders: DataFrame) -> None:
        load_order_facts(
            self.store, conform_to_schema(orders, CORE_ORDERS), Rules.WEEKLY
        )

    def _store_sales(self, orders: DataFrame) -> None:
        order_ids = project(orders, "order_id", "staged_id")
        staging = prefilter_by_orders(
            self.staging,
            project(order_ids, order_id="staged_id"),
            RAW_LINE_PRICES,
            RAW_LINE_PRODUCTS,
        )
        num_tasks = pairing_task_count(staging)
        paired_items = weekly_line_items(
            staging,
            order_ids,
            hot_keys_present(order_ids, "order_id", self._hot_orders),
            num_tasks,
        )
        line_items = materialize_for_tasks(
            conform_to_schema(paired_items, CORE_LINE_ITEMS), num_tasks
        )
        self.store.append(
            CORE_LINE_ITEMS, self.store.absent(CORE_LINE_ITEMS, line_items)
        )
        accepted_items = conform_to_schema(filter_accepted(line_items), CORE_LINE_ITEMS)
        load_sales_facts(
            self.store,
            accepted_items,
            conform_to_schema(orders, CORE_ORDERS),
            Rules.WEEKLY,
        )


def stream_orders(
    orders: DataFrame,
    staging: TableSource,
    store: Store,
    *,
    deliveries: bool = False,
    sales: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that loads each micro-batch of staged orders with an `OrderLoader`.

    Loads must arrive atomically and in `_ingested_at` order. A micro-batch may contain any number of loads.
    """
    loader = OrderLoader(staging, store, deliveries, sales)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Re-read the batch in the store's session to get size statistics and adaptive query execution.
        loader.load(materialize(batch, spark=store.spark))

    if deliveries or sales:
        load_calendar(store, Rules.WEEKLY)
    return start_stream(orders, store, "orders", process_batch, every)
