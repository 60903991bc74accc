"""Streaming aggregation of exact daily order counts, including arbitrarily late data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import iso_day
from tillhouse.operators.joins import union_by_name, exclude_existing_keys
from tillhouse.operators.projection import aggregate, project
from tillhouse.operators.ranges import KeyRanges
from tillhouse.runtime import materialize
from tillhouse.store import Store
from tillhouse.streaming.batches import start_stream
from tillhouse.tables import TIMESTAMP, Field, Table

DAILY_ORDER_COUNTS = Table(
    "dashboard",
    "daily_order_counts",
    (
        Field("order_day", "date"),
        Field("order_rows", "bigint"),
        Field("distinct_orders", "bigint"),
        Field("last_ingested_at", TIMESTAMP),
        Field("batch_id", "bigint"),
    ),
)
COUNTED_ORDERS = Table(
    "dashboard",
    "counted_orders",
    (Field("order_day", "date"), Field("order_id"), Field("batch_id", "bigint")),
)


def update_daily_counts(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into the stored daily counts, skipping batches that were already applied.

    Duplicate orders are pre-aggregated before the shuffle, and previously counted IDs are kept in a table
    distributed by day and ID, so neither a high-volume day nor a heavily duplicated order causes task skew.
    """
    current_counts = store.read(DAILY_ORDER_COUNTS)
    if not current_counts.filter(f"batch_id >= {batch_id}").isEmpty():
        return
    key_columns = ("order_day", "order_id")
    dated_orders = project(
        batch, "order_id", "_ingested_at", order_day=iso_day("transaction_date")
    )
    aggregated_orders = aggregate(
        dated_orders,
        *key_columns,
        order_rows="count(*)",
        last_ingested_at="max(_ingested_at)",
        batch_id=f"{batch_id}L",
    )
    batch_orders = materialize(aggregated_orders, spark=store.spark)
    seen_orders = store.read(
        COUNTED_ORDERS, order_day=KeyRanges.of(batch_orders, "order_day")
    ).filter(f"batch_id < {batch_id}")
    new_orders = exclude_existing_keys(
        batch_orders.filter("order_id != ''"), seen_orders, *key_columns
    )
    load_report = store.append(
        COUNTED_ORDERS, new_orders.sortWithinPartitions("order_day")
    )
    inserted_orders = store.read_with_load_no(COUNTED_ORDERS).filter(
        f"load_no = {load_report.load_no}"
    )
    updated_counts = aggregate(
        union_by_name(
            [
                current_counts,
                batch_orders,
                project(inserted_orders, "order_day", distinct_orders="1L"),
            ]
        ),
        "order_day",
        order_rows="sum(order_rows)",
        distinct_orders="zeroifnull(sum(distinct_orders))",
        last_ingested_at="max(last_ingested_at)",
        batch_id="max(batch_id)",
    )
    store.replace(DAILY_ORDER_COUNTS, updated_counts)


def stream_daily_counts(
    orders: DataFrame, store: Store, *, every: str | None = None
) -> StreamingQuery:
    """Update `daily_order_counts` from a stream of staged orders. Undated rows are counted under a null `order_day`."""
    return start_stream(
        orders, store, "daily_counts", partial(update_daily_counts, store), every
    )
