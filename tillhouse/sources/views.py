"""Table sources derived from other table sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.literals import literal
from tillhouse.operators.joins import build_key_filter
from tillhouse.operators.ranges import KeyRanges
from tillhouse.tables import Table, TableSource


@dataclass(frozen=True)
class OverlaySource:
    """A table source that overrides selected tables of `base` with the given DataFrames."""

    base: TableSource
    swapped: Mapping[Table, DataFrame]

    def read(self, table: Table) -> DataFrame:
        return self.swapped[table] if table in self.swapped else self.base.read(table)


def split_by_ingestion_time(
    staging: TableSource, cutoff: datetime, *tables: Table
) -> tuple[OverlaySource, OverlaySource]:
    """Return two staging views, with `tables` filtered to rows ingested before `cutoff` and at or after it, respectively."""
    is_before_cutoff = f"_ingested_at < {literal(cutoff)}"
    before_cutoff = {
        table: staging.read(table).filter(is_before_cutoff) for table in tables
    }
    since_cutoff = {
        table: staging.read(table).filter(f"NOT {is_before_cutoff}") for table in tables
    }
    return OverlaySource(staging, before_cutoff), OverlaySource(staging, since_cutoff)


def prefilter_by_orders(
    staging: TableSource, orders: DataFrame, *tables: Table
) -> OverlaySource:
    """Return a staging view that prefilters `tables` at scan time by the `order_id` values in `orders`.

    The filter is approximate, so some unmatched rows may remain. `orders` should be a plain scan.
    """
    in_range = KeyRanges.of(orders, "order_id").condition("order_id")
    filter_by_order_id = build_key_filter(orders, "order_id")
    return OverlaySource(
        staging,
        {
            table: filter_by_order_id(staging.read(table).filter(in_range))
            for table in tables
        },
    )
