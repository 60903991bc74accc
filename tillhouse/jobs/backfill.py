"""Backfill core and fact tables from staged orders by week, newest first, tracking progress in a ledger."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tillhouse.functions.dates import in_date_range
from tillhouse.functions.literals import Sql, literal
from tillhouse.functions.text import trim
from tillhouse.jobs.star import load_calendar, load_order_facts, load_sales_facts
from tillhouse.operators.constraints import conform_to_schema
from tillhouse.operators.joins import build_key_filter
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.operators.ranges import KeyRanges
from tillhouse.plans import weeks
from tillhouse.plans.line_items import find_hot_line_keys, weekly_line_items
from tillhouse.plans.orders import (
    SIDE_TABLES,
    order_load_days,
    orders_between,
    weekly_orders,
)
from tillhouse.rules import Rules
from tillhouse.runtime import (
    materialize,
    map_concurrently,
    run_concurrently,
    scratch_scope,
    utc_now,
)
from tillhouse.sources.views import OverlaySource
from tillhouse.store import LoadReport, Store
from tillhouse.tables import (
    CORE_LINE_ITEMS,
    CORE_ORDERS,
    RAW_ORDERS,
    WEEK_LEDGER,
    Table,
    TableSource,
)

log = logging.getLogger(__name__)

_CORE_TARGETS = (CORE_ORDERS, CORE_LINE_ITEMS)


@dataclass(frozen=True)
class Week:
    """A validated backfill window and the date range it loads.

    The range extends to the next validated window, so orders dated between planned windows are not lost.
    """

    window_no: int
    first_day: date
    last_day: date
    order_count: int
    status: str


Batch = Sequence[Week]

# Fallback when no window is ready, so orders outside every window are still loaded. The ledger has no window 0.
_ALL_DAYS = Week(0, date.min, date.max, 0, weeks.STAGED)


class _SystemicLoadError(Exception):
    """Raised when loading fails regardless of which weeks are requested."""


def group_weeks(
    remaining_weeks: Sequence[Week], batch_orders: int, max_weeks: int | None
) -> Iterator[Batch]:
    """Group weeks, newest first, into batches of contiguous weeks with the same status.

    The first batch holds about `batch_orders` orders, so recent data is available early. Later batches may be
    as large as all previous ones combined. Each batch is checked against all existing rows, and this geometric
    growth keeps the total cost of those checks linear in the data size.
    """
    batch: list[Week] = []
    batch_size = prior_orders = 0
    for week in remaining_weeks:
        can_extend = (
            batch
            and (batch[-1].first_day - week.last_day).days == 1
            and batch[-1].status == week.status
        )
        if batch and (
            not can_extend
            or len(batch) == max_weeks
            or batch_size >= max(batch_orders, prior_orders)
        ):
            yield batch
            batch, batch_size, prior_orders = [], 0, prior_orders + batch_size
        batch.append(week)
        batch_size += week.order_count
    if batch:
        yield batch


class Backfill:
    """A resumable backfill of staged orders using the weekly rules and the store's dimensions.

    Progress is checkpointed in the store's ledger, and every data write is an idempotent insert. The ledger is
    written after the data, so an interrupted week is simply loaded again.
    """

    def __init__(
        self,
        staging: TableSource,
        store: Store,
        *,
        days: int = 7,
        batch_orders: int = 100_000_000,
        max_batch_weeks: int | None = None,
    ):
        self.staging = staging
        self.store = store
        self.days = days
        self.batch_orders = batch_orders
        self.max_batch_weeks = max_batch_weeks
        self._run_no = 1
        self._prepared: dict[Table, DataFrame] = {}

    def run(self) -> list[int]:
        """Create a new plan, load every week and return the failed window numbers."""
        self.start()
        return self.load(self.owed_weeks())

    def start(self) -> None:
        """Plan and validate the weeks without loading them."""
        self.plan()
        self.validate()

    def resume(self) -> list[int]:
        """Load the ledger's incomplete weeks and return the failed window numbers."""
        pending_expr = f"count_if(status = '{weeks.PENDING}')"
        last_run, pending_count = aggregate(
            self.tracker(), last_run="max(last_run)", pending=pending_expr
        ).first()
        if last_run is None:
            return self.run()
        self._run_no = last_run + 1
        if pending_count:
            self.validate()
        return self.load(self.owed_weeks())

    def tracker(self) -> DataFrame:
        return weeks.tracker(self.store.read(WEEK_LEDGER))

    @scratch_scope()
    def plan(self) -> None:
        """Overwrite the ledger with pending windows derived from the staged orders."""
        self._run_no = 1
        windows = weeks.plan_windows(self.staging.read(RAW_ORDERS), self.days)
        self.store.replace(WEEK_LEDGER, self._stamped(windows, literal(weeks.PENDING)))

    def validate(self) -> None:
        pending_windows = self.store.read(WEEK_LEDGER).filter(
            f"status = '{weeks.PENDING}'"
        )
        validated_windows = weeks.validate_windows(
            pending_windows, self.staging.read(RAW_ORDERS)
        )
        self.store.append(WEEK_LEDGER, self._stamped(validated_windows, "status"))

    def owed_weeks(self) -> list[Week]:
        """Return validated but incomplete weeks, newest first. The calendar bounds the number of rows collected."""
        ready_windows = self.tracker().filter(
            f"status NOT IN ('{weeks.PENDING}', '{weeks.SKIPPED}')"
        )
        rows = sorted(
            project(
                ready_windows, "window_no", "start_day", "order_count", "status"
            ).collect()
        )
        if not rows:
            return [_ALL_DAYS]
        first_days = [*(row.start_day for row in rows[:-1]), date.min]
        last_days = [date.max, *(day - timedelta(days=1) for day in first_days[:-1])]
        return [
            Week(row.window_no, first_day, last_day, row.order_count, row.status)
            for row, first_day, last_day in zip(rows, first_days, last_days)
            if row.status != weeks.COMPLETE
        ]

    @scratch_scope()
    def load(self, remaining_weeks: Sequence[Week]) -> list[int]:
        """Load each week's remaining layers and return the window numbers that are still incomplete.

        A failed week keeps its last recorded status while the others continue. A systemic failure stops the run.
        """
        batches = list(
            group_weeks(remaining_weeks, self.batch_orders, self.max_batch_weeks)
        )
        completed = set()
        if sum(batch[0].status == weeks.STAGED for batch in batches) > 1:
            self._prepare(remaining_weeks)
        try:
            for batch in batches:
                completed.update(self._load_or_split(batch))
        except _SystemicLoadError:
            log.error(
                "even a batch without weeks fails; the remaining weeks are left for a resumed run"
            )
        finally:
            self._prepared = {}
        return [week.window_no for week in remaining_weeks if week not in completed]

    def store_core(self, table: Table, batch: Batch) -> LoadReport:
        """Insert a batch's new orders or line items."""
        df = (
            self._prepared[table].filter(_batch_date_filter(batch))
            if self._prepared
            else self._core_rows(table, batch)
        )
        return self.store.insert_absent(table, df)

    def store_facts(self, batch: Batch) -> None:
        """Append order and sales facts for a batch's stored orders."""
        start_ts = literal(datetime.combine(batch[-1].first_day, time.min))
        end_ts = literal(datetime.combine(batch[0].last_day, time.max))
        orders = self.store.read(CORE_ORDERS).filter(
            f"transaction_date BETWEEN {start_ts} AND {end_ts}"
        )
        run_concurrently(
            self.store.spark,
            lambda: load_order_facts(self.store, orders, Rules.WEEKLY),
            lambda: load_sales_facts(
                self.store, self._lines_of(orders, batch), orders, Rules.WEEKLY
            ),
        )

    def _lines_of(self, orders: DataFrame, batch: Batch) -> DataFrame:
        """Prefilter stored line items by the batch's order IDs to limit the rows checked against existing facts."""
        if _spans_all_days(batch):
            return self.store.read(CORE_LINE_ITEMS)
        candidate_lines = self.store.read(
            CORE_LINE_ITEMS, order_id=KeyRanges.of(orders, "order_id")
        )
        return build_key_filter(orders, "order_id")(candidate_lines)

    def _staging_near(self, batch: Batch) -> TableSource:
        """Prefilter staged orders and side tables to order IDs seen in the batch's dates. Extra rows may remain."""
        if _spans_all_days(batch):
            return self.staging
        orders_in_range = orders_between(
            self.staging.read(RAW_ORDERS), batch[-1].first_day, batch[0].last_day
        )
        key_filter = build_key_filter(orders_in_range, trim("order_id"))
        return OverlaySource(
            self.staging,
            {
                table: key_filter(self.staging.read(table))
                for table in (RAW_ORDERS, *SIDE_TABLES)
            },
        )

    def _core_rows(self, table: Table, batch: Batch) -> DataFrame:
        """Build core rows, deduplicating orders across all of staging so the result does not depend on batching."""
        if table is CORE_ORDERS:
            filtered_staging = self._staging_near(batch)
            return weekly_orders(
                filtered_staging.read(RAW_ORDERS), filtered_staging
            ).filter(_batch_date_filter(batch))
        order_ids = order_load_days(self.staging.read(RAW_ORDERS)).filter(
            _batch_date_filter(batch)
        )
        return weekly_line_items(
            self.staging, order_ids, find_hot_line_keys(self.staging)["order_id"]
        )

    def _prepare(self, target_weeks: Batch) -> None:
        """Materialize cleaned rows once for several batches, sorted by date to enable Parquet page skipping."""

        def materialize_table(table: Table) -> DataFrame:
            df = conform_to_schema(
                self._core_rows(table, target_weeks), table, "order_day"
            )
            return materialize(df.sortWithinPartitions("order_day"))

        self._prepared = dict(
            zip(
                _CORE_TARGETS,
                map_concurrently(self.store.spark, materialize_table, _CORE_TARGETS),
            )
        )

    def _load_or_split(self, batch: Batch) -> Iterator[Week]:
        """Load a batch and yield the successful weeks, bisecting on failure to isolate the failing weeks."""
        if self._loads(batch):
            yield from batch
            return
        if not self._loads(
            [
                replace(
                    _ALL_DAYS,
                    first_day=date.max,
                    last_day=date.min,
                    status=batch[0].status,
                )
            ]
        ):
            raise _SystemicLoadError
        if len(batch) > 1:
            if batch[0].status == weeks.STAGED and not self._prepared:
                self._prepare(batch)
            yield from self._load_or_split(batch[: len(batch) // 2])
            yield from self._load_or_split(batch[len(batch) // 2 :])

    def _loads(self, batch: Batch) -> bool:
        try:
            self._load_batch(batch)
        except (PySparkException, Py4JJavaError, OSError):
            log.exception(
                "windows %d to %d failed", batch[0].window_no, batch[-1].window_no
            )
            return False
        return True

    def _load_batch(self, batch: Batch) -> None:
        status = batch[0].status
        if status == weeks.STAGED:
            map_concurrently(
                self.store.spark,
                lambda table: self.store_core(table, batch),
                _CORE_TARGETS,
            )
            self._record(batch, weeks.CORE_LOADED)
        if status != weeks.DIMS_READY:
            load_calendar(self.store, Rules.WEEKLY)
            self._record(batch, weeks.DIMS_READY)
        self.store_facts(batch)
        self._record(batch, weeks.COMPLETE)

    def _record(self, batch: Batch, status: str) -> None:
        in_batch = f"window_no BETWEEN {batch[0].window_no} AND {batch[-1].window_no}"
        validated_windows = self.store.read(WEEK_LEDGER).filter(
            f"{in_batch} AND status = '{weeks.STAGED}'"
        )
        self.store.append(
            WEEK_LEDGER, self._stamped(validated_windows, literal(status))
        )

    def _stamped(self, windows: DataFrame, status: Sql) -> DataFrame:
        return with_columns(
            windows,
            status=status,
            run_no=literal(self._run_no),
            recorded_at=literal(utc_now()),
        )


def _spans_all_days(batch: Batch) -> bool:
    return (batch[-1].first_day, batch[0].last_day) == (date.min, date.max)


def _batch_date_filter(batch: Batch) -> Sql:
    return in_date_range("order_day", batch[-1].first_day, batch[0].last_day)
