from datetime import date, timedelta

from tests.support import records, make_shop_rows, collect_sorted_tuples
from tillhouse import Backfill, tables
from tillhouse.jobs.backfill import Week, group_weeks
from tillhouse.plans import weeks
from tillhouse.tables import CORE_ORDERS, FACT_ORDERS, FACT_SALES, WEEK_LEDGER

THREE_WEEKS = {
    "O1": ("2024-01-01", None, "1", "1"),
    "O2": ("2024-01-10", None, "10", "1"),
    "O3": ("2024-01-20 23:59:59", None, "100", "1"),
}


def plan_backfill(exports, store, *dates):
    orders = [{"order_id": "O", "transaction_date": raw_date} for raw_date in dates]
    backfill = Backfill(exports({tables.RAW_ORDERS: orders}), store)
    backfill.start()
    return collect_sorted_tuples(
        backfill.tracker(),
        *weeks.WINDOW_COLUMNS,
        "planned_count",
        "order_count",
        "status",
    )


def test_windows_are_planned_backwards_from_latest_date(exports, store):
    assert plan_backfill(
        exports, store, "2024-01-01", "1/2/2024", "Jan 20, 2024", "soon"
    ) == [
        (1, date(2024, 1, 14), date(2024, 1, 20), 1, 1, "skipped"),
        (2, date(2024, 1, 1), date(2024, 1, 6), 2, 1, "staging_complete"),
    ]


def test_plans_single_unbounded_window_when_no_date_is_parseable(exports, store):
    assert plan_backfill(exports, store, "soon", None) == [
        (1, None, None, 0, 2, "staging_complete")
    ]


def test_batches_grow_exponentially_and_contain_only_consecutive_weeks():
    def make_week(window_no):
        end_date = date(2024, 12, 31) - timedelta(weeks=window_no)
        return Week(window_no, end_date - timedelta(days=6), end_date, 10, weeks.STAGED)

    assert [
        len(batch) for batch in group_weeks(list(map(make_week, range(20))), 10, None)
    ] == [1, 1, 2, 4, 8, 4]
    assert [
        len(batch) for batch in group_weeks(list(map(make_week, [1, 2, 3, 5])), 1000, 2)
    ] == [2, 1, 1]


class SecondWeekFailingBackfill(Backfill):
    cleanings = 0

    def _core_rows(self, table, span):
        if table is CORE_ORDERS and span[0].window_no > 0:
            self.cleanings += 1
        return super()._core_rows(table, span)

    def store_core(self, table, batch):
        if table is CORE_ORDERS and any(week.window_no == 2 for week in batch):
            raise OSError("the storage is unreachable")
        return super().store_core(table, batch)


def test_failed_week_stays_pending_and_completes_on_resume(exports, store):
    staging = exports(make_shop_rows(**THREE_WEEKS))
    failing_backfill = SecondWeekFailingBackfill(staging, store)
    assert failing_backfill.run() == [2]
    assert failing_backfill.cleanings == 1, "all retries share one cleaning of staging"
    assert collect_sorted_tuples(weeks.summarize_progress(store.read(WEEK_LEDGER))) == [
        ("complete", 2, 2, None, None),
        ("staging_complete", 1, 1, "ods", 2),
    ]

    resumed_backfill = Backfill(staging, store)
    assert resumed_backfill.resume() == []
    assert collect_sorted_tuples(
        resumed_backfill.tracker(), "window_no", "finished_in_run"
    ) == [(1, 1), (2, 2), (3, 1)]
    assert collect_sorted_tuples(
        store.read(FACT_SALES), "sales_key", "sale_amount"
    ) == [(1, 100), (2, 1), (3, 10)]


def test_storage_outage_aborts_run_after_two_attempts(exports, store):
    attempts = []

    class AlwaysFailingBackfill(Backfill):
        def _load_batch(self, batch):
            attempts.append(batch)
            raise OSError("the storage is unreachable")

    assert (
        AlwaysFailingBackfill(exports(make_shop_rows(**THREE_WEEKS)), store).run()
        == [1, 2, 3]
        and len(attempts) == 2
    )


def test_orders_are_stored_even_if_no_window_is_ready(exports, store):
    rows = make_shop_rows(
        O1=("1/2/2024", None, "1", "1"), O2=("2023-06-01 at noon", None, "5", "1")
    )
    assert Backfill(exports(rows), store).run() == []
    assert collect_sorted_tuples(store.read(CORE_ORDERS), "order_id") == [("O2",)]
    assert collect_sorted_tuples(
        store.read(tables.CORE_LINE_ITEMS), "line_item_id"
    ) == [("O2_item_0",)]


def test_weekly_backfill_loads_newest_first_and_is_idempotent(exports, store):
    rows = make_shop_rows(
        **THREE_WEEKS, between_windows=("2023-06-01 at noon", None, "5", "1")
    )
    rows[tables.RAW_ORDERS] += records(
        "order_id user_id transaction_date", (" O3", "U2", "2024-01-02")
    )
    staging = exports(rows)
    backfill = Backfill(staging, store, max_batch_weeks=1)
    backfill.run()
    loaded_at_columns = [f"{layer}_loaded_at" for layer in ("ods", "dims", "facts")]
    load_times = [
        loaded_at
        for _, *layer_times in collect_sorted_tuples(
            backfill.tracker(), "window_no", *loaded_at_columns
        )
        for loaded_at in layer_times
    ]
    assert len(load_times) == 9 and load_times == sorted(load_times)

    Backfill(staging, store).run()
    assert collect_sorted_tuples(store.read(FACT_ORDERS), "order_key", "order_id") == [
        (1, "O3"),
        (2, "O2"),
        (3, "O1"),
    ]
    assert collect_sorted_tuples(store.read(CORE_ORDERS), "user_id") == [("U1",)] * 4
    assert (
        store.read(tables.CORE_LINE_ITEMS).count(),
        store.read(FACT_SALES).count(),
    ) == (4, 3)
