"""Split staged orders into date windows and track backfill progress from the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.dates import iso_day, parse_timestamp
from tillhouse.functions.literals import case_when, literal, literal_list
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.runtime import materialize

PENDING = "pending_staging"
SKIPPED = "skipped"
STAGED = "staging_complete"
CORE_LOADED = "ods_complete"
DIMS_READY = "dims_complete"
COMPLETE = "complete"

# Window statuses in lifecycle order, and the next layer to load for each status.
STATUSES = (PENDING, SKIPPED, STAGED, CORE_LOADED, DIMS_READY, COMPLETE)
NEXT_LAYER = {STAGED: "ods", CORE_LOADED: "dims", DIMS_READY: "facts"}

WINDOW_COLUMNS = ("window_no", "start_day", "end_day")


def plan_windows(orders: DataFrame, days_per_window: int = 7) -> DataFrame:
    """Return the date windows containing staged orders, anchored at the latest date and numbered newest first.

    The oldest window is clipped to the earliest date. If no date can be parsed, return one unbounded window.
    """
    order_dates = project(orders, day=f"date({parse_timestamp('transaction_date')})")
    daily_counts = materialize(aggregate(order_dates, "day", placed="count(*)")).filter(
        "day IS NOT NULL"
    )
    date_range = aggregate(
        daily_counts,
        window_no="1",
        start_day="min(day)",
        end_day="max(day)",
        order_count="0L",
    )
    _, min_date, max_date, _ = date_range.first()
    if max_date is None:
        return date_range
    binned = with_columns(
        daily_counts,
        age=f"int(datediff({literal(max_date)}, day) DIV {days_per_window})",
    )
    return project(
        number_rows(
            aggregate(binned, "age", placed="sum(placed)"), "window_no", ["age"]
        ),
        window_no="int(window_no)",
        start_day=f"greatest(date_sub({literal(max_date)}, (age + 1) * {days_per_window} - 1), {literal(min_date)})",
        end_day=f"date_sub({literal(max_date)}, age * {days_per_window})",
        order_count="placed",
    )


def window_days(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per `day` to allow an equi-join on date; `day` is null if unbounded."""
    return with_columns(windows, day="explode_outer(sequence(start_day, end_day))")


def validate_windows(windows: DataFrame, orders: DataFrame) -> DataFrame:
    """Recount each planned window using only ISO dates, as the loader does, and mark it ready or skipped.

    An unbounded window counts every row that has an order id.
    """
    order_dates = project(orders, "order_id", order_day=iso_day("transaction_date"))
    daily_counts = aggregate(
        order_dates, "order_day", placed="count(*)", identified="count(order_id)"
    )
    loadable_expr = """
        CASE WHEN grouping(order_day) = 1 THEN sum(identified)
             WHEN order_day IS NOT NULL THEN sum(placed) END AS loadable"""
    loadable_counts = daily_counts.rollup("order_day").agg(expr(loadable_expr))
    return aggregate(
        window_days(windows).join(loadable_counts, expr("day <=> order_day"), "left"),
        *WINDOW_COLUMNS,
        order_count="if(sum(loadable) > 0, sum(loadable), max(order_count))",
        status=f"if(sum(loadable) > 0, '{STAGED}', '{SKIPPED}')",
    )


def tracker(ledger: DataFrame) -> DataFrame:
    """Return each window's current state and the completion time of each layer.

    Statuses only advance, so the most advanced status is the latest and duplicate entries have no effect.
    """
    status_array = f"array({literal_list(STATUSES)})"
    completed_status_by_layer = {
        "staging": STAGED,
        "ods": CORE_LOADED,
        "dims": DIMS_READY,
        "facts": COMPLETE,
    }
    return aggregate(
        with_columns(ledger, step=f"int(array_position({status_array}, status))"),
        *WINDOW_COLUMNS,
        planned_count="min_by(order_count, step)",
        order_count="max_by(order_count, step)",
        status=f"element_at({status_array}, max(step))",
        last_run="max(run_no)",
        finished_in_run=f"min(run_no) FILTER (WHERE status = '{COMPLETE}')",
        **{
            f"{layer}_loaded_at": f"min(recorded_at) FILTER (WHERE status = '{status}')"
            for layer, status in completed_status_by_layer.items()
        },
    )


def summarize_progress(ledger: DataFrame) -> DataFrame:
    """Count windows and orders per status, and report the next layer and window to load."""
    next_layer_expr = case_when(
        (f"status = '{status}'", layer) for status, layer in NEXT_LAYER.items()
    )
    return aggregate(
        tracker(ledger),
        "status",
        windows="count(*)",
        orders="sum(order_count)",
        owed_layer=next_layer_expr,
        next_window_no=f"if({next_layer_expr} IS NULL, NULL, min(window_no))",
    )
