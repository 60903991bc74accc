"""Order headers joined with their delay, merchant and campaign rows, under either rule set."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.dates import (
    add_days,
    parse_duration_days,
    is_iso_date_only,
    iso_day,
    parse_timestamp,
)
from tillhouse.functions.literals import Sql
from tillhouse.functions.numbers import (
    has_integer_part,
    is_nonzero,
    extract_number,
    truncate_to_integer,
)
from tillhouse.functions.text import is_missing, nullify_tokens, clean_optional_id, trim
from tillhouse.operators.constraints import check, conform_to_schema, overflow_violation
from tillhouse.operators.dedupe import deduplicate_by_arrival, keep_first, keep_latest
from tillhouse.operators.joins import attach_first_matches, union_by_name
from tillhouse.operators.projection import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    project,
)
from tillhouse.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    explicit_partition_count,
    reduce_by_key,
    spread,
    task_count,
)
from tillhouse.sources.views import prefilter_by_orders
from tillhouse.tables import (
    CORE_ORDERS,
    RAW_DELAYS,
    RAW_ORDER_CAMPAIGNS,
    RAW_ORDER_MERCHANTS,
    TableSource,
)

SIDE_TABLES = (RAW_DELAYS, RAW_ORDER_MERCHANTS, RAW_ORDER_CAMPAIGNS)
OPTIONAL_IDS = ("merchant_id", "staff_id", "campaign_id")

# Estimated arrival dates in any format other than date-only ISO are accepted only within these years.
FIRST_ESTIMATE_YEAR = 2000
LAST_ESTIMATE_YEAR = 2030


def orders_between(staged_orders: DataFrame, first: date, last: date) -> DataFrame:
    """Return staged orders whose ISO date prefix is in the inclusive range, adding that date as `order_day`.

    ISO dates sort lexicographically, so filtering the raw column lets predicate pushdown use Parquet statistics.
    """
    staged_orders = staged_orders.filter(f"transaction_date >= '{first}'")
    if last < date.max:
        staged_orders = staged_orders.filter(
            f"transaction_date < '{last + timedelta(days=1)}'"
        )
    return with_columns_no_pushdown(
        staged_orders, order_day=iso_day("transaction_date")
    ).filter("order_day IS NOT NULL")


def resolve_arrivals(orders: DataFrame) -> DataFrame:
    """Parse the `transaction_date` and `estimated_arrival` strings into timestamps.

    An estimate is a date or a duration from the order date; `basis` records which: iso, date, duration or none.
    The estimate is null if the order date cannot be parsed.
    """
    parsed = with_columns_no_pushdown(
        orders,
        transaction_date=parse_timestamp("transaction_date"),
        _stated=parse_timestamp("estimated_arrival"),
        _days=parse_duration_days("estimated_arrival"),
    )
    return with_columns(
        parsed,
        _counted=add_days("transaction_date", "_days"),
        basis=f"""
            CASE WHEN transaction_date IS NULL THEN 'none'
                 WHEN _counted IS NOT NULL THEN 'duration'
                 WHEN _stated IS NOT NULL AND {is_iso_date_only("estimated_arrival")} THEN 'iso'
                 WHEN year(_stated) BETWEEN {FIRST_ESTIMATE_YEAR} AND {LAST_ESTIMATE_YEAR} THEN 'date'
                 ELSE 'none' END""",
        estimated_arrival="if(basis = 'none', NULL, coalesce(_counted, _stated))",
    ).drop("_stated", "_days", "_counted")


def _read_side_tables(
    staging: TableSource, key: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the delay, merchant and campaign tables, aliasing the untrimmed order id as `key`."""
    id_columns = ("_ord", f"order_id AS {key}")
    return (
        with_columns_no_pushdown(
            project(staging.read(RAW_DELAYS), *id_columns, delay="delay_in_days"),
            delay=extract_number("delay"),
        ),
        project(
            staging.read(RAW_ORDER_MERCHANTS), *id_columns, "merchant_id", "staff_id"
        ),
        project(
            staging.read(RAW_ORDER_CAMPAIGNS),
            *id_columns,
            "campaign_id",
            availed=extract_number("availed"),
        ),
    )


def _header_ids(staged_orders: DataFrame, staging: TableSource) -> DataFrame:
    """Union the `order_id` columns of the staged orders and the side tables."""
    return union_by_name(
        df.select("order_id") for df in (staged_orders, *map(staging.read, SIDE_TABLES))
    )


def _header_task_count(staged_orders: DataFrame, staging: TableSource) -> int:
    return task_count(
        staged_orders.sparkSession, _header_ids(staged_orders, staging).count()
    )


def _hot_ids(rows: DataFrame, tasks: int) -> HotKeys:
    """Find hot keys among raw and trimmed order ids. Skip detection unless the rows will be repartitioned."""
    if not explicit_partition_count(rows.sparkSession, tasks):
        return NO_HOT_KEYS
    hot_keys = find_hot_keys(rows, "order_id", trimmed=trim("order_id"))
    return hot_keys["order_id"] | hot_keys["trimmed"]


def _check_delivery(
    orders: DataFrame, has_arrived: Sql, **cleaning_exprs: Sql
) -> DataFrame:
    """Derive and validate delivery columns from `delay`; `actual_arrival` is set only where `has_arrived` is true."""
    with_delivery = with_columns(
        with_columns_no_pushdown(
            orders,
            delay_in_days=f"if(delay IS NULL, 0, {truncate_to_integer('delay')})",
            **cleaning_exprs,
        ),
        is_delayed="delay_in_days > 0",
        shift=f"if({has_arrived} AND estimated_arrival IS NOT NULL, delay_in_days, NULL)",
        actual_arrival=add_days("estimated_arrival", "shift"),
    )
    return check(
        with_delivery,
        CORE_ORDERS,
        overflow_violation("delay_in_days", "delay"),
        overflow_violation("actual_arrival", "shift"),
    )


def batch_orders(staged_orders: DataFrame, staging: TableSource) -> DataFrame:
    """Build validated orders under the batch rules: keep the first row per id and accept any parseable date."""
    with_required_ids = staged_orders.filter(
        f"NOT {is_missing('order_id')} AND NOT {is_missing('user_id')}"
    )
    date_columns = ("transaction_date", "estimated_arrival")
    trimmed = project(
        with_required_ids,
        "_ord",
        *date_columns,
        order_id=trim("order_id"),
        user_id=trim("user_id"),
    )
    tasks = _header_task_count(staged_orders, staging)
    hot_keys = _hot_ids(_header_ids(staged_orders, staging), tasks)
    deduplicated = deduplicate_by_arrival(trimmed, "order_id", hot_keys, tasks)
    parsed = with_columns_no_pushdown(
        deduplicated, **{name: parse_timestamp(name) for name in date_columns}
    )
    delays, merchants, campaigns = _read_side_tables(staging, "order_id")
    orders = attach_first_matches(
        parsed.filter("transaction_date IS NOT NULL"),
        "order_id",
        delays.filter("delay IS NOT NULL"),
        merchants,
        with_columns(campaigns, availed=has_integer_part("availed")),
        hot=hot_keys,
        tasks=tasks,
    )
    id_exprs = {
        name: nullify_tokens(trim(name), "nan", any_case=True) for name in OPTIONAL_IDS
    }
    return _check_delivery(orders, has_arrived="delay IS NOT NULL", **id_exprs)


def dated_orders(staged_orders: DataFrame) -> DataFrame:
    """Return the staged rows eligible for weekly loads: those with an id and an ISO date prefix.

    `order_id` is trimmed, `staged_id` is the raw id, and `order_day` is the parsed date.
    """
    return with_columns_no_pushdown(
        staged_orders.filter("order_id != ''"),
        staged_id="order_id",
        order_id=trim("order_id"),
        order_day=iso_day("transaction_date"),
    ).filter("order_day IS NOT NULL")


def distinct_staged_ids(staged_orders: DataFrame, tasks: int) -> DataFrame:
    """Return each dated `staged_id` once, with its `order_id`. Line pairing with the same `tasks` reuses the shuffle."""
    ids = dated_orders(staged_orders).select("order_id", "staged_id")
    return reduce_by_key(
        ids, "order_id", _hot_ids(staged_orders, tasks), tasks, lambda df: df.distinct()
    )


def order_load_days(staged_orders: DataFrame) -> DataFrame:
    """Map each `staged_id` to its `order_id` and the single `order_day` on which all its line items are loaded.

    This is the date of the row kept by deduplication, or the latest staged date if no row has a user id.
    """
    id_columns = ("order_id", "staged_id")
    id_variants = aggregate(
        dated_orders(staged_orders),
        *id_columns,
        won="max(if(user_id != '', order_day, NULL))",
        seen="max(order_day)",
    )
    order_window = "OVER (PARTITION BY order_id)"
    return project(
        id_variants,
        *id_columns,
        order_day=f"coalesce(max(won) {order_window}, max(seen) {order_window})",
    )


def weekly_orders(
    staged_orders: DataFrame,
    staging: TableSource,
    *group_columns: str,
    tasks: int | None = None,
) -> DataFrame:
    """Build validated orders under the weekly rules: keep the row with the greatest date string per id.

    Rows are deduplicated separately for each combination of `group_columns`. The result includes the retained row's
    `staged_id` and `order_day`. If `tasks` is omitted, it is derived from a row count.
    """
    required_columns = (
        "_ord",
        "order_id",
        "staged_id",
        "order_day",
        "user_id",
        "transaction_date",
        "estimated_arrival",
    )
    candidates = project(
        dated_orders(staged_orders.filter("user_id != ''")),
        *group_columns,
        *required_columns,
    )
    tasks = tasks or _header_task_count(staged_orders, staging)
    hot_keys = _hot_ids(_header_ids(staged_orders, staging), tasks)
    latest = resolve_arrivals(
        keep_latest(
            candidates,
            "order_id",
            *group_columns,
            by="transaction_date",
            hot=hot_keys,
            tasks=tasks,
        )
    )
    return _check_delivery(
        attach_first_matches(
            latest,
            "staged_id",
            *_read_side_tables(staging, "staged_id"),
            hot=hot_keys,
            tasks=tasks,
        ),
        has_arrived="delay_in_days > 0",
        user_id=trim("user_id"),
        availed=is_nonzero("availed"),
        **{name: clean_optional_id(name) for name in OPTIONAL_IDS},
    )


def first_landed_orders(staged_orders: DataFrame, staging: TableSource) -> DataFrame:
    """Compute, in one pass, the result of inserting several loads sequentially.

    Rows with the same `_ingested_at` form a load. The result contains the valid order from the earliest load that
    has one for each id, plus the rejected orders from all loads. `staged_orders` should be a plain scan; if it is
    small, the side tables are only scanned, not shuffled.
    """
    side_source = prefilter_by_orders(staging, staged_orders, *SIDE_TABLES)
    # Counting side table rows requires a scan, so skip it when the batch fits in one task.
    tasks = (
        _header_task_count(staged_orders, side_source)
        if task_count(staged_orders.sparkSession, staged_orders.count()) > 1
        else 1
    )
    validated = weekly_orders(staged_orders, side_source, "_ingested_at", tasks=tasks)
    per_load = conform_to_schema(validated, CORE_ORDERS, "staged_id", "_ingested_at")
    repartitioned = spread(
        with_columns(per_load, _rejected_ord="if(rejected, _ord, NULL)"),
        tasks,
        "order_id",
    )
    return keep_first(
        repartitioned, "order_id", "_rejected_ord", by="_ingested_at"
    ).drop("_rejected_ord")
