"""Order lines, put together from a price export and a product export that share no line key.

Both pairings can attach the wrong product: under the batch rules a dropped row shifts all later pairs, and
under the weekly rules the smallest price text meets the smallest product id. Price and quantity come from
one row, so a line's amount is right either way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.functions import numbers
from tillhouse.functions.literals import Sql
from tillhouse.functions.text import nullify_tokens, trim
from tillhouse.operators.constraints import Violation, check, overflow_violation
from tillhouse.operators.joins import flag_parent_exists, salted_join, union_by_name
from tillhouse.operators.numbering import number_in_groups
from tillhouse.operators.pairing import SIDE_COLUMN, pair_sides, union_sides
from tillhouse.operators.projection import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    project,
)
from tillhouse.operators.skew import (
    HotKeys,
    find_hot_keys,
    is_hot,
    split_by_hot_keys,
    spread,
    task_count,
)
from tillhouse.runtime import materialize
from tillhouse.tables import (
    CORE_LINE_ITEMS,
    RAW_LINE_PRICES,
    RAW_LINE_PRODUCTS,
    TableSource,
)


def find_hot_line_keys(staging: TableSource) -> dict[str, HotKeys]:
    """The values of `order_id` and of `product_id` with too many staged lines for one task."""
    sides = union_by_name(map(staging.read, (RAW_LINE_PRICES, RAW_LINE_PRODUCTS)))
    # Rows without a product never reach a join on it, so they are kept from counting as one hot null.
    product_id = f"coalesce({trim('product_id')}, string(_ord))"
    return find_hot_keys(sides, order_id=trim("order_id"), product_id=product_id)


def parse_amounts(prices: DataFrame, quantity: Sql) -> DataFrame:
    """Type `price` and `quantity`. Their text is kept only where it overflowed, for the quarantine."""
    texts = with_columns_no_pushdown(
        prices, price_text=numbers.extract_price("price"), quantity_text=quantity
    )
    typed = with_columns_no_pushdown(
        texts,
        price=numbers.to_money("price_text"),
        quantity=numbers.truncate_to_integer("quantity_text"),
    )
    return with_columns(
        typed,
        is_priced=f"(price > 0) IS TRUE OR {numbers.is_positive('price_text')}",
        has_units=f"coalesce(quantity > 0, {numbers.is_positive('quantity_text')})",
        price_text="if(price IS NULL, price_text, NULL)",
        quantity_text="if(quantity IS NULL, quantity_text, NULL)",
    )


def _check_lines(lines: DataFrame, *references: Violation) -> DataFrame:
    named = with_columns(lines, line_item_id="concat(order_id, '_item_', item_no)")
    overflows = (
        overflow_violation("price", "price_text"),
        overflow_violation("quantity", "quantity_text"),
    )
    return check(named, CORE_LINE_ITEMS, *overflows, *references)


def _pair_with_skew_handling(
    sides: DataFrame,
    orders: DataFrame,
    hot: HotKeys,
    tasks: int,
    pair: Callable[[DataFrame, DataFrame, HotKeys, int], DataFrame],
) -> DataFrame:
    """Call `pair` for the ordinary orders and for the hot ones, each with its sides, orders, hot keys and tasks.

    The hot orders' rows are set aside first, as sorting them across the cluster reads them twice.
    """

    def build(rows: DataFrame, hot_here: HotKeys) -> DataFrame:
        if not hot_here:
            return pair(rows, orders, hot_here, tasks)
        rows = materialize(rows)
        hot_orders = orders.filter(is_hot("order_id", hot_here))
        return pair(
            rows, hot_orders, hot_here, task_count(rows.sparkSession, rows.count())
        )

    return split_by_hot_keys(sides, "order_id", hot, build)


def pairing_task_count(staging: TableSource) -> int:
    """How many tasks the staged lines call for. The pairings count it themselves unless they are given `tasks`."""
    sides = union_by_name(map(staging.read, (RAW_LINE_PRICES, RAW_LINE_PRODUCTS)))
    return task_count(sides.sparkSession, sides.count())


def batch_line_items(
    staging: TableSource,
    orders: DataFrame,
    products: DataFrame,
    hot: dict[str, HotKeys],
    tasks: int | None = None,
) -> DataFrame:
    """Checked lines under the batch rules: each side is filtered, then paired in arrival order.

    A line whose order is not in `orders`, or whose product is not in `products`, is rejected.
    """
    staged_prices = project(
        staging.read(RAW_LINE_PRICES),
        "_ord",
        "price",
        "quantity",
        order_id=trim("order_id"),
    )
    prices = parse_amounts(staged_prices, numbers.strict_quantity("quantity")).filter(
        "is_priced AND has_units"
    )
    # A product row's id is not trimmed, so a padded one can never pair, and would escape the spreading of hot orders.
    unpadded = staging.read(RAW_LINE_PRODUCTS).filter(f"order_id = {trim('order_id')}")
    staged_goods = project(unpadded, "_ord", "order_id", "product_id")
    goods = with_columns_no_pushdown(
        staged_goods, product_id=trim("product_id")
    ).filter("lower(product_id) != 'nan'")
    levels = {"item_no": ["order_id", SIDE_COLUMN]}
    slot = ["order_id", "item_no"]

    def pair(
        sides: DataFrame, parents: DataFrame, hot_here: HotKeys, tasks: int
    ) -> DataFrame:
        numbered = number_in_groups(
            sides, levels, ["_ord"], huge=bool(hot_here), tasks=tasks
        )
        paired = pair_sides(
            spread(numbered, tasks, *slot) if hot_here else numbered,
            slot,
            product_id="product_id",
        )
        complete = paired.filter("product_id IS NOT NULL")
        return flag_parent_exists(
            complete, parents, "order_id", "has_order", hot_here, "_ord", tasks
        )

    sides, tasks = union_sides(prices, goods).filter(
        "order_id IS NOT NULL"
    ), tasks or pairing_task_count(staging)
    lines = _pair_with_skew_handling(sides, orders, hot["order_id"], tasks, pair)
    return _check_lines(
        flag_parent_exists(
            lines,
            products,
            "product_id",
            "has_product",
            hot["product_id"],
            "_ord",
            tasks,
        ),
        Violation("order_id", "unknown_parent", "NOT has_order"),
        Violation("product_id", "unknown_parent", "NOT has_product"),
    )


def weekly_line_items(
    staging: TableSource, order_ids: DataFrame, hot: HotKeys, tasks: int | None = None
) -> DataFrame:
    """Checked lines under the weekly rules: both sides are ranked and paired, and only then filtered.

    `order_ids` has one row per wanted `staged_id`, with its trimmed `order_id`; its other columns are
    passed on. A spare price gets a null product, and unknown products stay.
    """
    lineage = (
        "_ord",
        "_ingested_at",
        "order_id AS written_id",
        f"{trim('order_id')} AS order_id",
    )
    prices = project(
        staging.read(RAW_LINE_PRICES), *lineage, "quantity", sort_text="price"
    )
    goods = project(staging.read(RAW_LINE_PRODUCTS), *lineage, sort_text="product_id")
    levels = {
        "item_no": ["order_id", SIDE_COLUMN],
        "rank": ["order_id", SIDE_COLUMN, "written_id"],
    }
    ranking = ["_ingested_at", "lacks_text", "sort_text", "_ord"]
    slot = ["order_id", "written_id", "rank"]

    def pair(
        sides: DataFrame, ids: DataFrame, hot_here: HotKeys, tasks: int
    ) -> DataFrame:
        # Spellings are compared after the join, so that it is keyed on `order_id` alone and the windows reuse
        # its shuffle. As a left join, it can broadcast a small batch's ids but never the lines.
        joined = salted_join(sides, ids, "order_id", "left", hot_here, "_ord", tasks)
        wanted = with_columns_no_pushdown(
            joined, is_wanted="written_id = staged_id"
        ).filter("is_wanted")
        wanted = wanted.drop("staged_id", "is_wanted")
        numbered = number_in_groups(
            wanted, levels, ranking, huge=bool(hot_here), tasks=tasks
        )
        return pair_sides(
            spread(numbered, tasks, *slot) if hot_here else numbered,
            slot,
            product_id="sort_text",
        )

    sides = with_columns(union_sides(prices, goods), lacks_text="sort_text IS NULL")
    product_id = nullify_tokens(trim("product_id"), "nan", "None", "none", "")
    lines = _pair_with_skew_handling(
        sides, order_ids, hot, tasks or pairing_task_count(staging), pair
    )
    paired = with_columns_no_pushdown(lines, price="sort_text", product_id=product_id)
    return _check_lines(
        parse_amounts(paired, numbers.lenient_quantity("quantity")).filter("is_priced")
    )


def with_order_totals(orders: DataFrame, lines: DataFrame, tasks: int = 1) -> DataFrame:
    """Add each order's `line_items`, `units` and exact `order_total`; all 0 for an order without lines."""
    figures = {
        "line_items": "count(*)",
        "units": "sum(quantity)",
        "order_total": numbers.sum_money(numbers.line_amount()),
    }
    joined = orders.join(
        spread(aggregate(lines, "order_id", **figures), tasks, "order_id"),
        "order_id",
        "left",
    )
    return with_columns(joined, **{name: f"zeroifnull({name})" for name in figures})
