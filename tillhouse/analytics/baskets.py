"""Market basket analysis of products that are frequently ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.functions.literals import literal
from tillhouse.operators.joins import salted_join
from tillhouse.operators.projection import aggregate, project
from tillhouse.operators.skew import find_hot_keys
from tillhouse.runtime import materialize

_BLOCK_PRODUCTS = 1000
_MASK_BITS = 62


def _skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    return salted_join(
        rows, lookup_df, key, "inner", find_hot_keys(rows, key)[key], spread_by
    )


def _generate_basket_pairs(
    items_df: DataFrame, basket_sizes_df: DataFrame
) -> DataFrame:
    """Return each basket's product pairs `a` < `b`, splitting large baskets into blocks to parallelize the self-join."""
    block_counts_df = project(
        basket_sizes_df, "order_id", blocks=f"ceil(size / {_BLOCK_PRODUCTS})"
    )
    items_with_blocks_df = _skew_aware_join(
        items_df, block_counts_df, "order_id", "product_id"
    )
    block_expr = "pmod(xxhash64(product_id), blocks)"
    all_blocks_expr = "explode(sequence(0L, blocks - 1))"
    product_expr = "struct(product_id AS id, orders, in_largest)"
    left_df = project(
        items_with_blocks_df,
        "order_id",
        a=product_expr,
        block_a=block_expr,
        block_b=all_blocks_expr,
    )
    right_df = project(
        items_with_blocks_df,
        "order_id",
        b=product_expr,
        block_a=all_blocks_expr,
        block_b=block_expr,
    )
    return left_df.join(right_df, ["order_id", "block_a", "block_b"]).filter(
        "a.id < b.id"
    )


def bought_together(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, given rows of `order_id` and `product_id`.

    Each pair has exact counts and a `lift`, the ratio of its observed count to the count expected by chance. Pair
    generation skips the `min_orders` - 1 largest baskets (at most `_MASK_BITS`), since any qualifying pair also occurs
    in another basket. A per-product bitmask adds the skipped baskets back to the counts, so their cost is linear in
    their line items, even for an order containing the whole catalogue.
    """
    items_df = materialize(sales.select("order_id", "product_id").distinct())
    basket_sizes_df = materialize(aggregate(items_df, "order_id", size="count(*)"))
    largest_baskets = basket_sizes_df.orderBy(desc("size"), "order_id").take(
        min(min_orders - 1, _MASK_BITS)
    )
    bit_exprs = (
        f"if(order_id = {literal(basket.order_id)}, {1 << i}L, 0)"
        for i, basket in enumerate(largest_baskets)
    )
    mask_expr = " + ".join(["0L", *bit_exprs])
    products_df = aggregate(
        items_df, "product_id", orders="count(*)", in_largest=f"bit_or({mask_expr})"
    )
    frequent_items_df = _skew_aware_join(
        items_df.filter(f"{mask_expr} = 0"),
        products_df.filter(f"orders >= {min_orders}"),
        "product_id",
        "order_id",
    )

    pairs_df = _generate_basket_pairs(materialize(frequent_items_df), basket_sizes_df)
    pair_columns = {
        "product_id_a": "a.id",
        "product_id_b": "b.id",
        "orders_a": "a.orders",
        "orders_b": "b.orders",
    }
    flattened_df = project(
        pairs_df, **pair_columns, in_largest="bit_count(a.in_largest & b.in_largest)"
    )
    pair_counts_df = aggregate(
        flattened_df, *pair_columns, orders_together="count(*) + max(in_largest)"
    )
    return project(
        pair_counts_df.filter(f"orders_together >= {min_orders}"),
        *("product_id_a", "product_id_b", "orders_together", "orders_a", "orders_b"),
        lift=f"orders_together * {basket_sizes_df.count()}D / (double(orders_a) * orders_b)",
    )
