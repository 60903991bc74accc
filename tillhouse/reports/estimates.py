"""Approximate metrics computed from mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.dates import iso_day
from tillhouse.functions.text import clean_optional_id
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.runtime import materialize
from tillhouse.tables import MONEY_TOTAL

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# At or above this threshold, amounts one cent apart may round to the same double.
_EXACT_AS_DOUBLE_BELOW = 10**13


def monthly_buyers(staged_orders: DataFrame, precision: int = 15) -> DataFrame:
    """Return staged row counts and approximate distinct buyers per month, plus a total under the period `all`.

    The HyperLogLog standard error is about 1.04 / sqrt(2 ** precision), which is 0.6% by default.
    """
    dated_orders = staged_orders.filter(f"{iso_day('transaction_date')} IS NOT NULL")
    purchases = project(
        dated_orders,
        period="substring(transaction_date, 1, 7)",
        buyer=clean_optional_id("user_id"),
    )
    monthly = aggregate(
        purchases,
        "period",
        order_rows="count(*)",
        buyers=f"hll_sketch_agg(buyer, {precision})",
    )
    overall = aggregate(
        monthly,
        period="'all'",
        order_rows="sum(order_rows)",
        buyers="hll_union_agg(buyers)",
    )
    return project(
        monthly.union(overall),
        "period",
        order_rows="zeroifnull(order_rows)",
        approx_buyers="zeroifnull(hll_sketch_estimate(buyers))",
    )


def order_value_quantiles(orders: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the monthly median and upper percentiles of `order_total`, with a rank error of at most 1 / accuracy.

    Every result is an actual order total. The sketch uses doubles, so totals large enough to lose precision are
    recovered by joining back on their double value.
    """
    dated_orders = orders.filter("transaction_date IS NOT NULL")
    exact = materialize(
        project(
            dated_orders,
            "order_total",
            period="substring(string(date(transaction_date)), 1, 7)",
        )
    )
    totals = with_columns(exact, amount="double(order_total)")
    percentile_expr = (
        f"percentile_approx(amount, array{tuple(QUANTILES.values())}, {accuracy})"
    )
    monthly = aggregate(totals, "period", orders="count(*)", amounts=percentile_expr)
    estimates = project(
        monthly, "period", "orders", "posexplode(amounts) AS (place, amount)"
    )
    large_totals = totals.filter(f"order_total >= {_EXACT_AS_DOUBLE_BELOW}")
    exact_lookup = aggregate(
        large_totals, "period", "amount", original="min(order_total)"
    )
    value_expr = f"coalesce(original, CAST(amount AS {MONEY_TOTAL}))"
    pivot_exprs = {
        name: f"max({value_expr}) FILTER (WHERE place = {index})"
        for index, name in enumerate(QUANTILES)
    }
    return aggregate(
        estimates.join(exact_lookup, ["period", "amount"], "left"),
        "period",
        "orders",
        **pivot_exprs,
    )
