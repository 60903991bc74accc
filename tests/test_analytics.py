"""Test approximate aggregates, account linking and model scores against exact results and held-out orders."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import combinations

import pytest

from tests.support import connect_duckdb, make_df, collect_sorted_tuples
from tillhouse import CoreView, ExportFolder, tables
from tillhouse.analytics import baskets
from tillhouse.analytics.forecasts import campaign_uptake, delay_risk
from tillhouse.analytics.rates import RateModel
from tillhouse.operators.projection import with_columns
from tillhouse.queries import business
from tillhouse.queries.setting import CUTOFF
from tillhouse.queries.sql import with_ctes
from tillhouse.reports.estimates import order_value_quantiles


def clean_optional_text(text):
    return (
        text.strip()
        if text and text.strip().lower() not in ("", "nan", "none")
        else None
    )


@pytest.mark.parametrize("folder", ["data_dir", "hostile_dir"])
def test_linked_accounts_match_reference_connected_components(spark, request, folder):
    folder = request.getfixturevalue(folder)
    user_identifiers = connect_duckdb(folder).sql(
        "SELECT user_id, 'device', lower(device_address) FROM cust_user_profiles_raw UNION ALL "
        "SELECT user_id, 'card', credit_card_number FROM cust_jobs_cards_raw WHERE feed = 'card'"
    )
    components = {}
    users_by_identifier = defaultdict(set)
    for user_id, kind, identifier in (
        (clean_optional_text(user), kind, clean_optional_text(identifier))
        for user, kind, identifier in user_identifiers.fetchall()
    ):
        if user_id:
            components[user_id] = {user_id}
            if identifier and (kind, identifier) != ("device", "00:00:00:00:00:00"):
                users_by_identifier[kind, identifier].add(user_id)
    for linked_users in users_by_identifier.values():
        merged = set().union(*(components[user_id] for user_id in linked_users))
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (user_id, min(component), len(component))
        for user_id, component in components.items()
    )
    assert collect_sorted_tuples(business.linked_accounts(spark, folder)) == expected


def test_approx_monthly_buyers_are_within_tolerance(spark, data_dir, exports):
    query = "SELECT strftime(iso_day, '%Y-%m'), user_id FROM ops_orders_raw JOIN parse_order_dates USING (_ord)"
    buyers_by_period = defaultdict(list)
    for month, user_id in (
        connect_duckdb(data_dir)
        .sql(with_ctes(query + " WHERE iso_day IS NOT NULL"))
        .fetchall()
    ):
        buyers_by_period[month].append(clean_optional_text(user_id))
        buyers_by_period["all"].append(clean_optional_text(user_id))
    actual = collect_sorted_tuples(business.approx_monthly_buyers(spark, data_dir))
    assert [(period, row_count) for period, row_count, _ in actual] == sorted(
        (period, len(ids)) for period, ids in buyers_by_period.items()
    )
    for period, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(buyers_by_period[period]) - {None}), rel=0.05, abs=2
        )
    assert collect_sorted_tuples(
        business.approx_monthly_buyers(spark, exports({}).folder)
    ) == [("all", 0, 0)]


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    query = (
        "SELECT strftime(transaction_date, '%Y-%m'), list(order_total ORDER BY order_total) FROM order_totals "
        "JOIN core_orders_weekly USING (order_id) WHERE transaction_date IS NOT NULL GROUP BY 1"
    )
    totals_by_month = dict(connect_duckdb(data_dir).sql(with_ctes(query)).fetchall())
    actual = collect_sorted_tuples(
        business.approx_order_value_quantiles(spark, data_dir)
    )
    assert [row[:2] for row in actual] == sorted(
        (period, len(totals)) for period, totals in totals_by_month.items()
    )
    for period, order_count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(totals_by_month[period], estimate) + 1
            max_rank = bisect_right(totals_by_month[period], estimate)
            assert (
                min_rank <= max_rank
                and min_rank - 1 - 0.005 * order_count
                <= quantile * order_count
                <= max_rank + 1 + 0.005 * order_count
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    total = Decimal("214748364678525163.53")
    orders_df = make_df(
        spark, transaction_date=[datetime(2024, 1, 1, 12)], order_total=[total]
    )
    assert collect_sorted_tuples(order_value_quantiles(orders_df)) == [
        ("2024-01", 1, total, total, total)
    ]


def log_loss(predictions):
    return -sum(
        math.log(probability if label else 1 - probability)
        for label, probability in predictions
    ) / len(predictions)


@pytest.mark.parametrize(
    "model, label, feature, rows",
    [
        (
            business.delay_risk_model,
            "is_delayed",
            "estimated_arrival::DATE - transaction_date::DATE",
            "true",
        ),
        (
            business.campaign_uptake_model,
            "availed",
            "discount",
            "campaign_id IS NOT NULL",
        ),
    ],
)
def test_model_beats_single_feature_baseline_on_held_out_orders(
    spark, data_dir, model, label, feature, rows
):
    query = f"""
        SELECT order_id, {label},
               (count(*) FILTER ({label} AND past) OVER alike + 1) / (count(*) FILTER (past) OVER alike + 2)
        FROM (SELECT *, transaction_date < '{CUTOFF}' AS past FROM core_orders_weekly WHERE {rows})
        LEFT JOIN core_campaigns USING (campaign_id)
        WINDOW alike AS (PARTITION BY {feature})
        QUALIFY NOT past"""
    baseline = sorted(connect_duckdb(data_dir).sql(with_ctes(query)).fetchall())
    predictions = collect_sorted_tuples(model(spark, data_dir))
    assert [row[:2] for row in predictions] == [row[:2] for row in baseline]
    assert log_loss([row[1:] for row in predictions]) < log_loss(
        [row[1:] for row in baseline]
    )


def test_post_cutoff_labels_do_not_leak_into_delay_risk(spark, data_dir):
    orders_df = CoreView(ExportFolder(spark, data_dir)).read(tables.CORE_ORDERS)
    flipped_df = with_columns(
        orders_df,
        is_delayed=f"is_delayed != (transaction_date >= TIMESTAMP_NTZ '{CUTOFF}')",
    )
    scores = [
        collect_sorted_tuples(delay_risk(df, CUTOFF), "order_id", "delay_risk")
        for df in (orders_df, flipped_df)
    ]
    assert scores[0] == scores[1]


def test_post_cutoff_labels_do_not_leak_into_campaign_uptake(spark, data_dir):
    core = CoreView(ExportFolder(spark, data_dir))
    orders_df, campaigns_df, users_df = map(
        core.read, (tables.CORE_ORDERS, tables.CORE_CAMPAIGNS, tables.CORE_USERS)
    )
    flipped_df = with_columns(
        orders_df, availed=f"availed != (transaction_date >= TIMESTAMP_NTZ '{CUTOFF}')"
    )
    scored_dfs = [
        campaign_uptake(df, campaigns_df, users_df, CUTOFF)
        for df in (orders_df, flipped_df)
    ]
    assert collect_sorted_tuples(
        scored_dfs[0], "order_id", "uptake_chance"
    ) == collect_sorted_tuples(scored_dfs[1], "order_id", "uptake_chance")


@pytest.mark.parametrize("min_orders", [1, 5])
def test_product_pair_counts_are_exact_for_any_basket_size(
    spark, as_on_a_cluster, monkeypatch, min_orders
):
    monkeypatch.setattr(baskets, "_BLOCK_PRODUCTS", 7)
    rng = random.Random(0)
    order_baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 39, 30, 30, 30, 20, *[3] * 200]
    ]
    order_ids, product_ids = zip(
        *[
            (f"O{i}", product)
            for i, basket in enumerate(order_baskets)
            for product in basket
        ]
        * 2
    )
    pair_counts = Counter(
        pair for basket in order_baskets for pair in combinations(basket, 2)
    )
    pairs_df = baskets.bought_together(
        make_df(spark, order_id=order_ids, product_id=product_ids), min_orders
    )
    assert [row[:3] for row in collect_sorted_tuples(pairs_df)] == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= min_orders
    )


@pytest.mark.parametrize("examples", [0, 50])
def test_rate_model_scores_every_row_with_little_or_no_training_data(spark, examples):
    training_df = spark.range(examples).selectExpr(
        "id", "'seen' AS kind", "true AS hit"
    )
    model = RateModel.fit(training_df, "hit", ["kind"], "id")
    scores = collect_sorted_tuples(
        model.score(
            make_df(spark, id=[1, 2, 3], kind=["seen", "new", None]), "chance", "id"
        ),
        "chance",
    )
    assert len(scores) == 3 and all(0 < probability < 1 for (probability,) in scores)
