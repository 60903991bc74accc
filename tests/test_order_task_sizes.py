"""Tests that task count scales with order volume while task size stays bounded and results are unchanged."""

from collections import Counter
from unittest.mock import Mock

import pytest

from tests.support import (
    assert_matches_sql,
    records,
    override_spark_conf,
    make_shop_rows,
    collect_sorted_tuples,
)
from tests.test_task_sizes import SMALL_TASKS_CONF, TASK_ROWS
from tillhouse import CoreView, Rules, tables
from tillhouse.operators import skew
from tillhouse.operators.numbering import number_rows
from tillhouse.plans import facts, line_items, orders
from tillhouse.queries import business, core, loads, star, streams, verification
from tillhouse.queries.setting import CUTOFF
from tillhouse.reports import changes

NUM_ORDERS = 200


def make_unskewed_shop_rows():
    """Build shop rows with late-arriving campaigns and distinct IDs per order, so that no join key is hot."""
    rows_by_table = make_shop_rows(
        **{f"O{n}": ("2024-01-10", f"C{n}", "10", "2") for n in range(NUM_ORDERS)}
    )
    for table in (
        tables.RAW_ORDERS,
        tables.RAW_ORDER_MERCHANTS,
        tables.RAW_LINE_PRODUCTS,
    ):
        for n, row in enumerate(rows_by_table[table]):
            row.update(
                user_id=f"U{n}",
                merchant_id=f"M{n}",
                staff_id=f"S{n}",
                product_id=f"P{n}",
            )
    late_campaign_fields = {
        "campaign_name": "Spring",
        "discount": "10%",
        "_ingested_at": CUTOFF,
    }
    return rows_by_table | {
        tables.RAW_CAMPAIGNS: [
            {"campaign_id": f"C{n}", **late_campaign_fields} for n in range(NUM_ORDERS)
        ]
    }


def max_partition_rows(df):
    """Return the largest partition's row count. Collects all columns so the optimizer cannot prune their joins."""
    rows = df.selectExpr("spark_partition_id() AS task", "*").collect()
    return max(Counter(row.task for row in rows).values(), default=0)


@pytest.fixture
def shop(spark, exports):
    with override_spark_conf(spark, SMALL_TASKS_CONF):
        yield exports(make_unskewed_shop_rows()).folder


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that patches a module's named functions to record each result's largest partition row count."""
    task_sizes = []

    def record_task_size(func):
        def wrapper(*args, **kwargs):
            df = func(*args, **kwargs)
            task_sizes.append(max_partition_rows(df))
            return df

        return wrapper

    def patch_functions(module, *names):
        for name in names:
            monkeypatch.setattr(module, name, record_task_size(getattr(module, name)))
        return task_sizes

    return patch_functions


def assert_task_sizes_bounded(task_sizes):
    assert 0 < max(task_sizes) < 2 * TASK_ROWS


def test_order_deduplication_and_joins_use_small_tasks(spark, shop, watch):
    task_sizes = watch(orders, "keep_latest", "attach_first_matches")
    assert_matches_sql(
        core.quarantine_rejected_rows(spark, shop), "quarantine_rejected_rows", shop
    )
    assert_task_sizes_bounded(task_sizes)


@pytest.mark.parametrize("rules", Rules)
def test_hot_order_is_deduplicated_before_repartitioning(spark, exports, watch, rules):
    rows_by_table = make_unskewed_shop_rows()
    id_variants = list(enumerate(["HOT", " HOT", None] * 150))
    duplicates = (
        (order_id, f"U{n}", f"2024-02-{n % 19 + 10}") for n, order_id in id_variants
    )
    rows_by_table[tables.RAW_ORDERS] += records(
        "order_id user_id transaction_date", *duplicates
    )
    rows_by_table[tables.RAW_ORDER_MERCHANTS] += records(
        "order_id merchant_id", *((order_id, f"M{n}") for n, order_id in id_variants)
    )
    staging = exports(rows_by_table)
    task_sizes = watch(skew, "spread")
    watch(orders, "attach_first_matches")
    with override_spark_conf(spark, SMALL_TASKS_CONF | {skew.HOT_ROWS_SETTING: "10"}):
        cleaned_df = CoreView(staging, rules).read(tables.CORE_ORDERS)
        assert_matches_sql(cleaned_df, f"core_orders_{rules.value}", staging.folder)
    assert_task_sizes_bounded(task_sizes)


@pytest.mark.parametrize("order_by", [[], ["id"]], ids=["any order", "by id"])
def test_numbered_rows_are_read_back_in_small_tasks(
    spark, tmp_path, monkeypatch, order_by
):
    monkeypatch.setattr(
        "tillhouse.runtime._shared_folder",
        lambda spark: str(tmp_path / "shared folder"),
    )
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    df = spark.range(0, num_tasks * TASK_ROWS, numPartitions=num_tasks)
    with override_spark_conf(spark, SMALL_TASKS_CONF):
        numbered_df = number_rows(df, "place", order_by, start=0, tasks=num_tasks)
        assert (
            collect_sorted_tuples(numbered_df, "place")
            == collect_sorted_tuples(numbered_df, "id")
            == collect_sorted_tuples(df)
        )
        assert not order_by or numbered_df.filter("place != id").isEmpty()
        assert_task_sizes_bounded([max_partition_rows(numbered_df)])


def test_dimension_reload_builds_orders_in_small_tasks(spark, shop, watch):
    task_sizes = watch(orders, "attach_first_matches")
    reload_report_df = loads.reload_dimensions_with_new_members(spark, shop)
    assert collect_sorted_tuples(
        reload_report_df, "business_id", "old_sales_rows", "new_sales_rows"
    ) == [("P1", 1, 1), ("U1", 1, 1)]
    assert_task_sizes_bounded(task_sizes)


def test_order_totals_join_uses_small_tasks_with_hot_key(spark, exports):
    rows_by_table = make_unskewed_shop_rows()
    rows_by_table[tables.RAW_LINE_PRICES] += records(
        "order_id price quantity", *[("O1", "3", "1")] * 120
    )
    folder = exports(rows_by_table).folder
    with override_spark_conf(spark, SMALL_TASKS_CONF | {skew.HOT_ROWS_SETTING: "10"}):
        totals_df = business.order_totals(spark, folder)
        assert_matches_sql(totals_df, "order_totals", folder)
        assert_task_sizes_bounded([max_partition_rows(totals_df)])


def test_approx_order_value_quantiles_select_order_ids_in_small_tasks(
    spark, shop, monkeypatch
):
    line_items_spy = Mock(wraps=line_items.weekly_line_items)
    monkeypatch.setattr(line_items, "weekly_line_items", line_items_spy)
    assert collect_sorted_tuples(
        business.approx_order_value_quantiles(spark, shop)
    ) == [("2024-01", NUM_ORDERS, 20, 20, 20)]
    assert_task_sizes_bounded([max_partition_rows(line_items_spy.call_args.args[1])])


def test_campaign_orders_join_totals_and_discounts_in_small_tasks(spark, shop, watch):
    task_sizes = watch(facts, "with_order_totals", "response_facts")
    assert_matches_sql(
        business.campaign_performance(spark, shop), "campaign_performance", shop
    )
    assert_task_sizes_bounded(task_sizes)


def test_campaign_fact_is_built_from_stored_tables_in_small_tasks(spark, shop, watch):
    task_sizes = watch(facts, "with_order_totals", "with_dimension_keys")
    assert_matches_sql(
        star.fact_campaign_response(spark, shop), "fact_campaign_response", shop
    )
    assert_task_sizes_bounded(task_sizes)


def test_campaign_fact_versions_are_compared_in_small_tasks(spark, shop, watch):
    task_sizes = watch(changes, "salted_join")
    assert_matches_sql(
        loads.late_campaign_restatement(spark, shop), "late_campaign_restatement", shop
    )
    assert_task_sizes_bounded(task_sizes)


def test_responses_are_validated_against_known_campaigns_in_small_tasks(
    spark, shop, watch
):
    task_sizes = watch(verification, "salted_join")
    assert_matches_sql(
        verification.campaign_response_stats(spark, shop),
        "campaign_response_stats",
        shop,
    )
    assert_task_sizes_bounded(task_sizes)
