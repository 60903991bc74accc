"""Tests that more line items increase the task count, not the task size, without changing results."""

from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_matches_sql,
    records,
    override_spark_conf,
    make_shop_rows,
    collect_sorted_tuples,
)
from tillhouse import CoreView, Rules, tables
from tillhouse.jobs import backfill
from tillhouse.jobs.star import load_sales_facts
from tillhouse.operators import ranges
from tillhouse.operators.joins import salted_join
from tillhouse.operators.ranges import KeyRanges
from tillhouse.operators.skew import HOT_ROWS_SETTING, find_hot_keys
from tillhouse.plans import facts, line_items
from tillhouse.queries import business, core, loads, star, streams, verification

TASK_ROWS = 50
SMALL_TASKS_CONF = {
    "spark.tillhouse.taskRows": str(TASK_ROWS),
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
QUERIES_WITH_REFERENCE_SQL = [
    core.core_line_items_weekly,
    star.fact_sales_weekly,
    core.quarantine_rejected_rows,
    business.order_totals,
    verification.layer_counts,
    loads.append_new_sales_facts,
    streams.stream_sales_facts,
    business.campaign_performance,
    star.fact_campaign_response,
    loads.late_campaign_restatement,
    verification.campaign_response_stats,
    core.core_line_items_batch,
    star.fact_sales_batch,
]


def max_partition_rows(df):
    return max(
        (size for _, size in df.groupBy(spark_partition_id()).count().collect()),
        default=0,
    )


def make_bulk_shop_rows():
    return make_shop_rows(
        **{f"O{n}": ("2024-01-10", "C1", "10", "2") for n in range(200)}
    )


@pytest.fixture
def shop(spark, exports):
    with override_spark_conf(spark, SMALL_TASKS_CONF):
        yield exports(make_bulk_shop_rows()).folder


@pytest.fixture
def paired_at_once(monkeypatch):
    """Record the row count of the largest input partition each time prices are paired with products."""
    partition_sizes = []
    pair_sides = line_items.pair_sides

    def pair_sides_spy(stacked_df, *args, **kwargs):
        partition_sizes.append(max_partition_rows(stacked_df))
        return pair_sides(stacked_df, *args, **kwargs)

    monkeypatch.setattr(line_items, "pair_sides", pair_sides_spy)
    return partition_sizes


def test_oversized_order_is_paired_across_multiple_tasks(
    spark, exports, paired_at_once
):
    rows = make_bulk_shop_rows()
    rows[tables.RAW_LINE_PRICES] += records(
        "order_id price", *(("O1", str(n)) for n in range(90))
    )
    rows[tables.RAW_LINE_PRODUCTS] += records(
        "order_id product_id", *(("O1", f"P{n}") for n in range(80))
    )
    staging = exports(rows)
    with override_spark_conf(spark, SMALL_TASKS_CONF | {HOT_ROWS_SETTING: "10"}):
        line_items_df = CoreView(staging, Rules.WEEKLY).read(tables.CORE_LINE_ITEMS)
        assert_matches_sql(line_items_df, "core_line_items_weekly", staging.folder)
    assert max(paired_at_once) < 2 * TASK_ROWS


def test_key_exceeding_task_size_is_hot_regardless_of_row_share(spark):
    df = spark.range(1000).selectExpr("greatest(id, 99) AS key")
    with override_spark_conf(spark, SMALL_TASKS_CONF | {HOT_ROWS_SETTING: "10"}):
        assert list(find_hot_keys(df, "key")["key"]) == [
            df.selectExpr("xxhash64(99L)").first()[0]
        ]


def test_salted_join_follows_lookup_partitioning(spark):
    df = spark.range(400).selectExpr("id", "id DIV 2 AS key")
    lookup_df = spark.range(200).toDF("key")
    with override_spark_conf(spark, SMALL_TASKS_CONF):
        joined_df = salted_join(
            df, lookup_df, "key", "inner", frozenset(), "id", tasks=8
        )
        assert max_partition_rows(joined_df) < 2 * TASK_ROWS and collect_sorted_tuples(
            joined_df, "id"
        ) == collect_sorted_tuples(df, "id")


def test_scattered_keys_yield_one_range_without_grouping(spark, monkeypatch):
    monkeypatch.setattr(ranges, "aggregate", Mock(side_effect=AssertionError))
    df = spark.range(2000).selectExpr("md5(string(id)) AS id")
    assert list(KeyRanges.of(df, "id").spans) == collect_sorted_tuples(
        df, "min(id)", "max(id)"
    )


def test_large_batch_joins_stored_keys_once_in_small_tasks(spark, store, capsys):
    def make_orders(start, end):
        return spark.range(start, end).selectExpr(
            "if(id = 150, NULL, 'O' || id) AS order_id"
        )

    store.append(tables.CORE_ORDERS, make_orders(0, 200))
    with override_spark_conf(spark, SMALL_TASKS_CONF):
        new_df = store.absent(tables.CORE_ORDERS, make_orders(100, 500))
        new_df.explain()
        assert capsys.readouterr().out.count("Join") == 1
        assert max_partition_rows(new_df) < 2 * TASK_ROWS and collect_sorted_tuples(
            new_df
        ) == collect_sorted_tuples(make_orders(200, 500))


def test_dimension_lookup_reruns_only_for_orders_with_new_line_items(
    spark, exports, monkeypatch
):
    store = star.prepare_fact_store(
        spark, CoreView(exports(make_bulk_shop_rows())), tables.FACT_SALES
    )
    line_items_df = store.read(tables.CORE_LINE_ITEMS)
    orders_df = store.read(tables.CORE_ORDERS)
    load_sales_facts(
        store, line_items_df.filter("order_id != 'O7'"), orders_df, Rules.WEEKLY
    )
    row_counts = []
    original_lookup = facts.with_dimension_keys
    monkeypatch.setattr(
        facts,
        "with_dimension_keys",
        lambda *args: row_counts.append(args[0].count()) or original_lookup(*args),
    )
    load_sales_facts(store, line_items_df, orders_df, Rules.WEEKLY)
    assert row_counts == [1, 1]
    assert collect_sorted_tuples(
        store.read(tables.FACT_SALES).filter("sales_key >= 200"), "order_id", "user_key"
    ) == [("O7", 1)]


def test_backfill_week_cleans_only_its_orders_and_their_duplicates(
    exports, store, monkeypatch
):
    rows = make_bulk_shop_rows()
    order_rows = [
        ("A", "U1", "2024-03-05"),
        ("B", "U1", "2024-03-06"),
        (" B", "U1", "2024-04-01"),
    ]
    rows[tables.RAW_ORDERS] += records("order_id user_id transaction_date", *order_rows)
    rows[tables.RAW_ORDER_MERCHANTS] += records("order_id merchant_id", ("A", "M1"))
    weekly_orders_spy = Mock(wraps=backfill.weekly_orders)
    monkeypatch.setattr(backfill, "weekly_orders", weekly_orders_spy)
    week = backfill.Week(
        1, date(2024, 3, 4), date(2024, 3, 10), 2, backfill.weeks.STAGED
    )
    backfill.Backfill(exports(rows), store).store_core(tables.CORE_ORDERS, [week])
    assert collect_sorted_tuples(weekly_orders_spy.call_args.args[0], "order_id") == [
        (" B",),
        ("A",),
        ("B",),
    ]
    assert collect_sorted_tuples(
        store.read(tables.CORE_ORDERS), "order_id", "merchant_id"
    ) == [("A", "M1")]


def test_line_items_join_orders_in_small_tasks(spark, shop, monkeypatch):
    check_spy = Mock(wraps=facts.check)
    monkeypatch.setattr(facts, "check", check_spy)
    star.fact_sales_weekly(spark, shop)
    assert 0 < max_partition_rows(check_spy.call_args.args[0]) < 2 * TASK_ROWS


def test_dimension_reload_pairs_line_items_in_small_tasks(spark, shop, paired_at_once):
    key_changes_df = loads.reload_dimensions_with_new_members(spark, shop)
    assert collect_sorted_tuples(
        key_changes_df, "business_id", "old_sales_rows", "new_sales_rows"
    ) == [("P1", 200, 200), ("U1", 200, 200)]
    assert max(paired_at_once) < 2 * TASK_ROWS


def test_order_value_quantiles_pair_line_items_in_small_tasks(
    spark, shop, paired_at_once
):
    assert collect_sorted_tuples(
        business.approx_order_value_quantiles(spark, shop)
    ) == [("2024-01", 200, 20, 20, 20)]
    assert max(paired_at_once) < 2 * TASK_ROWS


def test_sales_facts_join_products_on_narrow_rows_and_use_zstd(
    spark, shop, monkeypatch
):
    lookup_spy = Mock(wraps=facts.with_dimension_keys)
    monkeypatch.setattr(facts, "with_dimension_keys", lookup_spy)
    sales_df = star.fact_sales_weekly(spark, shop)
    (line_items_df,) = (
        call.args[0]
        for call in lookup_spy.call_args_list
        if tables.DIM_PRODUCT in call.args[2]
    )
    assert line_items_df.columns == tables.CORE_LINE_ITEMS.columns
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in sales_df.inputFiles()
    } == {"ZSTD"}
