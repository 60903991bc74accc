"""Tests for the physical plan properties that keep jobs fast at scale."""

import re
from unittest.mock import Mock

import pytest

from tests.support import (
    records,
    override_spark_conf,
    make_shop_rows,
    collect_sorted_tuples,
)
from tillhouse import CoreView, ExportFolder, Rules, tables
from tillhouse.plans import line_items
from tillhouse.plans.dimensions import dimension_members
from tillhouse.plans.orders import first_landed_orders
from tillhouse.queries import business, cleaning, files, verification


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with override_spark_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield explain


@pytest.mark.parametrize("rules", Rules)
@pytest.mark.parametrize("table", tables.CORE_TABLES, ids=lambda table: table.name)
def test_core_plans_avoid_python_udfs_broadcasts_and_single_partitions(
    spark, data_dir, plan_of, rules, table
):
    plan = plan_of(CoreView(ExportFolder(spark, data_dir), rules).read(table))
    assert not re.search("Python|InArrow|Cartesian|Broadcast|SinglePartition", plan)


def test_line_items_are_built_and_aggregated_in_one_shuffle(spark, data_dir, plan_of):
    line_items_df = CoreView(ExportFolder(spark, data_dir)).read(tables.CORE_LINE_ITEMS)
    plan = plan_of(line_items_df.groupBy("order_id").sum("price"))
    plan_above_union = plan[: plan.index("Union")]
    assert plan_above_union.count("Exchange") == 1


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(CoreView(ExportFolder(spark, data_dir)).read(tables.CORE_ORDERS))
    assert len(re.findall("partial_m(in|ax)_by", plan)) == 4 and "Window" not in plan


@pytest.mark.parametrize("limit, filtered", [(10**6, 3), (10, 0)])
def test_only_small_batches_are_broadcast_to_filter_lookup_tables(
    spark, data_dir, plan_of, monkeypatch, limit, filtered
):
    monkeypatch.setattr("tillhouse.operators.joins._MAX_BROADCAST_KEYS", limit)
    staging = ExportFolder(spark, data_dir)
    plan = plan_of(first_landed_orders(staging.read(tables.RAW_ORDERS), staging))
    assert plan.count("BroadcastHashJoin") == plan.count("LeftSemi") == filtered


def test_date_range_filter_is_pushed_down(spark, data_dir, plan_of):
    plan = plan_of(cleaning.scan_orders_by_day_range(spark, data_dir))
    assert (
        "GreaterThanOrEqual(transaction_date,2024-11-01), LessThan(transaction_date,2024-12-01)"
        in plan
    )


def test_unused_columns_are_pruned(spark, data_dir, plan_of):
    read_schemas = " ".join(
        re.findall("ReadSchema: (.*)", plan_of(business.order_totals(spark, data_dir)))
    )
    assert "price" in read_schemas and not re.search(
        "product_name|raw_index|_source_file", read_schemas
    )


def test_first_rows_by_key_avoids_global_sort(spark, data_dir, plan_of):
    plan = plan_of(verification.first_rows_by_key(spark, data_dir))
    assert plan.count("TakeOrderedAndProject") == 7 and "rangepartitioning" not in plan


def test_product_rows_with_padded_order_ids_are_filtered_before_batch_pairing(
    exports, monkeypatch
):
    rows = make_shop_rows(O1=("2024-01-10", None, "1", "1"))
    rows[tables.RAW_LINE_PRODUCTS] += records(
        "order_id product_id", *[(" O1", "P1")] * 500
    )
    numbering_spy = Mock(wraps=line_items.number_in_groups)
    monkeypatch.setattr(line_items, "number_in_groups", numbering_spy)
    CoreView(exports(rows), Rules.BATCH).read(tables.CORE_LINE_ITEMS)
    assert (
        collect_sorted_tuples(numbering_spy.call_args.args[0], "order_id")
        == [("O1",)] * 2
    )


def test_routing_by_filename_does_not_read_content(spark, data_dir, plan_of):
    assert "ReadSchema: struct<file_path:string>" in plan_of(
        files.route_source_files(spark, data_dir)
    )


@pytest.mark.parametrize("rules", Rules)
def test_generated_methods_stay_below_jit_size_limit(spark, data_dir, capsys, rules):
    core = CoreView(ExportFolder(spark, data_dir), rules)
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            *map(core.checked, tables.CORE_TABLES),
            *(dimension_members(core, dim) for dim in tables.DIMENSIONS),
        ):
            df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
