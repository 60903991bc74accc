from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import make_df, collect_sorted_tuples
from tillhouse import tables
from tillhouse.operators.constraints import check, overflow_violation
from tillhouse.operators.projection import with_columns
from tillhouse.runtime import run_concurrently, create_scratch_dir, scratch_scope
from tillhouse.tables import CORE_LINE_ITEMS, CORE_ORDERS, CORE_PRODUCTS, CORE_USERS


def make_checked_products(spark, *rows):
    ordinals, product_ids, amounts = zip(*rows)
    staged_df = make_df(spark, _ord=ordinals, product_id=product_ids, amount=amounts)
    return check(
        with_columns(
            staged_df,
            product_name="'n'",
            product_type="'t'",
            price="try_cast(amount AS decimal(10,2))",
        ),
        CORE_PRODUCTS,
        overflow_violation("price", "amount"),
    )


def test_unwritten_table_is_empty_with_declared_schema(store):
    for read in (store.read, store.read_with_load_no, store.rejects):
        assert read(CORE_PRODUCTS).count() == 0
    assert store.read(CORE_PRODUCTS).dtypes == [
        (field.name, field.type) for field in CORE_PRODUCTS.fields
    ]
    assert store.last_serial(tables.FACT_SALES) == 0


def test_rejected_rows_are_quarantined_with_values_and_reasons(spark, store):
    report = store.replace(
        CORE_PRODUCTS,
        make_checked_products(
            spark, (1, "😀" * 255, "1"), (2, "x" * 256, "1e9"), (3, None, "1")
        ),
    )
    assert (report.stored, report.rejected) == (1, 2)
    assert collect_sorted_tuples(
        store.quarantine([CORE_PRODUCTS]), "_ord", "column_name", "reason", "value"
    ) == [
        (2, "price", "overflow", "1e9"),
        (2, "product_id", "too_long", "x" * 256),
        (3, "product_id", "null_key", None),
    ]


def test_insert_absent_preserves_existing_rows_and_is_idempotent(spark, store):
    store.insert_absent(
        CORE_PRODUCTS, make_checked_products(spark, (1, "P1", "1"), (2, "P2", "1e9"))
    )
    incoming_df = make_checked_products(
        spark, (3, "P1", "7"), (4, "P2", "2"), (5, "P3", "1e9")
    )
    reports = [store.insert_absent(CORE_PRODUCTS, incoming_df) for _ in range(2)]
    assert [(report.stored, report.rejected) for report in reports] == [(1, 1), (0, 0)]
    stored_df = store.read_with_load_no(CORE_PRODUCTS)
    assert collect_sorted_tuples(stored_df, "product_id", "price", "load_no") == [
        ("P1", 1, 1),
        ("P2", 2, 2),
    ]


def test_compaction_preserves_rows_rejects_and_dependent_tables(spark, store):
    store.append(
        CORE_PRODUCTS, make_checked_products(spark, (1, "P1", "1"), (2, "P2", "1e9"))
    )
    store.append(CORE_PRODUCTS, make_checked_products(spark, (3, "P3", "3")))
    store.append(CORE_LINE_ITEMS, make_df(spark, line_item_id=["L"]))
    before = collect_sorted_tuples(store.read(CORE_PRODUCTS)), collect_sorted_tuples(
        store.quarantine([CORE_PRODUCTS])
    )
    store.compact(CORE_PRODUCTS)
    assert (
        collect_sorted_tuples(store.read(CORE_PRODUCTS)),
        collect_sorted_tuples(store.quarantine([CORE_PRODUCTS])),
    ) == before
    assert len(store.superseded_folders(CORE_PRODUCTS)) == 2 and not store.is_empty(
        CORE_LINE_ITEMS
    )


def test_compaction_skips_large_loads(spark, store):
    for user_ids in ("abc", "d", "e"):
        store.append(CORE_USERS, make_df(spark, user_id=list(user_ids)))
    store.compact(CORE_USERS, small_rows=3)
    assert (
        collect_sorted_tuples(store.read_with_load_no(CORE_USERS), "load_no")
        == [(1,)] * 3 + [(4,)] * 2
    )


def test_absent_prunes_loads_by_key_range(spark, store):
    def make_order_facts(keys):
        return make_df(
            spark, order_key=list(keys), order_id=[f"O{key:07d}" for key in keys]
        )

    for start in range(0, 50_000, 10_000):
        store.append(
            tables.FACT_ORDERS, make_order_facts(range(start, start + 10_000, 2))
        )
    new_df = store.absent(
        tables.FACT_ORDERS, make_order_facts([10_000, 10_001, 60_000, 60_001])
    )
    assert {Path(file).parts[-3] for file in new_df.inputFiles()} == {
        "000000002-append"
    }
    assert collect_sorted_tuples(new_df, "order_key") == [
        (10_001,),
        (60_000,),
        (60_001,),
    ]

    store.spark = None
    assert store.last_serial(tables.FACT_ORDERS) == 49_998


def test_replacing_parent_table_truncates_only_its_descendants(spark, store):
    df = make_df(
        spark, user_id=["U"], order_id=["O"], line_item_id=["L"], product_id=["P"]
    )
    for table in (CORE_PRODUCTS, CORE_ORDERS, CORE_LINE_ITEMS):
        store.append(table, df)
    snapshot_df = store.read(CORE_ORDERS)
    store.replace(CORE_USERS, df)
    assert [
        store.is_empty(table) for table in (CORE_PRODUCTS, CORE_ORDERS, CORE_LINE_ITEMS)
    ] == [False, True, True]
    assert snapshot_df.count() == 1
    assert [Path(folder).name for folder in store.superseded_folders(CORE_ORDERS)] == [
        "000000001-append"
    ]


def test_failed_write_leaves_tables_unchanged(spark, store):
    store.replace(CORE_USERS, make_df(spark, user_id=["U1"]))
    store.append(CORE_ORDERS, make_df(spark, order_id=["O1"]))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "if(id = 3, raise_error('disk full'), 'U2') AS user_id"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.replace(CORE_USERS, failing_df)
    store.append(CORE_USERS, make_df(spark, user_id=["U3"]))
    assert collect_sorted_tuples(store.read(CORE_USERS), "user_id") == [
        ("U1",),
        ("U3",),
    ]
    assert not store.is_empty(CORE_ORDERS)


def test_scratch_dir_uses_checkpoint_dir_and_requires_it_on_clusters(spark):
    assert spark.conf.get("spark.checkpoint.dir") in create_scratch_dir(spark, "probe")
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_spark, "probe")


def test_scratch_scope_deletes_only_dirs_created_within_it(spark):
    def make_scratch_dir():
        return Path(create_scratch_dir(spark, "probe").removeprefix("file:"))

    unscoped_dir = make_scratch_dir()
    with scratch_scope():
        scoped_dirs = [
            make_scratch_dir(),
            *run_concurrently(spark, make_scratch_dir, make_scratch_dir),
        ]
        assert all(folder.exists() for folder in scoped_dirs)
    assert unscoped_dir.exists() and not any(folder.exists() for folder in scoped_dirs)
