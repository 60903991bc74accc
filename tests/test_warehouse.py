"""End-to-end job tests, including refresh from files, on small inputs with hand-calculated results."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import records, make_shop_rows, collect_sorted_tuples, write_exports
from tillhouse import (
    CoreView,
    ReadOptions,
    Rules,
    load_delivery,
    rebuild,
    refresh,
    tables,
)
from tillhouse.cli import main
from tillhouse.jobs import star
from tillhouse.jobs.core import load_entity, load_orders
from tillhouse.jobs.warehouse import restate_campaigns
from tillhouse.queries import loads
from tillhouse.queries.sql import expected_sql, with_ctes
from tillhouse.sources.exports import JOBS_AND_CARDS, MERCHANTS_AND_STAFF, SOURCE_FILES
from tillhouse.tables import (
    CORE_LINE_ITEMS,
    CORE_ORDERS,
    CORE_PRODUCTS,
    FACT_CAMPAIGN_RESPONSE,
    FACT_SALES,
)


def test_load_deduplicates_before_validation_and_accounts_for_every_row(exports, store):
    rows = [("P1", "a", "free"), ("P1", "a", "5"), (" P2", "b", "3"), ("P2", "b", "4")]
    rows += [("P3", "nan", "1"), ("P4", "d", "1e9")]
    staging = exports(
        {tables.RAW_PRODUCTS: records("product_id product_name price", *rows)}
    )
    report = load_entity(store, CoreView(staging), CORE_PRODUCTS)
    assert collect_sorted_tuples(store.read(CORE_PRODUCTS), "product_id", "price") == [
        ("P2", 3)
    ]
    assert len(report.figures) == len(rows) and set(report.figures.values()) == {1}


@pytest.mark.parametrize(
    "rules, prices, expected",
    [
        (Rules.BATCH, ("9", "10"), [("O1_item_0", "A", 9), ("O1_item_1", "B", 10)]),
        (Rules.WEEKLY, ("9", "10"), [("O1_item_0", "A", 10), ("O1_item_1", "B", 9)]),
        (Rules.BATCH, ("0", "5"), [("O1_item_0", "A", 5)]),
        (
            Rules.WEEKLY,
            ("0", "5", "6"),
            [("O1_item_1", "B", 5), ("O1_item_2", None, 6)],
        ),
    ],
)
def test_pairs_prices_with_products(exports, rules, prices, expected):
    rows = make_shop_rows(O1=("2024-01-10", None, "1", "1"))
    rows[tables.RAW_PRODUCTS] = records(
        "product_id product_name price", ("A", "a", "1"), ("B", "b", "1")
    )
    rows[tables.RAW_LINE_PRODUCTS] = records(
        "order_id product_id", ("O1", "A"), ("O1", "B")
    )
    rows[tables.RAW_LINE_PRICES] = records(
        "order_id price quantity", *(("O1", price, "1") for price in prices)
    )
    line_items_df = CoreView(exports(rows), rules).read(CORE_LINE_ITEMS)
    assert (
        collect_sorted_tuples(line_items_df, "line_item_id", "product_id", "price")
        == expected
    )


def test_empty_core_table_does_not_overwrite_dimension(exports, store):
    populated_core = CoreView(exports(make_shop_rows()))
    empty_core = CoreView(exports({}))
    assert star.load_dimension(store, populated_core, tables.DIM_STAFF).figures == {
        "min_key": 1,
        "max_key": 1,
    }
    star.load_dimension(store, populated_core, tables.DIM_PRODUCT)
    star.load_dimension(store, empty_core, tables.DIM_STAFF)
    with pytest.raises(star.EmptyCatalogueError):
        star.load_dimension(store, empty_core, tables.DIM_PRODUCT)
    assert (
        store.read(tables.DIM_STAFF).count()
        == store.read(tables.DIM_PRODUCT).count()
        == 1
    )


def test_late_arriving_campaign_restates_responses_and_updates_sales_keys(
    exports, store
):
    rows = make_shop_rows(
        O1=("2024-01-10", "C1", "100", "2"), O3=("2024-01-11", "C0", "10.25", "1")
    )
    rebuild(exports(rows), store)
    full_price = Decimal("10.25")
    half_price = Decimal("5.13")
    columns = ("order_id", "campaign_key", "order_discount_amount", "order_net_amount")
    assert collect_sorted_tuples(store.read(FACT_CAMPAIGN_RESPONSE), *columns) == [
        ("O1", 1, 20, 180),
        ("O3", None, 0, full_price),
    ]

    rows[tables.RAW_CAMPAIGNS] += records(
        "campaign_id campaign_name discount", ("C0", "Late", "50")
    )
    restated_df = restate_campaigns(store, CoreView(exports(rows)))

    assert collect_sorted_tuples(
        restated_df, "order_id", "net_before", "net_after"
    ) == [("O3", full_price, half_price)]
    assert collect_sorted_tuples(store.read(FACT_CAMPAIGN_RESPONSE), *columns) == [
        ("O1", 2, 20, 180),
        ("O3", 1, half_price, half_price),
    ]
    assert collect_sorted_tuples(
        store.read(FACT_SALES), "order_id", "campaign_key"
    ) == [("O1", 2), ("O3", 1)]


def test_load_delivery_inserts_new_orders_idempotently(exports, store):
    content = b"order_id,user_id,transaction date\nO1,U9,2025-01-01\nO2,U2,2025-01-02\n"
    content += b"O3," + b"U" * 256 + b",2025-01-03\n"
    # The JSON file is intentionally truncated.
    files = {"operations/order_data.csv": content, "operations/order_data.json": b"["}
    delivery = records("file_path content", *files.items())
    folder = exports(
        make_shop_rows(O1=("2024-01-10", None, "1", "1")) | {SOURCE_FILES: delivery}
    )
    load_orders(store, CoreView(folder))
    first_load_df, replay_df = (
        load_delivery(folder.read(SOURCE_FILES), store) for _ in range(2)
    )
    assert collect_sorted_tuples(first_load_df, "order_id", "user_id", "outcome") == [
        ("O1", "U1", "ignored"),
        ("O2", "U2", "inserted"),
    ]
    assert collect_sorted_tuples(replay_df, "outcome") == [("ignored",)] * 2
    assert (store.read(CORE_ORDERS).count(), store.rejects(CORE_ORDERS).count()) == (
        2,
        1,
    )


def test_refresh_without_products_fails_before_loading_orders(exports, store):
    orders_file = (
        "operations/order_data.csv",
        b"order_id,user_id,transaction_date\nO1,U1,2025-01-01\n",
    )
    with pytest.raises(star.EmptyCatalogueError):
        refresh(
            exports({SOURCE_FILES: records("file_path content", orders_file)}).read(
                SOURCE_FILES
            ),
            store,
        )
    assert store.is_empty(CORE_ORDERS)


def export_staging(store, folder):
    """Export the store's staging tables in the layout that the reference SQL reads."""
    feeds = {
        tables.RAW_JOBS: (JOBS_AND_CARDS, "job"),
        tables.RAW_CARDS: (JOBS_AND_CARDS, "card"),
        tables.RAW_MERCHANTS: (MERCHANTS_AND_STAFF, "merchant"),
        tables.RAW_STAFF: (MERCHANTS_AND_STAFF, "staff"),
    }
    rows_by_export = {}
    for table in tables.STAGING_TABLES:
        export, feed = feeds.get(table, (table, None))
        rows_by_export.setdefault(export, []).extend(
            row | {"feed": feed} for row in store.read(table).toArrow().to_pylist()
        )
    return write_exports(folder, rows_by_export)


def expected_sales_after_delivery(stored_db, delivered_db):
    """Return an is-new flag and sales totals per dated order, preferring stored orders and lines to delivered ones."""

    def merge_query_results(sql):
        sources = {True: delivered_db, False: stored_db}
        return {
            row[0]: (is_delivered, *row)
            for is_delivered, source in sources.items()
            for row in source.sql(sql).fetchall()
        }.values()

    orders = merge_query_results(
        with_ctes("SELECT order_id, transaction_date FROM core_orders_weekly")
    )
    totals = {
        order_id: (is_new, 0, 0, 0)
        for is_new, order_id, transaction_date in orders
        if transaction_date
    }
    for is_new_line, _, order_id, _, quantity, price in merge_query_results(
        expected_sql("core_line_items_weekly")
    ):
        if order_id in totals and quantity * price < 10**8:
            is_new_order, row_count, new_row_count, amount = totals[order_id]
            totals[order_id] = (
                is_new_order,
                row_count + 1,
                new_row_count + (is_new_line or is_new_order),
                amount + quantity * price,
            )
    return sorted((order_id, *metrics) for order_id, metrics in totals.items())


def test_cli_rebuilds_warehouse_and_writes_report(exports, tmp_path, capsys):
    exports_dir = exports(
        make_shop_rows(O1=("Jan 10, 2024", "C1", "$100", "2pcs"))
    ).folder
    store_root = str(tmp_path / "store")
    main(
        ["rebuild", "--exports", exports_dir, "--rules", "batch", "--store", store_root]
    )
    assert "fact_sales" in capsys.readouterr().out
    main(
        [
            "report",
            "sales_stats",
            "--store",
            store_root,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert pq.read_table(tmp_path / "report")["total_sales"].to_pylist() == [200]
