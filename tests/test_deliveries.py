"""Test incremental deliveries into an existing warehouse, and the product catalogue's SCD Type 2 history."""

from datetime import datetime

import pytest

from tests.support import make_df, records, collect_sorted_tuples
from tillhouse import CoreView, deliver, load_delivery, rebuild, refresh, tables
from tillhouse.jobs.history import apply_catalogue_loads
from tillhouse.jobs.warehouse import EmptyCampaignFeedError, restate_campaigns
from tillhouse.reports.verification import summarize_store

ORDERS_PATH = "operations/order_data.csv"
PRICES = "operations/line_item_data_prices.csv"
GOODS = "operations/line_item_data_products.csv"
FIRST_DELIVERY = {
    "business/products.csv": "product_id,product_name,price\nP5,Kettle,100\n",
    "customer/users.csv": "user_id,name\nU5,Ana\n",
    "marketing/campaign_data.csv": "campaign_id,campaign_name,discount\nC1,Spring,10%\n",
    "marketing/transactional_campaign_data.csv": "order_id,campaign_id,availed\nO1,C1,1\n",
    ORDERS_PATH: "order_id,user_id,transaction_date\nO1,U5,2024-01-10\nO2,U5,2024-01-11\n",
    PRICES: "order_id,price,quantity\nO1,100,2\n",
    GOODS: "order_id,product_id\nO1,P5\n",
}
SECOND_DELIVERY = {
    "customer/users.csv": "user_id,name\nU5,Renamed\nU9,Cy\nU1,Bo\n",
    "marketing/campaign_data.csv": "campaign_id,campaign_name,discount\nC1,Spring,99%\n",
    "marketing/transactional_campaign_data.csv": "order_id,campaign_id,availed\nO3,C1,1\n",
    ORDERS_PATH: "order_id,user_id,transaction_date\nO2,U1,2025-02-02\nO3,U1,2025-02-03\n",
    PRICES: "order_id,price,quantity\nO2,7,1\nO3,10,1\nO3,20,2\n",
    GOODS: "order_id,product_id\nO2,P5\nO3,P5\nO3,P9\n",
    # Intentionally truncated JSON.
    "operations/order_delays.json": "[",
}


def make_files_df(spark, text_by_path):
    return make_df(
        spark,
        file_path=list(text_by_path),
        content=[text.encode() for text in text_by_path.values()],
    )


def test_delivery_is_idempotent_and_later_jobs_preserve_discounts(
    spark, exports, store
):
    def get_net_amounts():
        return collect_sorted_tuples(
            store.read(tables.FACT_CAMPAIGN_RESPONSE), "order_id", "order_net_amount"
        )

    def get_store_summary():
        return collect_sorted_tuples(
            summarize_store(store, [*tables.WAREHOUSE_TABLES, tables.FILE_LOADS])
        )

    refresh(make_files_df(spark, FIRST_DELIVERY), store)
    assert collect_sorted_tuples(
        deliver(make_files_df(spark, SECOND_DELIVERY), store).drop(
            "merchant_key", "staff_key"
        )
    ) == [
        ("O1", 20240110, 1, False, 1, 0, 0, 200, 180),
        ("O2", 20240111, 1, False, 1, 1, 0, 7, None),
        ("O3", 20250203, 2, True, 2, 2, 1, 50, 45),
    ]
    assert collect_sorted_tuples(store.read(tables.DIM_USER), "user_key", "name") == [
        (1, "Ana"),
        (2, "Bo"),
        (3, "Cy"),
    ]
    assert [
        row[1]
        for row in collect_sorted_tuples(
            store.read(tables.RAW_ORDERS), "_ord", "order_id"
        )
    ] == ["O1", "O2", "O2", "O3"]
    assert store.read(tables.FILE_LOADS).count() == len(FIRST_DELIVERY) + len(
        SECOND_DELIVERY
    )

    summary_after_delivery = get_store_summary()
    assert (
        deliver(make_files_df(spark, SECOND_DELIVERY), store)
        .filter("is_new OR new_sales_rows > 0")
        .isEmpty()
    )
    load_delivery(
        make_files_df(spark, {ORDERS_PATH: SECOND_DELIVERY[ORDERS_PATH]}), store
    )
    assert restate_campaigns(store, CoreView(store)).isEmpty()
    with pytest.raises(EmptyCampaignFeedError):
        restate_campaigns(store, CoreView(exports({})))
    assert get_store_summary() == summary_after_delivery and get_net_amounts() == [
        ("O1", 180),
        ("O3", 45),
    ]

    rebuild(store, store)
    assert get_net_amounts() == [("O1", 180), ("O3", 45)]


def test_product_history_adds_version_per_change_and_ignores_replays(exports, store):
    prices = ["5", "$5.00", "6", "free", "5"]
    loads = [
        ("P1", "Kettle", price, datetime(2024, month, 1))
        for month, price in enumerate(prices, 1)
    ]
    rows = records("product_id product_name price _ingested_at", *loads)
    staged_df = exports({tables.RAW_PRODUCTS: rows}).read(tables.RAW_PRODUCTS)
    for month_filter in ("< 4", ">= 4", "= 3"):
        apply_catalogue_loads(
            store, staged_df.filter(f"month(_ingested_at) {month_filter}")
        )
    version_columns = (
        "version_no",
        "price",
        "month(valid_from)",
        "month(valid_to)",
        "is_current",
    )
    expected = [(1, 5, 1, 3, False), (2, 6, 3, 5, False), (3, 5, 5, None, True)]
    assert (
        collect_sorted_tuples(store.read(tables.PRODUCT_HISTORY), *version_columns)
        == expected
    )
