"""Tests on a small shop dataset, with expected values calculated by hand independently of the reference SQL."""

from datetime import date, datetime

import pytest

from tests.support import records, collect_sorted_tuples, write_exports
from tillhouse import CoreView, ExportFolder, Rules, Store, rebuild, tables
from tillhouse.jobs import star
from tillhouse.queries import verification
from tillhouse.reports.stored import STORED_REPORTS
from tillhouse.runtime import map_concurrently
from tillhouse.sources.exports import JOBS_AND_CARDS, MERCHANTS_AND_STAFF

SHOP_ROWS = {
    tables.RAW_PROFILES: records(
        "user_id name gender birthdate creation_date city",
        ("U2", "Bo", " MALE ", "1899-12-31", "2030-01-01", "nan"),
        ("U1", "Ana", "non-binary", "1900-01-01", "2020-05-06", "Oslo"),
        ("U3", "Cy", "m", "2026-01-01", None, "Oslo"),
        ("U1", "Sent again", None, None, None, None),
    ),
    JOBS_AND_CARDS: records(
        "feed user_id job_title job_level",
        ("job", "U1", "Student", "Senior"),
        ("job", "U1", "Baker", "Lead"),
        ("job", "U2", "student", "Junior"),
    ),
    tables.RAW_PRODUCTS: records(
        "product_id product_name product_type price",
        ("P1", "Kettle", "home", "$10"),
        ("P2", "Lamp", "HOME", "30"),
    ),
    tables.RAW_CAMPAIGNS: records(
        "campaign_id campaign_name discount",
        ("C1", " Spring ", "10%%"),
        ("C2", "All", "150"),
        ("C3", "Odd", "10pct"),
    ),
    MERCHANTS_AND_STAFF: records(
        "feed merchant_id staff_id name country job_level creation_date",
        ("merchant", " M1", None, "Mart", "NO", None, "Mar 9, 2020"),
        ("merchant", " M1", None, "Moved", "SE", None, None),
        ("staff", None, "S1", "None", None, "entry-level", "never"),
    ),
    tables.RAW_ORDERS: records(
        "order_id user_id transaction_date estimated_arrival",
        ("O1", "U1", "2024-01-10", "2024-01-20"),
        ("O2", "U1", "2024-01-11", "2024-01-20"),
        ("O3", "U9", "2026-01-12", "13days"),
        ("O4", "U2", "soon", None),
    ),
    tables.RAW_DELAYS: records(
        "order_id delay_in_days",
        ("O1", "3.9"),
        ("O1", "8"),
        ("O2", "3 days"),
        ("O2", "-1"),
    ),
    tables.RAW_ORDER_MERCHANTS: records(
        "order_id merchant_id staff_id", ("O1", "M1", "S1"), ("O1", "M2", "S2")
    ),
    tables.RAW_ORDER_CAMPAIGNS: records(
        "order_id campaign_id availed", ("O1", "C1", "1"), ("O2", "C2", "True")
    ),
    tables.RAW_LINE_PRICES: records(
        "order_id price quantity",
        ("O1", "10", "2"),
        ("O1", "30", "1"),
        ("O2", "20", "4"),
    ),
    tables.RAW_LINE_PRODUCTS: records(
        "order_id product_id", ("O1", "P1"), ("O1", "P2"), ("O2", "P2")
    ),
}
AS_OF = datetime(2025, 7, 1)


def january_datetime(day):
    return datetime(2024, 1, day)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("shop"), SHOP_ROWS)


@pytest.fixture(scope="module")
def stores(spark, folder, tmp_path_factory):
    stores_by_rules = {
        rules: Store(spark, tmp_path_factory.mktemp(rules.value)) for rules in Rules
    }
    map_concurrently(
        spark,
        lambda rules: rebuild(
            ExportFolder(spark, folder), stores_by_rules[rules], rules, AS_OF
        ),
        Rules,
    )
    return stores_by_rules


def test_entities(stores):
    read = stores[Rules.WEEKLY].read
    assert collect_sorted_tuples(
        read(tables.CORE_USERS),
        "name",
        "gender",
        "birthdate",
        "creation_date",
        "job_level",
    ) == [
        ("Ana", "Non-Binary", date(1900, 1, 1), datetime(2020, 5, 6), "N/A"),
        ("Bo", "Male", None, None, "Junior"),
        ("Cy", None, None, None, None),
    ]
    campaigns = collect_sorted_tuples(
        read(tables.CORE_CAMPAIGNS), "campaign_name", "discount"
    )
    assert campaigns == [("All", 100), ("Odd", 0), ("Spring", 10)]
    assert collect_sorted_tuples(
        read(tables.CORE_MERCHANTS), "merchant_id", "creation_date"
    ) == [(" M1", datetime(2020, 3, 9))]
    assert collect_sorted_tuples(
        read(tables.CORE_STAFF), "name", "job_level", "creation_date"
    ) == [("None", "Entry-Level", None)]


def test_dimensions(stores):
    read = stores[Rules.WEEKLY].read
    assert collect_sorted_tuples(read(tables.DIM_USER), "user_key", "city") == [
        (1, "Oslo"),
        (2, None),
        (3, "Oslo"),
    ]
    assert collect_sorted_tuples(read(tables.DIM_MERCHANT)) == [
        (1, "M1", "Mart", None, None, "NO")
    ]
    assert collect_sorted_tuples(read(tables.DIM_STAFF)) == [
        (1, "S1", None, "Entry-Level")
    ]
    assert [stores[rules].read(tables.DIM_DATE).count() for rules in Rules] == [
        2557,
        6209,
    ]
    sunday = (20240107, date(2024, 1, 7), 7, 1, "January", 1, 2024, True)
    assert collect_sorted_tuples(
        read(tables.DIM_DATE).filter("date_key = 20240107")
    ) == [sunday]


@pytest.mark.parametrize(
    "rules, second",
    [
        (Rules.BATCH, (-1, False, january_datetime(19))),
        (Rules.WEEKLY, (0, False, None)),
    ],
)
def test_orders_join_first_matching_lookup_rows(stores, rules, second):
    columns = (
        "order_id",
        "merchant_id",
        "delay_in_days",
        "is_delayed",
        "actual_arrival",
    )
    assert collect_sorted_tuples(stores[rules].read(tables.CORE_ORDERS), *columns) == [
        ("O1", "M1", 3, True, january_datetime(23)),
        ("O2", None, *second),
        ("O3", None, 0, False, None),
    ]


def test_order_facts_use_rules_calendar_unless_store_overrides_it(
    spark, folder, stores, tmp_path
):
    def collect_date_keys(store):
        return collect_sorted_tuples(
            store.read(tables.FACT_ORDERS),
            "order_id",
            "order_date_key",
            "estimated_arrival_date_key",
        )

    expected_keys = [("O1", 20240110, 20240120), ("O2", 20240111, 20240120)]
    assert collect_date_keys(stores[Rules.BATCH]) == expected_keys
    assert collect_date_keys(stores[Rules.WEEKLY]) == [
        *expected_keys,
        ("O3", 20260112, 20260125),
    ]

    custom_store = Store(
        spark, tmp_path, calendar=(date(2026, 1, 1), date(2026, 1, 31))
    )
    star.load_order_facts(
        custom_store,
        CoreView(ExportFolder(spark, folder), Rules.BATCH).read(tables.CORE_ORDERS),
        Rules.BATCH,
    )
    assert (
        collect_date_keys(custom_store) == [("O3", 20260112, None)]
        and star.load_calendar(custom_store, Rules.BATCH).stored == 31
    )


@pytest.mark.parametrize(
    "rules, report, figures",
    [
        (Rules.BATCH, "product_stats", [2, 1, 10, 30, 20]),
        (Rules.BATCH, "campaign_stats", [3, 0, 100, 110 / 3]),
        (
            Rules.BATCH,
            "order_stats",
            [3, 2, january_datetime(10), datetime(2026, 1, 12), 1, 100 / 3, 2 / 3],
        ),
        (Rules.BATCH, "line_item_stats", [3, 7, 10, 30, 20]),
        (Rules.BATCH, "delivery_stats", [2, 1, 50, 1, 3]),
        (Rules.WEEKLY, "campaign_response_stats", [2, 2, 130, 5, 125]),
        (Rules.WEEKLY, "order_date_span", [date(2024, 1, 10), date(2026, 1, 12), 3, 1]),
    ],
)
def test_reports(spark, folder, stores, rules, report, figures):
    source = (
        ExportFolder(spark, folder) if report == "order_date_span" else stores[rules]
    )
    expected = [
        pytest.approx(value) if isinstance(value, float) else value for value in figures
    ]
    assert list(STORED_REPORTS[report](source).first()) == expected


def test_load_checks(spark, folder, stores):
    orphans_df = STORED_REPORTS["orphan_references"](stores[Rules.WEEKLY])
    missing_references = collect_sorted_tuples(
        orphans_df, "column_name", "missing_id", "child_rows"
    )
    assert missing_references == [("merchant_id", "M1", 1), ("user_id", "U9", 1)]
    stats_df = verification.dimension_stats(spark, folder)
    assert collect_sorted_tuples(stats_df.filter("dimension = 'dim_user'")) == [
        ("dim_user", 3, 1, 3, 1, None, None, None)
    ]
    assert collect_sorted_tuples(stats_df) == collect_sorted_tuples(
        STORED_REPORTS["dimension_stats"](stores[Rules.WEEKLY])
    )
    first_users_df = verification.first_rows_by_key(spark, folder).filter(
        "table_name = 'dim_user'"
    )
    assert collect_sorted_tuples(first_users_df, "surrogate_key", "label") == [
        (1, "Ana"),
        (2, "Bo"),
        (3, "Cy"),
    ]
    counts = dict(
        collect_sorted_tuples(
            verification.layer_counts(spark, folder), "table_name", "row_count"
        )
    )
    assert counts == {
        "ops_orders_raw": 4,
        "core_orders": 3,
        "core_line_items": 3,
        "fact_orders": 3,
        "fact_sales": 3,
    }
