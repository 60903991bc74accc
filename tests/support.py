"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse import tables
from tillhouse.operators.skew import HOT_ROWS_SETTING
from tillhouse.queries.sql import expected_sql
from tillhouse.sources.exports import (
    EXPORTED_TABLES,
    JOBS_AND_CARDS,
    MERCHANTS_AND_STAFF,
    SOURCE_FILES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_FACT_SERIALS = {fact.serial for fact in tables.FACT_TABLES}

INGESTED_AT = datetime(2024, 2, 1)

# Lower the hot-key threshold, and disable automatic broadcast joins and shuffle partition coalescing.
CLUSTER_LIKE_CONF = {
    HOT_ROWS_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(table, rows, first_ord=1):
    """Build an Arrow table from dicts in ingestion order, with default lineage values and nulls for missing columns."""
    schema = pa.schema({field.name: _ARROW_TYPES[field.type] for field in table.fields})
    defaults = {
        "_ingested_at": INGESTED_AT,
        "modified_at": INGESTED_AT,
        "_source_file": "made_up.csv",
    }
    return pa.Table.from_pylist(
        [
            {"_ord": ordinal, **defaults, **row}
            for ordinal, row in enumerate(rows, first_ord)
        ],
        schema,
    )


def write_exports(output_dir, rows_by_table):
    for table in (*EXPORTED_TABLES, SOURCE_FILES):
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            Path(output_dir) / f"{table.name}.parquet",
        )
    return str(output_dir)


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_shop_rows(**orders):
    """Build raw rows for one user, product, merchant, staff member and 10% campaign, plus the given orders.

    Pass each order as `order_id=(transaction_date, campaign_id, price, quantity)`.
    """
    rows_by_table = {
        tables.RAW_PROFILES: records("user_id name", ("U1", "Ana")),
        JOBS_AND_CARDS: [],
        tables.RAW_PRODUCTS: records(
            "product_id product_name price", ("P1", "Kettle", "100")
        ),
        MERCHANTS_AND_STAFF: records(
            "feed merchant_id staff_id", ("merchant", "M1", None), ("staff", None, "S1")
        ),
        tables.RAW_CAMPAIGNS: records(
            "campaign_id campaign_name discount", ("C1", "Spring", "10%")
        ),
    }
    for order_id, (transaction_date, campaign_id, price, quantity) in orders.items():
        row = {
            "order_id": order_id,
            "user_id": "U1",
            "transaction_date": transaction_date,
            "estimated_arrival": "3days",
        }
        row |= {
            "merchant_id": "M1",
            "staff_id": "S1",
            "campaign_id": campaign_id,
            "availed": "1",
        }
        row |= {"product_id": "P1", "price": price, "quantity": quantity}
        for table in (
            tables.RAW_ORDERS,
            tables.RAW_ORDER_MERCHANTS,
            tables.RAW_ORDER_CAMPAIGNS,
            tables.RAW_LINE_PRICES,
            tables.RAW_LINE_PRODUCTS,
        ):
            rows_by_table.setdefault(table, []).append(dict(row))
    return rows_by_table


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting the given column expressions."""
    return sorted(
        (tuple(row) for row in df.selectExpr(*columns or "*").collect()),
        key=_nulls_first_key,
    )


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


@contextmanager
def override_spark_conf(spark, overrides):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def connect_duckdb(data_dir, **filters):
    """Return a DuckDB connection with a view of each exported table, optionally filtered by a SQL condition."""
    connection = duckdb.connect()
    for table in EXPORTED_TABLES:
        condition = filters.get(table.name, "true")
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet' WHERE {condition}"
        )
    return connection


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual, expected, free_keys=False):
    """Compare Arrow tables as multisets.

    With `free_keys`, fact surrogate keys must have the same values but may be assigned to different rows.
    """
    assert actual.column_names == expected.column_names
    surrogate_keys = (
        _FACT_SERIALS.intersection(actual.column_names) if free_keys else ()
    )
    for key in surrogate_keys:
        assert sorted(actual[key].to_pylist()) == sorted(expected[key].to_pylist())
    actual_counts, expected_counts = (
        Counter(
            tuple(map(_to_comparable, row.values()))
            for row in table.drop_columns(list(surrogate_keys)).to_pylist()
        )
        for table in (actual, expected)
    )
    assert (
        not actual_counts - expected_counts and not expected_counts - actual_counts
    ), (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    )


def assert_matches_sql(df, query_name, data_dir):
    expected = connect_duckdb(data_dir).sql(expected_sql(query_name)).to_arrow_table()
    assert_same_rows(
        df.toArrow(), expected, free_keys=not query_name.endswith("_batch")
    )
