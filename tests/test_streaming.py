"""Tests for stream restarts and recovery from failures between writes."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, collect_sorted_tuples
from tillhouse import DropFolder, ExportFolder, Store, tables
from tillhouse.streaming.daily_counts import (
    DAILY_ORDER_COUNTS,
    update_daily_counts,
    stream_daily_counts,
)
from tillhouse.streaming.files import stream_files
from tillhouse.tables import (
    CORE_ORDERS,
    FACT_ORDERS,
    FACT_SALES,
    FILE_LOADS,
    RAW_ORDERS,
)


class FailingWriteStore(Store):
    """A store that fails every write to the given table."""

    def __init__(self, store, table):
        super().__init__(store.spark, store.root)
        self.table = table

    def _write(self, table, *args):
        if table is self.table:
            raise OSError("the application was killed")
        return super()._write(table, *args)


@pytest.fixture
def land(spark, hostile_dir, tmp_path):
    """Return a function that writes one orders file per ingestion month given and streams all files written so far."""
    orders = pq.read_table(f"{hostile_dir}/{RAW_ORDERS.name}.parquet")
    orders_dir = tmp_path / f"{RAW_ORDERS.name}.parquet"
    orders_dir.mkdir()

    def write_monthly_files(*months):
        for month in months:
            pq.write_table(
                orders.filter(pc.month(pc.field("_ingested_at")) == month),
                orders_dir / f"{month}.parquet",
            )
            os.utime(orders_dir / f"{month}.parquet", (month, month))
        return ExportFolder(spark, tmp_path).stream(RAW_ORDERS, files_per_batch=2)

    return write_monthly_files


def test_daily_counts_include_late_data_and_are_idempotent_on_replay(
    spark, hostile_dir, store, land
):
    stream_daily_counts(land(9), store).awaitTermination()
    with pytest.raises(StreamingQueryException):
        stream_daily_counts(
            land(6, 7), FailingWriteStore(store, DAILY_ORDER_COUNTS)
        ).awaitTermination()
    stream_daily_counts(land(5, 8), store).awaitTermination()
    update_daily_counts(store, ExportFolder(spark, hostile_dir).read(RAW_ORDERS), 2)
    assert_matches_sql(
        store.read(DAILY_ORDER_COUNTS).drop("batch_id"),
        "stream_daily_order_counts",
        hostile_dir,
    )


def test_file_stream_stages_each_file_exactly_once(spark, store, tmp_path):
    business_dir = tmp_path / "drop" / "business"
    business_dir.mkdir(parents=True)
    drop_folder = DropFolder(spark, business_dir.parent)
    (business_dir / "z first.csv").write_text("product_id\nP1\nP2\n")
    with pytest.raises(StreamingQueryException):
        stream_files(
            drop_folder, FailingWriteStore(store, FILE_LOADS)
        ).awaitTermination()
    (business_dir / "_later.csv").write_text("product_id\nP3\n")
    (business_dir / "empty.csv").touch()
    # Intentionally truncated JSON.
    (business_dir / "broken.json").write_text('[{"product_id": ')
    stream_files(drop_folder, store).awaitTermination()

    assert [
        row[1]
        for row in collect_sorted_tuples(
            store.read(tables.RAW_PRODUCTS), "_ord", "product_id"
        )
    ] == ["P1", "P2", "P3"]
    expected_outcomes = [("failed", 0), ("failed", 0), ("success", 1), ("success", 2)]
    assert (
        collect_sorted_tuples(store.read(FILE_LOADS), "status", "staged_rows")
        == expected_outcomes
    )

    (business_dir / "last.csv").write_text("product_id\nP4\n")
    stream_files(drop_folder, store).awaitTermination()
    assert store.read(tables.RAW_PRODUCTS).count() == 4
