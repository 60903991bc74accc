"""Tests that folder staging loads every valid file and isolates failures. Corrupt files are synthetic test data."""

import pickle
import tracemalloc
from datetime import date, datetime
from unittest.mock import Mock

import pandas as pd
import pyarrow as pa
import pytest

from tests.sample_files import arrow_to_parquet_bytes, make_parquet_file
from tests.support import override_spark_conf, collect_sorted_tuples
from tests.test_files import make_files_df, write_folder
from tillhouse import DropFolder, Store, stage_files, tables
from tillhouse.jobs import staging
from tillhouse.jobs.staging import stage_new_files
from tillhouse.sources import decoding, formats
from tillhouse.sources.line_scanning import line_scans

INLINE_FILE_FIELDS = {"file_path": "a", "error": None, "folder": None, "delimiter": ","}


def stage_and_assert_parity(spark, store, tmp_path, contents, table, part_bytes):
    """Stage files from a folder and from inline content, assert the results match, and return the folder and rows."""
    folder = DropFolder(
        spark, write_folder(tmp_path / "drop [here]", contents), part_bytes
    )
    inline_store = Store(spark, tmp_path / "whole")
    stage_files(store, folder, ["operations"])
    stage_files(inline_store, make_files_df(spark, contents), ["operations"])
    outcomes = [
        collect_sorted_tuples(
            target_store.read(tables.FILE_LOADS), "file_path", "status", "staged_rows"
        )
        for target_store in (store, inline_store)
    ]
    rows = [
        collect_sorted_tuples(target_store.read(table).drop("_ingested_at"))
        for target_store in (store, inline_store)
    ]
    assert outcomes[0] == outcomes[1] and rows[0] == rows[1]
    return folder, rows[0]


def test_parquet_scan_and_decoder_produce_same_strings(spark, store, tmp_path):
    timestamps = [datetime(2018, 11, 4, 0, 30), datetime(1, 1, 1, 1, 2, 3, 4000), None]
    numeric_columns = {
        "Order.ID": [7, 8, 9],
        "order id": [2**62, -1, None],
        "user_id": [2e23, 3.0, float("nan")],
    }
    temporal_columns = {
        "transaction_date": timestamps,
        "estimated_arrival": [date(987, 6, 5), None, date(2024, 3, 9)],
    }
    narrow_type_columns = {
        "user_id": pa.array([0.1, 1e-9, None], pa.float32()),
        "raw_index": [True, False, None],
    }
    variants = {
        "a+b 100% [é]*": arrow_to_parquet_bytes(
            pa.table(numeric_columns | temporal_columns), row_group_size=2
        ),
        "same columns": arrow_to_parquet_bytes(
            pa.table(numeric_columns | temporal_columns)
        ),
        "narrow": arrow_to_parquet_bytes(
            pa.table(
                narrow_type_columns
                | {"order_id": pa.array(["nan", "", None]).dictionary_encode()}
            )
        ),
        "millis": arrow_to_parquet_bytes(
            pa.table({"transaction_date": pa.array(timestamps, pa.timestamp("ms"))})
        ),
        "nanos": arrow_to_parquet_bytes(
            pa.table({"transaction_date": pa.array(timestamps[:1], pa.timestamp("ns"))})
        ),
    }
    contents = {
        f"operations/order_data {name}.parquet": content
        for name, content in variants.items()
    }
    contents["operations/_order_data.parquet"] = make_parquet_file(
        ["order_id"], [[f"O{n}"] for n in range(9000)]
    )
    folder, rows = stage_and_assert_parity(
        spark, store, tmp_path, contents, tables.RAW_ORDERS, 1
    )
    assert len(rows) == 9013 and folder.scannable(folder.list()).count() == 4


def test_corrupt_parquet_with_valid_footer_fails_only_that_file(spark, store, tmp_path):
    valid_parquet = make_parquet_file(
        ["order_id"],
        [[f"order {n}"] for n in range(50)],
        compression=None,
        write_statistics=False,
    )
    corrupt_pages = valid_parquet[:4] + b"\xff" * 40 + valid_parquet[44:]
    invalid_utf8 = valid_parquet.replace(b"r 7", b"r \xff")
    variants = {"sound": valid_parquet, "pages": corrupt_pages, "text": invalid_utf8}
    contents = {
        f"operations/order_data_{name}.parquet": content
        for name, content in variants.items()
    }
    assert (
        len(
            stage_and_assert_parity(
                spark, store, tmp_path, contents, tables.RAW_ORDERS, 1
            )[1]
        )
        == 50
    )


EDGE_CASE_RECORDS = [
    *(
        "O1,U1,2024-01-02",
        '"O,2","say ""hi""",',
        'O3,"U"3,a"b',
        "O4",
        ",,",
        '""',
        " ",
        "",
        "N/A, nan,None",
    ),
    *("O\r5,U5\r,\r\r", "é\0,\U0001f600, \x85", '"","NULL",""""', '\ufeffO6,\\,"\\"'),
]


def test_csv_scan_and_decoder_produce_same_rows(spark, store, tmp_path, monkeypatch):
    def make_csv(header, line_ending="\n", delimiter=","):
        return (
            line_ending.join([header, *EDGE_CASE_RECORDS * 9])
            .replace(",", delimiter)
            .encode()
        )

    base_csv = make_csv("order_id,user_id,transaction_date")
    regular_files = {
        "a+b 100% [é]*": base_csv,
        "marked": b"\xef\xbb\xbf"
        + make_csv('"User ID",raw_index,order_id', "\r\n")
        + b"\r\n",
        "pipes": make_csv("order_id,order_id,extra", delimiter="|"),
        "tabs": make_csv("user_id,,order_id", delimiter="\t"),
        "no rows": b"order_id,user_id\n\n\r\n",
    }
    irregular_suffixes = {
        "break": b'\n"O\n7"',
        "return": b"\r",
        "wide": b"\n,,,",
        "quoted wide": b'\n"",,,',
        "bytes": b"\n\xff",
    }
    variants = (
        regular_files
        | {name: base_csv + suffix for name, suffix in irregular_suffixes.items()}
        | {"late header": b"\n" + base_csv}
    )
    scans = []
    monkeypatch.setattr(
        staging, "line_scans", lambda *args: scans.extend(line_scans(*args)) or scans
    )
    monkeypatch.setattr(
        staging, "_again_if_a_scan_fails", lambda attempt: attempt(False)
    )
    contents = {
        f"operations/order_data {name}.csv": content
        for name, content in variants.items()
    }
    with override_spark_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        with monkeypatch.context() as patch:
            patch.setattr(
                "tillhouse.folders.TemporaryFolder.release", lambda folder: None
            )
            _, rows = stage_and_assert_parity(
                spark, store, tmp_path, contents, tables.RAW_ORDERS, 16
            )
    scanned_paths = {
        path
        for scan in scans
        for path, _ in collect_sorted_tuples(scan.regular_files())
    }
    assert scanned_paths == {
        f"operations/order_data {name}.csv" for name in regular_files
    }
    # Seven files contribute rows, with empty lines skipped, and one of them has an extra record.
    assert len(rows) == 7 * 9 * (len(EDGE_CASE_RECORDS) - 1) + 1


def test_csv_keeps_all_rows_when_splits_change_between_scans(
    spark, store, tmp_path, monkeypatch, caplog
):
    def scan_with_small_splits(*args):
        with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
            return line_scans(*args)

    monkeypatch.setattr(staging, "line_scans", scan_with_small_splits)
    contents = {
        "operations/order_data.csv": b"order_id\n"
        + b"".join(b"O%d\n" % n for n in range(400))
    }
    assert (
        len(
            stage_and_assert_parity(
                spark, store, tmp_path, contents, tables.RAW_ORDERS, 500
            )[1]
        )
        == 400
    )
    assert "staging again" in caplog.text


def test_long_csv_header_reads_identically_split_and_unsplit(spark, store, tmp_path):
    content = (
        b'order_id,"'
        + b"long\n" * 250_000
        + b'"\n'
        + b"".join(b"O%d,x\n" % n for n in range(40_000))
    )
    contents = {"operations/order_data.csv": content + b'last,"no line end"'}
    assert (
        len(
            stage_and_assert_parity(
                spark, store, tmp_path, contents, tables.RAW_ORDERS, 100_000
            )[1]
        )
        == 40_001
    )


def test_decodes_parquet_with_over_2_gib_of_text():
    strings = pa.DictionaryArray.from_arrays(
        pa.array([0] * 110_000, pa.int32()), ["x" * 20_000]
    )
    file = INLINE_FILE_FIELDS | {
        "format": "parquet",
        "content": arrow_to_parquet_bytes(pa.table({"a": strings}), store_schema=False),
    }
    row_count = 0
    for chunk in decoding._decode_file(file, False, 2000):
        assert (chunk["status"][0].as_py(), chunk["first_row"][0].as_py()) == (
            "success",
            row_count,
        )
        assert chunk.nbytes < 20 << 20
        row_count += len(chunk["records"][0])
    assert row_count == len(strings)


def test_memory_error_propagates_instead_of_failing_file(monkeypatch):
    monkeypatch.setattr(formats, "decode_json", Mock(side_effect=MemoryError))
    with pytest.raises(MemoryError):
        decoding._decode_file(
            INLINE_FILE_FIELDS | {"format": "json", "content": b"[]"}, False, 2000
        )


def test_files_deleted_after_listing_do_not_affect_other_files(spark, store, tmp_path):
    folder = DropFolder(
        spark,
        write_folder(tmp_path / "drop", {"business/here.csv": b"product_id\nP1\n"}),
        100,
    )
    missing_files = [
        ("business/small.csv", 9),
        ("business/large.csv", 999),
        ("business/large.parquet", 999),
    ]
    folder.list = Mock(
        return_value=folder.list().union(spark.createDataFrame(missing_files))
    )
    stage_files(store, folder, ["business"])
    outcomes = collect_sorted_tuples(
        store.read(tables.FILE_LOADS), "status", "substring_index(error, ':', 1)"
    )
    assert outcomes == [("failed", "FileNotFoundError")] * 3 + [("success", None)]
    assert collect_sorted_tuples(store.read(tables.RAW_PRODUCTS), "product_id") == [
        ("P1",)
    ]


def test_ordinals_do_not_collide_when_file_exceeds_its_ordinal_range(
    spark, store, monkeypatch
):
    for module in ("sources.landing", "jobs.staging"):
        monkeypatch.setattr(f"tillhouse.{module}.ORDS_PER_FILE", 4)
    for names in ("ab", "c"):
        contents = {
            f"business/{name}.csv": b"product_id\n" + f"{name}\n".encode() * 10
            for name in names
        }
        stage_new_files(store, make_files_df(spark, contents))
    product_ids_by_ordinal = dict(
        collect_sorted_tuples(store.read(tables.RAW_PRODUCTS), "_ord", "product_id")
    )
    assert "".join(product_ids_by_ordinal.values()) == "a" * 10 + "b" * 10 + "c" * 10


def test_decoded_small_files_are_flushed_incrementally(monkeypatch):
    decode_spy = Mock(wraps=formats.decode_csv)
    monkeypatch.setattr(formats, "decode_csv", decode_spy)
    files = pa.RecordBatch.from_pylist(
        [INLINE_FILE_FIELDS | {"format": "csv", "content": b"a\n1\n"}] * 3000
    )
    batches = decoding._decode_batches(
        iter([files]), False, 2000, ["file_path", "records"]
    )
    first_batch = next(batches)
    assert decode_spy.call_count < 300
    assert len(first_batch) + sum(map(len, batches)) == 3000


def test_fetch_loads_content_only_for_files_that_need_sniffing(spark, tmp_path):
    contents = {f"business/{n}.json": b"[]" for n in range(5000)} | {
        "business/a.csv": b"a\n"
    }
    folder = DropFolder(spark, write_folder(tmp_path / "drop", contents))
    listing_df = folder.list()
    assert collect_sorted_tuples(listing_df) == sorted(
        (path, len(content)) for path, content in contents.items()
    )
    assert collect_sorted_tuples(
        folder.fetch(listing_df).where("content IS NOT NULL"), "file_path"
    ) == [("business/a.csv",)]


def decode_as_pickle(data):
    return decoding._decode_file(
        INLINE_FILE_FIELDS | {"format": "pickle", "content": pickle.dumps(data)},
        True,
        2000,
    )


@pytest.mark.parametrize("first_label", [0, 7])
def test_large_dataframe_decodes_identically_batched_and_unbatched(first_label):
    strings = ["nan", None, " é "]
    timestamps = [datetime(1, 1, 1, 1, 2, 3, 4000), None, datetime(2024, 3, 9)]
    columns = {
        "object": pd.Series(["a", 2.5, None]),
        "arrow": pd.Series(strings, dtype=pd.ArrowDtype(pa.string())),
        "string": pd.Series(strings, dtype="string"),
        "category": pd.Series(strings, dtype="category"),
        "micros": pd.Series(timestamps, dtype="datetime64[us]"),
        "nanos": pd.Series([pd.Timestamp(-1), pd.NaT, pd.Timestamp(1999)]),
        "float": pd.Series([0.1, None, 2e23], dtype="float32"),
        "whole": pd.Series([2**62, -1, 0]),
        "flag": pd.Series([True, False, True]),
    }
    pandas_df = pd.DataFrame(columns).take([0, 1, 2] * 3000)
    pandas_df = pd.concat([pandas_df, pandas_df]).set_axis(
        range(first_label, first_label + 18_000)
    )
    unbatched_sheet = formats.decode_pickle(pickle.dumps(pandas_df))
    chunks = pa.concat_tables(decode_as_pickle(pandas_df))
    assert chunks.equals(
        pa.concat_tables(
            decoding._split_into_chunks(INLINE_FILE_FIELDS, unbatched_sheet, 2000)
        )
    )


def test_large_dataframe_is_not_fully_materialized_as_python_objects():
    pandas_df = pd.DataFrame(
        {"a": range(200_000), "at": datetime(2024, 3, 9)}, index=range(5, 200_005)
    )
    tracemalloc.start()
    try:
        row_count = sum(
            len(chunk["records"][0]) for chunk in decode_as_pickle(pandas_df)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert row_count == len(pandas_df) and peak_bytes < 20 << 20


def test_invalid_last_cell_in_large_dataframe_fails_entire_file():
    (chunk,) = decode_as_pickle(
        pd.DataFrame({"a": [*map(str, range(20_000)), "\ud800"]})
    )
    assert (chunk["status"][0].as_py(), chunk["row_count"][0].as_py()) == ("failed", 0)
