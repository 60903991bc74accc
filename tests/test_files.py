"""Tests for reading, routing and staging files on Spark. Card numbers and corrupt files are synthetic test data."""

import pickle
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import sample_files
from tests.sample_files import make_csv_file, make_parquet_file, reference_read_file
from tests.support import make_df, collect_sorted_tuples
from tillhouse import DropFolder, ReadOptions, Store, stage_files, tables
from tillhouse.jobs.staging import inspect_files
from tillhouse.queries import files, setting, streams
from tillhouse.sources.decoding import read_cells
from tillhouse.sources.landing import ROW_INDEX
from tillhouse.sources.routing import route_files
from tillhouse.sources.sniffing import DELIMITERS, sniff_files

TRUST_PICKLES_OPTIONS = ReadOptions(trust_pickles=True, chunk_rows=2)
STAGING_TABLES_BY_NAME = {table.name: table for table in tables.STAGING_TABLES}


def make_files_df(spark, contents):
    return make_df(spark, file_path=list(contents), content=list(contents.values()))


def write_folder(folder, contents):
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


@pytest.fixture(scope="module")
def given_files(data_dir):
    return {
        row["file_path"]: row["content"]
        for row in pq.read_table(f"{data_dir}/source_files.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def plainly_read(given_files):
    return {
        path: reference_read_file(path, content)
        for path, content in given_files.items()
    }


@pytest.fixture(scope="module")
def targets(spark, data_dir):
    return dict(
        collect_sorted_tuples(
            files.route_source_files(spark, data_dir), "file_path", "target_table"
        )
    )


@pytest.fixture(scope="module")
def loaded(plainly_read, targets):
    """Map each loadable file to its target table, headers (normalized per department) and records."""

    def normalize_header(path, header):
        if path.startswith(("marketing", "operations")):
            header = re.sub("[-_ ]+", "_", header.strip().lower())
        return (
            "raw_index"
            if path.startswith("marketing") and re.match("unnamed:|$", header)
            else header
        )

    return {
        path: (
            STAGING_TABLES_BY_NAME[table],
            [normalize_header(path, header) for header in plainly_read[path][0]],
            plainly_read[path][1],
        )
        for path, table in targets.items()
        if table and not isinstance(plainly_read[path], str)
    }


@pytest.mark.parametrize(
    "readers, endings",
    [
        ([files.read_csv_files], "csv"),
        ([files.read_json_rows, files.read_json_columns], "json"),
        ([files.read_parquet_files], "parquet"),
        ([files.read_excel_files], "xlsx"),
        ([files.read_html_tables], ("html", "htm")),
        ([files.read_pickle_files], ("pickle", "pkl")),
    ],
)
def test_cells_match_reference_readers(spark, data_dir, plainly_read, readers, endings):
    sheets = {
        path: sheet
        for path, sheet in plainly_read.items()
        if path.lower().endswith(endings)
    }
    expected = Counter(
        (path, row_index, header, value)
        for path, sheet in sheets.items()
        if not isinstance(sheet, str)
        for row_index, record in enumerate(sheet[1])
        for header, value in zip(sheet[0], record)
    )
    cells_per_reader = (
        collect_sorted_tuples(
            reader(spark, data_dir), "file_path", "row_index", "header", "value"
        )
        for reader in readers
    )
    actual = Counter(cell for cells in cells_per_reader for cell in cells)
    assert actual and not actual - expected
    # For a missing JSON key, the reference reader returns null while the production reader emits no cell.
    assert all(endings == "json" and value is None for *_, value in expected - actual)


def test_delimiters_match_reference_reader(spark, data_dir, given_files):
    actual = {
        path: DELIMITERS[name]
        for path, name, _ in files.sniff_csv_files(spark, data_dir).collect()
    }
    csv_files = {
        path: content
        for path, content in given_files.items()
        if path.lower().endswith(".csv")
    }
    assert actual == {
        path: sample_files.reference_detect_delimiter(content)
        for path, content in csv_files.items()
    }


def test_load_summary_in_batch_and_streaming_modes(
    spark, data_dir, plainly_read, targets, loaded
):
    def get_expected_outcome(path):
        if path in loaded:
            return "success", len(loaded[path][2])
        return "failed" if plainly_read[path] == "failed" else "skipped", 0

    expected = [
        (path, table, *get_expected_outcome(path)) for path, table in targets.items()
    ]
    assert collect_sorted_tuples(files.file_load_summary(spark, data_dir)) == expected
    groups = {}
    for path, table, status, row_count in expected:
        groups.setdefault((path.split("/")[0], table, status), []).append(row_count)
    stream_summary = set(
        collect_sorted_tuples(streams.stream_file_staging(spark, data_dir))
    )
    assert stream_summary == {
        (*group_key, len(row_counts), sum(row_counts))
        for group_key, row_counts in groups.items()
    }


@pytest.mark.parametrize(
    "department", ["business", "customer", "enterprise", "marketing", "operations"]
)
def test_staged_rows_match_reference_readers(spark, data_dir, loaded, department):
    staged_df = getattr(files, f"stage_{department}_files")(spark, data_dir)
    expected = Counter()
    for path, (table, headers, records) in loaded.items():
        for row_index, record in enumerate(
            records if path.startswith(department) else []
        ):
            row = {
                "target_table": table.name,
                "file_path": path,
                "row_index": row_index,
                "raw_index": str(row_index),
            }
            row |= {
                name: record[headers.index(name)]
                for name in table.columns
                if name in headers
            }
            expected[tuple(map(row.get, staged_df.columns))] += 1
    assert Counter(collect_sorted_tuples(staged_df)) == expected


def test_schema_drift(spark, data_dir, loaded):
    expected = {
        (path, table.name, column, "extra" if column in headers else "missing")
        for path, (table, headers, records) in loaded.items()
        for column in set(headers) ^ set(table.business_columns)
        if records and column != "raw_index"
    }
    assert collect_sorted_tuples(files.schema_drift_report(spark, data_dir)) == sorted(
        expected
    )


def test_routing(spark):
    cases = {
        "business/README": (b"", "biz_products_raw"),
        "customer/user_credit_card.txt": (b"", "cust_credit_cards_raw"),
        "customer/user_job.csv": (b"Issuing_Bank\n", "cust_credit_cards_raw"),
        "customer/USER_JOB.json": (b"{", "cust_user_jobs_raw"),
        "customer/a.csv": (b"job_title,job_level,user_id\n", "cust_user_jobs_raw"),
        "customer/b.csv": (b"job_title,user_id\n", "cust_user_profiles_raw"),
        "customer/c.csv": (b"user_id\n1,2\n", None),
        "enterprise/merchant_staff.csv": (b"", "ent_merchants_raw"),
        "enterprise/order_merchant_staff.csv": (b"", "ent_staff_raw"),
        "enterprise/Order Merchant.csv": (b"", "ent_order_merchants_raw"),
        "marketing/transactional_campaign_data.csv": (
            b"",
            "mkt_campaign_transactions_raw",
        ),
        "operations/_order_data.csv": (b"", "ops_orders_raw"),
    }
    ignored_paths = [
        "operations/.order_data.csv",
        "operations/old/order_data.csv",
        "finance/order_data.csv",
        "business",
    ]
    contents = {path: content for path, (content, _) in cases.items()} | dict.fromkeys(
        ignored_paths, b""
    )
    routed_df = route_files(make_files_df(spark, contents))
    assert dict(collect_sorted_tuples(routed_df, "file_path", "target_table")) == {
        path: table for path, (_, table) in cases.items()
    }


def test_sniffing(spark):
    cases = {
        b"": ("comma", []),
        b"\xef\xbb\xbf\r\n\n; Delay in--Days ;Unnamed: 3\r\n1,2,3,4": (
            "semicolon",
            ["raw_index", "delay_in_days", "raw_index"],
        ),
        b'"a,b,""c"""|d|': ("pipe", ['a,b,"c"', "d", "raw_index"]),
        b"a;b\tc": ("tab", ["a;b", "c"]),
        b"caf\xe9": ("comma", ["caf\N{REPLACEMENT CHARACTER}"]),
    }
    sniffed_df = sniff_files(
        make_files_df(
            spark, {f"{index}.csv": content for index, content in enumerate(cases)}
        )
    )
    assert [row[1:] for row in collect_sorted_tuples(sniffed_df)] == list(
        cases.values()
    )


def test_all_formats_round_trip(spark, store, tmp_path):
    headers = ["Delay in Days", "extra", "order_id"]
    rows = [[f'{n}, "late" <&>', None, f"00{n}é😀"] for n in range(12)] + [
        [None, None, "same"]
    ] * 2
    writers = {
        "a.csv": make_csv_file,
        "b.JSON": sample_files.make_json_rows_file,
        "c.json": sample_files.make_json_columns_file,
        "d 100%.parquet": make_parquet_file,
        "e.pkl": sample_files.make_pickle_file,
        "f.htm": sample_files.make_html_file,
        "g.xlsx": sample_files.make_excel_file,
    }
    contents = {
        f"operations/_order_delays_{name}": writer(headers, rows)
        for name, writer in writers.items()
    }
    corrupt_files = {
        "operations/order_delays_cut.parquet": make_parquet_file(headers, rows)[:-9],
        "operations/order_data.csv": b"",
    }
    folder = write_folder(
        tmp_path / "drop here", contents | corrupt_files | {"business/old.xls": b"?"}
    )

    stage_files(store, folder, options=TRUST_PICKLES_OPTIONS)

    staged_rows = collect_sorted_tuples(
        store.read(tables.RAW_DELAYS),
        "_ord",
        "_ingested_at",
        "raw_index",
        "delay_in_days",
        "order_id",
    )
    # A pickled DataFrame's `raw_index` comes from its index, and this one has no explicit index.
    expected = [
        (None if "pkl" in name else str(n), row[0], row[2])
        for name in writers
        for n, row in enumerate(rows)
    ]
    assert [row[2:] for row in staged_rows] == expected
    ingestion_times = [row[1] for row in staged_rows]
    assert ingestion_times == sorted(ingestion_times) and len(
        set(ingestion_times)
    ) == len(writers)
    outcomes = Counter(
        collect_sorted_tuples(
            store.read(tables.FILE_LOADS), "status", "error IS NOT NULL"
        )
    )
    assert outcomes == {
        ("success", False): len(writers),
        ("failed", True): 2,
        ("skipped", True): 1,
    }


def test_split_and_unsplit_files_stage_identically(spark, store, tmp_path):
    rng = random.Random(3)
    headers = ["order_id", "product_name", "product_id"]
    rows = [
        [f"O{n}", "".join(rng.choices('ab;"\n\n\r é', k=rng.choice([3, 9, 400]))), "P1"]
        for n in range(150)
    ]
    quoted_csv = make_csv_file(headers, rows, delimiter=";")
    variants = {
        "quoted.csv": "\N{BOM}\n".encode()
        + make_csv_file(headers, rows, delimiter=";", quoting=1),
        "stray_quotes.csv": b"order_id,product_name\n"
        + b'O1,12" pan\nO2,"a\nb"c"\n\n' * 70
        + b"O3,last",
        "unclosed.csv": quoted_csv + b'O9;"never',
        "too_wide.csv": quoted_csv + b"1;2;3;4\n" + quoted_csv,
        "header_only.csv": b"order_id\n" + b"\n" * 900,
        "late_header.csv": b"\n" * 900 + b"order_id\n" + b"\n" * 900 + b"O1\n",
        "blank.csv": b"\n" * 900,
        "groups.parquet": make_parquet_file(headers, rows, row_group_size=16),
        "no_rows.parquet": make_parquet_file(headers, []),
        "cut.parquet": make_parquet_file(headers, rows)[:-1],
    }
    contents = {
        f"operations/line_item_data_products_{name}": content
        for name, content in variants.items()
    }
    folder = DropFolder(spark, write_folder(tmp_path / "drop", contents), 250)
    unsplit_store = Store(spark, tmp_path / "whole")

    stage_files(store, folder, ["operations"], TRUST_PICKLES_OPTIONS)
    inspect_files(store, folder)
    stage_files(unsplit_store, make_files_df(spark, contents), ["operations"])

    assert folder.fetch(folder.list()).count() > 100
    staged_rows = [
        collect_sorted_tuples(
            target_store.read(tables.RAW_LINE_PRODUCTS).drop("_ingested_at")
        )
        for target_store in (store, unsplit_store)
    ]
    assert (
        len(staged_rows[0]) == 150 + 141 + 1 + 150 and staged_rows[0] == staged_rows[1]
    )
    summary_dfs = (
        store.read(tables.FILE_LOADS),
        store.read(tables.FILE_CHECKS),
        unsplit_store.read(tables.FILE_LOADS),
    )
    assert (
        len(
            {
                tuple(
                    collect_sorted_tuples(
                        summary_df, "file_path", "status", "staged_rows"
                    )
                )
                for summary_df in summary_dfs
            }
        )
        == 1
    )


def test_edge_case_json_files_do_not_affect_other_files(spark):
    contents = {
        "members.json": b'[{"a": null}, {}, {"b": "NA"}]',
        "lone.json": b'{"a": [1], "b": 2}',
        "no_rows.json": b"[]",
        "no_columns.json": b"{}",
        "half_a_character.json": b'[{"a": "\\ud800"}]',
        "bottomless.json": b"[" * 100_000,
    }
    assert collect_sorted_tuples(
        read_cells(make_files_df(spark, contents), "json", TRUST_PICKLES_OPTIONS).drop(
            "layout", "column_index"
        )
    ) == [
        ("lone.json", 0, "a", "[1]"),
        ("lone.json", 0, "b", "2"),
        ("members.json", 0, "a", None),
        ("members.json", 2, "b", "NA"),
    ]


def test_restaging_one_department_preserves_other_departments(spark, store):
    first_batch = {
        "business/p.csv": b"price,product_id,price\n1,P1,2\n",
        "enterprise/staff.csv": b"staff_id\nS1\n",
    }
    stage_files(store, make_files_df(spark, first_batch), ["business", "enterprise"])
    second_batch = {"enterprise/staff2.csv": b"raw_index,staff_id,Name\n41,NA,x\n"}
    stage_files(
        store,
        make_files_df(spark, second_batch),
        ["enterprise"],
        ReadOptions(missing_markers=()),
    )
    assert collect_sorted_tuples(
        store.read(tables.RAW_PRODUCTS), "product_id", "price"
    ) == [("P1", "1")]
    assert collect_sorted_tuples(
        store.read(tables.RAW_STAFF), ROW_INDEX, "raw_index", "staff_id", "name"
    ) == [(0, "41", "NA", None)]
    assert collect_sorted_tuples(store.read(tables.FILE_LOADS), "file_path") == [
        ("business/p.csv",),
        ("enterprise/staff2.csv",),
    ]


class _MaliciousPickle:
    def __init__(self, path):
        self.path = path

    def __reduce__(self):
        return Path.touch, (self.path,)


def test_untrusted_pickle_is_never_deserialized(spark, store, tmp_path):
    malicious_df = make_files_df(
        spark,
        {
            "customer/user_credit_card.pkl": pickle.dumps(
                _MaliciousPickle(tmp_path / "sprung")
            )
        },
    )
    with pytest.raises(PermissionError):
        read_cells(malicious_df, "pickle")
    inspect_files(store, malicious_df)
    assert collect_sorted_tuples(
        store.read(tables.FILE_CHECKS), "status", "error LIKE '%trusted%'"
    ) == [("failed", True)]
    assert not (tmp_path / "sprung").exists()


def test_builtin_queries_read_pickles_only_when_trusted(spark, data_dir, monkeypatch):
    monkeypatch.setattr(setting, "_read_options", ReadOptions())
    with pytest.raises(PermissionError):
        files.read_pickle_files(spark, data_dir)
    setting.trust_pickles()
    assert files.read_pickle_files(spark, data_dir).columns
