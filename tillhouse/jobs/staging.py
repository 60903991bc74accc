"""Load department files into the staging tables."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tillhouse.functions.literals import is_in, literal
from tillhouse.operators.joins import build_key_filter, union_by_name
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.operators.ranges import KeyRanges
from tillhouse.runtime import materialize, map_concurrently, scratch_scope, utc_now
from tillhouse.sources.decoding import (
    FILE_NAME,
    ReadOptions,
    decode_files,
    repartition_for_decoding,
)
from tillhouse.sources.folder import DropFolder
from tillhouse.sources.landing import (
    ORDS_PER_FILE,
    ROW_INDEX,
    filter_by_target_table,
    route_chunks,
    get_file_lineage,
    assign_file_numbers,
    build_staging_rows,
    summarize_files,
)
from tillhouse.sources.line_scanning import SPLITS_CHANGED, line_scans
from tillhouse.sources.routing import DEPARTMENTS, discover_files, get_staging_tables
from tillhouse.sources.scanning import scan_staging_rows
from tillhouse.sources.splitting import rejoin_parts
from tillhouse.store import LoadReport, Store
from tillhouse.tables import FILE_CHECKS, FILE_LOADS, STAGING_TABLES, Table

log = logging.getLogger(__name__)

# A drop folder, its path, or a DataFrame with `file_path` and `content` columns.
Files = DropFolder | str | DataFrame


class _FileSelection:
    """The input files selected by path with `select_files`. Other files in the folder are never opened.

    A folder's large Parquet files and large regular CSV files are read with Spark scans. All others are decoded once.
    """

    def __init__(
        self,
        store: Store,
        files: Files,
        select_files: Callable[[DataFrame], DataFrame],
        options: ReadOptions,
        wary: bool,
    ):
        self._options, self._spark = options, store.spark
        self._scanned = None
        self._regular = None
        self._line_scans = []
        if isinstance(files, DataFrame):
            self._contents = select_files(repartition_for_decoding(files))
            return
        folder = (
            files if isinstance(files, DropFolder) else DropFolder(store.spark, files)
        )
        self._root = folder.root
        listing_df = select_files(folder.list())
        if (scannable_df := folder.scannable(listing_df, read_pages=wary)) is not None:
            self._scanned = route_chunks(scannable_df)
            listing_df = listing_df.join(scannable_df, "file_path", "left_anti")
        if not wary and (headers_df := folder.headed(listing_df)) is not None:
            self._line_scans = line_scans(folder.root, route_chunks(headers_df))
        if self._line_scans:
            regular_files_df = union_by_name(
                scan.regular_files() for scan in self._line_scans
            )
            self._regular = route_chunks(headers_df).join(regular_files_df, "file_path")
            listing_df = listing_df.join(regular_files_df, "file_path", "left_anti")
        self._contents = folder.fetch(listing_df)

    def summary(self, *, records: bool) -> DataFrame:
        """Decode the files and return each file's status. Set `records` to retain the decoded records for staging."""
        chunks_df = route_chunks(
            decode_files(self._contents, self._options, records=records)
        )
        self._decoded = materialize(chunks_df, "target_table", spark=self._spark)
        if "part_no" in self._contents.columns:
            self._decoded = rejoin_parts(self._decoded)
        source_dfs = self._decoded, self._scanned, self._regular
        return union_by_name(summarize_files(df) for df in source_dfs if df is not None)

    def numbered(self, first_file_no: int, at: datetime | None) -> DataFrame:
        """Return the summary with file numbers and unique ingestion timestamps, both increasing in path order."""
        loads_df = assign_file_numbers(self.summary(records=True), first_file_no)
        return with_columns(
            loads_df,
            ingested_at=f"timestampadd(MICROSECOND, file_no, {literal(at or utc_now())})",
        )

    def rows(self, loads_df: DataFrame, table: Table) -> DataFrame:
        """Return the staging rows for `table` from the files in `loads_df`, a subset of the output of `numbered`."""
        staging_dfs = [
            build_staging_rows(self._decoded, loads_df, table, self._options)
        ]
        scans = (scan for scan in self._line_scans if scan.target == table.name)
        staging_dfs += [
            scan.rows(get_file_lineage(loads_df), table, self._options)
            for scan in scans
        ]
        if self._scanned is not None:
            staging_dfs += scan_staging_rows(
                self._root,
                filter_by_target_table(self._scanned, table).join(
                    get_file_lineage(loads_df), "file_path"
                ),
                table,
            )
        return union_by_name(staging_dfs)


def _again_if_a_scan_fails(
    run_staging: Callable[[bool], list[LoadReport]],
) -> list[LoadReport]:
    """Call `run_staging`, retrying once with full file validation if a scan fails.

    The first attempt validates only the footers of scanned files. The retry reads them in full up front and sends
    all CSV files to the decoders, which do not depend on a scan's input splits.
    """
    try:
        return run_staging(False)
    except (PySparkException, Py4JJavaError) as error:
        if not re.search(
            f"FAILED_READ_FILE|INVALID_UTF8_STRING|PATH_NOT_FOUND|{SPLITS_CHANGED}",
            str(error),
        ):
            raise
    log.warning(
        "a file could not be scanned; staging again with every file checked first"
    )
    return run_staging(True)


@scratch_scope()
def inspect_files(
    store: Store, files: Files, options: ReadOptions = ReadOptions()
) -> LoadReport:
    """Do a dry run of staging, recording each file's status and any error in `file_checks`."""
    return store.replace(
        FILE_CHECKS,
        _FileSelection(store, files, discover_files, options, wary=True).summary(
            records=False
        ),
    )


@scratch_scope()
def stage_files(
    store: Store,
    files: Files,
    departments: Sequence[str] = DEPARTMENTS,
    options: ReadOptions = ReadOptions(),
    at: datetime | None = None,
) -> list[LoadReport]:
    """Overwrite the departments' staging tables with the rows from their files.

    Each file's status is recorded in `file_loads`. Corrupt, missing or inaccessible files are skipped without
    failing the job.
    """
    other_loads_df = store.read(FILE_LOADS).filter(
        f"NOT {is_in('department', departments)}"
    )
    last_file_no = (
        0
        if store.is_empty(FILE_LOADS)
        else other_loads_df.agg({"file_no": "max"}).first()[0] or 0
    )

    def run_staging(wary: bool) -> list[LoadReport]:
        selection = _FileSelection(
            store,
            files,
            lambda listing_df: discover_files(listing_df, departments),
            options,
            wary,
        )
        loads_df = selection.numbered(last_file_no + 1, at)
        target_tables = get_staging_tables(*departments)
        reports = map_concurrently(
            store.spark,
            lambda table: store.replace(table, selection.rows(loads_df, table)),
            target_tables,
        )
        return [
            *reports,
            store.replace(FILE_LOADS, other_loads_df.unionByName(loads_df)),
        ]

    return _again_if_a_scan_fails(run_staging)


def _last_file_no(store: Store) -> int:
    """Return the highest file number in `file_loads` or the staging tables, including uncommitted files."""
    max_staged_file_nos = (
        store.highest(table, "_ord") // ORDS_PER_FILE for table in STAGING_TABLES
    )
    return max(store.last_serial(FILE_LOADS), *max_staged_file_nos)


def _exclude_uncommitted_files(store: Store, loads_df: DataFrame) -> DataFrame:
    """Filter out files whose rows are already in staging but were never committed to `file_loads`."""
    first_ord = (store.last_serial(FILE_LOADS) + 1) * ORDS_PER_FILE
    uncommitted_dfs = [
        project(
            store.read(table).filter(f"_ord >= {first_ord}"),
            file_path=f"'{department}/' || _source_file",
        )
        for department in DEPARTMENTS
        for table in get_staging_tables(department)
        if store.highest(table, "_ord") >= first_ord
    ]
    return (
        loads_df.join(
            materialize(union_by_name(uncommitted_dfs).distinct()),
            "file_path",
            "left_anti",
        )
        if uncommitted_dfs
        else loads_df
    )


@scratch_scope()
def stage_new_files(
    store: Store,
    files: Files,
    options: ReadOptions = ReadOptions(),
    at: datetime | None = None,
) -> list[LoadReport]:
    """Append the files not yet recorded in `file_loads`, so that each is staged exactly once.

    `file_loads` is written last, so rows beyond its last file number come from a run that failed before
    committing. Those files are recorded without being staged again.
    """

    def run_staging(wary: bool) -> list[LoadReport]:
        selection = _FileSelection(
            store,
            files,
            lambda listing_df: store.absent(FILE_LOADS, discover_files(listing_df)),
            options,
            wary,
        )
        loads_df = selection.numbered(_last_file_no(store) + 1, at)
        file_count, table_names = loads_df.selectExpr(
            "count(*)", "collect_set(if(staged_rows > 0, target_table, NULL))"
        ).first()
        unstaged_df = _exclude_uncommitted_files(store, loads_df)
        target_tables = [table for table in STAGING_TABLES if table.name in table_names]
        reports = map_concurrently(
            store.spark,
            lambda table: store.append(table, selection.rows(unstaged_df, table)),
            target_tables,
        )
        return [*reports, store.append(FILE_LOADS, loads_df)] if file_count else []

    return _again_if_a_scan_fails(run_staging)


def _file_checksums(rows: DataFrame, table: Table) -> DataFrame:
    """Return the name, row count and content checksum of each staged file."""
    row_json = f"to_json(struct({ROW_INDEX}, {', '.join(table.text_columns)}))"
    numbered_df = with_columns(rows, file_no=f"_ord DIV {ORDS_PER_FILE}")
    checksums_df = aggregate(
        numbered_df,
        "file_no",
        "_source_file",
        size="count(*)",
        checksum=f"bit_xor(xxhash64({row_json}))",
    )
    return checksums_df.drop("file_no")


@scratch_scope()
def add_to_staging(store: Store, source_store: Store) -> LoadReport:
    """Append the rows staged in `source_store` after those already staged in `store`.

    A file is skipped if `store` has the same rows under the same file name. This makes replays idempotent, while a
    daily export that reuses its file name is still appended each day.
    """
    file_no_offset = _last_file_no(store)

    def append_new_files(table: Table) -> DataFrame:
        rows = source_store.read(table)
        incoming_checksums_df = materialize(_file_checksums(rows, table))
        candidates_df = store.read(
            table, _source_file=KeyRanges.of(incoming_checksums_df, "_source_file")
        )
        existing_checksums_df = _file_checksums(
            build_key_filter(incoming_checksums_df, "_source_file")(candidates_df),
            table,
        )
        new_files_df = materialize(
            incoming_checksums_df.join(
                existing_checksums_df, incoming_checksums_df.columns, "left_anti"
            ).select("_source_file")
        )
        store.append(
            table,
            with_columns(
                rows.join(new_files_df, "_source_file", "left_semi"),
                _ord=f"_ord + {file_no_offset * ORDS_PER_FILE}",
            ),
        )
        return with_columns(new_files_df, target_table=literal(table.name))

    appended_file_dfs = map_concurrently(
        store.spark,
        append_new_files,
        (table for table in STAGING_TABLES if not source_store.is_empty(table)),
    )
    loads_df = with_columns(
        source_store.read(FILE_LOADS),
        file_no=f"file_no + {file_no_offset}",
        _source_file=FILE_NAME,
    )
    unrecorded_df = loads_df.join(
        store.read(FILE_LOADS), ["file_path", "status", "staged_rows"], "left_anti"
    )
    appended_load_dfs = (
        [
            loads_df.join(
                union_by_name(appended_file_dfs),
                ["target_table", "_source_file"],
                "left_semi",
            )
        ]
        if appended_file_dfs
        else []
    )
    return store.append(
        FILE_LOADS, union_by_name([unrecorded_df, *appended_load_dfs]).distinct()
    )
