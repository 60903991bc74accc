"""Build load summaries and staging rows with lineage from decoded chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.literals import Sql, case_when
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.projection import with_columns, project
from tillhouse.sources.decoding import (
    FILE_NAME,
    SKIPPED,
    SUCCESS,
    ReadOptions,
    cell_value,
    explode_records,
)
from tillhouse.sources.routing import headers_for_matching, with_targets
from tillhouse.tables import STAGING_TABLES, Table

# A staged row's `_ord` is its file number * ORDS_PER_FILE + its row index in the file. A file with more rows than
# this reserves several consecutive file numbers and is recorded under the last one.
ORDS_PER_FILE = 2**32
ROW_INDEX = f"_ord % {ORDS_PER_FILE}"


def route_chunks(chunks_df: DataFrame) -> DataFrame:
    """Route chunks to target tables and normalize headers. Readable files with no target are marked as skipped."""
    is_unroutable = f"status = '{SUCCESS}' AND target_table IS NULL"
    return with_columns(
        with_targets(chunks_df),
        headers=headers_for_matching(),
        error=f"if({is_unroutable}, 'no route matches the file', error)",
        status=f"if({is_unroutable}, '{SKIPPED}', status)",
    )


def summarize_files(routed_df: DataFrame) -> DataFrame:
    """Return one row per file with its target table, status, row count, and missing or extra columns."""
    schema_cases = (
        (f"target_table = '{table.name}'", " ".join(table.business_columns))
        for table in STAGING_TABLES
    )
    files_df = with_columns(
        routed_df.where("first_row = 0"),
        staged_rows=f"if(status = '{SUCCESS}', row_count, 0)",
        expected=f"split({case_when(schema_cases)}, ' ')",
        found="if(staged_rows > 0, array_remove(headers, 'raw_index'), NULL)",
    )
    return project(
        files_df,
        *(
            "file_path",
            "department",
            "extension",
            "target_table",
            "status",
            "staged_rows",
            "error",
        ),
        missing_columns="array_except(expected, found)",
        extra_columns="array_except(found, expected)",
    )


def detect_schema_drift(summary_df: DataFrame) -> DataFrame:
    """Return one row for each `missing` or `extra` column in each loaded file."""
    issues_expr = "explode(map('missing', missing_columns, 'extra', extra_columns)) AS (issue, names)"
    issues_df = project(summary_df, "file_path", "target_table", issues_expr)
    return project(
        issues_df, "file_path", "target_table", "explode(names) AS column_name", "issue"
    )


def _file_numbers_needed() -> Sql:
    return f"greatest(1, ceil(staged_rows / {ORDS_PER_FILE}))"


def assign_file_numbers(summary_df: DataFrame, first_file_no: int) -> DataFrame:
    """Assign `file_no` in path order, reserving enough numbers to give every row a unique `_ord`."""
    exploded_df = with_columns(
        summary_df, claim=f"explode(sequence(1L, {_file_numbers_needed()}))"
    )
    numbered_df = number_rows(
        exploded_df, "file_no", ["file_path", "claim"], start=first_file_no
    )
    return numbered_df.where(f"claim = {_file_numbers_needed()}").drop("claim")


def filter_by_target_table(df: DataFrame, table: Table) -> DataFrame:
    """Filter routed chunks or file summaries to those that decoded successfully and target `table`."""
    return df.where(f"target_table = '{table.name}' AND status = '{SUCCESS}'")


def get_file_lineage(loads_df: DataFrame) -> DataFrame:
    """Return the lineage columns of each numbered file: its path, ingestion time and first `_ord`."""
    return project(
        loads_df,
        "file_path",
        "ingested_at",
        first_ord=f"(file_no + 1 - {_file_numbers_needed()}) * {ORDS_PER_FILE}",
    )


def build_staging_rows(
    routed_df: DataFrame, loads_df: DataFrame, table: Table, options: ReadOptions
) -> DataFrame:
    """Build a staging table's rows from routed chunks. `loads_df` provides each file's `file_no` and `ingested_at`.

    Headers are matched to columns once per chunk rather than per row. If a header is duplicated, the leftmost is
    used. A missing `raw_index` column defaults to the row's position in the file, except for pandas DataFrames
    from the operations department, which use their own index.
    """
    lineage_df = with_columns(
        get_file_lineage(filter_by_target_table(loads_df, table)),
        _source_file=FILE_NAME,
    )
    index_exprs = {
        f"{name}_at": f"int(array_position(headers, '{name}')) - 1"
        for name in table.text_columns
    }
    value_exprs = {
        name: cell_value(f"{name}_at", options) for name in table.text_columns
    }
    if "raw_index" in value_exprs:
        value_exprs["raw_index"] = f"""
            CASE WHEN raw_index_at >= 0 THEN {value_exprs["raw_index"]}
                 WHEN layout = 'frame' AND department = 'operations' THEN get(record, size(headers))
                 ELSE string(row_index) END"""
    return project(
        explode_records(
            with_columns(
                filter_by_target_table(routed_df, table).join(lineage_df, "file_path"),
                **index_exprs,
            )
        ),
        _ord="first_ord + row_index",
        **value_exprs,
        _ingested_at="ingested_at",
        _source_file="_source_file",
    )
