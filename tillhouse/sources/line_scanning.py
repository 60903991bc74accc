"""Stage large CSV files from a drop folder using Spark's native text reader.

Only the headers are read in Python. The first scan counts the records in each split and validates that every line is
a complete, well-formed record. The second parses lines into fields and assigns row indexes, so rows reach the table
without a shuffle or an intermediate copy. Files that fail validation, due to quoted line breaks or corruption, fall
back to the decoders.
"""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import BinaryIO

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillhouse.functions.literals import Sql, is_in, literal
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.runtime import materialize
from tillhouse.sources import formats
from tillhouse.sources.decoding import FILE_NAME, SUCCESS, ReadOptions
from tillhouse.sources.scanning import (
    HAS_SCANNABLE_NAME,
    decode_file_name,
    escape_scan_path,
)
from tillhouse.sources.sniffing import unquote
from tillhouse.sources.splitting import FileOpener, with_delimiters
from tillhouse.tables import Table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Error raised when a file's splits differ between the first and second scans.
SPLITS_CHANGED = "CSV_SPLITS_CHANGED"
_FILES_PER_SCAN = 1000
_MAX_HEADER_BYTES = 1 << 16
_SPLIT_COLUMNS = ("file_name", "file_block_start", "file_block_length")


def _read_csv_headers(file: BinaryIO, delimiter: str) -> Iterator[dict]:
    header = file.readline(_MAX_HEADER_BYTES)
    file.seek(0, io.SEEK_END)
    file.seek(max(file.tell() - 1, 0))
    # A carriage return at the end of the file is data, but the scan cannot distinguish it from a CRLF line ending.
    if not header.endswith(b"\n") or file.read(1) == b"\r":
        return
    try:
        yield {"headers": formats.decode_csv(header, delimiter).headers}
    except ValueError:
        return


def find_files_with_header(files: DataFrame, opener: FileOpener) -> DataFrame:
    """Return the CSV `files` whose first line is the header, each as a chunk with `delimiter` but no records."""
    delimiters_df = with_delimiters(files.filter(HAS_SCANNABLE_NAME), opener).select(
        "file_path", "delimiter"
    )
    headers_df = opener.map(
        delimiters_df, _read_csv_headers, "delimiter string, headers array<string>"
    ).filter("error IS NULL")
    return with_columns(headers_df, status=literal(SUCCESS), first_row="0L")


class LineScan:
    """A text scan over files that share a department, delimiter, headers and target table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        paths: Sequence[str],
        delimiter: str,
        headers: list[str],
        target: str,
    ):
        self.target = target
        self._delimiter = delimiter
        self._headers = headers
        raw_df = spark.read.text(
            [escape_scan_path(root, path) for path in paths], lineSep="\n"
        )
        line_expr = r"if(endswith(value, '\r'), string(substring(binary(value), 1, octet_length(value) - 1)), value)"
        non_empty_df = raw_df.filter(r"value NOT IN ('', '\r')")
        metadata_columns = (f"_metadata.{name}" for name in _SPLIT_COLUMNS)
        self._lines = project(
            non_empty_df,
            *metadata_columns,
            line=line_expr,
            slot="monotonically_increasing_id()",
        )
        self._splits = materialize(self._survey(department=paths[0].partition("/")[0]))

    def _survey(self, department: str) -> DataFrame:
        """Compute each split's line ID range and starting row index, and whether its file passes validation."""
        field_pattern = formats.csv_field_pattern(self._delimiter)
        delimiter_sql = literal(self._delimiter)
        num_columns = len(self._headers)
        record_pattern = literal(
            rf"\A{field_pattern}(?:[{self._delimiter}]{field_pattern}){{0,{num_columns - 1}}}+\z"
        )
        delimiter_count = (
            f"octet_length(line) - octet_length(replace(line, {delimiter_sql}))"
        )
        is_valid_record = f"is_valid_utf8(line) AND if(contains(line, '\"'), line RLIKE {record_pattern}, {delimiter_count} < {num_columns})"
        splits_df = aggregate(
            self._lines,
            *_SPLIT_COLUMNS,
            first="min(slot)",
            lines="count(*)",
            sound=f"bool_and({is_valid_record})",
        )
        return with_columns(
            splits_df,
            file_path=f"{literal(department + '/')} || {decode_file_name('file_name')}",
            is_regular="bool_and(sound) OVER (PARTITION BY file_name)",
            row_count="sum(lines) OVER (PARTITION BY file_name) - 1",
            position="sum(lines) OVER (PARTITION BY file_name ORDER BY file_block_start) - lines - 1",
        )

    def regular_files(self) -> DataFrame:
        """Return the `file_path` and `row_count` of each file that this scan can stage."""
        return self._splits.filter("is_regular AND file_block_start = 0").select(
            "file_path", "row_count"
        )

    def _fields(self) -> Sql:
        field_pattern = literal(
            f"[{self._delimiter}]({formats.csv_field_pattern(self._delimiter)})"
        )
        quote_aware_split = f"regexp_extract_all({literal(self._delimiter)} || line, {field_pattern}, 1)"
        return f"if(contains(line, '\"'), {quote_aware_split}, split(line, {literal(re.escape(self._delimiter))}))"

    def rows(self, files: DataFrame, table: Table, options: ReadOptions) -> DataFrame:
        """Return staging rows for the `files` that pass validation, using each file's `first_ord` and `ingested_at`.

        The broadcast is bounded: like Spark's own scan plan, it has one row per split of at most `_FILES_PER_SCAN` files.
        """
        splits_df = with_columns(
            self._splits.join(files, "file_path", "left"), _source_file=FILE_NAME
        )
        in_split_range = "slot - first BETWEEN 0 AND lines - 1"
        row_index = f"if({in_split_range}, position + slot - first, raise_error('{SPLITS_CHANGED}'))"
        indexed_df = with_columns(
            self._lines.join(broadcast(splits_df), list(_SPLIT_COLUMNS), "left"),
            row_index=row_index,
        )
        # A plain AND would let Spark optimise this to an inner join, so lines from unknown splits would skip the check.
        filtered_df = indexed_df.filter(
            "CASE WHEN row_index >= 0 THEN is_regular AND first_ord IS NOT NULL ELSE false END"
        )
        column_indexes = {
            name: self._headers.index(name)
            for name in table.text_columns
            if name in self._headers
        }
        raw_cells = {
            f"{name}_cell": f"get(fields, {index})"
            for name, index in column_indexes.items()
        }
        unquoted_cells = {
            name: f"if(startswith({cell}, '\"'), {unquote(cell)}, {cell})"
            for name, cell in raw_cells.items()
        }
        column_exprs = {
            name: "string(row_index)" if name == "raw_index" else "string(NULL)"
            for name in table.text_columns
        }
        column_exprs |= {
            name: f"if({is_in(f'{name}_cell', options.missing_markers)}, NULL, {name}_cell)"
            for name in column_indexes
        }
        parsed_df = with_columns(
            with_columns(filtered_df, fields=self._fields()), **unquoted_cells
        )
        return project(
            parsed_df,
            "_source_file",
            **column_exprs,
            _ord="first_ord + row_index",
            _ingested_at="ingested_at",
        )


def line_scans(root: str, files: DataFrame) -> list[LineScan]:
    """Build scans for the routed output of `find_files_with_header`.

    Paths are collected to the driver, as for any Spark scan.
    """
    routed_df = files.filter("target_table IS NOT NULL")
    groups_df = aggregate(
        routed_df,
        "delimiter",
        "headers",
        "target_table",
        paths="sort_array(collect_list(file_path))",
    )
    return [
        LineScan(files.sparkSession, root, path_batch, *group_key)
        for *group_key, paths in groups_df.collect()
        for path_batch in batched(paths, _FILES_PER_SCAN)
    ]
