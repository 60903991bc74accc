"""Decode a DataFrame of files into chunks of text records, in parallel across files.

A *chunk* is a row holding a bounded batch of a file's records, along with the file's headers and status.
Every file produces at least one chunk, with `first_row` 0, so failures are reported as ordinary rows.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.functions.literals import Sql, case_when, is_in
from tillhouse.operators.projection import with_columns, project
from tillhouse.sources import formats
from tillhouse.sources.opening import (
    RESOURCE_ERRORS,
    format_error,
    iter_rows,
    open_file,
)
from tillhouse.sources.sniffing import detect_delimiter, extract_header_line

# Serialize the decoders with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(formats)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUCCESS = "success"
SKIPPED = "skipped"
FAILED = "failed"

# SQL expressions for the base name of `file_path` and its lowercase extension, if any.
FILE_NAME = "substring_index(file_path, '/', -1)"
EXTENSION = r"lower(regexp_extract(file_path, r'\.([^./]*+)\z', 1))"

EXTENSIONS = {
    "csv": ("csv",),
    "json": ("json",),
    "parquet": ("parquet",),
    "excel": ("xlsx",),
    "html": ("html", "htm"),
    "pickle": ("pickle", "pkl"),
}

# Strings treated as null in formats that have no native null value.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")
_UNTYPED_LAYOUTS = ("csv", "excel", "html")

_CHUNK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "part_no": pa.int64(),
        "status": pa.string(),
        "error": pa.string(),
        "layout": pa.string(),
        "headers": pa.list_(pa.string()),
        "row_count": pa.int64(),
        "first_row": pa.int64(),
        "records": pa.list_(pa.list_(pa.string())),
        "members": pa.list_(pa.list_(pa.int32())),
    }
)
_BATCH_BYTES = 8 << 20
# Each buffered chunk has many kilobytes of overhead regardless of its record count, so cap the chunk count too.
_BATCH_CHUNKS = 256
_LARGE_PICKLE_BYTES = 1 << 16
_FOLDER_COLUMN_DEFAULTS = {
    "part_no": "0L",
    "error": "string(NULL)",
    "folder": "string(NULL)",
}


@dataclass(frozen=True)
class ReadOptions:
    """File decoding options. Pickles are only read if `trust_pickles` is set, because unpickling can execute code."""

    trust_pickles: bool = False
    missing_markers: tuple[str, ...] = NULL_MARKERS
    chunk_rows: int = 2000


def _decode(
    file_format: str, content: bytes, delimiter: str | None, trusted: bool
) -> formats.Sheet | None:
    if file_format == "pickle" and not trusted:
        raise PermissionError("pickles are only read when declared trusted")
    decoders = {
        "csv": partial(formats.decode_csv, delimiter=delimiter),
        "json": formats.decode_json,
        "excel": formats.decode_excel,
        "html": formats.decode_html,
        "pickle": formats.decode_pickle,
    }
    return decoders[file_format](content)


def _build_empty_chunk(file: dict, status: str, error: str) -> pa.Table:
    chunk = {
        **file,
        "status": status,
        "error": error,
        "headers": [],
        "row_count": 0,
        "first_row": 0,
    }
    return pa.Table.from_pylist([chunk], _CHUNK_SCHEMA)


def _to_single_list_array(
    values: Sequence | pa.Array, value_type: pa.DataType
) -> pa.ListArray:
    # Copy Arrow slices first; otherwise the parent array's full buffers would be retained and cast.
    values = (
        pa.concat_arrays([values]).cast(value_type)
        if isinstance(values, pa.Array)
        else pa.array(values, value_type)
    )
    return pa.ListArray.from_arrays([0, len(values)], values)


def _split_into_chunks(
    file: dict,
    sheet: formats.Sheet,
    chunk_rows: int,
    row_offset: int = 0,
    total_rows: int | None = None,
) -> list[pa.Table]:
    """Split a sheet into chunks of at most `chunk_rows` records.

    If the sheet is only part of a file, `row_offset` is its starting row and `total_rows` is the file's row count.
    """
    records, chunks = sheet.records, []
    if sheet.labels is not None:
        records = [[*record, label] for record, label in zip(records, sheet.labels)]
    file_metadata = {
        **file,
        "status": SUCCESS,
        "layout": sheet.layout,
        "headers": sheet.headers,
    }
    for start in range(0, max(len(records), 1), chunk_rows):
        chunk_metadata = {
            "row_count": total_rows or len(records),
            "first_row": row_offset + start,
        }
        chunk = pa.Table.from_pylist([file_metadata | chunk_metadata], _CHUNK_SCHEMA)
        for name, values in {"records": records, "members": sheet.members}.items():
            if values is not None:
                column = _to_single_list_array(
                    values[start : start + chunk_rows],
                    _CHUNK_SCHEMA.field(name).type.value_type,
                )
                chunk = chunk.set_column(
                    _CHUNK_SCHEMA.get_field_index(name), name, column
                )
        chunks.append(chunk)
    return chunks


def _open_source(file: dict) -> BinaryIO | pa.NativeFile:
    if file["folder"] is None:
        return pa.BufferReader(file["content"])
    filesystem, base_path = FileSystem.from_uri(file["folder"])
    return open_file(filesystem, f"{base_path}/{file['file_path']}")


def _read_content(file: dict) -> bytes:
    if file["folder"] is None:
        return file["content"]
    with _open_source(file) as source:
        return source.read()


def _read_parquet_sheets(file: dict) -> Iterator[formats.Sheet]:
    with _open_source(file) as source:
        yield from formats.iter_parquet_sheets(source)


def _validate_and_stream_chunks(
    file: dict, read_sheets: Callable[[], Iterator[formats.Sheet]], chunk_rows: int
) -> Iterable[pa.Table]:
    """Validate a file by reading it fully, then return its chunks. Multi-sheet files are streamed in a second pass."""

    def stream_chunks() -> Iterator[pa.Table]:
        row_offset = 0
        for sheet in read_sheets():
            yield from _split_into_chunks(
                file, sheet, chunk_rows, row_offset, total_rows
            )
            row_offset += len(sheet.records)

    sheets = read_sheets()
    first_sheet = next(sheets)
    total_rows = len(first_sheet.records) + sum(len(sheet.records) for sheet in sheets)
    return (
        _split_into_chunks(file, first_sheet, chunk_rows)
        if total_rows == len(first_sheet.records)
        else stream_chunks()
    )


def _decode_file(file: dict, trusted: bool, chunk_rows: int) -> Iterable[pa.Table]:
    if file["format"] is None:
        return [_build_empty_chunk(file, SKIPPED, "the file type is not supported")]
    if file["error"] is not None:
        return [_build_empty_chunk(file, FAILED, file["error"])]
    try:
        if file["format"] == "parquet":
            return _validate_and_stream_chunks(
                file, partial(_read_parquet_sheets, file), chunk_rows
            )
        content = _read_content(file)
        if (
            file["format"] == "pickle"
            and trusted
            and len(content) > _LARGE_PICKLE_BYTES
        ):
            return _validate_and_stream_chunks(
                file,
                partial(formats.iter_pickle_sheets, pickle.loads(content)),
                chunk_rows,
            )
        sheet = _decode(file["format"], content, file["delimiter"], trusted)
        return (
            _split_into_chunks(file, sheet, chunk_rows)
            if sheet
            else [_build_empty_chunk(file, SKIPPED, "there is no table")]
        )
    except RESOURCE_ERRORS:
        raise
    except Exception as error:
        # Corrupt input can raise almost any exception, and one bad file must not fail the whole job.
        return [_build_empty_chunk(file, FAILED, format_error(error))]


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
    trusted: bool,
    chunk_rows: int,
    columns: list[str],
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    decoded_files = (
        _decode_file(file, trusted, chunk_rows) for file in iter_rows(batches)
    )
    for chunk in (
        chunk
        for chunks in decoded_files
        for chunk in islice(chunks, None if "records" in columns else 1)
    ):
        pending.append(chunk.select(columns))
        pending_bytes += pending[-1].get_total_buffer_size()
        if pending_bytes >= _BATCH_BYTES or len(pending) == _BATCH_CHUNKS:
            yield from pa.concat_tables(pending).combine_chunks().to_batches()
            pending, pending_bytes = [], 0
    if pending:
        yield from pa.concat_tables(pending).combine_chunks().to_batches()


def repartition_for_decoding(files_df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores, since decoding costs far more per byte than scanning."""
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(num_cores, "file_path")
        if files_df.rdd.getNumPartitions() < num_cores
        else files_df
    )


def decode_files(
    files_df: DataFrame, options: ReadOptions = ReadOptions(), *, records: bool = True
) -> DataFrame:
    """Decode a DataFrame of `file_path` and `content`, or the output of `DropFolder.fetch`, into chunks.

    The file extension determines the decoder. If `records` is False, return one row per file or part, with only
    its status, headers and row count.
    """
    with_format_df = with_columns(
        files_df,
        **{
            name: default
            for name, default in _FOLDER_COLUMN_DEFAULTS.items()
            if name not in files_df.columns
        },
        format=case_when(
            (is_in(EXTENSION, extensions), name)
            for name, extensions in EXTENSIONS.items()
        ),
        header=extract_header_line("if(format = 'csv', content, NULL)"),
    )
    prepared_df = project(
        with_format_df,
        "file_path",
        *_FOLDER_COLUMN_DEFAULTS,
        "format",
        delimiter=detect_delimiter("header"),
        content="if(format IS NULL, NULL, content)",
    )
    fields = [
        field
        for field in _CHUNK_SCHEMA
        if records or field.name not in ("records", "members")
    ]
    decode = partial(
        _decode_batches,
        trusted=options.trust_pickles,
        chunk_rows=options.chunk_rows,
        columns=[field.name for field in fields],
    )
    return prepared_df.mapInArrow(decode, from_arrow_schema(pa.schema(fields)))


def explode_records(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into one row per record, with its `row_index` in the file and its cells in the `record` array."""
    return with_columns(
        project(chunks_df, "*", "posexplode(records) AS (place, record)"),
        row_index="first_row + place",
    )


def cell_value(column_index: Sql, options: ReadOptions) -> Sql:
    """Return SQL for one cell of an exploded record. The value is null if the cell is absent or a null marker."""
    cell_expr = f"get(record, {column_index})"
    return f"if({is_in('layout', _UNTYPED_LAYOUTS)} AND {is_in(cell_expr, options.missing_markers)}, NULL, {cell_expr})"


def filter_by_format(files_df: DataFrame, file_format: str) -> DataFrame:
    return files_df.where(is_in(EXTENSION, EXTENSIONS[file_format]))


def read_cells(
    files_df: DataFrame, file_format: str, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Return one row per cell for files of the given format, regardless of schema. Unreadable files yield no rows."""
    if file_format == "pickle" and not options.trust_pickles:
        raise PermissionError(
            "Unpickling runs code. Pass ReadOptions(trust_pickles=True) for trusted files."
        )
    records_df = explode_records(
        decode_files(
            filter_by_format(repartition_for_decoding(files_df), file_format), options
        )
    )
    cells_df = project(
        records_df,
        "*",
        "posexplode(headers) AS (column_index, header)",
        present="get(members, place)",
    )
    present_cells_df = cells_df.where(
        "present IS NULL OR array_contains(present, column_index)"
    )
    position_columns = ("file_path", "layout", "row_index", "column_index", "header")
    return project(
        present_cells_df, *position_columns, value=cell_value("column_index", options)
    )
