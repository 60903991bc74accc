"""Split large CSV files into parts so that multiple tasks can process a file in parallel.

Each part is a self-contained CSV file: the original header followed by a contiguous range of records. Parts go through
the standard decoder, then `rejoin_parts` restores file-level row indexes and makes each file succeed or fail as a whole.
Spark's CSV reader cannot do this because it reads a file with multiline fields in a single task.
"""

from __future__ import annotations

import codecs
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.joins import union_by_name
from tillhouse.operators.projection import with_columns, project
from tillhouse.runtime import materialize
from tillhouse.sources.decoding import FAILED
from tillhouse.sources.formats import csv_field_pattern
from tillhouse.sources.opening import (
    FILE_ACCESS_ERRORS,
    format_error,
    iter_rows,
    open_file,
)
from tillhouse.sources.sniffing import detect_delimiter, extract_header_line

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HEAD_BYTES = 1 << 16


@dataclass(frozen=True)
class FileOpener:
    """Opens files under `uri` on executors. `tasks` is the parallelism, sized to the total input bytes."""

    uri: str
    tasks: int

    def map(
        self, df: DataFrame, read_fn: Callable[..., Iterator[dict]], columns: str
    ) -> DataFrame:
        """Open each row's `file_path` and pass it to `read_fn`, with the other columns as keyword arguments.

        `read_fn` yields new column values. If a file cannot be opened, its row is passed through with `error` set.
        """
        uri = self.uri
        schema = StructType.fromDDL(f"file_path string, error string, {columns}")
        arrow_schema = to_arrow_schema(schema)

        def read_file(fs: FileSystem, path: str, row: dict) -> Iterator[dict]:
            try:
                with open_file(fs, path) as file:
                    yield from read_fn(file, **row)
            except FILE_ACCESS_ERRORS as error:
                yield {"error": format_error(error)}

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, base_path = FileSystem.from_uri(uri)
            for row in iter_rows(batches):
                path = row.pop("file_path")
                for values in read_file(fs, f"{base_path}/{path}", row):
                    yield pa.RecordBatch.from_pylist(
                        [{"file_path": path, **row, **values}], arrow_schema
                    )

        return df.repartition(self.tasks, *df.columns).mapInArrow(
            process_partition, schema
        )


def _read_all(file: BinaryIO) -> Iterator[dict]:
    yield {"content": file.read()}


def read_whole_files(files: DataFrame, opener: FileOpener) -> DataFrame:
    """Read each `file_path` in full into a binary `content` column."""
    return opener.map(project(files, "file_path"), _read_all, "content binary")


def _record(delimiter: str) -> str:
    return rf"(?:{csv_field_pattern(delimiter)}[{delimiter}])*+{csv_field_pattern(delimiter)}\n"


def _find_line_start(file: BinaryIO, offset: int) -> int:
    file.seek(max(offset - 1, 0))
    return offset and offset - 1 + len(file.readline())


def _probe_block(
    file: BinaryIO, delimiter: str, start: int, stop: int
) -> Iterator[dict]:
    """Align a block to line boundaries and parse it twice, assuming it starts outside and then inside quotes.

    `opens` and `stays_open` indicate whether the block ends inside quotes in the first and second case, respectively.
    `resumes` is the byte offset of the first record boundary in the second case.
    """
    start = _find_line_start(file, start)
    stop = _find_line_start(file, stop)
    file.seek(start)
    block = file.read(stop - start).removeprefix(b"" if start else codecs.BOM_UTF8)
    complete_fields_pattern = re.compile(
        rf"(?:{csv_field_pattern(delimiter)}[{delimiter}\n])*+{csv_field_pattern(delimiter)}".encode()
    )
    opens_quote, stays_quoted = (
        complete_fields_pattern.fullmatch(prefix + block) is None
        for prefix in (b"", b'"')
    )
    rest_of_record = re.match(_record(delimiter).encode(), b'"' + block)
    resume_offset = rest_of_record and start + rest_of_record.end() - 1
    if stop > start:
        yield {
            "start": start,
            "stop": stop,
            "opens": opens_quote,
            "stays_open": stays_quoted,
            "resumes": resume_offset,
        }


def _read_header(file: BinaryIO, delimiter: str) -> bytes:
    """Read a file through the end of its first record, regardless of the record's length."""
    header_pattern = re.compile(
        rf"(?:\xef\xbb\xbf)?+(?:\r?\n)*+{_record(delimiter)}".encode()
    )
    buffer = b""
    while data := file.read(max(len(buffer), _HEAD_BYTES)):
        buffer += data
        if header_match := header_pattern.match(buffer):
            return header_match[0]
    return buffer


def _read_part(
    file: BinaryIO, delimiter: str, part_no: int, stop: int
) -> Iterator[dict]:
    header = _read_header(file, delimiter)
    start = file.seek(max(part_no, len(header)))
    yield {"content": header + file.read(max(stop - start, 0))}


def _read_head(file: BinaryIO, size: int) -> Iterator[dict]:
    yield {"head": file.read(_HEAD_BYTES)}


def with_delimiters(files: DataFrame, opener: FileOpener) -> DataFrame:
    """Return each CSV file's `file_path` and `size`, with the `delimiter` detected from its first bytes."""
    samples_df = with_columns(
        opener.map(files, _read_head, "size bigint, head binary"),
        line=extract_header_line("head"),
    )
    return project(samples_df, "file_path", "size", delimiter=detect_delimiter("line"))


def read_in_parts(files: DataFrame, opener: FileOpener, part_bytes: int) -> DataFrame:
    """Split non-empty CSV files, given by `file_path` and `size`, and return each part's `content` or an `error`.

    `part_no` is the part's byte offset in its file. A file with an unterminated quote produces only an error row.
    """
    offsets_df = with_columns(
        with_delimiters(files, opener),
        start=f"explode(sequence(0L, size - 1, {part_bytes}L))",
    )
    blocks_df = opener.map(
        project(
            offsets_df,
            "file_path",
            "delimiter",
            "start",
            stop=f"least(start + {part_bytes}, size)",
        ),
        _probe_block,
        "delimiter string, start bigint, stop bigint, opens boolean, stays_open boolean, resumes bigint",
    )
    probed_df = materialize(blocks_df)
    # Each block resets the quote state to a fixed value, toggles it, or leaves it unchanged. A block therefore ends
    # inside quotes if an odd number of blocks have `opens` set, counting from the last reset (inclusive).
    file_window = "PARTITION BY file_path ORDER BY start"
    runs_df = with_columns(
        probed_df, run_no=f"count_if(opens = stays_open) OVER ({file_window})"
    )
    quote_states_df = with_columns(
        runs_df,
        ends_open="count_if(opens) OVER (PARTITION BY file_path, run_no ORDER BY start) % 2 = 1",
    )
    boundaries_df = with_columns(
        quote_states_df,
        cut=f"if(lag(ends_open, 1, false) OVER ({file_window}), resumes, start)",
        size="max(stop) OVER (PARTITION BY file_path)",
        error="""coalesce(
            max(error) OVER (PARTITION BY file_path),
            if(max_by(ends_open, start) OVER (PARTITION BY file_path), 'ValueError: a quote is never closed', NULL))""",
    )
    byte_ranges_df = with_columns(
        boundaries_df.where("cut < size AND error IS NULL"),
        next_cut=f"coalesce(lead(cut) OVER ({file_window}), size)",
    )
    # A record ending exactly at the end of its block duplicates a boundary. Drop the empty range to keep `part_no` unique.
    parts_df = project(
        byte_ranges_df.where("cut < next_cut"),
        "file_path",
        "delimiter",
        part_no="cut",
        stop="next_cut",
    )
    failed_df = project(
        boundaries_df.where("start = 0 AND error IS NOT NULL"),
        "file_path",
        "error",
        part_no="0L",
    )
    return union_by_name(
        [opener.map(parts_df, _read_part, "part_no bigint, content binary"), failed_df]
    )


def rejoin_parts(chunks: DataFrame) -> DataFrame:
    """Reassemble per-part chunks as if each file had been decoded whole. `chunks` should be a plain scan."""
    file_window = "PARTITION BY file_path"
    part_stats_df = project(
        chunks.where("first_row = 0"),
        "file_path",
        "part_no",
        file_rows=f"sum(row_count) OVER ({file_window})",
        rows_before=f"sum(row_count) OVER ({file_window} ORDER BY part_no) - row_count",
        first_failed=f"min(if(status = '{FAILED}', part_no, NULL)) OVER ({file_window})",
        first_part=f"min(part_no) OVER ({file_window})",
    )
    keep_condition = """
        CASE WHEN first_failed IS NOT NULL THEN part_no = first_failed
             WHEN file_rows = 0 THEN part_no = first_part
             ELSE row_count > 0 END"""
    reassembled_df = with_columns(
        chunks.join(materialize(part_stats_df), ["file_path", "part_no"]).where(
            keep_condition
        ),
        first_row=f"if(status = '{FAILED}', 0, rows_before + first_row)",
        row_count="file_rows",
    )
    return project(reassembled_df, *chunks.columns)
