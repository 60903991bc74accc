"""Decode file bytes into headers and text records, for formats that Spark cannot decode from a column.

The decoders run inside tasks and raise if a file is unreadable. Spark handles everything else, including
delimiter detection, null markers, routing and column matching.
"""

from __future__ import annotations

import csv
import io
import json
import pickle
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from html.parser import HTMLParser
from typing import Any, BinaryIO, NamedTuple
from xml.etree import ElementTree

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
from pyarrow.parquet import ParquetFile


class Sheet(NamedTuple):
    """A decoded file, or a batch of its records.

    `members` lists the column indices present in each record, for formats that distinguish absent from null.
    `labels` holds a pandas DataFrame's index, unless it equals the default RangeIndex.
    """

    layout: str
    headers: Sequence[str]
    records: Sequence[Sequence[str | None]] | pa.Array
    members: Sequence[Sequence[int]] | None = None
    labels: Sequence[str | None] | None = None


_SHEET_BYTES = 8 << 20
_PARQUET_BATCH_ROWS = 4096
_FRAME_BATCH_ROWS = 8000
# Below this size, the startup overhead of Arrow's CSV reader outweighs the speedup.
_BULK_CSV_BYTES = 1 << 16


def _columns_to_records(columns: Sequence[pa.Array]) -> pa.Array:
    cells = pa.concat_arrays([column.cast(pa.large_string()) for column in columns])
    row_major_cells = cells.take(
        np.arange(len(cells)).reshape(len(columns), -1).T.ravel()
    )
    return pa.FixedSizeListArray.from_arrays(row_major_cells, len(columns))


def csv_field_pattern(delimiter: str) -> str:
    """Return a regex matching one CSV field. A field that starts with a quote must have a closing quote."""
    return rf'(?:"(?:[^"]++|"")*+"|(?!"))[^{delimiter}\n]*+'


def decode_regular_csv(content: bytes, delimiter: str) -> Sheet | None:
    """Decode CSV with Arrow to avoid creating a Python object per field.

    Return None unless all records are well-formed and have the same number of fields.
    """
    text = content.removeprefix(b"\xef\xbb\xbf")
    field_pattern = csv_field_pattern(delimiter)
    if re.search(rb"\r(?!\n)", text) or b"\0" in text:
        return None
    if b'"' in text and not re.fullmatch(
        rf"(?:{field_pattern}[{delimiter}\n])*+{field_pattern}".encode(), text
    ):
        return None
    header = re.match(rf"[\r\n]*+((?:{field_pattern}[{delimiter}])*+)".encode(), text)[
        1
    ]
    column_names = list(
        map(
            str,
            range(
                1 + len(re.findall(f"{field_pattern}[{delimiter}]".encode(), header))
            ),
        )
    )
    try:
        table = arrow_csv.read_csv(
            pa.BufferReader(content + b"\n"),
            arrow_csv.ReadOptions(column_names=column_names, use_threads=False),
            arrow_csv.ParseOptions(delimiter=delimiter, newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(column_names, pa.large_string())
            ),
        )
    except pa.ArrowInvalid:
        return None
    records = _columns_to_records([column.combine_chunks() for column in table.columns])
    return Sheet("csv", records[0].as_py(), records[1:]) if len(records) else None


# Lone surrogates cannot occur in decoded UTF-8, so they are safe sentinels for input that `csv` would misparse.
_LONE_RETURN, _END_OF_FILE = "\ud800", "\ud801"


def decode_csv(content: bytes, delimiter: str) -> Sheet:
    if len(content) >= _BULK_CSV_BYTES and (
        sheet := decode_regular_csv(content, delimiter)
    ):
        return sheet
    text, lone_cr_count = re.subn(
        r"\r(?!\n)", _LONE_RETURN, content.decode("utf-8-sig")
    )
    csv.field_size_limit(2**31 - 1)
    lines = io.StringIO(f"{text}\n{_END_OF_FILE}", newline="")
    *records, last_record = filter(None, csv.reader(lines, delimiter=delimiter))
    if last_record != [_END_OF_FILE]:
        raise ValueError("a quote is never closed")
    if not records:
        raise ValueError("there is no header")
    if max(map(len, records)) > len(records[0]):
        raise ValueError("a record has more fields than the header")
    if lone_cr_count:
        records = [
            [field.replace(_LONE_RETURN, "\r") for field in record]
            for record in records
        ]
    return Sheet("csv", records[0], records[1:])


def _to_compact_json(value: Any) -> str:
    if isinstance(value, bytes):
        return value.decode()
    if isinstance(value, list):
        return f"[{','.join(map(_to_compact_json, value))}]"
    if isinstance(value, dict):
        return f"{{{','.join(f'{_to_compact_json(name)}:{_to_compact_json(item)}' for name, item in value.items())}}}"
    return json.dumps(value, ensure_ascii=False)


def _json_value_to_text(value: Any) -> str | None:
    return value if value is None or isinstance(value, str) else _to_compact_json(value)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def decode_json(content: bytes) -> Sheet:
    # Keep numbers as their original bytes to preserve precision and distinguish them from strings.
    document = json.loads(
        content.decode(),
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_reject_json_constant,
    )
    if isinstance(document, dict) and all(
        isinstance(column, list | dict) for column in document.values()
    ):
        columns = list(document.values())
        if all(isinstance(column, dict) for column in columns):
            labels = dict.fromkeys(label for column in columns for label in column)
            columns = [[column.get(label) for label in labels] for column in columns]
        elif not all(isinstance(column, list) for column in columns):
            raise ValueError("list columns are mixed with object columns")
        records = [
            list(map(_json_value_to_text, record))
            for record in zip(*columns, strict=True)
        ]
        return Sheet("json_columns", list(document), records)

    objects = document if isinstance(document, list) else [document]
    if not all(isinstance(item, dict) for item in objects):
        raise ValueError("the document is neither an object nor an array of objects")
    column_indices = {
        name: i
        for i, name in enumerate(
            dict.fromkeys(name for item in objects for name in item)
        )
    }
    records = [
        [_json_value_to_text(item.get(name)) for name in column_indices]
        for item in objects
    ]
    return Sheet(
        "json_rows",
        list(column_indices),
        records,
        [[column_indices[name] for name in item] for item in objects],
    )


def _value_to_text(value: Any) -> str | None:
    if isinstance(value, np.datetime64):
        value = pd.Timestamp(value)
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float | np.floating):
        return None if np.isnan(value) else np.format_float_positional(value, trim="0")
    if isinstance(value, datetime):
        return datetime.combine(value.date(), value.time()).isoformat(" ")
    return str(value)


def _float_column_to_text(column: pa.Array) -> pa.Array:
    text = column.cast(pa.string())
    needs_fallback = pc.or_(
        pc.match_substring(text, "e"), pc.invert(pc.is_finite(column))
    ).fill_null(False)
    fallback_text = pa.array(
        map(_value_to_text, column.filter(needs_fallback).to_numpy()), pa.string()
    )
    suffix = pc.if_else(pc.equal(column, pc.trunc(column)), ".0", "")
    return pc.replace_with_mask(
        pc.binary_join_element_wise(text, suffix, ""), needs_fallback, fallback_text
    )


def column_to_text(column: pa.Array) -> pa.Array:
    """Convert a typed column to strings using Arrow compute kernels.

    Only non-finite floats, floats in scientific notation and uncommon types fall back to per-value conversion.
    """
    if pa.types.is_dictionary(column.type):
        return column_to_text(column.dictionary_decode())
    if pa.types.is_float32(column.type) or pa.types.is_float64(column.type):
        return _float_column_to_text(column)
    if pa.types.is_timestamp(column.type):
        return pc.replace_substring(
            column.cast(pa.timestamp("us"), safe=False).cast(pa.string()), ".000000", ""
        )
    if pa.types.is_boolean(column.type):
        return pc.if_else(column, "True", "False")
    if pa.types.is_integer(column.type) or column.type in (
        pa.string(),
        pa.large_string(),
        pa.date32(),
    ):
        column.validate(full=True)
        return column.cast(pa.string())
    return pa.array(map(_value_to_text, column.to_pylist()), pa.string())


def iter_parquet_sheets(file: BinaryIO | pa.NativeFile) -> Iterator[Sheet]:
    """Yield records in sheets of a few megabytes, regardless of compression ratio, or one empty sheet if none."""
    reader = ParquetFile(file, coerce_int96_timestamp_unit="us", buffer_size=1 << 20)
    column_names = reader.schema_arrow.names
    if not column_names or not reader.metadata.num_rows:
        yield Sheet("parquet", column_names, [])
        return
    for batch in reader.iter_batches(_PARQUET_BATCH_ROWS, use_threads=False):
        sheet_rows = max(1, len(batch) * _SHEET_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), sheet_rows):
            yield Sheet(
                "parquet",
                column_names,
                _columns_to_records(
                    list(map(column_to_text, batch.slice(start, sheet_rows).columns))
                ),
            )


def decode_pickle(content: bytes) -> Sheet:
    """Decode a pickled table. Unpickling can execute code, so only use this on trusted files."""
    return _build_pickle_sheet(pickle.loads(content))


def _frame_values_to_text(values: pd.Series | pd.Index) -> pa.Array:
    dtype = values.dtype
    if isinstance(dtype, np.dtype) and dtype.kind == "M":
        timestamps = values.to_numpy().astype("datetime64[us]")
        if not (
            (timestamps < np.datetime64(datetime.min))
            | (timestamps > np.datetime64(datetime.max))
        ).any():
            return column_to_text(pa.array(timestamps))
    elif (
        dtype == np.int64
        or dtype == pd.ArrowDtype(pa.string())
        or isinstance(dtype, pd.StringDtype)
    ):
        return column_to_text(pa.chunked_array(pa.array(values)).combine_chunks())
    return pa.array(map(_value_to_text, values), pa.large_string())


def iter_pickle_sheets(data: Any) -> Iterator[Sheet]:
    """Yield the records of an unpickled table as sheets.

    Large pandas DataFrames are split into batches, with any non-default index label as each record's last cell.
    """
    if (
        not isinstance(data, pd.DataFrame)
        or data.empty
        or len(data) <= _FRAME_BATCH_ROWS
    ):
        yield _build_pickle_sheet(data)
        return
    has_custom_index = not data.index.equals(pd.RangeIndex(len(data)))
    for start in range(0, len(data), _FRAME_BATCH_ROWS):
        batch = data.iloc[start : start + _FRAME_BATCH_ROWS]
        columns = [column for _, column in batch.items()] + [
            batch.index
        ] * has_custom_index
        yield Sheet(
            "frame",
            list(map(str, data.columns)),
            _columns_to_records(list(map(_frame_values_to_text, columns))),
        )


def _build_pickle_sheet(data: Any) -> Sheet:
    layout, labels = "pickle", None
    if isinstance(data, pd.DataFrame):
        column_names, records, layout = (
            data.columns,
            data.itertuples(index=False, name=None),
            "frame",
        )
        labels = (
            None
            if data.index.equals(pd.RangeIndex(len(data)))
            else list(map(_value_to_text, data.index))
        )
    elif isinstance(data, dict) and all(
        isinstance(column, list) for column in data.values()
    ):
        column_names, records = data, zip(*data.values(), strict=True)
    elif isinstance(data, list) and all(isinstance(item, dict) for item in data):
        column_names = dict.fromkeys(name for item in data for name in item)
        records = (map(item.get, column_names) for item in data)
    else:
        raise ValueError(f"a pickled {type(data).__name__} is not a table")
    return Sheet(
        layout,
        list(map(str, column_names)),
        [list(map(_value_to_text, record)) for record in records],
        labels=labels,
    )


# IDs of Excel's built-in date and time number formats, and the epochs of its 1900 and 1904 date systems.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_DAY_ZERO = datetime(1899, 12, 30)
_DAY_ZERO_1904 = datetime(1904, 1, 1)


def _find_date_styles(styles: ElementTree.Element) -> Iterator[str]:
    """Yield the indices of cell styles whose format has a date or time token outside quotes, brackets and escapes."""
    format_codes = {
        int(fmt.get("numFmtId")): fmt.get("formatCode", "")
        for fmt in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    for style_index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf")):
        format_id = int(style.get("numFmtId", 0))
        format_code = format_codes.get(
            format_id, "d" if format_id in _DATE_FORMAT_IDS else ""
        )
        if re.search(
            "[dmyhs]", re.sub(r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", format_code.lower())
        ):
            yield str(style_index)


def _serial_date_to_text(serial: str, epoch: datetime) -> str:
    try:
        return _value_to_text(
            epoch + timedelta(milliseconds=round(Decimal(serial) * 86_400_000))
        )
    except (ArithmeticError, ValueError):
        return serial


def _extract_rich_text(element: ElementTree.Element) -> str:
    return "".join(
        run.text or ""
        for run in (*element.findall("{*}t"), *element.findall("{*}r/{*}t"))
    )


def _parse_excel_row(
    row: ElementTree.Element,
    shared_strings: list[str],
    epoch_by_style: dict[str, datetime],
) -> list[str | None]:
    cells, column = {}, 0
    for cell in row.iterfind("{*}c"):
        column_letters = cell.get("r", "").rstrip("0123456789")
        column = (
            sum(
                (ord(letter) - 64) * 26**i
                for i, letter in enumerate(reversed(column_letters))
            )
            or column + 1
        )
        inline_string = cell.find("{*}is")
        raw_value = cell.findtext("{*}v")
        if inline_string is not None:
            cells[column] = _extract_rich_text(inline_string)
        elif (
            raw_value
            and cell.get("t", "n") == "n"
            and cell.get("s", "0") in epoch_by_style
        ):
            cells[column] = _serial_date_to_text(
                raw_value, epoch_by_style[cell.get("s", "0")]
            )
        else:
            cells[column] = (
                shared_strings[int(raw_value)]
                if raw_value and cell.get("t") == "s"
                else raw_value
            )
    return [cells.get(i) for i in range(1, max(cells, default=0) + 1)]


def decode_excel(content: bytes) -> Sheet:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_part(target: str) -> ElementTree.Element:
            return ElementTree.fromstring(
                archive.read(posixpath.normpath(posixpath.join("/xl", target))[1:])
            )

        rels = read_part("_rels/workbook.xml.rels")
        workbook = read_part("workbook.xml")
        first_sheet = workbook.find("{*}sheets/{*}sheet")
        (rel_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        (sheet,) = (
            read_part(rel.get("Target")) for rel in rels if rel.get("Id") == rel_id
        )
        string_tables = [
            read_part(rel.get("Target"))
            for rel in rels
            if rel.get("Type", "").endswith("/sharedStrings")
        ]
        style_parts = [
            read_part(rel.get("Target"))
            for rel in rels
            if rel.get("Type", "").endswith("/styles")
        ]
    uses_1904_epoch = any(
        setting.get("date1904") in ("1", "true")
        for setting in workbook.iterfind("{*}workbookPr")
    )
    epoch_by_style = {
        style: _DAY_ZERO_1904 if uses_1904_epoch else _DAY_ZERO
        for part in style_parts
        for style in _find_date_styles(part)
    }
    shared_strings = [
        _extract_rich_text(item)
        for table in string_tables
        for item in table.iterfind("{*}si")
    ]
    records = [
        _parse_excel_row(row, shared_strings, epoch_by_style)
        for row in sheet.iterfind("{*}sheetData/{*}row")
    ]
    if not records or not records[0]:
        raise ValueError("the first sheet has no header row")
    return Sheet("excel", [header or "" for header in records[0]], records[1:])


class _FirstTableParser(HTMLParser):
    """Collects the text fragments of each cell in a page's first table. Tolerates omitted end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.rows: list[list[list[str]]] | None = None
        self._depth = 0
        self._in_row = self._in_cell = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "table" and (self._depth or self.rows is None):
            self.rows = self.rows or []
            self._depth += 1
        elif self._depth == 1 and tag in ("tr", "td", "th"):
            if tag == "tr" or not self._in_row:
                self.rows.append([])
            self._in_row, self._in_cell = True, tag != "tr"
            if self._in_cell:
                self.rows[-1].append([])

    def handle_endtag(self, tag: str) -> None:
        if self._depth == 1 and tag in (
            "table",
            "thead",
            "tbody",
            "tfoot",
            "tr",
            "td",
            "th",
        ):
            self._in_row, self._in_cell = self._in_row and tag in ("td", "th"), False
        if self._depth and tag == "table":
            self._depth -= 1

    def handle_data(self, data: str) -> None:
        if self._in_cell:
            self.rows[-1][-1].append(data)


# Exclude the four separator control characters that Python treats as whitespace but Unicode does not.
_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]+")


def decode_html(content: bytes) -> Sheet | None:
    """Decode the first table in an HTML page, or return None if there is no table."""
    parser = _FirstTableParser()
    parser.feed(content.decode())
    parser.close()
    if parser.rows is None:
        return None
    records = [
        [_WHITESPACE_PATTERN.sub(" ", "".join(cell)).strip(" ") for cell in row]
        for row in parser.rows
    ]
    return Sheet("html", records[0] if records else [], records[1:])
