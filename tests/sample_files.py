"""Writers for each file format, and slow but simple reference readers to test the production readers against."""

import csv
import html
import io
import json
import pickle
import re
import zipfile
from datetime import datetime
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

NULL_MARKERS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}


def make_csv_file(headers, rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([headers, *rows])
    return buffer.getvalue().encode()


def make_json_rows_file(headers, rows):
    return json.dumps([dict(zip(headers, row)) for row in rows]).encode()


def make_json_columns_file(headers, rows):
    columns = {
        name: {str(row_idx): row[col_idx] for row_idx, row in enumerate(rows)}
        for col_idx, name in enumerate(headers)
    }
    return json.dumps(columns).encode()


def arrow_to_parquet_bytes(table, **options):
    buffer = io.BytesIO()
    pq.write_table(table, buffer, **options)
    return buffer.getvalue()


def make_parquet_file(headers, rows, **options):
    columns = [
        pa.array([row[col_idx] for row in rows], pa.string())
        for col_idx in range(len(headers))
    ]
    return arrow_to_parquet_bytes(pa.table(columns, names=headers), **options)


def make_pickle_file(headers, rows):
    return pickle.dumps(pd.DataFrame(list(rows), columns=headers, dtype=object))


def make_html_file(headers, rows):
    lines = (
        "".join(f"<td>{html.escape(cell or '')}</td>" for cell in row)
        for row in [headers, *rows]
    )
    return f"<table>{''.join(f'<tr>{line}</tr>' for line in lines)}</table><table><tr><td>x</table>".encode()


def make_workbook(sheet_rows, shared_strings="", styles="", settings=""):
    """Build an XLSX workbook whose first worksheet is stored as `sheet2.xml`."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        sheets = f'{settings}<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets>'
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="urn:main" xmlns:r="urn:links">{sheets}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/>'
            '<Relationship Id="d" Type="urn:links/styles" Target="styles.xml"/>'
            '<Relationship Id="c" Type="urn:links/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        )
        archive.writestr("xl/styles.xml", f"<styleSheet>{styles}</styleSheet>")
        archive.writestr("xl/sharedStrings.xml", f"<sst>{shared_strings}</sst>")
        archive.writestr(
            "xl/worksheets/sheet1.xml", "<worksheet><sheetData/></worksheet>"
        )
        archive.writestr(
            "xl/worksheets/sheet2.xml",
            f"<worksheet><sheetData>{sheet_rows}</sheetData></worksheet>",
        )
    return buffer.getvalue()


def make_excel_file(headers, rows):
    def render_cells(row):
        non_null_cells = (
            (chr(65 + col_idx), html.escape(cell))
            for col_idx, cell in enumerate(row)
            if cell is not None
        )
        return "".join(
            f'<c r="{column}1" t="inlineStr"><is><t>{text}</t></is></c>'
            for column, text in non_null_cells
        )

    return make_workbook(
        "".join(f"<row>{render_cells(row)}</row>" for row in [headers, *rows])
    )


def _normalize_records(records):
    headers, *rows = records
    padded_rows = ([*row, *[None] * len(headers)][: len(headers)] for row in rows)
    return headers, [
        [None if cell in NULL_MARKERS else cell for cell in row] for row in padded_rows
    ]


def reference_detect_delimiter(content):
    lines = re.split("\r?\n", content.decode("utf-8-sig", "replace")[:4096])
    unquoted_text = "".join(next(filter(None, lines), "").split('"')[::2])
    return max(",\t;|", key=unquoted_text.count)


def reference_parse_csv(text, delimiter):
    """Parse CSV text with a character-by-character state machine."""
    records, record, field, state = [], [], "", "start"
    for token in re.findall("\r\n|.", text, re.DOTALL) + ["\n"]:
        if state == "quoted":
            field, state = (field, "closed") if token == '"' else (field + token, state)
        elif token == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif token == delimiter:
            record, field, state = [*record, field], "", "start"
        elif token.endswith("\n"):
            records += [[*record, field]] if record or state != "start" else []
            record, field, state = [], "", "start"
        else:
            field, state = field + token, "plain"
    if (
        state == "quoted"
        or not records
        or any(len(record) > len(records[0]) for record in records)
    ):
        raise ValueError("unreadable")
    return records


def _parse_json(content):
    document = json.loads(content.decode(), parse_int=str, parse_float=str)
    if isinstance(document, dict) and all(
        isinstance(column, list | dict) for column in document.values()
    ):
        columns = {
            name: dict(enumerate(c)) if isinstance(c, list) else c
            for name, c in document.items()
        }
        if (
            len({len(c) if isinstance(c, list) else None for c in document.values()})
            > 1
        ):
            raise ValueError("unreadable")
        row_labels = list(
            dict.fromkeys(label for column in columns.values() for label in column)
        )
        return list(columns), [
            [column.get(label) for column in columns.values()] for label in row_labels
        ]
    return _parse_json_objects(document if isinstance(document, list) else [document])


def _to_str_or_none(value):
    if isinstance(value, float):
        return (
            None
            if value != value
            else re.sub(r"^(-?\d+)$", r"\1.0", format(Decimal(repr(value)), "f"))
        )
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S.%f}".removesuffix(".000000")
    return None if value is None else str(value)


def _parse_json_objects(objects):
    headers = list(dict.fromkeys(name for item in objects for name in item))
    return headers, [
        [_to_str_or_none(item.get(name)) for name in headers] for item in objects
    ]


def _parse_columns(columns):
    return list(columns), [
        list(map(_to_str_or_none, row)) for row in zip(*columns.values(), strict=True)
    ]


def _parse_excel(content):
    archive = zipfile.ZipFile(io.BytesIO(content))
    xml_parts = {name: archive.read(name).decode() for name in archive.namelist()}
    relationship_id = re.search(r'r:id="(\w+)"', xml_parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{relationship_id}"[^>]*Target="(?:/xl/)?([^"]+)"',
        xml_parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall("(?s)<si>(.*?)</si>", xml_parts["xl/sharedStrings.xml"])
    records = []
    for row in re.findall("(?s)<row[^>]*>(.*?)</row>", xml_parts[f"xl/{sheet_path}"]):
        cells = {}
        for column, attributes, inner_xml in re.findall(
            r'(?s)<c r="([A-Z])\d+"([^>]*)>(.*?)</c>', row
        ):
            cells[ord(column) - 65] = _strip_tags(
                shared_strings[int(_strip_tags(inner_xml))]
                if '"s"' in attributes
                else inner_xml
            )
        records.append(
            [cells.get(col_idx, "") for col_idx in range(max(cells, default=-1) + 1)]
        )
    return _normalize_records(records)


def _strip_tags(markup):
    return html.unescape(re.sub("<[^>]*>", "", markup))


def _parse_html(content):
    table = re.search("(?is)<table.*?</table>", content.decode())
    rows = (
        re.findall("(?is)<t[dh](?: [^>]*)?>(.*?)</t[dh]>", row)
        for row in re.findall("(?is)<tr.*?</tr>", table[0])
    )
    return _normalize_records(
        [[" ".join(_strip_tags(cell).split()) for cell in row] for row in rows]
    )


def reference_read_file(path, content):
    """Return a file's headers and rows, or the status "failed" or "skipped" if it cannot be read as a table."""
    try:
        match path.lower().rpartition(".")[2]:
            case "csv":
                return _normalize_records(
                    reference_parse_csv(
                        content.decode("utf-8-sig"), reference_detect_delimiter(content)
                    )
                )
            case "json":
                return _parse_json(content)
            case "parquet":
                return _parse_columns(
                    pq.ParquetFile(io.BytesIO(content)).read().to_pydict()
                )
            case "pickle" | "pkl":
                data = pickle.loads(content)
                return (
                    _parse_json_objects(data)
                    if isinstance(data, list)
                    else _parse_columns(data)
                )
            case "xlsx":
                return _parse_excel(content)
            case "html" | "htm" if "<table" in content.decode().lower():
                return _parse_html(content)
    except (ValueError, EOFError, pickle.UnpicklingError, zipfile.BadZipFile):
        return "failed"
    return "skipped"
