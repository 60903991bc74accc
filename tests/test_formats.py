"""Unit tests for the file format decoders. All corrupt files are synthetic test data."""

import io
import pickle
from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import sample_files
from tillhouse.sources import formats


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text('ab,;"\r\n \0é', max_size=14))
def test_csv_decoder_matches_reference_parser(text):
    try:
        expected = sample_files.reference_parse_csv(text, ",")
    except ValueError:
        with pytest.raises(ValueError):
            formats.decode_csv(text.encode(), ",")
    else:
        sheet = formats.decode_csv(text.encode(), ",")
        assert [sheet.headers, *sheet.records] == expected


@settings(max_examples=3000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*'ab,,""\n\n\r é', "\r\n", "\N{BOM}"]), max_size=14).map(
        "".join
    )
)
def test_csv_fast_path_matches_general_decoder_on_supported_input(text):
    if sheet := formats.decode_regular_csv(text.encode(), ","):
        assert (sheet.headers, sheet.records.to_pylist()) == formats.decode_csv(
            text.encode(), ","
        )[1:3]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.none() | st.floats()))
def test_floats_are_formatted_in_shortest_positional_notation(values):
    expected = [
        None if pd.isna(value) else np.format_float_positional(value, trim="0")
        for value in values
    ]
    assert (
        formats.column_to_text(pa.array(values, pa.float64())).to_pylist() == expected
    )


def test_csv_has_no_field_size_limit():
    long_field = "word\n" * 100_000
    assert formats.decode_csv(
        sample_files.make_csv_file(["a"], [[long_field]]), ","
    ).records.to_pylist() == [[long_field]]
    assert formats.decode_csv(
        sample_files.make_csv_file(["a", "b"], [[long_field]]), ","
    ).records == [[long_field]]


def test_json_preserves_number_literals_and_keeps_last_duplicate_key():
    sheet = formats.decode_json(
        '[{"a": 1, "a": 1.50, "b": {"x": [1e2, true, "é", null]}}, {"c": "nan"}]'.encode()
    )
    assert sheet.headers == ["a", "b", "c"]
    assert sheet.records == [
        ["1.50", '{"x":[1e2,true,"é",null]}', None],
        [None, None, "nan"],
    ]
    assert sheet.members == [[0, 1], [2]]


def test_column_oriented_json_keeps_row_labels_in_first_seen_order():
    sheet = formats.decode_json(
        b'{"a": {"10": "x", "2": "y"}, "b": {"7": false, "2": ""}}'
    )
    assert (sheet.layout, sheet.records) == (
        "json_columns",
        [["x", None], ["y", ""], [None, "false"]],
    )


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"7",
        b'[{"a": 1}, 2]',
        b'{"a": NaN}',
        b'{"a": [1], "b": []}',
        b'{"a": [1], "b": {}}',
        b"\xff",
    ],
)
def test_invalid_json_raises_value_error(content):
    with pytest.raises(ValueError):
        formats.decode_json(content)


def test_parquet_values_are_converted_to_strings():
    timestamps = [datetime(2024, 3, 9), datetime(2024, 3, 9, 1, 2, 3, 400)]
    table = pa.table(
        {
            "whole": [2**62, None],
            "double": [1e22, float("nan")],
            "single": pa.array([0.1, None], pa.float32()),
            "day": [date(987, 6, 5), None],
            "moment": pa.array(timestamps, pa.timestamp("ns", "+09:00")),
            "text": pa.array(["nan", ""]).dictionary_encode(),
        }
    )
    (sheet,) = formats.iter_parquet_sheets(
        io.BytesIO(sample_files.arrow_to_parquet_bytes(table))
    )
    assert sheet.records.to_pylist() == [
        [
            str(2**62),
            "1" + "0" * 22 + ".0",
            "0.1",
            "0987-06-05",
            "2024-03-09 00:00:00",
            "nan",
        ],
        [None, None, None, None, "2024-03-09 01:02:03.000400", ""],
    ]


@pytest.mark.parametrize("headers", [[], ["a"]])
def test_parquet_without_rows_is_readable(headers):
    (sheet,) = formats.iter_parquet_sheets(
        io.BytesIO(sample_files.make_parquet_file(headers, []))
    )
    assert sheet[1:3] == (headers, [])


@pytest.mark.parametrize(
    "data",
    [
        {"a": ["007", None], "b": [3.0, float("nan")]},
        [{"a": "007", "b": 3.0}, {}],
        pd.DataFrame(
            {"a": pd.array(["007", None], "string"), "b": [3.0, np.nan]}, index=[9, 4]
        ),
    ],
)
def test_supported_pickle_layouts(data):
    assert formats.decode_pickle(pickle.dumps(data))[1:3] == (
        ["a", "b"],
        [["007", "3.0"], [None, None]],
    )


def test_pickled_dataframe_supports_typed_columns():
    typed_df = pd.DataFrame(
        {"at": pd.to_datetime(["2024-03-09 14:05", None]), "taken": [True, False]}
    )
    assert formats.decode_pickle(pickle.dumps(typed_df)).records == [
        ["2024-03-09 14:05:00", "True"],
        [None, "False"],
    ]


def test_pickle_supports_arbitrary_cell_types():
    cells = [
        True,
        date(2024, 3, 9),
        pd.Timestamp("2024-03-09 01:02:03.000400500+09:00"),
        np.datetime64("NaT"),
        [1],
    ]
    expected = ["True", "2024-03-09", "2024-03-09 01:02:03.000400", None, "[1]"]
    assert formats.decode_pickle(pickle.dumps({"a": cells})).records == [
        [text] for text in expected
    ]


@pytest.mark.parametrize(
    "index, labels", [([9, 4], ["9", "4"]), ([0, 1], None), (None, None)]
)
def test_pickled_dataframe_has_labels_only_for_non_default_index(index, labels):
    assert (
        formats.decode_pickle(
            pickle.dumps(pd.DataFrame({"a": [1, 2]}, index=index))
        ).labels
        == labels
    )


@pytest.mark.parametrize(
    "setting, day", [("", "2024-03-09"), ('<workbookPr date1904="1"/>', "2028-03-10")]
)
def test_only_date_formatted_excel_numbers_become_timestamps(setting, day):
    number_formats = '<numFmt numFmtId="164" formatCode="[$-409]d/m/yy"/><numFmt numFmtId="165" formatCode=\'[Red]0" days"\'/>'
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165))
    cells = (
        "".join(f'<c s="{style}"><v>45360.5868055556</v></c>' for style in range(4))
        + '<c s="1"><v>45360</v></c>'
    )
    rows = f"<row><c><v>1</v></c></row><row>{cells}</row>"
    workbook = sample_files.make_workbook(
        rows,
        "",
        f"<numFmts>{number_formats}</numFmts><cellXfs>{styles}</cellXfs>",
        setting,
    )
    number = "45360.5868055556"
    timestamp = f"{day} 14:05:00"
    assert formats.decode_excel(workbook).records == [
        [number, timestamp, timestamp, number, f"{day} 00:00:00"]
    ]


@pytest.mark.parametrize("data", ["text", [1], {"a": [1], "b": []}])
def test_non_tabular_pickle_raises_value_error(data):
    with pytest.raises(ValueError):
        formats.decode_pickle(pickle.dumps(data))


def test_excel_cells_preserve_column_positions():
    rows = (
        '<row><c r="B1" t="s"><v>0</v></c><c t="inlineStr"><is><t> c </t></is></c></row>'
        '<row r="9"><c r="C9"><v>1.50</v></c><c r="AA9"><v>7</v></c></row><row/>'
    )
    shared_strings = (
        "<si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>reading</t></rPh></si>"
    )
    sheet = formats.decode_excel(sample_files.make_workbook(rows, shared_strings))
    assert sheet.headers == ["", "rich", " c "]
    assert sheet.records == [[None, None, "1.50", *[None] * 23, "7"], []]


def test_html_decoder_reads_first_table_from_malformed_markup():
    page = (
        "<td>stray</td><!-- <table> --><TABLE><caption>no</caption><thead><TR><TH>a<th> b&nbsp;&amp;\n<b>c</b></thead>"
        "<td>1<td><table><tr><td>in</td></tr></table>ner<tr><td>2</td>between</tr></TABLE><table><tr><td>x</table>"
    )
    assert formats.decode_html(page.encode())[1:3] == (
        ["a", "b & c"],
        [["1", "inner"], ["2"]],
    )
    assert formats.decode_html(b"<p>no table</p>") is None
