"""Finding the delimiter and header of delimited text, with expressions only."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.literals import Sql, case_when, literal
from tillhouse.functions.text import (
    extract,
    rename_index_header,
    normalize_header,
    substitute,
)
from tillhouse.operators.projection import with_columns_no_pushdown, project

# The delimiters in use, by name. A tie goes to the earlier one.
DELIMITERS = {"comma": ",", "tab": "\t", "semicolon": ";", "pipe": "|"}
SNIFF_SAMPLE_CHARS = 4096

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def extract_header_line(content: Sql) -> Sql:
    """The first non-empty line at the start of a file, without any byte order mark; null if there is none."""
    opening = f"make_valid_utf8(string(substring({content}, 1, {4 * (SNIFF_SAMPLE_CHARS + 1)})))"
    unmarked = substitute(opening, r"^\x{FEFF}")
    return extract(
        f"substring({unmarked}, 1, {SNIFF_SAMPLE_CHARS})",
        r"^(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)",
    )


def detect_delimiter(header: Sql) -> Sql:
    """The delimiter character that a header line uses most outside double quotes."""
    bare = substitute(header, '"[^"]*+"?')
    candidates = (
        f"struct(regexp_count({bare}, {literal(f'[{mark}]')}) AS uses, {-at} AS rank, {literal(mark)} AS mark)"
        for at, mark in enumerate(DELIMITERS.values())
    )
    return f"greatest({', '.join(candidates)}).mark"


def unquote(field: Sql) -> Sql:
    """A field's text: what its quotes, if any, enclose, and whatever follows them."""
    inside = substitute(
        f"regexp_extract({field}, {literal('^' + _QUOTED_FIELD_PATTERN)}, 1)", '""', '"'
    )
    return f"concat({inside}, {substitute(field, '^' + _QUOTED_FIELD_PATTERN)})"


def sniff_files(files: DataFrame) -> DataFrame:
    """For each delimited file, the name of its delimiter and its normalised headers."""
    lines = with_columns_no_pushdown(
        project(files, "file_path", line=extract_header_line("content")),
        mark=detect_delimiter("line"),
    )
    field_pattern = f"format_string({literal(f'[%1$s]((?:{_QUOTED_FIELD_PATTERN})?[^%1$s]*+)')}, mark)"
    fields = f"regexp_extract_all(coalesce(mark || line, ''), {field_pattern}, 1)"
    return project(
        lines,
        "file_path",
        delimiter=case_when(
            (f"mark = {literal(mark)}", name) for name, mark in DELIMITERS.items()
        ),
        headers=f"transform({fields}, field -> {rename_index_header(normalize_header(unquote('field')))})",
    )
