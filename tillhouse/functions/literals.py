"""Render Python values as SQL literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

# A Spark SQL expression, which may be just a column name.
Sql = str


def literal(value: str | int | date | datetime) -> Sql:
    """Render a SQL literal. Strings are escaped; datetimes use TIMESTAMP_NTZ to avoid time zone conversion."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + "".join(map(_escape_character, value)) + "'"
    return f"{int(value)}L"


def _escape_character(character: str) -> str:
    is_safe = (
        character.isprintable() or ord(character) > 0xFFFF
    ) and character not in "\\'$"
    return character if is_safe else f"\\u{ord(character):04x}"


def literal_list(values: Iterable[str | int]) -> Sql:
    """Render values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def is_in(value: Sql, options: Iterable[str | int]) -> Sql:
    literals = literal_list(options)
    return f"({value} IN ({literals}))" if literals else "false"


def case_when(cases: Iterable[tuple[Sql, str]]) -> Sql:
    """Build a CASE expression from ordered (condition, text) pairs, defaulting to null."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(text)}" for condition, text in cases
    )
    return f"CASE {branches} END"
