"""Mixed-format date parsing, date keys and arrival estimates. All timestamps are time zone naive."""

from __future__ import annotations

from datetime import date, datetime

from tillhouse.functions.literals import Sql, literal
from tillhouse.functions.text import PADDING_PATTERN, extract, matches
from tillhouse.tables import TIMESTAMP

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME = r"(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d{1,6})?)?)?"

# Supported date formats besides yyyy-MM-dd. Slash-separated dates ending in a year are parsed month first
# unless the first number cannot be a month.
_NON_ISO_DATE_FORMATS = (
    (rf"({_YEAR})/(\d\d?)/(\d\d?)", "ymd"),
    (rf"(1[0-2]|0?\d)/(\d\d?)/({_YEAR})", "mdy"),
    (rf"(\d\d)/(\d\d?)/({_YEAR})", "dmy"),
    (rf"({_YEAR})(\d\d)(\d\d)", "ymd"),
    (rf"[A-Za-z]{{3}} (\d\d?), ({_YEAR})", "dy"),
    (rf"(\d\d?) [A-Za-z]{{3}} ({_YEAR})", "dy"),
)
_ISO_PATTERN = rf"^{PADDING_PATTERN}({_ISO_DATE}{_TIME}){PADDING_PATTERN}\z"
_NON_ISO_PATTERN = rf"^{PADDING_PATTERN}(?:{'|'.join(pattern for pattern, _ in _NON_ISO_DATE_FORMATS)})({_TIME}){PADDING_PATTERN}\z"
_GROUP_PARTS = "".join(parts for _, parts in _NON_ISO_DATE_FORMATS) + "t"


def _backreferences(part: str) -> str:
    """Concatenate the backreferences to a date part across all formats. Unmatched groups expand to empty strings."""
    return "".join(
        f"${group}"
        for group, group_part in enumerate(_GROUP_PARTS, 1)
        if group_part == part
    )


def parse_timestamp(text: Sql) -> Sql:
    """Parse a date in any supported format, with an optional time. Invalid values become null.

    The formats are `2024-03-09`, `2024/3/9`, `3/9/2024`, `25/3/2024`, `20240309`, `Mar 9, 2024` and
    `9 Mar 2024`. A time follows a space or `T` as `H:mm` or `H:mm:ss`, with up to six fractional-second digits.
    """
    month_from_name = (
        f"nullif(find_in_set(lower({extract(text, '([A-Za-z]{3})')}), '{_MONTHS}'), 0)"
    )
    month = f"coalesce(CAST({month_from_name} AS string), '{_backreferences('m')}')"
    replacement = f"concat_ws('-', '{_backreferences('y')}', {month}, '{_backreferences('d')}{_backreferences('t')}')"
    iso_text = f"if({matches(text, _NON_ISO_PATTERN)}, regexp_replace({text}, {literal(_NON_ISO_PATTERN)}, {replacement}), NULL)"
    return (
        f"try_cast(coalesce({extract(text, _ISO_PATTERN)}, {iso_text}) AS {TIMESTAMP})"
    )


def iso_day(text: Sql) -> Sql:
    """Parse a yyyy-MM-dd prefix of the untrimmed text, or return null if it is missing or invalid."""
    return f"if({matches(text, '^' + _ISO_DATE)}, try_cast(substring({text}, 1, 10) AS date), NULL)"


def date_key(timestamp: Sql) -> Sql:
    """Convert a date or timestamp to an integer yyyyMMdd date key."""
    return f"(year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp}))"


def in_date_range(timestamp: Sql, start_date: date, end_date: date) -> Sql:
    """Check whether a date or timestamp falls within an inclusive date range."""
    return f"(date({timestamp}) >= {literal(start_date)} AND date({timestamp}) <= {literal(end_date)})"


def null_if_out_of_range(timestamp: Sql, earliest: datetime, latest: datetime) -> Sql:
    """Replace timestamps outside the inclusive range with null."""
    return f"if({timestamp} BETWEEN {literal(earliest)} AND {literal(latest)}, {timestamp}, NULL)"


def add_days(timestamp: Sql, days: Sql) -> Sql:
    """Add whole days to a timestamp, preserving the time. Results outside the years 1 to 9999 become null."""
    min_days, max_days = (
        f"datediff({literal(bound)}, date({timestamp}))"
        for bound in (date.min, date.max)
    )
    return f"if({days} BETWEEN {min_days} AND {max_days}, {timestamp} + make_dt_interval({days}), NULL)"


def is_iso_date_only(text: Sql) -> Sql:
    """Check whether the entire trimmed text matches the yyyy-MM-dd pattern."""
    return matches(text, rf"^{PADDING_PATTERN}{_ISO_DATE}{PADDING_PATTERN}\z")


def parse_duration_days(text: Sql) -> Sql:
    """Parse the number of days from a duration such as `13days` or `1 Day`. Other text becomes null."""
    digits = extract(
        text, rf"^{PADDING_PATTERN}(\d++){PADDING_PATTERN}(?i:days?){PADDING_PATTERN}\z"
    )
    return f"try_cast({digits} AS int)"
