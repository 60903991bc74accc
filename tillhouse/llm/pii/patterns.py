"""Regex detection of PII that is identifiable by format alone. Every search runs in time linear in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Prefilter: every IP address or card number lies within one match, so the full text is scanned only once for both.
_NUMERIC = re.compile(r"[0-9][ .0-9-]{6,}")


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails from the `@` outwards; matching the local part first would be quadratic on long runs of letters."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < domain.start():
            yield "email", start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(text: str) -> bool:
    """Return whether `text` has 13 to 19 digits that pass the Luhn check."""
    if not 13 <= len(digits := _extract_digits(text)) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, card numbers and international phone numbers, ordered by kind and then start.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped, not shortened.
    Spans of different kinds may overlap.
    """
    spans = list(_find_emails(text))
    numeric_ranges = [match.span() for match in _NUMERIC.finditer(text)]
    for kind, pattern, is_valid in (("ip", _IP, _is_ip), ("card", _CARD, _is_card)):
        matches = (
            match
            for bounds in numeric_ranges
            for match in pattern.finditer(text, *bounds)
        )
        spans += [(kind, *match.span()) for match in matches if is_valid(match[0])]
    return spans + [
        ("phone", *match.span())
        for match in _PHONE.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    ]
