"""The two rule sets for building orders, line items and facts."""

from __future__ import annotations

from datetime import date
from enum import Enum

# Inclusive start and end dates.
DateRange = tuple[date, date]


class Rules(Enum):
    """Rules for handling dirty order data.

    BATCH is strict: deduplication keeps the first record of each order, line items are paired in arrival
    order, and rows with an unknown parent or a date outside the calendar are rejected. WEEKLY is lenient
    and insert-only: deduplication keeps the latest record, line items are paired by sorted rank, and
    unknown references become null keys.
    """

    BATCH = "batch"
    WEEKLY = "weekly"

    @property
    def calendar(self) -> DateRange:
        """The inclusive date range that facts can reference, unless the store overrides it."""
        return date(2019, 1, 1), date(2025 if self is Rules.BATCH else 2035, 12, 31)
