"""Summarize a batch's keys as a few ranges to enable data skipping when scanning stored rows.

Ids and dates mostly increase over time, so each stored file and page covers a narrow range. A batch typically has
one run of new keys and a few late-arriving ones; using separate ranges avoids reading the history between them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.literals import Sql, literal
from tillhouse.operators.projection import aggregate, project

Key = str | int | date

_MAX_RANGES = 32
# Keys are grouped by prefix, dropping this many trailing characters. The finest grouping within the limit is used.
_IGNORED_ENDINGS = (3, 5, 7)


@dataclass(frozen=True)
class KeyRanges:
    """Inclusive ranges of a column's values, and whether the column contains nulls."""

    spans: tuple[tuple[Key, Key], ...]
    has_null: bool = False

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeyRanges:
        """Compute at most `_MAX_RANGES` ranges covering every `key` in `rows`, which should be a plain scan.

        Prefix cardinality is estimated first and rows are only grouped if it is low, so scattered keys are never shuffled.
        """
        prefixes = [
            f"left(string({key}), length(string({key})) - {suffix_len})"
            for suffix_len in _IGNORED_ENDINGS
        ]
        key_stats = (f"min({key})", f"max({key})", f"count_if({key} IS NULL) > 0")
        distinct_counts = (
            f"approx_count_distinct({prefix}, 0.1D)" for prefix in prefixes
        )
        low, high, has_null, *estimates = project(
            rows, *key_stats, *distinct_counts
        ).first()
        if low is None:
            return cls((), has_null)
        for prefix, estimate in zip(prefixes, estimates):
            if estimate <= 2 * _MAX_RANGES:
                keys_df = project(
                    rows.filter(f"{key} IS NOT NULL"), value=key, stem=prefix
                )
                ranges = aggregate(
                    keys_df, "stem", low="min(value)", high="max(value)"
                ).take(_MAX_RANGES + 1)
                if len(ranges) <= _MAX_RANGES:
                    return cls(
                        tuple(sorted((row.low, row.high) for row in ranges)), has_null
                    )
        return cls(((low, high),), has_null)

    def condition(self, column: str) -> Sql:
        """Return a range predicate that can be evaluated against Parquet statistics."""
        predicates = [
            f"({column} >= {literal(low)} AND {column} <= {literal(high)})"
            for low, high in self.spans
        ]
        return f"({' OR '.join([*predicates, f'{column} IS NULL' if self.has_null else 'false'])})"

    def may_meet(self, low: Key | None, high: Key | None) -> bool:
        """Return whether data whose non-null values range from `low` to `high` could contain any of these keys."""
        return self.has_null or (
            low is not None
            and any(low <= end and start <= high for start, end in self.spans)
        )
