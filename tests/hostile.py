"""Generate staging tables with dirty and edge-case values. All data, including card numbers, is synthetic."""

import random
from datetime import datetime

from tests.support import write_exports
from tillhouse.sources.exports import EXPORTED_TABLES, JOBS_AND_CARDS

MISSING_VALUES = [None, "", "  ", "nan", "NaN", " nan ", "None", "none", "NaT"]
PADDING = ["", "", "", "", "", " ", "\t", "\n", "\xa0", "\N{IDEOGRAPHIC SPACE}"]
EDGE_CASE_DATES = (
    "2024-02-30|2024-03-09 25:61:00|2023-01-05 soon|2024-03-09T7:05|2024-03-09 14:05:00.123456|0001-01-01|"
    "2024-03-09 14:05:00.1234567|9999-12-31|9999-12-20 23:59:59|0000-01-01|1899-12-31|1582-10-10|2018-12-31|"
    "2018-11-04 00:30:00|2026-01-01|2036-01-01|2024/3/9|03/04/2024|13/04/2024|2/30/2024|12/20/2040|20240309|"
    "20240309 8:00|mar 9, 2024|9 MAR 2024 0:00|9 Mrz 2024|2024-3-9|2024|2024-03-09Z|2025-07-01 00:00:01"
).split("|")
DURATIONS = [
    "13days",
    "1 Day",
    "0days",
    "7",
    "2 weeks",
    "3000000days",
    "99999999999 days",
    "4\xa0DAYS",
    "-3days",
]
EDGE_CASE_NUMBERS = (
    "0 -1 -2.9 3.9 0.5 .5 5. +2 1e2 1E-1 0.004 0.005 33.975 4d 1e400 0e50 inf 4pcs x3 $1,234.50 ₱99 99999999.99 "
    "99999999.995 2147483647 2147483648 99999999999pcs 3000000 -800000 True 15% 10%% 150"
).split()
LABELS = [
    "basic",
    "NON-BINARY",
    "female",
    "kid's wear",
    "3d prints",
    "ready_made",
    "éclairs",
    "Student",
    "x" * 51,
]


def write_dirty_exports(folder, seed=7, size=600):
    """Write dirty exports with skewed keys and many orphaned references to dimension members and parent rows.

    About a third of all order ids are variants of `O0`.
    """
    rng = random.Random(seed)

    def add_noise(base_value, edge_cases=()):
        roll = rng.random()
        if roll < 0.08:
            return rng.choice(MISSING_VALUES)
        value = rng.choice(edge_cases) if edge_cases and roll < 0.35 else base_value
        return (
            rng.choice(PADDING) + value + rng.choice(PADDING)
            if rng.random() < 0.25
            else value
        )

    def generate_id(prefix, cardinality):
        number = 0 if rng.random() < 0.34 else rng.randrange(cardinality)
        edge_case_ids = [
            prefix * 250,
            prefix * 256,
            prefix + "😀",
            prefix + "\N{FULLWIDTH TILDE}",
            prefix.lower() + "1",
        ]
        return add_noise(
            rng.choice(edge_case_ids) if rng.random() < 0.05 else f"{prefix}{number}"
        )

    def generate_timestamp():
        day = f"2024-{rng.randint(5, 8):02d}-{rng.randint(1, 28):02d}"
        return day + rng.choice(["", " 09:30:00", " 23:59:59"])

    def generate_value(column):
        if column.endswith("_id"):
            return generate_id(
                column[0].upper(), size // 3 if column == "order_id" else size // 10
            )
        if column == "estimated_arrival":
            return add_noise(
                rng.choice([generate_timestamp(), *DURATIONS]), EDGE_CASE_DATES
            )
        if column.endswith("date"):
            return add_noise(generate_timestamp(), EDGE_CASE_DATES)
        if column in ("price", "quantity", "delay_in_days", "availed", "discount"):
            return add_noise(str(rng.randint(1, 12)), EDGE_CASE_NUMBERS)
        if column in ("device_address", "credit_card_number"):
            return add_noise(
                f"{rng.choice('aA')}{rng.randrange(size * 8):04d}",
                ["00:00:00:00:00:00"],
            )
        return add_noise(
            rng.choice(["y" * 101, "z" * 256])
            if rng.random() < 0.02
            else rng.choice(LABELS)
        )

    def generate_rows(table):
        num_rows = (
            size * (2 if "item" in table.name else 1)
            if "order_id" in table.columns
            else size // 3
        )
        feeds = ["job", "card"] if table is JOBS_AND_CARDS else ["merchant", "staff"]
        return [
            {column: generate_value(column) for column in table.business_columns}
            | {
                "_ord": ordinal,
                "feed": rng.choice(feeds),
                "_ingested_at": datetime(2024, rng.randint(5, 9), 1),
            }
            | {"_source_file": rng.choice(["a.csv", "b c.pkl", "_d/é.json"])}
            for ordinal in rng.sample(range(2**40), num_rows)
        ]

    return write_exports(
        folder, {table: generate_rows(table) for table in EXPORTED_TABLES}
    )
