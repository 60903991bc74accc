from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from tests.support import make_df, collect_sorted_tuples
from tillhouse.functions import dates, numbers, text
from tillhouse.functions.literals import literal
from tillhouse.plans.entities import normalize_gender
from tillhouse.plans.orders import resolve_arrivals

CASES = {
    "trim": (
        text.trim("x"),
        {"\t a b\xa0\n": "a b", "\N{EM SPACE}": "", "\x1fa": "\x1fa", None: None},
    ),
    "category": (
        text.clean_category("x"),
        {
            "ready_made": "Ready_Made",
            " KID'S  wear": "Kid'S  Wear",
            "3d": "3D",
            "éCLAIR": "Éclair",
        }
        | {"NAN": None, "": ""},
    ),
    "gender": (
        normalize_gender("x"),
        {"non-binary": "Non-Binary", " MALE ": "Male", "m": None},
    ),
    "attribute": (
        text.clean_attribute("x"),
        {" nan": None, "None": None, "NaN": "NaN", " ": ""},
    ),
    "is_missing": (
        text.is_missing("x"),
        {None: True, "\t": True, "NAN": True, " nan": False, "None": False},
    ),
    "header": (
        text.normalize_header("x"),
        {" Delay in  Days ": "delay_in_days", "a_-_b": "a_b"},
    ),
    "token": (
        f"length({text.hash_card_number('x')})",
        {"NaN": None, None: None, " nan": 64, "": 64},
    ),
    "price": (
        numbers.to_money(numbers.extract_price("x")),
        {
            "$1,234.50": Decimal("1234.50"),
            "₱ 99": 99,
            "33.975": Decimal("33.98"),
            "-.005": Decimal("-0.01"),
        }
        | {"1.5e2": 150, "0.004" + "9" * 50: 0, "1e-999999999": 0, "0e999": 0}
        | dict.fromkeys(
            ["free", "nan", "4d", "1 2", "", "99999999.995", "1e999999999999", "١٢"]
        ),
    ),
    "is_positive": (
        numbers.is_positive(numbers.extract_number("x")),
        {
            "1e-400": True,
            "+.01": True,
            "0.0e5": False,
            "-1": False,
            "inf": False,
            None: False,
        },
    ),
    "percent": (
        numbers.parse_percent("x"),
        {"15%": 15, "10%%": 10, "150": 100, "12.345": Decimal("12.35"), "1e999": 100}
        | dict.fromkeys(["-5", "10pct", "nan", None, "1e-99999"], 0),
    ),
    "strict_quantity": (
        numbers.truncate_to_integer(numbers.strict_quantity("x")),
        {"4pcs": 4, "4.7": 4, "1e2": 100, "1e2pcs": 1, "-2": -2, "-.5": 0}
        | {"3." + "9" * 40: 3, "2147483647.9": 2**31 - 1}
        | dict.fromkeys(["x3", "-2pcs", "abc", None, "2147483648"]),
    ),
    "lenient_quantity": (
        numbers.truncate_to_integer(numbers.lenient_quantity("x")),
        {
            "4.7": 4,
            "1e2": 1,
            "-2": 2,
            "x3": 3,
            "0": 0,
            "abc": 1,
            None: 1,
            "9" * 11: None,
        },
    ),
    "batch_flag": (
        numbers.has_integer_part(numbers.extract_number("x")),
        {"2": True, "1e99": True, "0.5": False, "True": False},
    ),
    "weekly_flag": (
        numbers.is_nonzero(numbers.extract_number("x")),
        {"-1": True, "0.5": True, "0.0": False, "yes": False},
    ),
    "timestamp": (
        dates.parse_timestamp("x"),
        dict.fromkeys(
            ["2024-03-09", " 2024/3/9\n", "03/09/2024", "20240309"],
            datetime(2024, 3, 9),
        )
        | dict.fromkeys(["MAR 9, 2024", "9 mar 2024"], datetime(2024, 3, 9))
        | {"13/04/2024 7:05": datetime(2024, 4, 13, 7, 5)}
        | {"2024-03-09T14:05:06.25": datetime(2024, 3, 9, 14, 5, 6, 250000)}
        | {"0001-01-01": datetime.min, "2018-11-04 0:30": datetime(2018, 11, 4, 0, 30)}
        | dict.fromkeys(
            [
                "2024-02-30",
                "2024-3-9",
                "2024",
                "0000-01-01",
                "13/13/2024",
                "9 Mrz 2024",
                "today",
                None,
            ]
        )
        | dict.fromkeys(
            [
                "2024-03-09 24:00",
                "2024-03-09 1:02:60",
                "2024-03-09 1:02Z",
                "2024-03-09 1:02:03.1234567",
            ]
        ),
    ),
    "iso_day": (
        dates.iso_day("x"),
        {
            "2024-03-09 whenever": date(2024, 3, 9),
            " 2024-03-09": None,
            "2023-02-29": None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values(spark, name):
    expression, expected = CASES[name]
    actual = (
        make_df(spark, x=pa.array(list(expected), pa.string()))
        .selectExpr("x", f"{expression} AS y")
        .toArrow()
    )
    assert dict(zip(actual["x"].to_pylist(), actual["y"].to_pylist())) == expected


def test_sql_literals_round_trip_special_characters(spark):
    strings = [
        "it's",
        "back\\slash\\u0041",
        "${spark.master}",
        "line\nbreak\0",
        "😀",
        "--",
        ":name ?",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, strings)).first()) == strings


def test_arrival_estimates(spark):
    expected = {
        "13days": (datetime(2024, 1, 23, 8), "duration"),
        " 1 DAY": (datetime(2024, 1, 11, 8), "duration"),
        "2040-01-01": (datetime(2040, 1, 1), "iso"),
        "12/20/2024": (datetime(2024, 12, 20), "date"),
        **dict.fromkeys(
            ["12/20/2040", "2040-01-01 0:00", "7", "soon", "3000000days"],
            (None, "none"),
        ),
    }
    orders_df = make_df(spark, given=list(expected)).selectExpr(
        "given", "given AS estimated_arrival", "'2024-01-10 8:00' AS transaction_date"
    )
    resolved_rows = collect_sorted_tuples(
        resolve_arrivals(orders_df), "given", "estimated_arrival", "basis"
    )
    assert {
        raw_value: (timestamp, basis) for raw_value, timestamp, basis in resolved_rows
    } == expected
