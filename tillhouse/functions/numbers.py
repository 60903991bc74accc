"""Parse numbers, prices, percentages and quantities from text.

Parsing has two steps. `extract_number` and `extract_price` validate the text and return a numeric string,
preserving any magnitude or precision. The other functions then test or cast that string. A null result
from casting a non-null numeric string indicates overflow.
"""

from __future__ import annotations

from tillhouse.functions.literals import Sql, literal
from tillhouse.functions.text import PADDING_PATTERN, extract, matches
from tillhouse.tables import MONEY, MONEY_TOTAL, PERCENT

# Currency symbols and the thousands separator to strip from prices.
PRICE_SYMBOLS = "$,₱"

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def extract_number(text: Sql) -> Sql:
    """Return the trimmed text if it is in decimal or scientific notation, else null (e.g. for `nan` or `4d`)."""
    return extract(text, rf"^{PADDING_PATTERN}({_NUMBER_PATTERN}){PADDING_PATTERN}\z")


def extract_price(text: Sql) -> Sql:
    """Extract the numeric string from a price such as `$1,234.50`."""
    for symbol in PRICE_SYMBOLS:
        text = f"replace({text}, {literal(symbol)})"
    return extract_number(text)


def strict_quantity(text: Sql) -> Sql:
    """Extract a quantity string: the entire trimmed text if it is numeric, otherwise its leading digits."""
    return extract(
        text, rf"^{PADDING_PATTERN}({_NUMBER_PATTERN}(?={PADDING_PATTERN}\z)|\d++)"
    )


def lenient_quantity(text: Sql) -> Sql:
    """Extract the first sequence of digits anywhere in the text, defaulting to `1`."""
    return f"coalesce({extract(text, '([0-9]++)')}, '1')"


def is_positive(numeric_str: Sql) -> Sql:
    """Check whether a numeric string is greater than 0, without rounding. Return false for null."""
    return f"({matches(numeric_str, '^[+]?[0.]*+[1-9]')} IS TRUE)"


def is_nonzero(numeric_str: Sql) -> Sql:
    """Check whether a numeric string is nonzero, without rounding. Return false for null."""
    return f"({matches(numeric_str, '^[+-]?[0.]*+[1-9]')} IS TRUE)"


def _has_exponent(numeric_str: Sql) -> Sql:
    return f"(contains({numeric_str}, 'e') OR contains({numeric_str}, 'E'))"


def _to_decimal(numeric_str: Sql, decimal_type: str) -> Sql:
    # Check the magnitude first, because the cast would expand an extreme exponent digit by digit.
    magnitude = f"abs(try_cast({numeric_str} AS double))"
    return f"""try_cast(
        CASE WHEN NOT {_has_exponent(numeric_str)} THEN {numeric_str}
             WHEN {magnitude} < 1e-30 THEN '0'
             WHEN {magnitude} < 1e38 THEN {numeric_str}
        END AS {decimal_type})"""


def to_money(numeric_str: Sql) -> Sql:
    """Cast a numeric string to the `MONEY` decimal type, rounding half up."""
    return _to_decimal(numeric_str, MONEY)


def truncate_to_integer(numeric_str: Sql) -> Sql:
    """Cast a numeric string to an integer, truncating toward zero."""
    decimal_value = _to_decimal(numeric_str, "decimal(38,27)")
    integer_part = f"try_cast(substring_index({numeric_str}, '.', 1) || '.0' AS double)"
    return f"if({_has_exponent(numeric_str)}, try_cast({decimal_value} AS int), try_cast({integer_part} AS int))"


def has_integer_part(numeric_str: Sql) -> Sql:
    """Check whether a numeric string has a nonzero integer part. Return false for null."""
    return f"({numeric_str} IS NOT NULL AND {truncate_to_integer(numeric_str)} IS DISTINCT FROM 0)"


def parse_percent(text: Sql) -> Sql:
    """Parse a percentage such as `15%`, clamped to 0..100. Invalid input defaults to 0."""
    numeric_str = extract_number(f"replace({text}, '%')")
    percent = f"try_cast({numeric_str} AS double)"
    clamped = f"CASE WHEN {percent} >= 100 THEN '100' WHEN {percent} > 0.001 THEN {numeric_str} ELSE '0' END"
    return f"CAST({clamped} AS {PERCENT})"


def line_amount(quantity: Sql = "quantity", price: Sql = "price") -> Sql:
    """Multiply quantity by unit price with enough decimal precision to avoid rounding or overflow."""
    return f"(CAST({quantity} AS decimal(10,0)) * {price})"


def discount_amount(total: Sql, discount_percent: Sql, is_applied: Sql) -> Sql:
    """Calculate the unrounded discount on a total, or 0 if it was not applied or its percentage is null."""
    return f"({total} * zeroifnull(if({is_applied}, {discount_percent}, NULL)) * 0.01)"


def sum_money(amount: Sql) -> Sql:
    """Sum monetary amounts as decimals, exact to the cent."""
    return f"sum(CAST({amount} AS {MONEY_TOTAL}))"


def mean(value: Sql) -> Sql:
    """Calculate the mean from an exact sum. `avg` would limit the decimal scale and sum integers as floats."""
    return f"try_divide(CAST(sum({value}) AS double), count({value}))"
