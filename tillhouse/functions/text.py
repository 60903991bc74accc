"""Trimming, case normalisation, missing-value handling and card number hashing."""

from __future__ import annotations

import re

from tillhouse.functions.literals import Sql, is_in, literal

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Matches zero or more Unicode whitespace characters.
PADDING_PATTERN = r"\p{IsWhite_Space}*+"


def matches(text: Sql, pattern: str) -> Sql:
    return f"({text} RLIKE {literal(pattern)})"


def extract(text: Sql, pattern: str) -> Sql:
    """Extract the first capture group, or null if the pattern does not match or the group is empty."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, 1), '')"


def substitute(text: Sql, pattern: str, replacement: str = "") -> Sql:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def trim(text: Sql) -> Sql:
    """Strip Unicode whitespace from both ends; Spark's built-in `trim` strips ASCII spaces only."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def nullify_tokens(text: Sql, *tokens: str, any_case: bool = False) -> Sql:
    """Replace the given missing-value tokens with null."""
    comparison_text = f"lower({text})" if any_case else text
    return f"if({is_in(comparison_text, tokens)}, NULL, {text})"


def null_unless_in(text: Sql, *allowed: str) -> Sql:
    """Keep the allowed values and replace all others with null."""
    return extract(text, rf"^({'|'.join(map(re.escape, allowed))})\z")


def is_missing(text: Sql) -> Sql:
    """Check whether a required field is null, blank or the export placeholder `nan`."""
    return f"({text} IS NULL OR {trim(text)} = '' OR lower({text}) = 'nan')"


def clean_optional_id(text: Sql) -> Sql:
    """Trim an ID and replace blanks, `nan` and `none` (case-insensitive) with null."""
    return nullify_tokens(trim(text), "", "nan", "none", any_case=True)


def title_case(text: Sql) -> Sql:
    """Convert to title case, treating every non-letter as a word boundary: `non-binary` becomes `Non-Binary`.

    `initcap` only splits on spaces, so a temporary space is inserted after each non-letter.
    """
    spaced = substitute(text, r"(\P{L})", "$1 ")
    return substitute(f"initcap({spaced})", r"(\P{L}) ", "$1")


def clean_category(text: Sql) -> Sql:
    """Trim and title-case a category label, replacing `nan` with null."""
    return f"nullif({title_case(trim(text))}, 'Nan')"


def clean_attribute(text: Sql) -> Sql:
    """Trim a dimension attribute, replacing `nan` and `None` with null."""
    return nullify_tokens(trim(text), "nan", "None")


def hash_card_number(card_number: Sql) -> Sql:
    """Hash a card number with SHA-256 to produce a deterministic join key.

    The hash is unsalted and card numbers can be enumerated, so this is not anonymisation.
    """
    return f"sha2({nullify_tokens(card_number, 'nan', any_case=True)}, 256)"


def normalize_header(header: Sql) -> Sql:
    """Convert a column name to snake case: ` Delay in-Days` becomes `delay_in_days`."""
    return substitute(f"lower({trim(header)})", "[ _-]+", "_")


def rename_index_header(header: Sql) -> Sql:
    """Rename a normalised header to `raw_index` if it is the unnamed index column of an exported DataFrame."""
    return substitute(header, r"(?s)^(unnamed:.*)?\z", "raw_index")
