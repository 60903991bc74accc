"""Deduplicate, clean and validate staged products, campaigns, users, merchants and staff.

Step order affects the result. Deduplication runs before validation, so an invalid first row takes precedence
over later valid rows with the same id.

For products, campaigns and users, validation retains the rows that cleaning drops and records the reason in
`dropped_by`. Each row also counts the source rows (`staged_rows`) and raw id variants (`id_spellings`) it
represents. One validated DataFrame therefore provides both the table and its row count reconciliation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.dates import null_if_out_of_range, parse_timestamp
from tillhouse.functions.literals import Sql
from tillhouse.functions.numbers import (
    is_positive,
    extract_price,
    parse_percent,
    to_money,
)
from tillhouse.functions.text import (
    hash_card_number,
    clean_category,
    is_missing,
    nullify_tokens,
    null_unless_in,
    trim,
)
from tillhouse.operators.constraints import check, overflow_violation
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import attach_first_matches
from tillhouse.operators.projection import (
    with_columns,
    with_columns_no_pushdown,
    project,
)
from tillhouse.tables import (
    CORE_CAMPAIGNS,
    CORE_MERCHANTS,
    CORE_PRODUCTS,
    CORE_STAFF,
    CORE_USERS,
)

# Accepted gender values, in canonical form.
GENDERS = ("Male", "Female", "Other", "Non-Binary", "Prefer Not To Say")
MIN_BIRTH_DATE = datetime(1900, 1, 1)

# Aggregations over a validated DataFrame that count staged rows by outcome. They sum to the input row count.
OUTCOME_COUNTS = {
    "duplicate": "zeroifnull(sum(staged_rows - id_spellings))",
    "missing_field": "zeroifnull(sum(if(dropped_by = 'missing_field', id_spellings, 0)))",
    "bad_price": "zeroifnull(sum(if(dropped_by = 'bad_price', id_spellings, 0)))",
    "duplicate_after_trim": "zeroifnull(sum(if(dropped_by IS NULL, id_spellings - 1, 0)))",
    "rejected": "count_if(dropped_by IS NULL AND rejected)",
    "kept": "count_if(dropped_by IS NULL AND NOT rejected)",
}


def normalize_gender(text: Sql) -> Sql:
    """Normalize a gender to its canonical form, or null if it is not an accepted value."""
    return null_unless_in(clean_category(text), *GENDERS)


def _deduplicate_by_trimmed_id(
    df: DataFrame, key: str, drop_reason: Sql, *partition_by: str
) -> DataFrame:
    flagged_df = with_columns_no_pushdown(
        df, dropped_by=drop_reason, **{key: trim(key)}
    )
    return keep_first(
        flagged_df,
        key,
        "dropped_by",
        *partition_by,
        staged_rows="sum(staged_rows)",
        id_spellings="count(*)",
    )


def validate_products(staged_df: DataFrame, *partition_by: str) -> DataFrame:
    """Deduplicate products within each `partition_by` group, and require an id, a name and a positive price."""
    deduped_df = with_columns(
        keep_first(staged_df, "product_id", *partition_by, staged_rows="count(*)"),
        amount=extract_price("price"),
    )
    drop_reason = f"""
        CASE WHEN {is_missing("product_id")} OR {is_missing("product_name")} THEN 'missing_field'
             WHEN NOT {is_positive("amount")} THEN 'bad_price' END"""
    products = with_columns_no_pushdown(
        _deduplicate_by_trimmed_id(
            deduped_df.drop("price"), "product_id", drop_reason, *partition_by
        ),
        product_name=trim("product_name"),
        product_type=clean_category("product_type"),
        price=to_money("amount"),
    )
    return check(products, CORE_PRODUCTS, overflow_violation("price", "amount"))


def validate_campaigns(staged_df: DataFrame) -> DataFrame:
    """Deduplicate campaigns and require an id and a name. An unparseable discount defaults to 0."""
    deduped_df = keep_first(staged_df, "campaign_id", staged_rows="count(*)")
    drop_reason = f"if({is_missing('campaign_id')} OR {is_missing('campaign_name')}, 'missing_field', NULL)"
    campaigns = with_columns(
        _deduplicate_by_trimmed_id(deduped_df, "campaign_id", drop_reason),
        campaign_name=trim("campaign_name"),
        campaign_description=nullify_tokens(
            trim("campaign_description"), "nan", "Nan", "NaN"
        ),
        discount=parse_percent("discount"),
    )
    return check(campaigns, CORE_CAMPAIGNS)


def tokenize_cards(cards: DataFrame) -> DataFrame:
    """Replace the card number in each staged card row with a token."""
    return project(
        cards,
        "_ord",
        "user_id",
        "issuing_bank",
        credit_card_token=hash_card_number("credit_card_number"),
    )


def validate_users(
    profiles: DataFrame, jobs: DataFrame, cards: DataFrame, as_of: datetime
) -> DataFrame:
    """Join each user's first profile, job and card, and validate the result. Dates after `as_of` are set to null.

    Cards are tokenized in the scan stage, so plaintext card numbers are never written to shuffle files.
    """
    cleaned_df = with_columns(
        profiles,
        gender=normalize_gender("gender"),
        user_type=clean_category("user_type"),
        birthdate=parse_timestamp("birthdate"),
        creation_date=parse_timestamp("creation_date"),
    )
    joined_df = attach_first_matches(
        keep_first(cleaned_df, "user_id", staged_rows="count(*)"),
        "user_id",
        project(
            jobs,
            "_ord",
            "user_id",
            "job_title",
            job_level="if(job_title = 'Student', 'N/A', job_level)",
        ),
        tokenize_cards(cards),
    )
    users = with_columns(
        joined_df,
        dropped_by="if(user_id IS NULL OR name IS NULL, 'missing_field', NULL)",
        id_spellings="1L",
        birthdate=f"date({null_if_out_of_range('birthdate', MIN_BIRTH_DATE, as_of)})",
        creation_date=null_if_out_of_range("creation_date", datetime.min, as_of),
    )
    return check(users, CORE_USERS)


def exclude_dropped_rows(validated_df: DataFrame) -> DataFrame:
    """Filter out the rows flagged as dropped during cleaning."""
    return validated_df.filter("dropped_by IS NULL")


def clean_merchants(staged_df: DataFrame) -> DataFrame:
    """Keep the first row per raw merchant id, parse the creation date and check constraints."""
    merchants = with_columns(
        keep_first(staged_df, "merchant_id"),
        creation_date=parse_timestamp("creation_date"),
    )
    return check(merchants, CORE_MERCHANTS)


def clean_staff(staged_df: DataFrame) -> DataFrame:
    """Keep the first row per raw staff id, normalize the job level, parse the creation date and check constraints."""
    staff = with_columns_no_pushdown(
        keep_first(staged_df, "staff_id"), job_level=clean_category("job_level")
    )
    return check(
        with_columns(staff, creation_date=parse_timestamp("creation_date")), CORE_STAFF
    )
