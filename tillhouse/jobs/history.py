"""Maintain product catalogue history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.constraints import filter_accepted
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.projection import with_columns, project
from tillhouse.plans.entities import validate_products, exclude_dropped_rows
from tillhouse.store import LoadReport, Store
from tillhouse.tables import PRODUCT_HISTORY

_TRACKED_COLUMNS = ("product_name", "product_type", "price")


def apply_catalogue_loads(store: Store, staged_df: DataFrame) -> LoadReport:
    """Merge staged products into the SCD2 history, adding a version for each change and expiring the previous one.

    Rows with the same `_ingested_at` form a load, which is cleaned independently. Rows no newer than a product's
    current version are skipped, so reapplying a load is idempotent. A product has at most one row per load,
    which bounds the window partition size.
    """
    valid_df = filter_accepted(
        exclude_dropped_rows(validate_products(staged_df, "_ingested_at"))
    )
    incoming_df = project(
        valid_df,
        "product_id",
        *_TRACKED_COLUMNS,
        valid_from="_ingested_at",
        is_stored="false",
    )
    existing_df = project(
        store.read(PRODUCT_HISTORY),
        "product_id",
        *_TRACKED_COLUMNS,
        "valid_from",
        is_stored="true",
    )
    window = "OVER (PARTITION BY product_id ORDER BY valid_from)"
    attributes = f"struct({', '.join(_TRACKED_COLUMNS)})"
    combined_df = with_columns(
        union_by_name([existing_df, incoming_df]),
        since="max(if(is_stored, valid_from, NULL)) OVER (PARTITION BY product_id)",
    )
    candidates_df = combined_df.filter(
        "is_stored OR since IS NULL OR valid_from > since"
    )
    changes_df = with_columns(
        candidates_df, differs=f"NOT ({attributes} <=> lag({attributes}) {window})"
    ).filter("differs")
    history_df = with_columns(
        changes_df,
        version_no=f"row_number() {window}",
        valid_to=f"lead(valid_from) {window}",
    )
    return store.replace(
        PRODUCT_HISTORY, with_columns(history_df, is_current="valid_to IS NULL")
    )
