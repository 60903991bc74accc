"""Entity and date dimensions. Dimensions keep no history: each build reassigns the surrogate keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import date_key
from tillhouse.functions.literals import literal
from tillhouse.functions.text import clean_attribute
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.projection import with_columns, project
from tillhouse.tables import DIM_PRODUCT, ENTITY_BY_DIMENSION, Table, TableSource


def dimension_members(core: TableSource, dimension: Table) -> DataFrame:
    """Return a dimension's rows without surrogate keys, with strings cleaned and one row per cleaned business key."""
    df = project(core.read(ENTITY_BY_DIMENSION[dimension]), *dimension.business_columns)
    if dimension is DIM_PRODUCT:
        return df
    clean_exprs = {
        field.name: clean_attribute(field.name)
        for field in dimension.fields
        if field.type == "string"
    }
    cleaned_df = with_columns(df, _core_id=dimension.key, **clean_exprs).filter(
        f"{dimension.key} != ''"
    )
    return project(
        keep_first(cleaned_df, dimension.key, by="_core_id"),
        *dimension.business_columns,
    )


def build_dimension(core: TableSource, dimension: Table) -> DataFrame:
    """Build a dimension with surrogate keys 1 to n, assigned in business key order."""
    numbered_df = number_rows(
        dimension_members(core, dimension), dimension.serial, [dimension.key]
    )
    return project(numbered_df, *dimension.columns)


def calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build the date dimension with one row per day in the inclusive range. Weeks start on Monday (day 1)."""
    offsets_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return project(
        project(offsets_df, date=f"date_add({literal(start_date)}, int(id))"),
        date_key=date_key("date"),
        date="date",
        day_of_week="weekday(date) + 1",
        month="month(date)",
        month_name="date_format(date, 'MMMM')",
        quarter="quarter(date)",
        year="year(date)",
        is_weekend="weekday(date) >= 5",
    )
