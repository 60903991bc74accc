"""Key, length, type and referential constraints, validated per row so that an invalid row does not affect others.

A *checked* DataFrame has three extra columns: `rejected`; `violations`, a map from each invalid column to the
reason; and `unfit_values`, the string form of values that could not be cast to their column's type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.literals import Sql, case_when, literal
from tillhouse.operators.projection import with_columns, project
from tillhouse.tables import Field, Table

REJECTED = "rejected"
REJECT_FIELDS = (
    Field("_ord", "bigint"),
    Field("violations", "map<string,string>"),
    Field("unfit_values", "map<string,string>"),
)


@dataclass(frozen=True)
class Violation:
    """A condition under which a row is rejected. `value` records the source value if the column cannot hold it."""

    column: str
    reason: str
    when: Sql
    value: Sql | None = None


def overflow_violation(column: str, source: Sql) -> Violation:
    """Build a rule that rejects rows where a non-null `source` became null when converted to `column`."""
    return Violation(
        column, "overflow", f"{column} IS NULL AND {source} IS NOT NULL", source
    )


def _schema_violations(table: Table) -> list[Violation]:
    length_limited = [field for field in table.fields if field.max_length]
    return [
        Violation(table.key, "null_key", f"{table.key} IS NULL"),
        *(
            Violation(
                field.name, "too_long", f"length({field.name}) > {field.max_length}"
            )
            for field in length_limited
        ),
    ]


def check(rows: DataFrame, table: Table, *extra_rules: Violation) -> DataFrame:
    """Validate each row against the table's key and length constraints and any `extra_rules`.

    If a column violates several rules, only the first is reported.
    """
    rules = [*_schema_violations(table), *extra_rules]
    violation_exprs = (
        case_when(
            (rule.when, f"{column}:{rule.reason}")
            for rule in rules
            if rule.column == column
        )
        for column in dict.fromkeys(rule.column for rule in rules)
    )
    raw_value_entries = (
        f"'{rule.column}', if({rule.when}, string({rule.value}), NULL)"
        for rule in rules
        if rule.value
    )
    return with_columns(
        rows,
        rejected=f"({' OR '.join(f'({rule.when})' for rule in rules)}) IS TRUE",
        violations=f"if(rejected, str_to_map(concat_ws(',', {', '.join(violation_exprs)})), NULL)",
        unfit_values=f"if(rejected, CAST(map({', '.join(raw_value_entries)}) AS map<string,string>), NULL)",
    )


def filter_accepted(checked_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the validation columns."""
    return checked_df.filter(f"NOT {REJECTED}").drop(
        REJECTED, "violations", "unfit_values"
    )


def conform_to_schema(rows: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select and cast the table's columns (null if missing), followed by any validation columns and `extra_columns`."""
    input_columns = {name: f"`{name}`" for name in rows.columns}
    validation_fields = (
        (*REJECT_FIELDS, Field(REJECTED, "boolean"))
        if REJECTED in input_columns
        else ()
    )
    cast_exprs = [
        f"CAST({input_columns.get(field.name, 'NULL')} AS {field.type}) AS `{field.name}`"
        for field in dict.fromkeys((*table.fields, *validation_fields))
    ]
    return rows.selectExpr(*cast_exprs, *extra_columns)


def list_violations(rejected_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per rejected row and invalid column, with the invalid value and the full record as JSON."""
    record_json = f"to_json(struct({', '.join(table.columns)}))"
    violations_df = project(
        rejected_df,
        "_ord",
        "unfit_values",
        "explode(violations) AS (column_name, reason)",
        record=record_json,
    )
    return project(
        violations_df,
        f"{literal(table.name)} AS table_name",
        "_ord",
        "column_name",
        "reason",
        "coalesce(unfit_values[column_name], from_json(record, 'map<string,string>')[column_name]) AS value",
        "record",
    )
