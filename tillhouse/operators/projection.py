"""Projection and aggregation helpers that use keyword argument names as SQL column aliases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tillhouse.functions.literals import Sql


def _alias_expressions(columns: Mapping[str, Sql]) -> list[Sql]:
    return [f"{expression} AS `{name}`" for name, expression in columns.items()]


def _star_except(rows: DataFrame, columns: Mapping[str, Sql]) -> list[Sql]:
    replaced_columns = [f"`{name}`" for name in rows.columns if name in columns]
    if len(replaced_columns) == len(rows.columns):
        return []
    return [f"* EXCEPT ({', '.join(replaced_columns)})" if replaced_columns else "*"]


def project(rows: DataFrame, /, *kept: Sql, **columns: Sql) -> DataFrame:
    """Select only the given columns and aliased expressions."""
    return rows.selectExpr(*kept, *_alias_expressions(columns))


def with_columns(rows: DataFrame, /, **columns: Sql) -> DataFrame:
    """Add or replace columns. Each expression can reference input columns and any new columns defined before it."""
    return project(rows, *_star_except(rows, columns), **columns)


def with_columns_no_pushdown(rows: DataFrame, /, **columns: Sql) -> DataFrame:
    """Like `with_columns`, but block predicate pushdown. Expressions can only reference input columns.

    Use this for expensive values that are filtered on later. The optimizer pushes a filter below a projection by
    inlining the projected expressions, which repeats string parsing for every reference. It cannot push through
    a generator's output, so the expressions are wrapped in a single-row generator.
    """
    return rows.selectExpr(
        *_star_except(rows, columns),
        f"inline(array(struct({', '.join(_alias_expressions(columns))})))",
    )


def aggregate(rows: DataFrame, /, *keys: str, **aggregations: Sql) -> DataFrame:
    """Group by `keys` and compute the given aggregations. Without keys, return exactly one row."""
    return rows.groupBy(*keys).agg(*map(expr, _alias_expressions(aggregations)))


def observe_metrics(
    rows: DataFrame, /, **metrics: Sql
) -> tuple[DataFrame, Observation]:
    """Return the rows unchanged, with an Observation that collects `metrics` during the first action on them."""
    observation = Observation()
    return (
        rows.observe(observation, *map(expr, _alias_expressions(metrics))),
        observation,
    )
