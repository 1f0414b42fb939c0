"""Helpers for using SQL expression strings with the DataFrame API."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value: object) -> str:
    """Render a Python scalar as a SQL literal. Strings are safely escaped, including quotes and ``${variables}``."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def literals(values: Iterable[object]) -> str:
    """Render comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def is_one_of(column: str, values: Iterable[object]) -> str:
    """Build an ``IN`` predicate that never returns null. A null matches only if ``values`` contains ``None``."""
    values = list(values)
    non_null_values = [value for value in values if value is not None]
    includes_null = len(non_null_values) < len(values)
    if not non_null_values:
        return f"({column} IS NULL)" if includes_null else "false"
    if includes_null:
        return f"({column} IS NULL OR {column} IN ({literals(non_null_values)}))"
    return f"({column} IS NOT NULL AND {column} IN ({literals(non_null_values)}))"


def map_lookup(
    column: str, mapping: Mapping[object, object], default: object = None
) -> str:
    """Look up the column in a small mapping, returning ``default`` if the key is missing or maps to ``None``."""
    entries = [
        item
        for key, value in mapping.items()
        if value is not None
        for item in (key, value)
    ]
    if not entries:
        return literal(default)
    return f"coalesce(try_element_at(map({literals(entries)}), {column}), {literal(default)})"


def only_if(condition: str, value: str) -> str:
    """Return the value when the condition is true, otherwise null."""
    return f"CASE WHEN {condition} THEN {value} END"


def all_present(*columns: str) -> str:
    """Check whether all columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def named_struct(**fields: str) -> str:
    """Build a struct with the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def named(**expressions: str) -> list[Column]:
    """Convert expressions to aliased columns for ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def project(rows: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select the given columns, followed by derived columns."""
    return rows.selectExpr(
        *columns,
        *(f"{expression} AS `{name}`" for name, expression in expressions.items()),
    )


def summarise(rows: DataFrame, by: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Aggregate to one row per group, or to exactly one row if there are no grouping columns."""
    return rows.groupBy(*by).agg(*named(**aggregates))
