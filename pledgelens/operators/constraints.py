"""Scalable, declarative data quality constraints. Each check returns its violations, or no rows if it passes."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pledgelens.functions.sql import (
    is_one_of,
    literal,
    only_if,
    project,
    named_struct,
    summarise,
)
from pledgelens.functions.text import is_missing, full_match
from pledgelens.operators.reshape import union_by_name, unpivot
from pledgelens.operators.skew import has_hot_key

KEYS_PER_TASK = 250_000


@dataclass(frozen=True)
class Bounds:
    """A range constraint on ``value``, the SQL expression for a column's typed value. ``strict`` makes it exclusive."""

    value: str
    low: float | None = None
    high: float | None = None
    strict: bool = False
    required: bool = False

    @property
    def violation(self) -> str:
        """SQL expression that evaluates to MISSING, LOW or HIGH, or to null if the value is valid."""
        or_equal = "=" if self.strict else ""
        return (
            f"CASE WHEN {self.value} IS NULL THEN {literal('MISSING' if self.required else None)}"
            f" WHEN {self.value} <{or_equal} {literal(self.low)} THEN 'LOW'"
            f" WHEN {self.value} >{or_equal} {literal(self.high)} THEN 'HIGH' END"
        )


@dataclass(frozen=True)
class OrderedPair:
    """An ordering constraint on two columns, each read from ``prefix`` + name. Passes if either value is null."""

    low: str
    high: str
    strict: bool = False
    prefix: str = ""

    @property
    def broken(self) -> str:
        return f"{self.prefix}{self.low} {'>=' if self.strict else '>'} {self.prefix}{self.high}"


def violates_domain(column: str, allowed: Iterable[object]) -> str:
    """Return a SQL predicate that is true if the value is null or not in ``allowed``."""
    return f"NOT {is_one_of(column, allowed)}"


def violates_pattern(column: str, pattern: str) -> str:
    """Return a SQL predicate that is true if the value is null or does not fully match ``pattern``."""
    return f"({column} IS NULL OR NOT {full_match(column, pattern)})"


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Nulls are treated as equal.

    Spark sizes partitions by compressed bytes, and ids compress so well that one task would get many millions, so
    the partition count is derived from the row count. Hot keys are counted separately with map-side aggregation.
    """
    subsets, num_partitions = [rows], math.ceil(rows.count() / KEYS_PER_TASK)
    if num_partitions > 1:
        is_hot_key = has_hot_key(rows, keys)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        subsets = [
            rows.filter(f"NOT {is_hot_key}").repartition(
                max(num_partitions, parallelism), *keys
            ),
            rows.filter(is_hot_key),
        ]
    return union_by_name(
        summarise(subset, keys, row_count="count(*)") for subset in subsets
    ).filter("row_count > 1")


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child keys with no matching parent row, with their ``row_count``. Keys containing null never match.

    Both sides are reduced to one row per key before the join, so hot keys and duplicate parents do not affect it.
    """
    child_counts = summarise(child, keys, row_count="count(*)")
    return child_counts.join(
        parent.selectExpr(*keys).distinct(), list(keys), "left_anti"
    )


def find_invalid_values(rows: DataFrame, invalid_when: Mapping[str, str]) -> DataFrame:
    """Return the distinct values matching each column's condition: ``column_name``, ``bad_value``, ``row_count``."""
    violations = _explode_violations(
        rows,
        [],
        {
            column: (condition, {"bad_value": column})
            for column, condition in invalid_when.items()
        },
    )
    return summarise(violations, ["column_name", "bad_value"], row_count="count(*)")


def find_domain_violations(
    rows: DataFrame, domains: Mapping[str, Iterable[object]]
) -> DataFrame:
    """Return the values that are not in their column's allowed set."""
    return find_invalid_values(
        rows,
        {
            column: violates_domain(column, allowed)
            for column, allowed in domains.items()
        },
    )


def find_pattern_violations(rows: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return the values that do not match their column's pattern."""
    return find_invalid_values(
        rows,
        {
            column: violates_pattern(column, pattern)
            for column, pattern in patterns.items()
        },
    )


def find_bounds_violations(
    rows: DataFrame, id_cols: Sequence[str], bounds: Mapping[str, Bounds]
) -> DataFrame:
    """Return one row per input row and column violating its bounds: ``column_name``, ``raw_value``, ``violation``."""
    cases = {
        column: (
            f"{limits.violation} IS NOT NULL",
            {"raw_value": column, "violation": limits.violation},
        )
        for column, limits in bounds.items()
    }
    return _explode_violations(rows, id_cols, cases)


def find_order_violations(
    rows: DataFrame, id_cols: Sequence[str], pairs: Sequence[OrderedPair]
) -> DataFrame:
    """Return one row per input row and out-of-order pair.

    The output has ``id_cols`` plus ``low_column``, ``high_column``, ``low_value`` and ``high_value``.
    """
    cases = {
        f"{pair.low} to {pair.high}": (
            pair.broken,
            {
                "low_column": literal(pair.low),
                "high_column": literal(pair.high),
                "low_value": pair.low,
                "high_value": pair.high,
            },
        )
        for pair in pairs
    }
    return _explode_violations(rows, id_cols, cases).drop("column_name")


def find_missing_required(
    rows: DataFrame, id_cols: Sequence[str], required_when: Mapping[str, str]
) -> DataFrame:
    """Return one row per input row and ``column_name`` that is missing while its ``required_when`` condition holds."""
    missing = {
        column: f"{is_missing(column)} AND {condition}"
        for column, condition in required_when.items()
    }
    return (
        unpivot(rows, id_cols, missing, "column_name", "_missing", "BOOLEAN")
        .filter("_missing")
        .drop("_missing")
    )


def profile_columns(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact row, null, missing and distinct counts per group for each string column not in ``by``.

    Values are pre-aggregated, so each distinct value is shuffled and tested with ``is_missing`` only once.
    """
    columns = {name: name for name in rows.columns if name not in by}
    unpivoted = unpivot(rows, by, columns, "column_name", "value", "STRING")
    value_counts = summarise(unpivoted, [*by, "column_name", "value"], times="count(*)")
    return summarise(
        project(value_counts, "*", absent=is_missing("value")),
        [*by, "column_name"],
        row_count="sum(times)",
        null_count="sum(if(value IS NULL, times, 0))",
        absent_count="sum(if(absent, times, 0))",
        distinct_count="count_if(NOT absent)",
    )


def _explode_violations(
    rows: DataFrame,
    id_cols: Sequence[str],
    cases: Mapping[str, tuple[str, Mapping[str, str]]],
) -> DataFrame:
    """Return ``column_name`` and the details as strings for each named (condition, details) case a row matches."""
    details = {
        name: only_if(
            condition,
            named_struct(
                **{field: f"string({value})" for field, value in fields.items()}
            ),
        )
        for name, (condition, fields) in cases.items()
    }
    violations = unpivot(
        rows, id_cols, details, "column_name", "_details", "STRUCT<>"
    ).filter("_details IS NOT NULL")
    return violations.selectExpr(*id_cols, "column_name", "_details.*")
