"""Diff the fact tables and marts of two stored warehouse releases."""

from functools import partial

from pyspark.sql import DataFrame

from pledgelens.functions.sql import (
    literal,
    literals,
    only_if,
    project,
    named_struct,
    summarise,
)
from pledgelens.operators.key_filter import KeyFilter, bloom_slot_expr
from pledgelens.operators.reshape import union_by_name
from pledgelens.schemas import DEFECT_KEY, ROW_KEY
from pledgelens.session import run_concurrently
from pledgelens.sources.scratch import spooled
from pledgelens.sources.store import Version

# Tables to compare, mapped to the key columns used to match their rows.
COMPARED_TABLES = {
    "fact_collateral": ROW_KEY,
    "work_list": ROW_KEY,
    "fact_incident": DEFECT_KEY,
    "rule_coverage": ("snapshot", "rule_id"),
    "exposure_by_reliability": ("snapshot", "currency", "level"),
    "rule_pareto": ("snapshot", "rule_id"),
    "snapshot_transitions": ("appraisal_id",),
    "geo_concentration": ("snapshot", "zone_name", "province", "canton", "currency"),
    "appraiser_quality": ("snapshot", "appraiser_id"),
    "compare_strategies": ("strategy_no",),
    "unattributed_loans": ("snapshot", "currency", "reason"),
}

# Rank and free-text columns. Like surrogate keys, they change when other rows or thresholds do.
_IGNORED_COLUMNS = ("priority", "observed", "expected", "detail")
_DIFF_KEY = (
    "table_name",
    *(f"key_{i}" for i in range(1, 1 + max(map(len, COMPARED_TABLES.values())))),
)

# Tables that grow with the portfolio and are mostly unchanged. Their unchanged keys are filtered out first.
_HASH_FILTERED_TABLES = ("fact_collateral", "fact_incident", "snapshot_transitions")

_IN_BOTH = "rows_before > 0 AND rows_after > 0"
_HAS_MULTIPLE_ROWS = f"({_IN_BOTH} AND rows_before + rows_after > 2)"


def compare_releases(before: Version, after: Version) -> DataFrame:
    """Return one row per table and key whose rows differ as multisets, listing the changed non-key columns.

    One aggregation handles keys that have a single row on each side or exist on only one side. The rest are
    compared as multisets. Rows are never collected per key, so a key may have any number of them. Raises if a
    table is missing from either release.
    """
    name_cases = " ".join(
        f"WHEN '{name}' THEN array({literals(_get_compared_columns(before, name))})"
        for name in COMPARED_TABLES
    )
    read_tasks = [
        partial(_union_releases, name, before, after) for name in COMPARED_TABLES
    ]
    combined_df = union_by_name(run_concurrently(before.store.spark, read_tasks))
    diff_df = spooled(
        _diff_single_rows(combined_df).filter(f"differs OR {_HAS_MULTIPLE_ROWS}")
    )
    multiset_diff_df = _diff_multisets(
        KeyFilter.of(diff_df.filter(_HAS_MULTIPLE_ROWS), _DIFF_KEY).candidates(
            combined_df
        )
    )

    changed_names = f"array_join(transform(changed, place -> (CASE table_name {name_cases} END)[place]), '; ')"
    return project(
        union_by_name(
            [
                diff_df.filter(f"NOT {_HAS_MULTIPLE_ROWS}"),
                multiset_diff_df.filter(f"differs AND {_HAS_MULTIPLE_ROWS}"),
            ]
        ),
        *_DIFF_KEY,
        change_kind="CASE WHEN rows_before = 0 THEN 'ADDED' WHEN rows_after = 0 THEN 'REMOVED' ELSE 'CHANGED' END",
        rows_before="rows_before",
        rows_after="rows_after",
        changed_columns=only_if(_IN_BOTH, changed_names),
    )


def _diff_single_rows(combined_df: DataFrame) -> DataFrame:
    """Return each key's row counts and ``changed`` column indices, comparing one row from each release."""
    per_key_df = summarise(
        combined_df,
        _DIFF_KEY,
        rows_before="sum(old)",
        rows_after="sum(new)",
        was=f"max({only_if('old = 1', 'cells')})",
        now=f"max({only_if('new = 1', 'cells')})",
    )
    cell_differs = "place >= least(size(was), size(now)) OR NOT get(was, place) <=> get(now, place)"
    changed_expr = only_if(
        _IN_BOTH,
        f"filter(sequence(0, greatest(size(was), size(now)) - 1), place -> {cell_differs})",
    )
    return project(
        per_key_df,
        *_DIFF_KEY,
        "rows_before",
        "rows_after",
        differs="NOT was <=> now",
        changed=changed_expr,
    )


def _diff_multisets(combined_df: DataFrame) -> DataFrame:
    """Diff keys with any number of rows. One aggregation cancels out equal rows, and a second equal column values."""
    row_counts_df = summarise(
        combined_df, [*_DIFF_KEY, "cells"], old="sum(old)", new="sum(new)"
    )
    row_sentinel = named_struct(column_no="-1", value="string(NULL)")
    cells_expr = f"transform(if(old != new, cells, array()), (cell, place) -> {named_struct(column_no='place', value='cell')})"
    exploded_df = row_counts_df.selectExpr(
        *_DIFF_KEY, "old", "new", f"inline(array_prepend({cells_expr}, {row_sentinel}))"
    )
    return summarise(
        summarise(
            exploded_df,
            [*_DIFF_KEY, "column_no", "value"],
            old="sum(old)",
            new="sum(new)",
        ),
        _DIFF_KEY,
        differs="bool_or(column_no >= 0)",
        rows_before=f"sum({only_if('column_no < 0', 'old')})",
        rows_after=f"sum({only_if('column_no < 0', 'new')})",
        changed=f"sort_array(collect_set({only_if('column_no >= 0 AND old != new', 'column_no')}))",
    )


def _get_compared_columns(release: Version, name: str) -> list[str]:
    excluded = (*COMPARED_TABLES[name], *_IGNORED_COLUMNS)
    return [
        column
        for column in release.schema(name).names
        if column not in excluded and not column.endswith("_key")
    ]


def _union_releases(name: str, before: Version, after: Version) -> DataFrame:
    """Union a table's rows from both releases, pre-filtering large tables to keys whose 64-bit row hashes differ."""
    combined_df = union_by_name(
        [
            _normalise_for_diff(name, before, 1, 0),
            _normalise_for_diff(name, after, 0, 1),
        ]
    )
    if name in _HASH_FILTERED_TABLES:
        keys = _DIFF_KEY[1 : 1 + len(COMPARED_TABLES[name])]
        digests_df = summarise(
            project(combined_df, "*", slot=bloom_slot_expr(keys)),
            ["slot", "digest"],
            surplus="sum(new - old)",
        )
        combined_df = KeyFilter.of_slots(
            digests_df.filter("surplus != 0"), keys
        ).candidates(combined_df)
    return combined_df.drop("digest")


def _normalise_for_diff(name: str, release: Version, old: int, new: int) -> DataFrame:
    """Project a table onto a common schema, so that all tables can be compared in one query plan."""
    key_exprs = [literal(name), *COMPARED_TABLES[name], *["NULL"] * len(_DIFF_KEY)]
    columns = _get_compared_columns(release, name)
    cells_expr = f"array({', '.join(f'string({column})' for column in columns)})"
    string_keys = {
        column: f"string({expr})" for column, expr in zip(_DIFF_KEY, key_exprs)
    }
    # Spark's hash functions skip nulls, so without null flags a value moving to an adjacent null column would be missed.
    hash_args = ", ".join(
        f"{column} IS NULL, string({column})"
        for column in (*COMPARED_TABLES[name], *columns)
    )
    return project(
        release.read(name),
        **string_keys,
        cells=cells_expr,
        digest=f"xxhash64({hash_args})",
        old=str(old),
        new=str(new),
    )
