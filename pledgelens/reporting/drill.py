"""Drill-across queries over the three fact tables, for any combination of measures and grouping attributes."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from pledgelens.errors import InvalidInput
from pledgelens.functions.numeric import fraction, total
from pledgelens.functions.sql import with_columns, is_one_of, map_lookup, summarise
from pledgelens.operators.reshape import union_by_name
from pledgelens.operators.skew import null_safe_join
from pledgelens.policy import CURRENCIES
from pledgelens.warehouse.marts import sum_by_currency
from pledgelens.warehouse.views import DATE_COLUMNS, FLAGGED, MEMBER_COLUMNS, UNRELIABLE

type Selection = Mapping[str, Iterable[object]]

APPRAISER_ATTRIBUTES = ("appraiser_id", "appraiser_active")
RULE_ATTRIBUTES = ("rule_id", "severity", "rule_owner", "dimension")
_ROW_ATTRIBUTES = (
    "snapshot",
    "level",
    "appraisal_id",
    "parcel_id",
    *MEMBER_COLUMNS,
    *DATE_COLUMNS,
)

# The attributes that apply to each fact table. Filtering or grouping by any other has no effect on that table.
ATTRIBUTES = {
    "collateral": (*_ROW_ATTRIBUTES, "currency"),
    "incidents": (*_ROW_ATTRIBUTES, *RULE_ATTRIBUTES),
    "coverage": ("snapshot", *RULE_ATTRIBUTES),
}
# The extra attributes of a fact table that has been exploded by slicer.
SLICE = ("slicer", "member")


@dataclass(frozen=True)
class Measure:
    """An aggregate over one fact table. For groups with no rows, counts are 0 and other measures are null.

    Attributes in ``ignores`` are excluded from filtering and grouping. A ``lagged`` measure is computed on the previous
    snapshot. With ``histogram_of``, the input is pre-aggregated to that column's distinct values and their ``frequency``.
    """

    fact: str
    aggregate: str = ""
    is_count: bool = False
    ignores: tuple[str, ...] = ()
    lagged: bool = False
    histogram_of: str | None = None


@dataclass(frozen=True)
class Comparison:
    """An expression over measures. In a window spec, ``{rules}`` partitions by the non-rule grouping attributes."""

    measures: tuple[str, ...]
    expression: str


def _make_currency_measures(
    prefix: str, amount_column: str, where: str = "true"
) -> dict[str, Measure]:
    return {
        name: Measure("collateral", expr)
        for name, expr in sum_by_currency(prefix, amount_column, where).items()
    }


def _make_reliable_share_measure(currency: str) -> Measure:
    currency_filter = f"currency = '{currency}'"
    return Measure(
        "collateral",
        fraction(
            total("balance", f"NOT {FLAGGED} AND {currency_filter}"),
            total("balance", currency_filter),
        ),
    )


_FLAGGED_RATE = Measure("collateral", fraction(f"count_if({FLAGGED})", "count(*)"))

MEASURES = {
    "row_count": Measure("collateral", "count(*)", is_count=True),
    "with_loan": Measure("collateral", "count(balance)", is_count=True),
    "unreliable": Measure("collateral", f"count_if({UNRELIABLE})", is_count=True),
    "flagged": Measure("collateral", f"count_if({FLAGGED})", is_count=True),
    "flagged_rate": _FLAGGED_RATE,
    "previous_rate": replace(_FLAGGED_RATE, lagged=True),
    "overall_rate": replace(_FLAGGED_RATE, ignores=APPRAISER_ATTRIBUTES),
    "median_age_days": Measure(
        "collateral", "percentile(age_days, 0.5, frequency)", histogram_of="age_days"
    ),
    "mean_ltv": Measure("collateral", fraction("sum(ltv)", "count(ltv)")),
    **_make_currency_measures("balance", "balance"),
    **_make_currency_measures("collateral", "collateral_value"),
    **_make_currency_measures("exposure", "unreliable_exposure"),
    **_make_currency_measures("reliable", "balance", f"NOT {FLAGGED}"),
    **{
        f"reliable_share_{code.lower()}": _make_reliable_share_measure(code)
        for code in CURRENCIES
    },
    "ranking_equivalent": Measure("collateral", "sum(ranking_balance)"),
    "incidents": Measure("incidents", "count(*)", is_count=True),
    "affected_ids": Measure(
        "incidents", "count(DISTINCT struct(appraisal_id))", is_count=True
    ),
    "evaluations": Measure("coverage", "sum(row_count)"),
    "not_applicable": Measure("coverage", "sum(not_applicable)"),
    "evaluated_share": Measure(
        "coverage", fraction("sum(passed + failed)", "sum(row_count)")
    ),
}

_RATES = ("flagged_rate", "previous_rate")
_DIRECTIONS = {-1: "BETTER", 0: "SAME", 1: "WORSE"}
_ALL_RULE_INCIDENTS = "sum(incidents) OVER ({rules})"

COMPARISONS = {
    "change_points": Comparison(_RATES, "100 * (flagged_rate - previous_rate)"),
    "relative_reduction": Comparison(
        _RATES, fraction("previous_rate - flagged_rate", "previous_rate")
    ),
    "direction": Comparison(
        _RATES, map_lookup("int(sign(flagged_rate - previous_rate))", _DIRECTIONS)
    ),
    "incident_share": Comparison(
        ("incidents",), fraction("incidents", _ALL_RULE_INCIDENTS)
    ),
    # The window's range frame gives tied rules the same running share.
    "running_share": Comparison(
        ("incidents",),
        fraction(
            "sum(incidents) OVER ({rules} ORDER BY incidents DESC)", _ALL_RULE_INCIDENTS
        ),
    ),
}


def get_measure_exprs(*names: str) -> dict[str, str]:
    """Return the SQL expressions for the named measures, so that every report computes them the same way."""
    return {name: MEASURES[name].aggregate for name in names}


def get_comparison_exprs(*names: str, by: Sequence[str] = ()) -> dict[str, str]:
    """Return the SQL expressions for the named comparisons, for a table at the grain given in ``by``."""
    partition_keys = [name for name in by if name not in RULE_ATTRIBUTES]
    partition_clause = (
        f"PARTITION BY {', '.join(partition_keys)}" if partition_keys else ""
    )
    return {
        name: COMPARISONS[name].expression.format(rules=partition_clause)
        for name in names
    }


def apply_filters(
    df: DataFrame, where: Selection | None, applicable_attributes: Sequence[str]
) -> DataFrame:
    """Filter rows to the values selected in ``where``, skipping filters outside ``applicable_attributes``."""
    where = where or {}
    unknown_attributes = [
        name
        for name in where
        if not any(name in attributes for attributes in ATTRIBUTES.values())
    ]
    if unknown_attributes:
        raise InvalidInput(
            f"there is no attribute {unknown_attributes[0]} to filter by"
        )
    return df.filter(
        " AND ".join(
            is_one_of(name, where[name])
            for name in where
            if name in applicable_attributes
        )
        or "true"
    )


def drill_across(
    facts: Mapping[str, DataFrame],
    measures: Sequence[str],
    by: Sequence[str],
    where: Selection | None = None,
) -> DataFrame:
    """Compute the requested ``MEASURES`` and ``COMPARISONS``. ``where`` maps attributes to their accepted values.

    Each fact table is filtered and aggregated before joining, so amounts never fan out across incidents. The output
    has one row per group in the fact tables that support every attribute in ``by``; measures at a coarser grain are
    repeated on those rows. A lagged measure is null unless the query groups by snapshot or selects exactly one.
    """
    where = {name: list(values) for name, values in (where or {}).items()}
    unknown_measures = [name for name in measures if name not in MEASURES | COMPARISONS]
    if unknown_measures or not measures:
        raise InvalidInput(f"choose known measures, not {unknown_measures}")
    comparisons = [name for name in measures if name in COMPARISONS]
    required_measures = {
        *measures,
        *(base for name in comparisons for base in COMPARISONS[name].measures),
    }

    measures_by_scope = defaultdict(list)
    for name, measure in MEASURES.items():
        if name in required_measures:
            measures_by_scope[replace(measure, aggregate="", is_count=False)].append(
                name
            )
            measures_by_scope.setdefault(Measure(measure.fact), [])
    agg_dfs = [
        _aggregate_fact(facts[scope.fact], scope, names, by, where)
        for scope, names in measures_by_scope.items()
    ]
    result_df = _merge_aggregates(
        [agg_df for agg_df in agg_dfs if set(by) <= set(agg_df.columns)], by
    )
    for agg_df in agg_dfs:
        if not set(by) <= set(agg_df.columns):
            result_df = _attach_coarser_measures(
                result_df,
                agg_df.drop("_has_rows"),
                [name for name in by if name in agg_df.columns],
            )
    result_df = result_df.fillna(
        0,
        [
            name
            for names in measures_by_scope.values()
            for name in names
            if MEASURES[name].is_count
        ],
    )
    return with_columns(result_df, **get_comparison_exprs(*comparisons, by=by)).select(
        *by, *measures
    )


def _aggregate_fact(
    df: DataFrame,
    scope: Measure,
    measures: Sequence[str],
    by: Sequence[str],
    where: Selection,
) -> DataFrame:
    """Aggregate measures that share a scope, filtering and grouping by the attributes that apply to it."""
    fact_attributes = [
        *ATTRIBUTES[scope.fact],
        *(name for name in SLICE if name in df.columns),
    ]
    applicable_attributes = [
        name for name in fact_attributes if name not in scope.ignores
    ]
    group_keys = [name for name in by if name in applicable_attributes]
    if scope.lagged:
        has_snapshot_grain = (
            "snapshot" in by or len(set(where.get("snapshot", ()))) == 1
        )
        snapshots = (
            sorted(row.snapshot for row in df.select("snapshot").distinct().collect())
            if has_snapshot_grain
            else []
        )
        next_snapshot_expr = map_lookup("snapshot", dict(zip(snapshots, snapshots[1:])))
        df = with_columns(
            df.filter(is_one_of("snapshot", snapshots[:-1])),
            snapshot=f"string({next_snapshot_expr})",
        )
    df = apply_filters(df, where, applicable_attributes)
    if scope.histogram_of:
        df = summarise(df, [*group_keys, scope.histogram_of], frequency="count(*)")
    return summarise(
        df,
        group_keys,
        **get_measure_exprs(*measures),
        _has_rows=f"bool_or({not scope.lagged})",
    )


def _merge_aggregates(agg_dfs: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Full outer join aggregates that share the same keys, using a union and a single aggregation."""
    if not agg_dfs:
        raise InvalidInput(
            f"none of these measures can be grouped by all of {', '.join(by)}"
        )
    merged_df = union_by_name(agg_dfs)
    if len(agg_dfs) > 1:
        merged_df = summarise(
            merged_df,
            by,
            **{name: f"max({name})" for name in merged_df.columns if name not in by},
        )
    return merged_df.filter("_has_rows") if by else merged_df


def _attach_coarser_measures(
    df: DataFrame, coarser_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    if join_keys:
        return null_safe_join(df, coarser_df, join_keys, "left")
    return df.withColumns(
        {name: coarser_df.select(name).scalar() for name in coarser_df.columns}
    )
