"""Standard dashboard aggregations. Rates are unrounded fractions from 0 to 1."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from pledgelens.functions.calendar import snapshot_ordinal
from pledgelens.functions.numeric import fraction
from pledgelens.functions.sql import with_columns, literal, only_if, project, summarise
from pledgelens.operators.reshape import explode_records
from pledgelens.policy import CURRENCIES
from pledgelens.reporting.drill import (
    ATTRIBUTES,
    Selection,
    get_measure_exprs,
    get_comparison_exprs,
    drill_across,
    apply_filters,
)
from pledgelens.schemas import ROW_KEY
from pledgelens.warehouse.marts import TRANSITIONS
from pledgelens.warehouse.views import FLAGGED, UNRELIABLE

GOOD_SHARE = Decimal("0.90")
WARNING_SHARE = Decimal("0.80")

BY_ZONE = {"ALL": (), "ZONE": ("zone_name",)}
BY_ZONE_AND_TYPE = {
    **BY_ZONE,
    "TYPE": ("property_type",),
    "ZONE_TYPE": ("zone_name", "property_type"),
}


def roll_up(
    collateral_df: DataFrame,
    grains: Mapping[str, Sequence[str]],
    additive_exprs: Mapping[str, str],
    finer: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Aggregate additive measures per snapshot at several grains. Dimensions outside a grain are null.

    Rows are pre-aggregated once at the finest grain, so only the partial sums are replicated to coarser grains.
    ``extra_aggs`` are evaluated over those partial sums; ``finer`` adds grouping columns to the pre-aggregation.
    """
    dimension_cols = list(
        dict.fromkeys(column for grain in grains.values() for column in grain)
    )
    preaggregated_df = summarise(
        collateral_df, ["snapshot", *dimension_cols, *finer], **additive_exprs
    )
    grouping_sets = [
        {
            "grain": literal(name),
            **{
                column: column if column in grain else "string(NULL)"
                for column in dimension_cols
            },
        }
        for name, grain in grains.items()
    ]
    exploded_df = explode_records(
        preaggregated_df, ["snapshot", *finer, *additive_exprs], grouping_sets
    )
    return summarise(
        exploded_df,
        ["snapshot", "grain", *dimension_cols],
        **{name: f"sum({name})" for name in additive_exprs},
        **extra_aggs,
    )


def portfolio_kpis(collateral_df: DataFrame) -> DataFrame:
    """Compute counts, defect rate and exact median age by zone and property type, with totals."""
    return roll_up(
        collateral_df,
        BY_ZONE_AND_TYPE,
        get_measure_exprs("row_count", "with_loan", "unreliable", "flagged"),
        finer=["age_days"],
        flagged_rate=fraction("sum(flagged)", "sum(row_count)"),
        median_age_days="percentile(age_days, 0.5, row_count)",
    )


def amounts_by_currency(collateral_df: DataFrame) -> DataFrame:
    """Sum balance, collateral and unreliable exposure by valuation year and property type, pivoted by currency."""
    amount_measures = [
        f"{prefix}_{code.lower()}"
        for prefix in ("balance", "collateral", "exposure")
        for code in CURRENCIES
    ]
    return summarise(
        with_columns(collateral_df, value_year="year(value_date)"),
        ["snapshot", "value_year", "property_type"],
        **get_measure_exprs(*amount_measures, "ranking_equivalent"),
    )


def reliable_share(collateral_df: DataFrame) -> DataFrame:
    """Compute the primary KPI, the share of attributable balance on reliable appraisals, and its threshold status."""
    suffixes = {code: code.lower() for code in CURRENCIES}
    additive_exprs = get_measure_exprs(
        *(
            f"{prefix}_{suffix}"
            for prefix in ("balance", "reliable")
            for suffix in suffixes.values()
        )
    )
    currency_records = [
        {
            "currency": literal(code),
            "balance": f"balance_{suffix}",
            "reliable_balance": f"reliable_{suffix}",
        }
        for code, suffix in suffixes.items()
    ]
    unpivoted_df = explode_records(
        roll_up(collateral_df, BY_ZONE, additive_exprs),
        ["snapshot", "grain", "zone_name"],
        currency_records,
    )
    status_expr = (
        f"CASE WHEN reliable_balance >= {GOOD_SHARE} * balance THEN 'GOOD'"
        f" WHEN reliable_balance >= {WARNING_SHARE} * balance THEN 'WARNING'"
        " WHEN reliable_balance IS NOT NULL THEN 'BAD' END"
    )
    return project(
        unpivoted_df,
        "*",
        reliable_share=fraction("reliable_balance", "balance"),
        status=status_expr,
    )


def flagged_rate_change(
    collateral_df: DataFrame, snapshots: Sequence[str]
) -> DataFrame:
    """Compare each slice's defect rate with the previous snapshot. The change is null if the slice was empty then."""
    rates_df = project(
        roll_up(collateral_df, BY_ZONE, get_measure_exprs("row_count", "flagged")),
        "*",
        ordinal=snapshot_ordinal(snapshots),
        flagged_rate=fraction("flagged", "row_count"),
    )
    slice_window = "OVER (PARTITION BY grain, zone_name ORDER BY ordinal)"
    previous_rate_expr = only_if(
        f"lag(ordinal) {slice_window} = ordinal - 1",
        f"lag(flagged_rate) {slice_window}",
    )
    return project(
        project(
            rates_df,
            "snapshot",
            "grain",
            "zone_name",
            "flagged_rate",
            previous_rate=previous_rate_expr,
        ),
        "*",
        **get_comparison_exprs("change_points", "relative_reduction", "direction"),
    )


def ltv_profile(collateral_df: DataFrame) -> DataFrame:
    """Aggregate loans by reliability level and loan-to-value band of width 0.1. The top band covers LTV >= 1."""
    banded_df = with_columns(
        collateral_df.filter("has_loan"),
        ltv_band="CASE WHEN ltv >= 1 THEN 10 ELSE int(floor(ltv * 10)) END",
    )
    return summarise(
        banded_df,
        ["snapshot", "level", "ltv_band"],
        **get_measure_exprs("row_count", "mean_ltv", "ranking_equivalent"),
    )


def ltv_scatter(collateral_df: DataFrame, where: Selection | None = None) -> DataFrame:
    """Return the loan-to-value and balance of each selected appraisal with a loan, for a scatter plot."""
    points_df = apply_filters(collateral_df, where, ATTRIBUTES["collateral"]).filter(
        "has_loan"
    )
    output_cols = ("zone_name", "level", "currency", "balance", "ltv")
    return project(
        points_df, *ROW_KEY, *output_cols, ranking_equivalent="ranking_balance"
    )


def pareto_with_ties(incidents_df: DataFrame) -> DataFrame:
    """Compute the rule Pareto for each zone. Tied rules get the same cumulative share."""
    measure_names = ["incidents", "affected_ids", "incident_share", "running_share"]
    return drill_across(
        {"incidents": incidents_df},
        measure_names,
        by=["snapshot", "zone_name", "rule_id"],
    )


def appraiser_vs_overall(collateral_df: DataFrame) -> DataFrame:
    """Compare each appraiser's defect rate with the overall rate for the same snapshot and zone."""
    group_cols = ["snapshot", "zone_name", "appraiser_id"]
    zone_window = "OVER (PARTITION BY snapshot, zone_name)"
    return project(
        summarise(
            collateral_df, group_cols, **get_measure_exprs("row_count", "flagged")
        ),
        *group_cols,
        "row_count",
        flagged_rate=fraction("flagged", "row_count"),
        overall_rate=fraction(
            f"sum(flagged) {zone_window}", f"sum(row_count) {zone_window}"
        ),
    )


def coverage_summary(coverage_df: DataFrame, rule_catalog_df: DataFrame) -> DataFrame:
    """Compute each catalog rule's evaluated share over all snapshots. Rules that did not run get null, not zero."""
    totals_df = summarise(
        coverage_df,
        ["rule_id"],
        **get_measure_exprs("evaluations", "not_applicable", "evaluated_share"),
    )
    return rule_catalog_df.select("rule_id", "active").join(
        totals_df, "rule_id", "left"
    )


def transition_kpis(transitions_df: DataFrame) -> DataFrame:
    """Compute KPIs that separate corrections from turnover. Defects that exit the portfolio do not count as fixed."""
    counts_df = summarise(
        transitions_df,
        [],
        ids="count(*)",
        **{
            f"n_{category.lower()}": f"count_if(category = '{category}')"
            for category in TRANSITIONS
        },
        entries="count_if(rows_before = 0)",
        exits="count_if(rows_after = 0)",
    )
    return project(
        counts_df,
        "*",
        persistence=fraction("n_persistent", "n_persistent + n_fixed"),
        fix_share=fraction("n_fixed", "n_fixed + n_exited_failing"),
    )


def backlog_kpis(cases_df: DataFrame, capacity: int) -> DataFrame:
    """Compare one snapshot's flagged row count with the monthly capacity.

    Unreliable cases always have priority, so two counts determine the scheduled totals and no ranking is needed.
    """
    return project(
        summarise(
            cases_df,
            [],
            flagged=f"count_if({FLAGGED})",
            unreliable=f"count_if({UNRELIABLE})",
        ),
        scheduled=f"least(flagged, {capacity})",
        pending=f"greatest(flagged - {capacity}, 0)",
        scheduled_unreliable=f"least(unreliable, {capacity})",
        capacity=f"{capacity}L",
        months_of_load=fraction("flagged", str(capacity)),
    )
