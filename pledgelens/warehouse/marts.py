"""Portfolio reporting marts. Amounts are reported per currency and never summed across currencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pledgelens.catalog import Catalog
from pledgelens.functions.numeric import percent, rounded_ratio, total
from pledgelens.functions.sql import literal, only_if, project, summarise
from pledgelens.functions.text import concat_matching_names
from pledgelens.policy import CURRENCIES
from pledgelens.validation.peers import HAS_ID
from pledgelens.validation.rules import Rule
from pledgelens.validation.validator import failed, failure_count_expr
from pledgelens.warehouse.dimensions import NEXT_ACTION
from pledgelens.warehouse.views import FLAGGED, UNRELIABLE

# Transition category -> (flagged before, flagged after) pairs. None means the id is absent from that snapshot.
TRANSITIONS = {
    "CLEAN": [(False, False)],
    "FIXED": [(True, False)],
    "PERSISTENT": [(True, True)],
    "NEW": [(False, True), (None, True)],
    "ENTERED_CLEAN": [(None, False)],
    "EXITED_FAILING": [(True, None)],
    "EXITED_CLEAN": [(False, None)],
}

_FLAGGED_PCT = percent(f"count_if({FLAGGED})", "count(*)")


def sum_by_currency(
    prefix: str, amount_expr: str, condition: str = "true"
) -> dict[str, str]:
    """Return aggregate expressions that sum an amount into one column per currency, such as ``balance_crc``."""
    return {
        f"{prefix}_{code.lower()}": total(
            amount_expr, f"{condition} AND currency = '{code}'"
        )
        for code in CURRENCIES
    }


def exposure_by_reliability(collateral: DataFrame) -> DataFrame:
    """Compute each reliability level's balance and share of the total, per snapshot and currency.

    Rows are pre-aggregated by age. The exact median is computed from that histogram, whose size depends on the
    date range rather than the row count.
    """
    group_keys = ["snapshot", "currency", "level"]
    age_histogram_df = summarise(
        collateral,
        [*group_keys, "age_days"],
        row_count="count(*)",
        with_loan="count(balance)",
        collateral_value=total("collateral_value"),
        balance=total("balance"),
        ltv_sum="sum(ltv)",
        ltv_rows="count(ltv)",
    )
    level_totals_df = summarise(
        age_histogram_df,
        group_keys,
        next_action=NEXT_ACTION,
        row_count="sum(row_count)",
        with_loan="sum(with_loan)",
        collateral_value=total("collateral_value"),
        balance=total("balance"),
        mean_ltv=rounded_ratio("sum(ltv_sum)", "sum(ltv_rows)", 24, 4),
        median_age_days="int(round(percentile(age_days, 0.5, row_count)))",
    )
    return project(
        level_totals_df,
        "*",
        balance_pct=percent(
            "balance", "sum(balance) OVER (PARTITION BY snapshot, currency)"
        ),
    )


def rule_pareto(incidents_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Rank rules by incident count within each snapshot, with cumulative percentages."""
    counts_df = summarise(
        incidents_df,
        ["snapshot", "rule_id"],
        incidents="count(*)",
        affected_appraisals="count(DISTINCT struct(appraisal_id, parcel_id))",
    )
    snapshot_total_expr = "sum(incidents) OVER (PARTITION BY snapshot)"
    rank_window = "OVER (PARTITION BY snapshot ORDER BY incidents DESC, rule_id)"
    return project(
        counts_df,
        "snapshot",
        "rule_id",
        **catalog.attributes("rule_name", "dimension", "severity", "rule_owner"),
        incidents="incidents",
        affected_appraisals="affected_appraisals",
        share_pct=percent("incidents", snapshot_total_expr),
        running_pct=percent(f"sum(incidents) {rank_window}", snapshot_total_expr),
        rule_rank=f"row_number() {rank_window}",
    )


def failure_patterns(collateral: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Aggregate failing rows and their amounts by the exact set of failed rules, per snapshot and currency.

    Each row belongs to one pattern, so these amounts are additive, unlike per-rule amounts. ``overcounted_value``
    is the amount by which summing per incident would overstate the collateral value.
    """
    failed_rules_expr = concat_matching_names(
        {rule.rule_id: failed(rule) for rule in rules}, ", "
    )
    patterns_df = summarise(
        project(
            collateral,
            "*",
            failed_rules=failed_rules_expr,
            rule_count=failure_count_expr(rules),
        ),
        ["snapshot", "currency", "failed_rules", "rule_count", "level"],
        row_count="count(*)",
        collateral_value=total("collateral_value"),
        balance=total("balance"),
        overcounted_value=total("collateral_value * (rule_count - 1)"),
    )
    return patterns_df.filter("rule_count > 0")


def rule_coverage(fact_rule_coverage: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the percentage of rows each active rule could evaluate, per snapshot."""
    enriched_df = project(
        fact_rule_coverage,
        "*",
        **catalog.attributes("rule_name", "severity"),
        coverage_pct=percent("passed + failed", "row_count"),
    )
    return enriched_df.selectExpr(
        "snapshot",
        "rule_id",
        "snapshot_key",
        "rule_key",
        "rule_name",
        "severity",
        "row_count",
        "passed",
        "failed",
        "not_applicable",
        "coverage_pct",
    )


def classify_transitions(
    df: DataFrame,
    key_columns: Sequence[str],
    snapshots: Sequence[str],
    **extra_aggs: str,
) -> DataFrame:
    """Compare the first and last snapshots for each key and assign a transition ``category``.

    A single conditional aggregation covers both snapshots, avoiding a full outer join. ``extra_aggs`` adds
    aggregate templates, in which ``{side}`` is replaced by the predicate that selects each snapshot's rows.
    """
    first_snapshot, last_snapshot = (
        (snapshots[0], snapshots[-1]) if snapshots else (None, None)
    )
    snapshot_filters = {
        "before": f"snapshot = {literal(first_snapshot)}",
        "after": f"snapshot = {literal(last_snapshot)}",
    }
    agg_templates = {
        "flagged": f"max({only_if('{side}', FLAGGED)})",
        **extra_aggs,
        "rows": "count_if({side})",
    }
    agg_exprs = {
        f"{name}_{suffix}": template.format(side=condition)
        for name, template in agg_templates.items()
        for suffix, condition in snapshot_filters.items()
    }
    when_clauses = " ".join(
        f"WHEN flagged_before <=> {literal(before)} AND flagged_after <=> {literal(after)} THEN '{category}'"
        for category, flag_pairs in TRANSITIONS.items()
        for before, after in flag_pairs
    )
    comparison_df = summarise(
        df.filter(" OR ".join(snapshot_filters.values())), key_columns, **agg_exprs
    )
    return project(comparison_df, "*", category=f"CASE {when_clauses} END")


def snapshot_transitions(collateral: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """Classify each appraisal id's transition between the first and last snapshots."""
    transitions_df = classify_transitions(
        collateral.filter(HAS_ID),
        ["appraisal_id"],
        snapshots,
        currency=f"min({only_if('{side}', 'currency')})",
        balance=total("balance", "{side}"),
    )
    return transitions_df.selectExpr(
        "appraisal_id",
        "coalesce(currency_before, currency_after) AS currency",
        "flagged_before",
        "flagged_after",
        "balance_before",
        "balance_after",
        "rows_before",
        "rows_after",
        "category",
    )


def geo_concentration(collateral: DataFrame) -> DataFrame:
    """Aggregate defects and unreliable exposure by zone and canton."""
    return summarise(
        collateral,
        ["snapshot", "zone_name", "province", "canton", "currency"],
        row_count="count(*)",
        unreliable=f"count_if({UNRELIABLE})",
        flagged_pct=_FLAGGED_PCT,
        balance=total("balance"),
        unreliable_exposure=total("unreliable_exposure"),
    )


def compute_appraiser_defect_rates(
    collateral: DataFrame, **extra_aggs: str
) -> DataFrame:
    """Compute each appraiser's defect rate per snapshot, plus any aggregates in ``extra_aggs``."""
    rates_df = summarise(
        collateral,
        ["snapshot", "appraiser_id", "appraiser_active"],
        row_count="count(*)",
        flagged=f"count_if({FLAGGED})",
        unreliable=f"count_if({UNRELIABLE})",
        flagged_pct=_FLAGGED_PCT,
        **extra_aggs,
    )
    return rates_df.withColumnRenamed("appraiser_active", "active")


def appraiser_quality(collateral: DataFrame) -> DataFrame:
    """Compute each appraiser's defect rate and unreliable exposure, to identify training needs."""
    return compute_appraiser_defect_rates(
        collateral, **sum_by_currency("exposure", "unreliable_exposure")
    )
