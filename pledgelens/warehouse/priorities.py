"""Case prioritisation for a review team with limited capacity, and the exposure that each strategy covers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from pledgelens.functions.calendar import snapshot_ordinal
from pledgelens.functions.numeric import fraction, percent, rounded_ratio
from pledgelens.functions.sql import with_columns, only_if, project, summarise
from pledgelens.functions.text import concat_matching_names
from pledgelens.operators.ranking import (
    ascending,
    descending,
    rank_top_k,
    with_global_row_number,
    with_running_total,
)
from pledgelens.operators.reshape import union_by_name
from pledgelens.operators.skew import salted_join
from pledgelens.portfolio import Portfolio
from pledgelens.sources.scratch import spooled
from pledgelens.validation.peers import HAS_ID
from pledgelens.validation.validator import Validator, failed, failure_count_expr
from pledgelens.warehouse.digest import DIGEST_COLUMNS, with_digest
from pledgelens.warehouse.dimensions import LEVEL_KEY, NEXT_ACTION
from pledgelens.warehouse.marts import sum_by_currency
from pledgelens.warehouse.views import FLAGGED, UNRELIABLE, with_appraisers

# Case columns in the work list. They also break ties after level and balance, so the order is deterministic.
CASE_COLUMNS = (
    "snapshot",
    "appraisal_id",
    "parcel_id",
    "province",
    "canton",
    "district",
    "zone_name",
    "property_type",
    "appraiser_id",
    "appraiser_active",
    "level",
    "next_action",
    "currency",
    "collateral_value",
    "balance",
    "ltv",
    "value_date",
    "age_days",
    "ranking_balance",
)
_EXTRA_TIEBREAK_COLUMNS = tuple(
    name for name in CASE_COLUMNS[2:-1] if name not in ("level", "next_action")
)

# The columns needed to rank cases and compute coverage. Only rows with a unique id have a balance, so
# rows that still tie on these are interchangeable.
COVERAGE_COLUMNS = (
    "appraisal_id",
    "parcel_id",
    "level",
    "currency",
    "balance",
    "ranking_balance",
    "age_days",
)

_COVERAGE_AGGREGATES = {
    "cases": "count(*)",
    "unreliable_cases": f"count_if({UNRELIABLE})",
    **sum_by_currency("covered", "balance", UNRELIABLE),
    "covered_equivalent": f"sum({only_if(UNRELIABLE, 'ranking_balance')})",
}


def materialize_failing_rows(exposure: DataFrame, validator: Validator) -> DataFrame:
    """Materialize the rows with at least one incident, keeping only the columns the work list needs.

    ``exposure`` holds the graded rows of one snapshot, with their evidence and ranking balance.
    """
    failing_df = exposure.filter(f"{failure_count_expr(validator.active)} > 0")
    failing_df = with_columns(
        with_appraisers(failing_df, validator.portfolio), next_action=NEXT_ACTION
    )
    return spooled(
        failing_df.selectExpr(
            *CASE_COLUMNS, "attributable", *validator.evidence_columns
        )
    )


def work_list(failing_df: DataFrame, validator: Validator, first: int = 0) -> DataFrame:
    """Rank the flagged rows from ``materialize_failing_rows`` by worst level, then largest exposure.

    ``scheduled`` marks the cases within the monthly capacity. If ``first`` is set, only that many top cases are ranked.
    """
    sort_order = _risk_sort_order("appraisal_id", *_EXTRA_TIEBREAK_COLUMNS)
    cases = project(failing_df.filter(FLAGGED), "*", level_key=LEVEL_KEY)
    cases = (
        rank_top_k(cases, sort_order, "priority", first)
        if first
        else with_global_row_number(cases, sort_order, "priority")
    )
    return project(
        with_digest(cases, failing_df, validator),
        "priority",
        *CASE_COLUMNS,
        *DIGEST_COLUMNS,
        scheduled=f"priority <= {validator.portfolio.monthly_capacity}",
    )


def work_list_follow_up(exposure: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Return the work list of every snapshot except the latest, with each case's outcome in the next snapshot.

    ``outcome`` is UNTRACEABLE if the case has no id, EXITED if the id is absent from the next snapshot, PERSISTENT if
    any of its rows is flagged there, and FIXED otherwise. ``next_priority`` is a persistent id's best rank in that list.
    """
    keys_df = spooled(
        _select_sort_keys(
            exposure, portfolio, ordinal=snapshot_ordinal(portfolio.snapshots)
        )
    )
    cases = _rank_within_snapshots(keys_df, portfolio)
    later_rows = union_by_name([cases, keys_df.filter(f"NOT {FLAGGED}")]).filter(
        f"ordinal > 1 AND {HAS_ID}"
    )
    join_keys = ["ordinal", "appraisal_id"]
    next_status = summarise(
        with_columns(later_rows, ordinal="ordinal - 1"),
        join_keys,
        next_priority="min(priority)",
        stays="true",
    )
    joined_df = salted_join(
        cases.filter(f"ordinal < {len(portfolio.snapshots)}"), next_status, join_keys
    )
    outcome = (
        f"CASE WHEN NOT ({HAS_ID}) THEN 'UNTRACEABLE' WHEN stays IS NULL THEN 'EXITED'"
        " WHEN next_priority IS NOT NULL THEN 'PERSISTENT' ELSE 'FIXED' END"
    )
    output_columns = (
        "snapshot",
        "priority",
        "scheduled",
        "appraisal_id",
        "parcel_id",
        "level",
        "currency",
        "balance",
    )
    return project(
        joined_df, *output_columns, outcome=outcome, next_priority="next_priority"
    )


def owner_workload(exposure: DataFrame, validator: Validator) -> DataFrame:
    """Aggregate one snapshot's work list by rule owner.

    A case counts once for every owner of a rule that the row itself fails, regardless of other rows with the same id.
    """
    failed_rules = concat_matching_names(
        {rule.rule_id: failed(rule) for rule in validator.active}, ", "
    )
    keys_df = spooled(
        _select_sort_keys(
            exposure.filter(FLAGGED), validator.portfolio, failed_rules=failed_rules
        )
    )
    cases = _rank_within_snapshots(keys_df, validator.portfolio, "failed_rules")
    owner_expr = validator.catalog.attributes("rule_owner")["rule_owner"]
    owners_expr = (
        f"array_distinct(transform(split(failed_rules, ', '), rule_id -> {owner_expr}))"
    )
    return summarise(
        project(
            cases,
            "*",
            joint=f"size({owners_expr}) > 1",
            rule_owner=f"explode({owners_expr})",
        ),
        ["rule_owner"],
        cases="count(*)",
        joint_cases="count_if(joint)",
        scheduled_cases="count_if(scheduled)",
        unreliable_cases=f"count_if({UNRELIABLE})",
        **sum_by_currency("exposure", "balance", UNRELIABLE),
        first_priority="min(priority)",
    )


def compare_strategies(collateral: DataFrame, capacity: int) -> DataFrame:
    """Compare how much of one snapshot's exposure a month's capacity covers under three selection strategies.

    Strategy 1 follows the work list, 2 takes the oldest appraisals, and 3 the oldest flagged ones. Each is a
    top-k over ``collateral``, which is scanned four times.
    """
    df = project(collateral, *COVERAGE_COLUMNS, level_key=LEVEL_KEY)
    age_order = [
        *descending("age_days"),
        *ascending("appraisal_id", "parcel_id"),
        *descending("level_key"),
    ]
    queues = [
        df.filter(FLAGGED).orderBy(*_risk_sort_order("appraisal_id")),
        df.orderBy(*age_order),
        df.filter(FLAGGED).orderBy(*age_order),
    ]
    metrics = [
        summarise(
            queue.limit(capacity),
            [],
            strategy_no=str(strategy_no),
            **_COVERAGE_AGGREGATES,
        )
        for strategy_no, queue in enumerate(queues, 1)
    ]
    metrics.append(summarise(df, [], unreliable_rows=f"count_if({UNRELIABLE})"))

    def coverage_ratio_expr(baseline_no: int) -> str:
        baseline = f"max({only_if(f'strategy_no = {baseline_no}', 'covered_equivalent')}) OVER ()"
        return rounded_ratio("covered_equivalent", baseline, 38, 2)

    unreliable_total = "max(unreliable_rows) OVER ()"
    comparison_df = project(
        union_by_name(metrics),
        "strategy_no",
        *_COVERAGE_AGGREGATES,
        unreliable_total=unreliable_total,
        reached_pct=percent("unreliable_cases", unreliable_total, places=1),
        times_oldest=coverage_ratio_expr(2),
        times_oldest_flagged=coverage_ratio_expr(3),
    )
    return comparison_df.filter("strategy_no IS NOT NULL")


def rank_flagged_rows(collateral: DataFrame) -> DataFrame:
    """Assign a ``priority`` to the flagged rows, keeping only the columns needed for the review schedule."""
    flagged_df = project(
        collateral.filter(FLAGGED), *COVERAGE_COLUMNS, level_key=LEVEL_KEY
    )
    return with_global_row_number(
        flagged_df, _risk_sort_order("appraisal_id"), "priority"
    )


def review_schedule(ranked_df: DataFrame, capacity: int) -> DataFrame:
    """Split the work list into monthly batches, with the cumulative share of unreliable exposure covered."""
    monthly_df = summarise(
        with_columns(ranked_df, month_no=f"(priority - 1) div {capacity} + 1"),
        ["month_no"],
        **_COVERAGE_AGGREGATES,
    )
    monthly_df = with_running_total(
        monthly_df, "month_no", "covered_equivalent", "covered_so_far", "covered_in_all"
    )
    metric_columns = [
        name for name in _COVERAGE_AGGREGATES if name != "covered_equivalent"
    ]
    return project(
        monthly_df,
        "month_no",
        *metric_columns,
        covered_share=fraction("covered_so_far", "covered_in_all"),
    )


def _select_sort_keys(
    exposure: DataFrame, portfolio: Portfolio, **extra_columns: str
) -> DataFrame:
    """Select a narrow projection that sorts in work list order. Rows with a unique id need no extra tiebreakers."""
    base_columns = (
        "snapshot",
        "appraisal_id",
        "parcel_id",
        "level",
        "currency",
        "balance",
        "ranking_balance",
    )
    tiebreakers = {
        name: only_if("NOT attributable", name)
        for name in _EXTRA_TIEBREAK_COLUMNS
        if name not in base_columns
    }
    return project(
        with_appraisers(exposure, portfolio),
        *base_columns,
        **tiebreakers,
        **extra_columns,
        level_key=LEVEL_KEY,
    )


def _rank_within_snapshots(
    keys_df: DataFrame, portfolio: Portfolio, *final_tiebreakers: str
) -> DataFrame:
    """Return the flagged rows with their ``priority`` within each snapshot, using a single global sort."""
    sort_order = [
        *ascending("snapshot"),
        *_risk_sort_order("appraisal_id", *_EXTRA_TIEBREAK_COLUMNS, *final_tiebreakers),
    ]
    cases = with_global_row_number(keys_df.filter(FLAGGED), sort_order, "position")
    offsets = summarise(cases, ["snapshot"], first_position="min(position)")
    cases = with_columns(
        cases.join(broadcast(offsets), "snapshot"),
        priority="position - first_position + 1",
    )
    return with_columns(cases, scheduled=f"priority <= {portfolio.monthly_capacity}")


def _risk_sort_order(*tiebreakers: str) -> list[Column]:
    return [*descending("level_key", "ranking_balance"), *ascending(*tiebreakers)]
