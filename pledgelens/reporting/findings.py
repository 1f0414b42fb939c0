"""Findings for the executive memo. They are computed from the marts, so they only report reconciled data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pledgelens.functions.numeric import fraction, total
from pledgelens.functions.sql import is_one_of, literal, only_if, project, summarise
from pledgelens.operators.reshape import explode_records, combine_single_rows
from pledgelens.policy import CURRENCIES, LEVELS, UNKNOWN
from pledgelens.reporting.measures import backlog_kpis, transition_kpis
from pledgelens.warehouse.reconcile import summarize_checks

TOP_CANTONS = 3
TOP_RULES = 3
FIRST_CASES = 10


def get_last_two_snapshots(snapshots: Sequence[str]) -> tuple[str | None, str | None]:
    """Return the previous and latest snapshots, with None for either that does not exist."""
    previous, latest = [None, None, *snapshots][-2:]
    return previous, latest


def top_cantons(
    geo_concentration_df: DataFrame, snapshot: str | None, top_n: int = TOP_CANTONS
) -> DataFrame:
    """Return the top cantons by unreliable exposure in each currency, with their share of the total."""
    exposure_df = geo_concentration_df.filter(
        f"snapshot = {literal(snapshot)} AND unreliable_exposure IS NOT NULL"
    )
    cantons_df = summarise(
        exposure_df,
        ["currency", "province", "canton"],
        unreliable_exposure=total("unreliable_exposure"),
    )
    currency_total_expr = "sum(unreliable_exposure) OVER (PARTITION BY currency)"
    ranked_df = project(
        cantons_df,
        "*",
        canton_rank="row_number() OVER (PARTITION BY currency ORDER BY unreliable_exposure DESC, province, canton)",
        everywhere=currency_total_expr,
    )
    return project(
        ranked_df.filter(f"canton_rank <= {top_n}"),
        "currency",
        "canton_rank",
        "province",
        "canton",
        "unreliable_exposure",
        canton_share=fraction("unreliable_exposure", "everywhere"),
        top_share=fraction(currency_total_expr, "everywhere"),
    )


def exposure_shift(
    exposure_by_reliability_df: DataFrame, snapshots: Sequence[str]
) -> DataFrame:
    """Compute the change in each level's balance share between the last two snapshots. Empty if there is only one."""
    previous, latest = get_last_two_snapshots(snapshots)
    periods = {"previous": previous, "latest": latest}
    share_exprs = {
        f"{period}_{level}": _balance_share_expr(
            f"snapshot = {literal(snapshot)} AND level = '{level}'"
        )
        for period, snapshot in periods.items()
        for level in LEVELS
    }
    exposure_df = exposure_by_reliability_df.filter(
        is_one_of("snapshot", [previous, latest] if previous else [])
    )
    level_records = [
        {
            "level": literal(level),
            **{
                f"{period}_snapshot": f"string({literal(snapshot)})"
                for period, snapshot in periods.items()
            },
            **{f"{period}_pct": f"{period}_{level}" for period in periods},
            "shift_points": f"CAST(latest_{level} - previous_{level} AS DECIMAL(5, 2))",
        }
        for level in LEVELS
    ]
    return explode_records(
        summarise(exposure_df, ["currency"], **share_exprs), ["currency"], level_records
    )


def appraiser_findings(appraiser_quality_df: DataFrame) -> DataFrame:
    """Summarise the range of appraiser defect rates. UNKNOWN is a placeholder, so its rows are counted separately."""
    is_known = f"appraiser_id != {literal(UNKNOWN)}"
    return summarise(
        appraiser_quality_df,
        ["snapshot"],
        appraiser_count=f"count_if({is_known})",
        inactive_count=f"count_if({is_known} AND NOT active)",
        lowest_pct=f"min({only_if(is_known, 'flagged_pct')})",
        highest_pct=f"max({only_if(is_known, 'flagged_pct')})",
        unknown_rows=f"sum(if({is_known}, 0, row_count))",
    )


def work_list_head(
    work_list_df: DataFrame, backlog_df: DataFrame, top_n: int = FIRST_CASES
) -> DataFrame:
    """Return the highest-priority scheduled cases, each with the month's scheduled case counts by level."""
    breakdown_df = backlog_df.selectExpr(
        "struct(scheduled_unreliable, scheduled - scheduled_unreliable AS scheduled_review)"
    )
    top_cases_df = work_list_df.filter(f"scheduled AND priority <= {top_n}").withColumn(
        "make_up", breakdown_df.scalar()
    )
    return top_cases_df.selectExpr(
        "priority",
        "appraisal_id",
        "parcel_id",
        "canton",
        "property_type",
        "level",
        "currency",
        "balance",
        "failed_rules",
        "owners",
        "make_up.*",
    )


def coverage_gaps(rule_coverage_df: DataFrame, snapshot: str | None) -> DataFrame:
    """Return the rules that could not evaluate every row of a snapshot, ranked by lowest coverage."""
    rules_df = project(
        rule_coverage_df.filter(f"snapshot = {literal(snapshot)}"),
        "*",
        fully_covered_rules="count_if(not_applicable = 0) OVER (PARTITION BY snapshot)",
    )
    return rules_df.filter("not_applicable > 0").selectExpr(
        "rule_id",
        "row_number() OVER (PARTITION BY snapshot ORDER BY coverage_pct, rule_id) AS gap_rank",
        "rule_name",
        "passed + failed AS evaluated",
        "failed",
        "not_applicable",
        "coverage_pct",
        "fully_covered_rules",
    )


def summarise_top_rules(rule_pareto_df: DataFrame, top_n: int = TOP_RULES) -> DataFrame:
    """Return each snapshot's top-ranked rule and the cumulative share of its ``top_n`` rules."""
    return summarise(
        rule_pareto_df.filter(f"rule_rank <= {top_n}"),
        ["snapshot"],
        top_rule_id="min_by(rule_id, rule_rank)",
        top_rule_pct="min_by(share_pct, rule_rank)",
        top_three_pct="max(running_pct)",
    )


def strategy_uplift(strategies_df: DataFrame) -> DataFrame:
    """Return one row with the best prioritisation strategy's coverage, its uplift over oldest-first, and a headline."""
    best_df = summarise(
        strategies_df,
        [],
        best_reached_pct="max(reached_pct)",
        best_multiple="max(times_oldest)",
    )
    headline_expr = (
        "concat('With the same capacity, the best order of work covers ', best_multiple,"
        " ' times the unreliable exposure that taking the oldest appraisals first does.')"
    )
    fallback_expr = "'Taking the oldest appraisals first covers no unreliable exposure, so no multiple can be given.'"
    return project(best_df, "*", headline=f"coalesce({headline_expr}, {fallback_expr})")


def memo_figures(
    read_mart: Callable[[str], DataFrame], snapshots: Sequence[str], capacity: int
) -> DataFrame:
    """Return the memo's KPIs as a single row. ``read_mart`` reads a stored mart by name."""
    previous, latest = get_last_two_snapshots(snapshots)
    reliable_share_exprs = {
        f"reliable_pct_{code.lower()}": _balance_share_expr(
            f"snapshot = {literal(latest)} AND level = 'RELIABLE' AND currency = '{code}'"
        )
        for code in CURRENCIES
    }
    kpis_df = combine_single_rows(
        [
            summarize_checks(read_mart("control")),
            strategy_uplift(read_mart("compare_strategies")),
            summarise_top_rules(
                read_mart("rule_pareto").filter(f"snapshot = {literal(latest)}")
            ),
            summarise(read_mart("exposure_by_reliability"), [], **reliable_share_exprs),
            transition_kpis(read_mart("snapshot_transitions")).select("persistence"),
            backlog_kpis(read_mart("work_list"), capacity).select("scheduled"),
        ]
    )
    return kpis_df.selectExpr(
        f"string({literal(latest)}) AS latest_snapshot",
        f"string({literal(previous)}) AS previous_snapshot",
        "checks",
        "failed_checks",
        f"failed_checks = 0 AND {previous is not None} AS releasable",
        "best_reached_pct",
        "best_multiple",
        "top_rule_id",
        "top_rule_pct",
        "top_three_pct",
        *reliable_share_exprs,
        "persistence",
        "scheduled",
        "headline",
    )


def _balance_share_expr(condition: str) -> str:
    return f"coalesce(max({only_if(condition, 'balance_pct')}), 0BD)"
