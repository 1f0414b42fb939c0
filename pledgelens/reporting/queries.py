"""Measures and findings, computed on demand from the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from pledgelens.functions.sql import project
from pledgelens.portfolio import Portfolio
from pledgelens.reporting import dashboard, drill, findings, measures, outlook
from pledgelens.sources.scratch import checkpoint
from pledgelens.validation.peers import HAS_ID
from pledgelens.validation.validator import Validator
from pledgelens.warehouse import facts, marts, priorities, views
from pledgelens.warehouse.queries import (
    compare_strategies,
    live_failing_rows,
    live_rule_coverage,
    rule_pareto,
)


def drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collateral, incidents and coverage for built property under blocking rules, by snapshot and zone."""
    validator = Validator(Portfolio.read(spark, data_dir))
    attribute_cols = ["snapshot", "zone_name", "building"]
    status_cols = [rule.column for rule in validator.active]
    graded_df = views.grade_appraisals(validator.portfolio)
    collateral_df = checkpoint(
        graded_df.selectExpr(
            *attribute_cols, "currency", "collateral_value", *status_cols
        )
    )
    severity_exprs = validator.catalog.attributes("severity")
    return drill.drill_across(
        {
            "collateral": collateral_df,
            "incidents": project(
                validator.failures(collateral_df, attribute_cols), "*", **severity_exprs
            ),
            "coverage": project(
                facts.count_rule_outcomes(collateral_df, validator),
                "*",
                **severity_exprs
            ),
        },
        [
            "row_count",
            "collateral_crc",
            "collateral_usd",
            "incidents",
            "evaluated_share",
        ],
        by=["snapshot", "zone_name"],
        where={"building": ["REQUIRED"], "severity": ["BLOCK"]},
    )


def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard measures for every slicer value, with the change from the previous snapshot."""
    return dashboard.compute_slice_measures(
        views.live_facts(Portfolio.read(spark, data_dir))
    )


def dashboard_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule Pareto and appraiser versus overall defect rates for every dashboard slice."""
    return dashboard.build_diagnostic_charts(
        views.live_facts(Portfolio.read(spark, data_dir))
    )


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, defect rate and median age for every slice by zone and property type."""
    return measures.portfolio_kpis(views.exposure(Portfolio.read(spark, data_dir)))


def amounts_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum balance, collateral and unreliable exposure per currency, by valuation year and property type."""
    return measures.amounts_by_currency(
        views.build_ranking_exposure(Portfolio.read(spark, data_dir))
    )


def reliable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the balance backed by reliable appraisals, overall and by zone."""
    return measures.reliable_share(views.exposure(Portfolio.read(spark, data_dir)))


def flagged_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in defect rate from the previous snapshot, overall and by zone."""
    portfolio = Portfolio.read(spark, data_dir)
    return measures.flagged_rate_change(
        views.grade_appraisals(portfolio), portfolio.snapshots
    )


def ltv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan-to-value distribution and associated balance for each reliability level."""
    return measures.ltv_profile(
        views.build_ranking_exposure(Portfolio.read(spark, data_dir))
    )


def ltv_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each appraisal's loan-to-value and balance, to help identify large, highly leveraged loans."""
    return measures.ltv_scatter(
        views.build_ranking_exposure(Portfolio.read(spark, data_dir))
    )


def pareto_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules cause the most incidents in each zone."""
    portfolio = Portfolio.read(spark, data_dir)
    incidents_df = Validator(portfolio).failures(
        views.grade_appraisals(portfolio), ["snapshot", "zone_name", "appraisal_id"]
    )
    return measures.pareto_with_ties(incidents_df)


def appraiser_vs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each appraiser's defect rate with the overall rate for their zone."""
    portfolio = Portfolio.read(spark, data_dir)
    return measures.appraiser_vs_overall(
        views.with_appraisers(views.grade_appraisals(portfolio), portfolio)
    )


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rows each catalog rule could evaluate across all snapshots."""
    validator = Validator(Portfolio.read(spark, data_dir))
    outcomes_df = facts.count_rule_outcomes(validator.validate(), validator)
    return measures.coverage_summary(
        outcomes_df, validator.portfolio.table("rule_catalog")
    )


def transition_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change between the first and latest snapshots into corrections and turnover."""
    portfolio = Portfolio.read(spark, data_dir).endpoints()
    validated_df = Validator(portfolio).validate().filter(HAS_ID)
    return measures.transition_kpis(
        marts.classify_transitions(validated_df, ["appraisal_id"], portfolio.snapshots)
    )


def backlog_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest snapshot's backlog with the team's monthly capacity."""
    portfolio = Portfolio.read(spark, data_dir)
    return measures.backlog_kpis(
        Validator(portfolio.latest()).validate(), portfolio.monthly_capacity
    )


def top_cantons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cantons by unreliable exposure for each currency in the latest snapshot."""
    portfolio = Portfolio.read(spark, data_dir).latest()
    _, latest_snapshot = findings.get_last_two_snapshots(portfolio.snapshots)
    return findings.top_cantons(
        marts.geo_concentration(views.exposure(portfolio)), latest_snapshot
    )


def exposure_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each reliability level's share of the balance between the last two snapshots."""
    portfolio = Portfolio.read(spark, data_dir).latest(2)
    return findings.exposure_shift(
        marts.exposure_by_reliability(views.exposure(portfolio)), portfolio.snapshots
    )


def appraiser_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spread of defect rates and the inactive appraisers who still have appraisals in the portfolio."""
    portfolio = Portfolio.read(spark, data_dir)
    return findings.appraiser_findings(
        marts.compute_appraiser_defect_rates(
            views.with_appraisers(views.grade_appraisals(portfolio), portfolio)
        )
    )


def work_list_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten scheduled cases with a breakdown of this month's schedule."""
    validator = Validator(Portfolio.read(spark, data_dir).latest())
    failing_df = live_failing_rows(validator)
    top_cases_df = priorities.work_list(
        failing_df, validator, first=findings.FIRST_CASES
    )
    return findings.work_list_head(
        top_cases_df,
        measures.backlog_kpis(failing_df, validator.portfolio.monthly_capacity),
    )


def pareto_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's most frequently failed rule and the incident share of its top three rules."""
    return findings.summarise_top_rules(rule_pareto(spark, data_dir))


def strategy_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum uplift of any prioritisation strategy over the oldest-first baseline."""
    return findings.strategy_uplift(compare_strategies(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules that could not evaluate every row in the latest snapshot."""
    portfolio = Portfolio.read(spark, data_dir).latest()
    _, latest_snapshot = findings.get_last_two_snapshots(portfolio.snapshots)
    return findings.coverage_gaps(live_rule_coverage(portfolio), latest_snapshot)


def expiry_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the count and balance of appraisals that will expire each month unless revalued."""
    portfolio = Portfolio.read(spark, data_dir).latest()
    return outlook.expiry_outlook(views.exposure(portfolio), portfolio.policy)


def catalog_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the impact of activating every rule on reliability levels and their balances."""
    return outlook.catalog_change_impact(Portfolio.read(spark, data_dir))
