"""Dimensions, facts and marts, derived on the fly from the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from pledgelens.portfolio import Portfolio
from pledgelens.sources.scratch import checkpoint, new_scratch_path
from pledgelens.sources.store import Store
from pledgelens.validation.validator import Validator
from pledgelens.warehouse import (
    digest,
    dimensions,
    facts,
    loans,
    marts,
    priorities,
    views,
)
from pledgelens.warehouse.dimensions import Dimensions


def dim_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot dimension: one row per portfolio month, with its key, closing date and label."""
    return dimensions.dim_snapshot(Portfolio.read(spark, data_dir).appraisals)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension that spans the appraisal dates."""
    portfolio = Portfolio.read(spark, data_dir)
    return dimensions.dim_date(portfolio.spread(portfolio.appraisals))


def lookup_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the geography, type, appraiser, rule and level dimensions, and list their members and keys."""
    tables = Dimensions(Portfolio.read(spark, data_dir)).tables()
    store = Store(spark, new_scratch_path(spark, "dimensions"))
    version = store.draft()
    version.write_all(tables)
    store.commit(version)
    return dimensions.list_dimension_members(
        {name: version.read(name) for name in tables}
    )


def active_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outstanding loan balance per snapshot and appraisal id."""
    return loans.active_balance(Portfolio.read(spark, data_dir).loans)


def unattributed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active balance that cannot be attributed to one appraisal because its id is duplicated or missing."""
    portfolio = Portfolio.read(spark, data_dir)
    return loans.unattributed_loans(portfolio.loans, portfolio.appraisals)


def balance_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile active balances by category: attributed, shared, orphaned or non-positive."""
    portfolio = Portfolio.read(spark, data_dir)
    return loans.balance_tie_out(portfolio.loans, portfolio.appraisals)


def fact_collateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every appraisal with its dimension keys, level, attributed balance, loan-to-value and age."""
    portfolio = Portfolio.read(spark, data_dir)
    return facts.fact_collateral(Validator(portfolio).validate(), Dimensions(portfolio))


def fact_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incident with its own dimension keys, so it can be sliced independently of monetary measures."""
    validator = Validator(Portfolio.read(spark, data_dir))
    incidents = validator.incidents(
        validator.validate(evidence=True), facts.INCIDENT_CONTEXT_COLUMNS
    )
    return facts.fact_incident(incidents, Dimensions(validator.portfolio))


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each snapshot that each active rule could evaluate."""
    return live_rule_coverage(Portfolio.read(spark, data_dir))


def exposure_by_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the loan balance at each appraisal reliability level."""
    return marts.exposure_by_reliability(
        views.exposure(Portfolio.read(spark, data_dir))
    )


def rule_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rules by incident count in each snapshot."""
    validator = Validator(Portfolio.read(spark, data_dir))
    return marts.rule_pareto(
        validator.failures(validator.validate()), validator.catalog
    )


def failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of rules that fail together, and the balance that fixing only those rules would clear."""
    portfolio = Portfolio.read(spark, data_dir)
    return marts.failure_patterns(
        views.exposure(portfolio), Validator(portfolio).active
    )


def snapshot_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each appraisal id between the first and latest snapshots: fixed, persistent, new, entered or exited."""
    portfolio = Portfolio.read(spark, data_dir).endpoints()
    return marts.snapshot_transitions(views.exposure(portfolio), portfolio.snapshots)


def geo_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate defects and unreliable exposure by geography."""
    return marts.geo_concentration(views.exposure(Portfolio.read(spark, data_dir)))


def appraiser_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each appraiser's defect rate and unreliable exposure per snapshot."""
    portfolio = Portfolio.read(spark, data_dir)
    return marts.appraiser_quality(
        views.with_appraisers(views.exposure(portfolio), portfolio)
    )


def incident_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per failing appraisal, for use in remediation."""
    validator = Validator(Portfolio.read(spark, data_dir))
    return digest.incident_digest(
        views.grade_appraisals(validator.portfolio, evidence=True), validator
    )


def work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flagged appraisals in the latest snapshot, ranked by review priority."""
    validator = Validator(Portfolio.read(spark, data_dir).latest())
    return priorities.work_list(live_failing_rows(validator), validator)


def owner_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case count and unreliable exposure per rule owner for the latest snapshot."""
    validator = Validator(Portfolio.read(spark, data_dir).latest())
    return priorities.owner_workload(
        views.build_ranking_exposure(validator.portfolio), validator
    )


def work_list_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past month's work list, showing whether each case was then fixed, stayed flagged or exited."""
    portfolio = Portfolio.read(spark, data_dir)
    return priorities.work_list_follow_up(
        views.build_ranking_exposure(portfolio), portfolio
    )


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unreliable exposure covered in one month when cases are selected by risk versus by age."""
    portfolio = Portfolio.read(spark, data_dir)
    exposure_df = views.build_ranking_exposure(portfolio.latest()).selectExpr(
        *priorities.COVERAGE_COLUMNS
    )
    return priorities.compare_strategies(
        checkpoint(exposure_df), portfolio.monthly_capacity
    )


def review_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly schedule for the full work list, with cumulative coverage of unreliable exposure."""
    portfolio = Portfolio.read(spark, data_dir)
    flagged_df = (
        views.build_ranking_exposure(portfolio.latest())
        .filter(views.FLAGGED)
        .selectExpr(*priorities.COVERAGE_COLUMNS)
    )
    return priorities.review_schedule(
        priorities.rank_flagged_rows(checkpoint(flagged_df)), portfolio.monthly_capacity
    )


def live_rule_coverage(portfolio: Portfolio) -> DataFrame:
    """Compute the rule coverage mart directly from a portfolio."""
    validator = Validator(portfolio)
    return marts.rule_coverage(
        facts.fact_rule_coverage(validator.validate(), validator), validator.catalog
    )


def live_failing_rows(validator: Validator) -> DataFrame:
    """Materialize the failing rows for the work list in a single validation pass."""
    return priorities.materialize_failing_rows(
        views.build_ranking_exposure(validator.portfolio, evidence=True), validator
    )
