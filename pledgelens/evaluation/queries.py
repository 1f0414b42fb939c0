"""Rule evaluation reports for the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from pledgelens.evaluation import injection, scoring, selection
from pledgelens.portfolio import Portfolio
from pledgelens.sources.scratch import checkpoint, new_scratch_path
from pledgelens.sources.store import Store
from pledgelens.validation.validator import Validator


def detection_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report known defects that the rules missed, and detected incidents that are not in the defect log."""
    validator = Validator(Portfolio.read(spark, data_dir))
    defects = scoring.compare_defects(
        validator.portfolio.table("known_defects"),
        validator.failures(validator.validate()),
    )
    return scoring.with_totals_and_examples(
        checkpoint(scoring.find_mismatches(defects))
    )


def weighted_sample(
    spark: SparkSession, data_dir: str, seed: int = selection.SEED
) -> DataFrame:
    """Draw an audit sample of appraisals with no logged defects, weighted towards error-prone appraisers."""
    portfolio = Portfolio.read(spark, data_dir)
    candidates = selection.get_unlogged_candidates(
        portfolio.appraisals, portfolio.table("known_defects")
    )
    return selection.weighted_sample(checkpoint(candidates), seed=seed)


def assign_quotas(
    spark: SparkSession, data_dir: str, seed: int = selection.SEED
) -> DataFrame:
    """Assign each appraisal a rule to test, subject to fixed quotas and eligibility."""
    return selection.assign_quotas(
        selection.get_testable_candidates(Portfolio.read(spark, data_dir)), seed=seed
    )


def inject_defects(
    spark: SparkSession, data_dir: str, seed: int = selection.SEED
) -> DataFrame:
    """Store a copy of the clean appraisals with some rows mutated, and return the injected defects."""
    store = Store(spark, new_scratch_path(spark, "drill"))
    return injection.plant_defects(
        Portfolio.read(spark, data_dir), store, seed=seed
    ).read("planted")


def defect_round_trip(
    spark: SparkSession, data_dir: str, seed: int = selection.SEED
) -> DataFrame:
    """Inject defects, revalidate, and report per snapshot and rule whether exactly those defects were detected."""
    portfolio = Portfolio.read(spark, data_dir)
    mutated_version = injection.plant_defects(
        portfolio, Store(spark, new_scratch_path(spark, "drill")), seed=seed
    )
    return injection.evaluate_detection(portfolio, mutated_version)
