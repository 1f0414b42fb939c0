"""History queries over the appraisals in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from pledgelens.history import changes, linkage
from pledgelens.history.versions import VersionHistory
from pledgelens.portfolio import Portfolio
from pledgelens.sources.scratch import new_scratch_path
from pledgelens.sources.store import Store
from pledgelens.validation.validator import Validator
from pledgelens.warehouse import views


def level_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how ids and balances migrate between reliability levels across consecutive snapshots."""
    portfolio = Portfolio.read(spark, data_dir)
    return changes.level_migration(views.exposure(portfolio), portfolio.snapshots)


def defect_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each defect's duration and outcome: open, fixed, exited or no longer checkable."""
    return changes.defect_spells(Validator(Portfolio.read(spark, data_dir)))


def new_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each newly flagged id by cause: new record, duplicate id, edited record or unchanged record."""
    return changes.new_failure_causes(Validator(Portfolio.read(spark, data_dir)))


def identity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how transition counts differ when appraisals are tracked by parcel instead of by id."""
    portfolio = Portfolio.read(spark, data_dir).endpoints()
    return changes.identity_gap(Validator(portfolio).validate(), portfolio.snapshots)


def appraisal_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge snapshots into a stored history, oldest first, and return each appraisal's versions and changed fields."""
    portfolio = Portfolio.read(spark, data_dir)
    history = VersionHistory(Store(spark, new_scratch_path(spark, "history")))
    for snapshot in portfolio.snapshots:
        history.merge(portfolio, snapshot)
    return history.versions().selectExpr(
        "appraisal_id",
        "version_no",
        "first_snapshot",
        "last_snapshot",
        "is_current",
        "parcel_id",
        "value_date",
        "total_value",
        "changed_fields",
    )


def linked_appraisal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of ids connected through shared parcels or points, across all snapshots."""
    portfolio = Portfolio.read(spark, data_dir)
    return linkage.find_linked_groups(
        portfolio.appraisals, portfolio.policy.point_digits
    )
