"""Trial runs of the jobs: each writes to a new workspace in the shared scratch directory and returns its result.

To persist the outputs, call the functions in ``stages`` and ``close`` with your own workspace.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pledgelens.plans import close, stages
from pledgelens.plans.release_diff import compare_releases
from pledgelens.plans.workspace import Workspace
from pledgelens.portfolio import Portfolio
from pledgelens.session import run_concurrently
from pledgelens.sources import sorted_csv
from pledgelens.sources.scratch import checkpoint, new_scratch_path
from pledgelens.sources.store import BUILT, Store, Version
from pledgelens.sources.tables import InputFolder
from pledgelens.warehouse import reconcile
from pledgelens.warehouse.dimensions import FACT_KEYS
from pledgelens.warehouse.queries import fact_collateral

REVISED_LOOKUPS = ("districts", "value_bands", "rule_catalog")


def verify_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every check on the manually maintained lookup tables."""
    return stages.verify_lookups(*_create_scratch_run(spark, data_dir)).table


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validation outputs, and return every appraisal with its statuses and reliability level."""
    return (
        stages.validate_snapshots(*_create_scratch_run(spark, data_dir))
        .require_ok()
        .table
    )


def score_validator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recall and precision per rule and snapshot, measured against the log of known defects."""
    portfolio, workspace = _create_scratch_run(spark, data_dir)
    stages.validate_snapshots(portfolio, workspace).require_ok()
    return stages.score_validator(portfolio, workspace).table


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, and return its eleven reconciliation checks and whether it was published."""
    return close.rebuild(*_create_scratch_run(spark, data_dir)).table


def control_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, and return a single-row reconciliation summary."""
    return reconcile.summarize_checks(build_warehouse(spark, data_dir))


def memo_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive memo's key figures from freshly built marts, and whether they can be published."""
    portfolio, workspace = _create_scratch_run(spark, data_dir)
    close.rebuild(portfolio, workspace)
    return stages.memo_figures(portfolio, workspace).table


def monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full month-end close, from lookup checks to the memo, and return a per-stage report."""
    return close.close_month(*_create_scratch_run(spark, data_dir))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse with the current lookups and with the ``revised_`` ones, and return the differences."""
    current = Portfolio.read(spark, data_dir)
    inputs = InputFolder(spark, data_dir)
    revised = current.replacing(
        **{name: inputs.read(name, prefix="revised_") for name in REVISED_LOOKUPS}
    )
    root = new_scratch_path(spark, "releases")

    def build_release(name: str, portfolio: Portfolio) -> Version:
        workspace = Workspace(spark, f"{root}/{name}")
        close.rebuild(portfolio, workspace, name)
        return workspace.warehouse.latest(BUILT)

    before, after = run_concurrently(
        spark,
        [
            partial(build_release, "before", current),
            partial(build_release, "after", revised),
        ],
    )
    return compare_releases(before, after)


def export_sorted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``fact_collateral`` as sorted CSV, then read it back and return each record's position and keys."""
    store = Store(spark, new_scratch_path(spark, "export"))
    sorted_csv.export_sorted(
        checkpoint(fact_collateral(spark, data_dir)), store, "fact_collateral"
    )
    output_cols = (*FACT_KEYS, "appraisal_id", "parcel_id", "currency", "balance")
    return sorted_csv.read_export(store, "fact_collateral", *output_cols)


def _create_scratch_run(
    spark: SparkSession, data_dir: str
) -> tuple[Portfolio, Workspace]:
    return Portfolio.read(spark, data_dir), Workspace(
        spark, new_scratch_path(spark, "workspace")
    )
