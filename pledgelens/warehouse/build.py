"""Build and write the twenty warehouse tables from stored validation results and loan data."""

from functools import partial

from pyspark.sql import DataFrame

from pledgelens.functions.sql import is_one_of
from pledgelens.operators.key_filter import KeyFilter
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import ID_KEY
from pledgelens.session import run_concurrently
from pledgelens.sources.store import Version
from pledgelens.validation.staging import enrich_with_lookups
from pledgelens.validation.validator import Validator
from pledgelens.warehouse import dimensions, facts, loans, marts, priorities, views
from pledgelens.warehouse.reconcile import reconcile


def store_warehouse(portfolio: Portfolio, validation: Version, draft: Version) -> None:
    """Write dimensions, facts, marts and the control table to a draft. The appraisals must already be validated."""
    validator = Validator(portfolio)
    build_unattributed_filter = partial(
        loans.doubtful_ids, portfolio.loans, portfolio.appraisals
    )
    _, unattributed_filter = run_concurrently(
        portfolio.spark,
        [partial(_store_star, validator, validation, draft), build_unattributed_filter],
    )

    def store_work_list() -> None:
        draft.write(
            "work_list",
            _build_work_list(portfolio.latest(), draft.read("fact_collateral")),
        )

    run_concurrently(
        portfolio.spark,
        [store_work_list, lambda: _store_marts(portfolio, draft, unattributed_filter)],
    )
    control_df = reconcile(
        validation.read,
        draft.read,
        portfolio.loans,
        portfolio.snapshots,
        len(validator.active),
        unattributed_filter,
    )
    draft.write("control", control_df)


def _store_star(validator: Validator, validation: Version, draft: Version) -> None:
    validated_df = validator.portfolio.appraisals
    lookup_dimensions = dimensions.Dimensions(validator.portfolio)
    partitioned_tables = {
        "fact_collateral": facts.fact_collateral(validated_df, lookup_dimensions),
        "fact_incident": facts.fact_incident(
            validation.read("incidents"), lookup_dimensions
        ),
    }
    unpartitioned_tables = {
        "fact_rule_coverage": facts.fact_rule_coverage(validated_df, validator),
        "dim_snapshot": dimensions.dim_snapshot(validation.read("control")),
        "dim_date": dimensions.dim_date(validated_df),
        **lookup_dimensions.tables(),
    }
    draft.write_all(
        {**partitioned_tables, **unpartitioned_tables},
        **dict.fromkeys(partitioned_tables, ["snapshot"]),
    )


def _store_marts(
    portfolio: Portfolio, draft: Version, unattributed_filter: KeyFilter
) -> None:
    fact_df = draft.read("fact_collateral")
    denormalized_df = views.StarSchema(draft.read).collateral
    latest_df = fact_df.filter(is_one_of("snapshot", portfolio.snapshots[-1:]))
    unattributed_df = loans.unattributed_loans(
        unattributed_filter.candidates(portfolio.loans),
        unattributed_filter.candidates(fact_df),
    )
    draft.write_all(
        {
            "unattributed_loans": unattributed_df,
            "exposure_by_reliability": marts.exposure_by_reliability(fact_df),
            "snapshot_transitions": marts.snapshot_transitions(
                fact_df, portfolio.snapshots
            ),
            "compare_strategies": priorities.compare_strategies(
                latest_df, portfolio.monthly_capacity
            ),
            "geo_concentration": marts.geo_concentration(denormalized_df),
            "appraiser_quality": marts.appraiser_quality(denormalized_df),
            "rule_pareto": marts.rule_pareto(
                draft.read("fact_incident"), portfolio.catalog
            ),
            "rule_coverage": marts.rule_coverage(
                draft.read("fact_rule_coverage"), portfolio.catalog
            ),
        }
    )


def _build_work_list(latest: Portfolio, fact_df: DataFrame) -> DataFrame:
    """Build the work list, taking evidence from the validated rows and balances from the reconciled fact table."""
    validator = Validator(latest)
    df = views.map_to_dimension_members(
        facts.with_appraisal_measures(
            enrich_with_lookups(
                latest.appraisals, latest, ["districts", "property_types"]
            )
        )
    )
    balances_df = fact_df.filter(
        f"{is_one_of('snapshot', latest.snapshots)} AND has_loan AND {views.FLAGGED}"
    )
    df = df.join(
        balances_df.select(*ID_KEY, "balance", "ltv", "ranking_balance"),
        list(ID_KEY),
        "left",
    )
    return priorities.work_list(
        priorities.materialize_failing_rows(df, validator), validator
    )
