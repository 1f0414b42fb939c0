"""The five month-end stages. Each can run on its own, reads the stored upstream outputs, and is safe to rerun."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pledgelens.errors import ChecksFailed
from pledgelens.evaluation import scoring
from pledgelens.functions.sql import literal, project, summarise
from pledgelens.plans.workspace import Workspace
from pledgelens.portfolio import Portfolio
from pledgelens.quality import lookup_checks
from pledgelens.reporting import findings, measures
from pledgelens.session import run_concurrently
from pledgelens.sources.scratch import checkpoint
from pledgelens.sources.store import BUILT, Version
from pledgelens.validation import control
from pledgelens.validation.validator import Validator
from pledgelens.warehouse.build import store_warehouse
from pledgelens.warehouse.facts import INCIDENT_CONTEXT_COLUMNS

_BY_SNAPSHOT = ["snapshot"]

# Stored alongside the raw columns and statuses, so the warehouse build does not have to reparse or recount.
_FACT_INPUTS = ("id_rows", "typed_value_date", "typed_total_value")


@dataclass(frozen=True)
class StageResult:
    """A stage's main output and its check failures. Outputs that depend on a failed check are not published."""

    table: DataFrame
    result_rows: int
    problems: int
    complaints: tuple[str, ...] = ()

    @property
    def ok(self) -> bool:
        return self.problems == 0

    def require_ok(self) -> "StageResult":
        """Raise ``ChecksFailed`` if the stage found problems, for callers that must fail fast."""
        if not self.ok:
            raise ChecksFailed("; ".join(self.complaints))
        return self


def verify_lookups(portfolio: Portfolio, workspace: Workspace) -> StageResult:
    """Check the manually maintained lookups; write ``checks``, ``offenders`` and ``sizes``. Warnings are not failures."""
    draft = workspace.lookups.draft()
    violations_df = lookup_checks.find_violating_keys(portfolio)
    sizes_df = lookup_checks.profile_lookups(portfolio)
    draft.write_all({"offenders": violations_df, "sizes": sizes_df})
    draft.write(
        "checks",
        lookup_checks.summarise_check_results(portfolio, draft.read("offenders")),
    )
    workspace.lookups.commit(draft)

    checks = sorted(draft.read("checks").collect())
    errors = [
        f"{row.table_name}: {row.check_name} ({row.offending} rows)"
        for row in checks
        if row.verdict == "ERROR"
    ]
    return StageResult(draft.read("checks"), len(checks), len(errors), tuple(errors))


def validate_snapshots(portfolio: Portfolio, workspace: Workspace) -> StageResult:
    """Validate every appraisal, and publish ``validated``, ``incidents`` and ``control`` if all snapshots reconcile.

    Rules are evaluated once. Incidents and control totals are derived from the stored rows.
    Validated rows are written in input order, because partitioning by snapshot would add a sort to every task.
    """
    validator = Validator(portfolio, in_place=True)
    draft = workspace.validation.draft()
    extra_cols = (*_FACT_INPUTS, *validator.evidence_columns)
    draft.write(
        "validated", validator.table(validator.validate(evidence=True), *extra_cols)
    )
    validated_df = draft.read("validated")
    draft.write(
        "incidents",
        validator.incidents(validated_df, INCIDENT_CONTEXT_COLUMNS),
        partition_by=_BY_SNAPSHOT,
    )
    draft.write(
        "control",
        control.compute_control_totals(
            portfolio.appraisals, validated_df, draft.read("incidents")
        ),
    )

    totals = sorted(draft.read("control").collect())
    failures = tuple(
        f"{row.snapshot}: {row.received} received, {row.processed} processed"
        for row in totals
        if not row.balanced
    )
    if not failures:
        draft.notes["snapshots"] = [row.snapshot for row in totals]
        workspace.validation.commit(draft)
    return StageResult(
        validated_df.drop(*extra_cols),
        sum(row.processed for row in totals),
        len(failures),
        failures,
    )


def score_validator(portfolio: Portfolio, workspace: Workspace) -> StageResult:
    """Score the stored incidents against the defect log; write ``scores``, ``differences`` and ``coherence``."""
    validation = workspace.validation.latest()
    incidents_df = validation.read("incidents")
    defects_df = checkpoint(
        scoring.compare_defects(portfolio.table("known_defects"), incidents_df)
    )
    draft = workspace.scores.draft()
    draft.write_all(
        {
            "scores": scoring.scores(defects_df),
            "differences": scoring.with_totals_and_examples(
                scoring.find_mismatches(defects_df)
            ),
            "coherence": control.coherence(
                Validator(portfolio), validation.read("validated"), incidents_df
            ),
        }
    )
    workspace.scores.commit(draft)

    totals_df = summarise(
        draft.read("scores"),
        [],
        rows="count(*)",
        missed="coalesce(sum(missed), 0)",
        unexpected="coalesce(sum(unexpected), 0)",
    )
    (row_count, missed, unexpected), inconsistent_rules = run_concurrently(
        portfolio.spark,
        [totals_df.first, draft.read("coherence").filter("NOT coherent").collect],
    )
    failures = (
        [f"{missed} known defects missed, {unexpected} incidents not logged"]
        if missed + unexpected
        else []
    )
    failures += [
        f"the statuses and incidents of {row.rule_id} disagree"
        for row in inconsistent_rules
    ]
    return StageResult(
        draft.read("scores"),
        row_count,
        missed + unexpected + len(inconsistent_rules),
        tuple(failures),
    )


def build_warehouse(
    portfolio: Portfolio, workspace: Workspace, run: object = None
) -> StageResult:
    """Rebuild dimensions, facts and marts, and publish them together only if the stored tables reconcile.

    The build is retained either way, so failures can be investigated. ``run`` is a label for its manifest.
    """
    validation = workspace.validation.latest()
    portfolio = portfolio.replacing(
        appraisals=validation.read("validated"), snapshots=validation.notes["snapshots"]
    )
    draft = workspace.warehouse.draft()
    draft.notes.update(
        run=run,
        snapshots=portfolio.snapshots,
        monthly_capacity=portfolio.monthly_capacity,
    )
    store_warehouse(portfolio, validation, draft)
    workspace.warehouse.commit(draft, BUILT)

    check_count, failures = _summarise_checks(draft)
    if not failures:
        workspace.warehouse.commit(draft)
    checks_df = project(draft.read("control"), "*", published=literal(not failures))
    return StageResult(checks_df, check_count, len(failures), failures)


def memo_figures(portfolio: Portfolio, workspace: Workspace) -> StageResult:
    """Derive the memo from the latest build's marts; publish it if the build reconciles and has two or more snapshots."""
    build = workspace.warehouse.latest(BUILT)
    _, failures = _summarise_checks(build)
    snapshots = build.notes["snapshots"]
    capacity = build.notes["monthly_capacity"]
    figures_df = findings.memo_figures(build.read, snapshots, capacity)
    previous, latest = findings.get_last_two_snapshots(snapshots)
    if failures or previous is None:
        return StageResult(
            figures_df, 1, 1, failures or ("a memo needs two snapshots to compare",)
        )

    work_list_df = build.read("work_list")
    draft = workspace.memo.draft()
    draft.write_all(
        {
            "figures": figures_df,
            "exposure_shift": findings.exposure_shift(
                build.read("exposure_by_reliability"), snapshots
            ),
            "top_cantons": findings.top_cantons(
                build.read("geo_concentration"), latest
            ),
            "appraiser_findings": findings.appraiser_findings(
                build.read("appraiser_quality")
            ),
            "work_list_head": findings.work_list_head(
                work_list_df, measures.backlog_kpis(work_list_df, capacity)
            ),
            "coverage_gaps": findings.coverage_gaps(
                build.read("rule_coverage"), latest
            ),
        }
    )
    workspace.memo.commit(draft)
    return StageResult(draft.read("figures"), 1, 0)


def _summarise_checks(build: Version) -> tuple[int, tuple[str, ...]]:
    """Return a build's check count and a message for each failed check."""
    checks = sorted(build.read("control").collect(), key=lambda row: row.check_no)
    failures = tuple(
        f"check {row.check_no}, {row.check_name}: expected {row.expected}, found {row.actual}"
        for row in checks
        if row.verdict != "OK"
    )
    return len(checks), failures
