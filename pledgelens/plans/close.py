"""Month-end close: run the pipeline stages in order and publish the resulting releases."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from pledgelens.functions.sql import literal, project, summarise
from pledgelens.operators.reshape import create_literal_df, union_by_name
from pledgelens.plans import stages
from pledgelens.plans.workspace import Workspace
from pledgelens.portfolio import Portfolio

log = logging.getLogger(__name__)

STAGES = {
    "verify_lookups": stages.verify_lookups,
    "validate_snapshots": stages.validate_snapshots,
    "score_validator": stages.score_validator,
    "build_warehouse": stages.build_warehouse,
    "memo_figures": stages.memo_figures,
}

_REPORT_SCHEMA = {
    "stage_no": "INT",
    "stage_name": "STRING",
    "result_rows": "BIGINT",
    "problems": "BIGINT",
    "outcome": "STRING",
}


def close_month(
    portfolio: Portfolio, workspace: Workspace, stage_names: Iterable[str] = STAGES
) -> DataFrame:
    """Run the selected stages (all by default) and return a report with one row per stage.

    A stage with failed checks does not block later stages, unless it is a validation that lost rows.
    Every stage commits its outputs atomically, so an interrupted close can simply be rerun.
    """
    report, validation_failed = [], False
    for stage_no, (name, stage) in enumerate(STAGES.items(), 1):
        if name not in stage_names:
            continue
        if validation_failed:
            log.error("%s: not run, because validation did not balance", name)
            report.append((stage_no, name, 0, 1, "FAILED"))
            continue
        result = stage(portfolio, workspace)
        for message in result.complaints:
            log.warning("%s: %s", name, message)
        validation_failed = stage is stages.validate_snapshots and not result.ok
        report.append(
            (
                stage_no,
                name,
                result.result_rows,
                result.problems,
                "OK" if result.ok else "FAILED",
            )
        )
    return create_literal_df(portfolio.spark, _REPORT_SCHEMA, report)


def rebuild(
    portfolio: Portfolio, workspace: Workspace, run: object = None
) -> stages.StageResult:
    """Validate the snapshots, then build the warehouse from the validated data."""
    stages.validate_snapshots(portfolio, workspace).require_ok()
    return stages.build_warehouse(portfolio, workspace, run)


def rebuild_sequentially(
    portfolios: Sequence[Portfolio], workspace: Workspace, tables: Sequence[str]
) -> DataFrame:
    """Rebuild from each portfolio in turn, and report the published row counts of ``tables`` after each run."""
    report_dfs = []
    for run_no, portfolio in enumerate(portfolios, 1):
        accepted = rebuild(portfolio, workspace, run_no).ok
        release = workspace.release()
        for table in tables:
            if release.tables:
                count_df = summarise(release.read(table), [], row_count="count(*)")
            else:
                count_df = create_literal_df(
                    portfolio.spark, {"row_count": "BIGINT"}, [[None]]
                )
            release_cols = {
                "visible_run": f"int({literal(release.notes.get('run'))})",
                "visible_through": f"string({literal(max(release.notes.get('snapshots', []), default=None))})",
            }
            run_cols = {
                "run_no": str(run_no),
                "table_name": literal(table),
                "accepted": literal(accepted),
            }
            report_dfs.append(
                project(count_df, **run_cols, **release_cols, row_count="row_count")
            )
    return union_by_name(report_dfs)
