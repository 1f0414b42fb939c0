"""Tests for the pipeline stages: stored outputs, checks that block publishing, and crash recovery."""

from decimal import Decimal
from unittest.mock import Mock

import pytest

from pledgelens import Portfolio, cli, plain_sql
from pledgelens.errors import ChecksFailed, InvalidInput, MissingInput
from pledgelens.functions.sql import with_columns
from pledgelens.history.versions import VersionHistory
from pledgelens.plans import close, stages
from pledgelens.plans.standing_facts import IncrementalFacts
from pledgelens.plans.workspace import Workspace
from pledgelens.reporting.drill import drill_across
from pledgelens.sources.store import BUILT, Store, Version
from pledgelens.validation.validator import Validator
from pledgelens.warehouse.reconcile import reconcile
from pledgelens.warehouse.views import StarSchema
from tests import portfolios
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.portfolios import appraisal, loan

MONTHS = ("2026-03", "2026-04")
STALE_DATES = {
    "inspection_date": "2020-01-01",
    "value_date": "2020-01-01",
    "report_date": "2020-01-01",
}


def make_reconciling_tables() -> dict[str, list]:
    """Build two months of input tables that pass reconciliation.

    Row 2 fails three rules and has no parcel ID, row 3 is stale, and rows 4 and 5 share an appraisal ID.
    """
    rows = [
        appraisal(1),
        appraisal(2, parcel_id=None, total_value="40000000", **STALE_DATES),
        appraisal(3, **STALE_DATES),
        appraisal(4),
        appraisal(5, appraisal_id="AV-2026-000004", appraiser_id="PER-999"),
    ]
    loans = [
        loan(1),
        loan(2),
        loan(2, loan_id="CR-9"),
        loan(2, status="CANCELLED"),
        loan(3, balance="9000000"),
        loan(4),
    ]
    failures = [(1, "R02"), (1, "R03"), (1, "R08"), (2, "R08"), (3, "R01"), (4, "R01")]
    return {
        "appraisals": [{**row, "snapshot": month} for month in MONTHS for row in rows],
        "loans": [{**row, "snapshot": month} for month in MONTHS for row in loans],
        "known_defects": [
            (
                month,
                rows[row_idx]["appraisal_id"],
                rows[row_idx]["parcel_id"],
                rule_id,
            )
            for month in MONTHS
            for row_idx, rule_id in failures
        ],
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def crash_on_write(monkeypatch, table: str) -> None:
    original_write = Version.write

    def write_then_crash(self, name, *args, **kwargs):
        original_write(self, name, *args, **kwargs)
        if name == table:
            raise SimulatedCrash

    monkeypatch.setattr(Version, "write", write_then_crash)


@pytest.fixture(scope="module")
def closed(spark, tmp_path_factory):
    """Run the monthly close via the CLI and return the exit code, portfolio, workspace and root directory."""
    root = tmp_path_factory.mktemp("closed")
    portfolio = portfolios.build(spark, root / "in", **make_reconciling_tables())
    exit_code = cli.main(
        ["close", "--input", str(root / "in"), "--output", str(root / "out")]
    )
    return exit_code, portfolio, Workspace(spark, str(root / "out")), root


def test_successful_close_publishes_all_tables(closed):
    exit_code, _, workspace, _ = closed
    assert exit_code == 0
    assert len(workspace.release().tables) == 20
    assert set(workspace.validation.latest().tables) == {
        "validated",
        "incidents",
        "control",
    }
    assert set(workspace.scores.latest().tables) == {
        "scores",
        "differences",
        "coherence",
    }
    memo = workspace.memo.latest()
    assert len(memo.tables) == 6
    figures = memo.read("figures").first()
    assert (
        figures.releasable
        and figures.reliable_pct_crc == Decimal("8.33")
        and "1.00 times" in figures.headline
    )


def test_balances_are_counted_once_and_not_attributed_to_duplicate_ids(closed):
    release = closed[2].release()
    april_df = release.read("fact_collateral").filter("snapshot = '2026-04'")
    balances = april_df.selectExpr("right(appraisal_id, 1)", "int(balance)").collect()
    assert_same_rows(
        balances,
        [
            ("1", 1_000_000),
            ("2", 2_000_000),
            ("3", 9_000_000),
            ("4", None),
            ("4", None),
        ],
    )
    assert {
        (row.reason, row.loan_count)
        for row in release.read("unattributed_loans").collect()
    } == {("SHARED_ID", 1)}


def test_unreliable_cases_rank_first_even_without_loans(closed):
    cases = closed[2].release().read("work_list").orderBy("priority").collect()
    assert [(case.appraisal_id[-1], case.level) for case in cases] == [
        ("2", "UNRELIABLE"),
        *[("4", "UNRELIABLE")] * 2,
        ("3", "REVIEW"),
    ]
    assert [item[:12] for item in cases[0].detail.split(" | ")] == [
        "R02 Rule 2: ",
        "R03 Rule 3: ",
        "R08 Rule 8: ",
    ]
    assert (cases[2].appraiser_id, cases[2].appraiser_active) == ("UNKNOWN", False)


def test_rule_filter_applies_to_incidents_but_not_collateral(closed):
    facts = StarSchema(closed[2].release().read).facts()
    measures = ["collateral_crc", "incidents", "evaluations"]
    assert drill_across(facts, measures, [], {"snapshot": ["2026-04"]}).first() == (
        240_000_000,
        6,
        40,
    )
    by_level = drill_across(
        facts, measures, ["level"], {"snapshot": ["2026-04"], "rule_id": ["R03"]}
    ).collect()
    assert_same_rows(
        by_level,
        [
            ("RELIABLE", 50_000_000, 0, 5),
            ("REVIEW", 50_000_000, 0, 5),
            ("UNRELIABLE", 140_000_000, 1, 5),
        ],
    )
    with pytest.raises(InvalidInput):
        drill_across(facts, measures, ["rule_id", "currency"])


@pytest.mark.parametrize(
    ("table", "damage", "failing"),
    [
        (
            "fact_collateral",
            lambda df: df.union(df.filter("level = 'REVIEW'")),
            {1, 2, 5, 8, 9},
        ),
        (
            "fact_collateral",
            lambda df: with_columns(df, geography_key="-1", type_key="-1", n_block="0"),
            {6, 7, 11},
        ),
        (
            "fact_collateral",
            lambda df: with_columns(
                df, level="'REVIEW'", balance="CAST(NULL AS DECIMAL)"
            ),
            {4, 5, 8},
        ),
        ("fact_incident", lambda df: df.filter("parcel_id IS NOT NULL"), {3, 11}),
        ("snapshot_transitions", lambda df: df.limit(1), {10}),
    ],
)
def test_reconciliation_checks_detect_corrupted_tables(closed, table, damage, failing):
    _, portfolio, workspace, _ = closed
    release = workspace.release()

    def read_with_corruption(name: str):
        return damage(release.read(name)) if name == table else release.read(name)

    checks_df = reconcile(
        workspace.validation.latest().read,
        read_with_corruption,
        portfolio.loans,
        MONTHS,
        8,
    )
    assert {
        row.check_no for row in checks_df.filter("verdict = 'FAILED'").collect()
    } == failing


def test_release_can_be_exported(closed, capsys):
    root = closed[3]
    assert (
        cli.main(
            [
                "export",
                "--input",
                str(root / "out"),
                "--output",
                str(root / "csv"),
                "--table",
                "dim_rule",
            ]
        )
        == 0
    )
    assert "dim_rule" in capsys.readouterr().out


def test_release_can_be_sliced(spark, closed):
    root = closed[3]
    slice_args = [
        "row_count",
        "incidents",
        "--by",
        "level",
        "--where",
        "snapshot=2026-04",
        "--where",
        "rule_id=R08",
    ]
    assert (
        cli.main(
            [
                "slice",
                *slice_args,
                "--input",
                str(root / "out"),
                "--output",
                str(root / "slice"),
            ]
        )
        == 0
    )
    rows = spark.read.parquet(str(root / "slice")).collect()
    assert_same_rows(rows, [("RELIABLE", 1, 0), ("REVIEW", 1, 1), ("UNRELIABLE", 3, 1)])
    assert (
        cli.main(
            [
                "slice",
                "row_count",
                "--where",
                "colour=red",
                "--input",
                str(root / "out"),
            ]
        )
        == 2
    )


def test_report_uses_policy_from_input_folder(spark, tmp_path):
    folder = portfolios.write(tmp_path / "in", **make_reconciling_tables())
    report_args = [
        "report",
        "rule_freshness",
        "--input",
        folder,
        "--output",
        str(tmp_path / "fresh"),
    ]
    (tmp_path / "in" / "policy.json").write_text('{"max_age_years": 10}')
    assert cli.main(report_args) == 2
    (tmp_path / "in" / "policy.json").write_text('{"max_age_months": 120}')
    assert cli.main(report_args) == 0
    assert {
        row.status for row in spark.read.parquet(str(tmp_path / "fresh")).collect()
    } == {"PASS"}


def test_stored_marts_match_reference_sql(spark, hostile_dir, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    close.rebuild(Portfolio.read(spark, hostile_dir), workspace)
    build = workspace.warehouse.latest(BUILT)
    tables_with_sql = build.tables.keys() & plain_sql.STATEMENT_PATHS.keys()
    assert len(tables_with_sql) == 13
    for name in tables_with_sql:
        assert_matches_sql(
            build.read(name),
            plain_sql.load_statement(name),
            hostile_dir,
            plain_sql.FREE_TEXT_COLUMNS.get(name, ()),
        )


def test_failed_build_preserves_last_successful_release(spark, tmp_path, monkeypatch):
    workspace = Workspace(spark, str(tmp_path / "out"))
    tables = make_reconciling_tables()
    valid_portfolio = portfolios.build(spark, tmp_path / "good", **tables)
    stages.validate_snapshots(valid_portfolio, workspace)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_write(patch, "fact_incident")
        stages.build_warehouse(valid_portfolio, workspace, "stopped")
    assert not workspace.release().tables
    assert stages.build_warehouse(valid_portfolio, workspace, "restarted").ok

    tables["appraisals"].append(appraisal(6, district="misspelt"))
    assert not close.rebuild(
        portfolios.build(spark, tmp_path / "bad", **tables), workspace, "refused"
    ).ok
    assert workspace.warehouse.latest(BUILT).notes["run"] == "refused"
    assert workspace.release().notes["run"] == "restarted"
    assert workspace.release().read("fact_collateral").count() == 10
    assert workspace.validation.latest().read("validated").count() == 11

    with pytest.raises(ChecksFailed, match="check 6"):
        stages.memo_figures(valid_portfolio, workspace).require_ok()
    assert not workspace.memo.latest().tables


def test_validation_that_drops_rows_publishes_nothing(spark, tmp_path, monkeypatch):
    original_validate = Validator.validate
    monkeypatch.setattr(
        Validator,
        "validate",
        lambda self, evidence: original_validate(self, evidence).filter(
            "parcel_id IS NOT NULL"
        ),
    )
    workspace = Workspace(spark, str(tmp_path / "out"))
    report = close.close_month(
        portfolios.build(spark, tmp_path / "in", **make_reconciling_tables()), workspace
    ).collect()
    assert [row.outcome for row in report] == ["OK", *["FAILED"] * 4] and report[
        1
    ].problems == 2
    assert not workspace.validation.latest().tables


@pytest.mark.parametrize(
    ("stage", "first"),
    [
        ("score_validator", "validate_snapshots"),
        ("build_warehouse", "validate_snapshots"),
        ("memo_figures", "build_warehouse"),
    ],
)
def test_stage_reports_missing_upstream_stage(spark, tmp_path, caplog, stage, first):
    folder = portfolios.write(tmp_path / "in", **make_reconciling_tables())
    assert (
        cli.main(
            [
                "close",
                "--input",
                folder,
                "--output",
                str(tmp_path / "out"),
                "--stage",
                stage,
            ]
        )
        == 2
    )
    assert f"run the stage {first} first" in caplog.text


def test_missing_setting_fails_build(spark, tmp_path):
    portfolio = portfolios.build(
        spark,
        tmp_path / "in",
        **make_reconciling_tables(),
        run_settings=portfolios.make_settings()[1:],
    )
    with pytest.raises(MissingInput, match="ranking_fx_rate"):
        close.rebuild(portfolio, Workspace(spark, str(tmp_path / "out")))


def test_lookup_stage_fails_on_errors_but_not_warnings(spark, tmp_path):
    def run_lookup_stage(name: str, **tables: list) -> int:
        folder = portfolios.write(tmp_path / name, **tables)
        return cli.main(
            [
                "close",
                "--input",
                folder,
                "--output",
                str(tmp_path / "out"),
                "--stage",
                "verify_lookups",
            ]
        )

    assert (
        run_lookup_stage(
            "unverified", districts=[("P", "C", "D", "COAST", 9.0, -84.0, 1.0, False)]
        )
        == 0
    )
    assert (
        run_lookup_stage(
            "repeated",
            appraisers=[("PER-001", True), ("PER-001", False), ("PER-002", True)],
        )
        == 1
    )
    report = Workspace(spark, str(tmp_path / "out")).lookups.latest()
    assert_same_rows(
        report.read("offenders").collect(), [(13, '{"appraiser_id":"PER-001"}', 2)]
    )
    assert report.read("sizes").filter("table_name = 'appraisers'").first() == (
        "appraisers",
        3,
        None,
        2,
    )


def test_incremental_facts_overwrite_one_month_at_a_time(spark, tmp_path, monkeypatch):
    facts = IncrementalFacts(Store(spark, str(tmp_path / "facts")))
    portfolio = portfolios.build(spark, tmp_path / "first", **make_reconciling_tables())
    assert facts.load(portfolio, "2026-03")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_write(patch, "fact_collateral")
        facts.load(portfolio, "2026-04")
    assert facts.read("fact_collateral").count() == 5
    assert facts.load(portfolio, "2026-04")

    redelivered_rows = [
        appraisal(1),
        *[appraisal(1, snapshot="2026-04", property_type="yurt")] * 2,
    ]
    redelivered_portfolio = portfolios.build(
        spark, tmp_path / "second", appraisals=redelivered_rows
    )
    assert [facts.load(redelivered_portfolio, month) for month in MONTHS] == [
        True,
        False,
    ]
    assert_same_rows(
        facts.status().collect(),
        [("2026-03", 1, 0, 0, 0, True, 1, 0), ("2026-04", 2, 1, 0, 2, False, 5, 6)],
    )


def test_history_merge_resumes_after_crash_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    tables = make_reconciling_tables()
    tables["appraisals"][5] = appraisal(
        1, snapshot="2026-04", purpose="sale", works_value=None
    )
    portfolio = portfolios.build(spark, tmp_path / "in", **tables)
    history = VersionHistory(Store(spark, str(tmp_path / "history")))
    history.merge(portfolio, "2026-03")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Store, "commit", Mock(side_effect=SimulatedCrash))
        history.merge(portfolio, "2026-04")
    for month in MONTHS * 2:
        history.merge(portfolio, month)
    versions_df = history.versions().selectExpr(
        "right(appraisal_id, 1)",
        "version_no",
        "purpose",
        "changed_fields",
        "is_current",
    )
    expected = [
        ("1", 1, "mortgage", None, False),
        ("1", 2, "sale", "purpose; works_value", True),
    ]
    assert_same_rows(
        versions_df.collect(),
        expected + [(serial, 1, "mortgage", None, True) for serial in "23"],
    )
    assert history.set_aside().count() == 4
    with pytest.raises(InvalidInput):
        history.merge(portfolio, "2026-01")
