"""Check that every report with a plain SQL equivalent matches the SQL result.

Query planning dominates the runtime on inputs this small, so several reports run concurrently.
"""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from pledgelens import plain_sql
from pledgelens.reports import discover_reports
from tests import portfolios
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.portfolios import appraisal, loan

REPORTS = {
    name: report
    for name, report in discover_reports().items()
    if name in plain_sql.STATEMENT_PATHS
}
SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython|InPandas")
MAX_CONCURRENT_COMPARISONS = 5

# Reports that build expressions from the snapshots or the active rules, either of which may be empty.
DATA_DEPENDENT_REPORTS = (
    "monthly_close",
    "work_list",
    "work_list_head",
    "owner_workload",
    "incident_digest",
    "failure_patterns",
    "defect_spells",
    "validator_coherence",
    "exposure_shift",
    "strategy_uplift",
    "work_list_follow_up",
    "dashboard_slices",
    "dashboard_diagnosis",
)


def compare(spark, name: str, folder: str) -> tuple[DataFrame, int]:
    result_df = REPORTS[name](spark, folder)
    return result_df, assert_matches_sql(
        result_df,
        plain_sql.load_statement(name),
        folder,
        plain_sql.FREE_TEXT_COLUMNS.get(name, ()),
    )


def comparisons(request, spark, folder: str) -> Iterator[dict[str, Future]]:
    """Submit a comparison to a thread pool for each selected test in the requesting class."""
    report_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_COMPARISONS)
    yield {name: pool.submit(compare, spark, name, folder) for name in report_names}
    pool.shutdown(cancel_futures=True)


def assert_has_rows_and_efficient_plan(comparison: Future) -> None:
    result_df, row_count = comparison.result()
    assert row_count > 0
    assert not SLOW_OPERATORS.search(get_physical_plan(result_df))


class TestOnTheSamplePortfolio:
    @pytest.fixture(scope="class")
    @classmethod
    def compared(cls, request, spark, sample_dir):
        yield from comparisons(request, spark, sample_dir)

    @pytest.mark.parametrize("name", REPORTS)
    def test_report(self, compared, name):
        assert_has_rows_and_efficient_plan(compared[name])


class TestOnOddValuesAndHotKeys:
    @pytest.fixture(scope="class")
    @classmethod
    def compared(cls, request, spark, hostile_dir):
        with portfolios.treated_as_large(spark):
            yield from comparisons(request, spark, hostile_dir)

    @pytest.mark.parametrize("name", REPORTS)
    def test_report(self, compared, name):
        assert_has_rows_and_efficient_plan(compared[name])


class TestWithoutAppraisals:
    @pytest.fixture(scope="class")
    @classmethod
    def compared(cls, request, spark, tmp_path_factory):
        yield from comparisons(
            request,
            spark,
            portfolios.write(tmp_path_factory.mktemp("empty"), loans=[loan()]),
        )

    @pytest.mark.parametrize("name", DATA_DEPENDENT_REPORTS)
    def test_report(self, compared, name):
        compared[name].result()


class TestWithoutActiveRules:
    @pytest.fixture(scope="class")
    @classmethod
    def compared(cls, request, spark, tmp_path_factory):
        tables = {
            "appraisals": [appraisal(1), appraisal(2, purpose=None)],
            "loans": [loan(1)],
            "rule_catalog": [
                {**rule, "active": False} for rule in portfolios.catalog()
            ],
        }
        yield from comparisons(
            request,
            spark,
            portfolios.write(tmp_path_factory.mktemp("no-rules"), **tables),
        )

    @pytest.mark.parametrize("name", DATA_DEPENDENT_REPORTS)
    def test_report(self, compared, name):
        compared[name].result()
