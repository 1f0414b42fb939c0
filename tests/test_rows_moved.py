"""Test that jobs shuffle only the rows each step needs."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame

from pledgelens import Portfolio, Validator
from pledgelens.evaluation import injection
from pledgelens.operators import key_filter
from pledgelens.operators.key_filter import KeyFilter
from pledgelens.plans import close
from pledgelens.plans.workspace import Workspace
from pledgelens.sources.store import Store, Version
from pledgelens.validation.peers import count_rows_per_id
from pledgelens.warehouse.loans import (
    active_balance,
    attributable_balances,
    doubtful_ids,
)
from tests import portfolios
from tests.comparing import assert_same_rows, count_shuffled_rows
from tests.portfolios import appraisal, loan

NUM_ROWS = 1000


@contextmanager
def watching_writes() -> Iterator[dict[str, DataFrame]]:
    """Capture the DataFrames written within this context, keyed by table name."""
    written_dfs, original_write = {}, Version.write

    def capture_write(self, name, rows, *args, **kwargs):
        written_dfs[name] = rows
        original_write(self, name, rows, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Version, "write", capture_write)
        yield written_dfs


@pytest.fixture(scope="module")
def portfolio(spark, tmp_path_factory) -> Portfolio:
    """Build a portfolio with one duplicate appraisal ID and one loan without a matching appraisal.

    The appraisals are replaced so that they are treated as having enough input splits.
    """
    appraisals = [
        *map(appraisal, range(1, NUM_ROWS)),
        appraisal(NUM_ROWS, appraisal_id="AV-2026-000001"),
    ]
    loans = [loan(serial) for serial in range(1, NUM_ROWS + 1)]
    base_portfolio = portfolios.build(
        spark, tmp_path_factory.mktemp("in"), appraisals=appraisals, loans=loans
    )
    return base_portfolio.replacing(appraisals=base_portfolio.appraisals)


@pytest.fixture(scope="module")
def rebuilt(spark, portfolio, tmp_path_factory) -> dict[str, DataFrame]:
    with portfolios.treated_as_large(spark), watching_writes() as written_dfs:
        close.rebuild(
            portfolio, Workspace(spark, str(tmp_path_factory.mktemp("out")))
        ).require_ok()
    return written_dfs


@pytest.mark.parametrize(("words", "most"), [(key_filter.WORDS, 110), (1, 1000)])
def test_key_filter_preserves_rows_and_key_groups_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(key_filter, "WORDS", words)
    df = spark.range(1000).selectExpr("id", "string(nullif(id % 500, 0)) AS key")
    prefilter = KeyFilter.of(df.filter("id < 50"), ["key"])
    candidates = prefilter.candidates(df).collect()
    excluded = prefilter.others(df).collect()
    assert_same_rows(candidates + excluded, df.collect())
    assert all(row.id % 500 >= 50 for row in excluded) and len(candidates) <= most
    assert {row.key for row in candidates}.isdisjoint(row.key for row in excluded)


def test_in_place_validation_returns_same_rows(spark, hostile_dir, at_scale):
    def collect_validated_rows(in_place: bool) -> list:
        validator = Validator(Portfolio.read(spark, hostile_dir), in_place=in_place)
        validated_df = validator.table(
            validator.validate(evidence=True), "id_rows", *validator.evidence_columns
        )
        return sorted(map(repr, validated_df.collect()))

    assert collect_validated_rows(in_place=True) == collect_validated_rows(
        in_place=False
    )


def test_validated_table_shuffles_only_rows_with_duplicate_ids(rebuilt, at_scale):
    assert count_shuffled_rows(rebuilt["validated"]) == 2


def test_unattributed_loans_mart_shuffles_only_unattributed_loans(rebuilt, at_scale):
    mart_df = rebuilt["unattributed_loans"]
    assert count_shuffled_rows(mart_df) < NUM_ROWS / 10
    assert {(row.reason, row.loan_count) for row in mart_df.collect()} == {
        ("SHARED_ID", 1),
        ("NO_APPRAISAL", 1),
    }


@pytest.mark.parametrize("words", [key_filter.WORDS, 4])
def test_attributable_balance_total_matches_join_of_all_loans(
    spark, hostile_dir, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "WORDS", words)
    adversarial_portfolio = Portfolio.read(spark, hostile_dir)
    loans_df = adversarial_portfolio.loans
    appraisals_df = adversarial_portfolio.appraisals
    result_df = attributable_balances(
        loans_df, appraisals_df, doubtful_ids(loans_df, appraisals_df)
    )
    joined_df = active_balance(loans_df).join(
        count_rows_per_id(appraisals_df), ["snapshot", "appraisal_id"]
    )
    assert (
        result_df.groupBy().sum("balance").first()
        == joined_df.filter("row_count = 1").groupBy().sum("balance").first()
    )


def test_clean_rows_are_not_shuffled_and_exclude_parsed_columns(portfolio, at_scale):
    clean_df = injection._select_clean_rows(portfolio)
    assert (
        count_shuffled_rows(clean_df) == 2 and len(clean_df.collect()) == NUM_ROWS - 2
    )
    assert not any(name.startswith("typed_") for name in clean_df.columns)


def test_rows_without_injected_defects_are_not_shuffled(
    spark, portfolio, tmp_path, at_scale
):
    with watching_writes() as written_dfs:
        injected_df = injection.plant_defects(
            portfolio, Store(spark, str(tmp_path))
        ).read("damaged")
    assert (injected_df.count(), injected_df.filter("size(defects) = 0").count()) == (
        NUM_ROWS - 2,
        699,
    )
    assert count_shuffled_rows(written_dfs["damaged"]) < 700


def test_control_checks_avoid_full_shuffle_of_parcels_and_balances(rebuilt, at_scale):
    tracked_id_count = NUM_ROWS - 1
    assert count_shuffled_rows(rebuilt["control"]) - tracked_id_count < NUM_ROWS / 10
