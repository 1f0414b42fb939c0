"""Test the structure of the physical plans generated for large inputs."""

import re
from unittest.mock import Mock

import pytest

from pledgelens import Portfolio, Validator
from pledgelens.operators import skew
from pledgelens.reports import discover_reports
from pledgelens.validation.validator import failure_count_expr
from tests import portfolios
from tests.comparing import get_physical_plan


@pytest.fixture
def plan_of(spark, hostile_dir, at_scale):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield lambda name: get_physical_plan(discover_reports()[name](spark, hostile_dir))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_id_rule_and_loan_join_share_one_shuffle_per_extract(plan_of):
    plan = plan_of("exposure_by_reliability")
    assert plan.count("SortMergeJoin") == 1
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\(_route#\d+, snapshot#\d+, (\w+)", plan
    )
    assert sorted(shuffle_keys) == ["appraisal_id", "appraisal_id", "point"]
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "name",
    ["exposure_by_reliability", "extract_incidents", "rule_coverage", "defect_spells"],
)
def test_plan_scans_appraisals_once(plan_of, name):
    assert len(find_file_scans(plan_of(name), "appraisals")) == 1


def test_hot_keys_are_sampled_once_per_portfolio_and_counted_only_if_present(
    spark, hostile_dir, monkeypatch
):
    sample_spy = Mock(wraps=skew._estimated_sizes)
    count_spy = Mock(wraps=skew.spooled)
    monkeypatch.setattr(skew, "_estimated_sizes", sample_spy)
    monkeypatch.setattr(skew, "spooled", count_spy)

    def validate_and_count_scans() -> tuple[int, int]:
        portfolio = Portfolio.read(spark, hostile_dir)
        for variant in (
            portfolio,
            portfolio,
            portfolio.replacing(loans=portfolio.loans),
        ):
            Validator(variant).validate()
        return sample_spy.call_count, count_spy.call_count

    assert validate_and_count_scans() == (2, 0)
    with portfolios.treated_as_large(spark):
        assert validate_and_count_scans() == (4, 2)


def test_single_rule_prunes_unused_columns(plan_of):
    (scan,) = find_file_scans(plan_of("rule_freshness"), "appraisals")
    assert re.findall(r"(\w+):string", scan) == [
        "snapshot",
        "appraisal_id",
        "parcel_id",
        "value_date",
    ]


def test_latest_snapshot_filter_is_pushed_down(plan_of):
    plan = plan_of("top_cantons")
    scans = find_file_scans(plan, "appraisals") + find_file_scans(plan, "loans")
    assert scans and all("EqualTo(snapshot,2026-04)" in scan for scan in scans)


def test_strategy_comparison_avoids_global_sort(plan_of):
    plan = plan_of("compare_strategies")
    assert plan.count("TakeOrderedAndProject") == 3
    assert "rangepartitioning" not in plan


def test_quota_labels_are_applied_without_shuffling_the_pool(plan_of):
    main_branch = plan_of("assign_quotas").partition("FileScan")[0]
    assert "BroadcastHashJoin" in main_branch and "Exchange" not in main_branch


def test_failure_count_filter_does_not_duplicate_parsing(spark, hostile_dir):
    validator = Validator(Portfolio.read(spark, hostile_dir))
    validated_df = validator.validate()
    clean_df = validated_df.filter(f"{failure_count_expr(validator.active)} = 0")
    assert get_physical_plan(clean_df).count("regexp_extract") <= get_physical_plan(
        validated_df
    ).count("regexp_extract")


def test_only_cases_with_duplicate_or_missing_ids_are_joined_to_digest(plan_of):
    unique_id_branch, _, duplicate_id_branch = plan_of("work_list").partition(
        "ExistingRDD"
    )
    assert (
        "Union" in unique_id_branch
        and "Exchange" not in unique_id_branch
        and "_salt" not in unique_id_branch
    )
    assert (
        "SortMergeJoin" in duplicate_id_branch
        and "NOT attributable" in duplicate_id_branch
    )


def test_digest_items_for_one_key_are_deduplicated_and_sorted_across_partitions(
    plan_of,
):
    shuffles_by_item = re.findall(
        r"Exchange (\w+)partitioning\(.*expected", plan_of("incident_digest")
    )
    assert sorted(shuffles_by_item) == ["hash", "range"]


def test_defect_spells_do_not_shuffle_by_rule_id(plan_of):
    assert not re.search(
        r"Exchange hashpartitioning\(.*rule_id", plan_of("defect_spells")
    )
