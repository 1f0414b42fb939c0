"""Tests for the per-appraisal incident summaries in the digest and the work list."""

from pledgelens.validation.queries import extract_incidents
from pledgelens.warehouse.queries import incident_digest, owner_workload, work_list
from tests import portfolios
from tests.portfolios import appraisal


def get_row_key(row) -> tuple:
    return row.snapshot, row.appraisal_id, row.parcel_id


def test_digest_items_are_deduplicated_and_sorted(spark, hostile_dir):
    expected = {}
    for incident in extract_incidents(spark, hostile_dir).collect():
        expected.setdefault(get_row_key(incident), set()).add(
            (incident.rule_id, incident.expected)
        )
    for digest in incident_digest(spark, hostile_dir).collect():
        items = [
            (item[:3], item.partition(": ")[2]) for item in digest.detail.split(" | ")
        ]
        assert items == sorted(expected.pop(get_row_key(digest)))
    assert not expected


def test_work_list_detail_matches_digest(spark, hostile_dir, at_scale):
    detail_by_key = {
        get_row_key(digest): digest.detail
        for digest in incident_digest(spark, hostile_dir).collect()
    }
    cases = work_list(spark, hostile_dir).collect()
    assert cases and all(
        case.detail == detail_by_key[get_row_key(case)] for case in cases
    )


def test_every_row_of_hot_key_gets_full_digest(spark, tmp_path, at_scale):
    hot_key = {"appraisal_id": "AV-0000-000000", "parcel_id": "0-000000"}
    skewed_rows = [
        appraisal(**hot_key, works_value=str(1000 * n)) for n in range(1, 1001)
    ]
    folder = portfolios.write(
        tmp_path,
        appraisals=[*skewed_rows, skewed_rows[0], appraisal(**hot_key, purpose=None)],
    )
    (digest,) = incident_digest(spark, folder).collect()
    items = digest.detail.split(" | ")
    assert items == sorted(set(items)) and len(items) == 1002
    case_counts = (
        work_list(spark, folder)
        .groupBy("failed_rules", "owners", "detail")
        .count()
        .collect()
    )
    assert case_counts == [(digest.failed_rules, digest.owners, digest.detail, 1002)]


def test_owner_workload_counts_only_rows_failing_owned_rules(spark, tmp_path):
    null_key = {"appraisal_id": None, "parcel_id": None}
    rows = [
        *[appraisal(**null_key)] * 20,
        appraisal(**null_key, total_value="60000000"),
        appraisal(2, total_value="1"),
    ]
    settings = portfolios.make_settings(capacity=5)
    folder = portfolios.write(
        tmp_path, appraisals=rows, loans=[portfolios.loan(2)], run_settings=settings
    )
    # Team 0 owns the arithmetic rule, and team 2 the completeness rule.
    assert sorted(owner_workload(spark, folder).collect()) == [
        ("team 0", 2, 1, 1, 2, 1_000_000, None, 1),
        ("team 2", 21, 1, 4, 21, None, None, 2),
    ]
