"""Test how filters and groupings apply to measures on both the stored star schema and the live facts."""

import pytest

from pledgelens.errors import InvalidInput
from pledgelens.plans import close
from pledgelens.plans.workspace import Workspace
from pledgelens.reporting import dashboard
from pledgelens.reporting.drill import drill_across
from pledgelens.reporting.measures import ltv_scatter
from pledgelens.warehouse import views
from tests import portfolios
from tests.comparing import assert_same_rows
from tests.portfolios import appraisal, loan
from tests.test_jobs import STALE_DATES

APRIL_FILTER = {"snapshot": ["2026-04"]}
RURAL = {
    "canton": "C2",
    "district": "D2",
    "latitude": "10.2",
    "longitude": "-84.1",
    "appraiser_id": "PER-002",
}


@pytest.fixture(scope="module", params=["stored", "live"])
def facts(request, spark, tmp_path_factory):
    """Build the fact tables for four appraisals in the March and April snapshots.

    Rows 1 and 4 are valid, and row 4 is the only one in its canton. Row 2 is stale. Row 3 fails two rules in April.
    """
    root = tmp_path_factory.mktemp("sliced")
    march = [
        appraisal(1),
        appraisal(2, **STALE_DATES),
        appraisal(3, appraiser_id="PER-003"),
        appraisal(4, **RURAL),
    ]
    april = [{**row, "snapshot": "2026-04"} for row in march]
    april[2] |= {"purpose": None, **STALE_DATES}
    loans = [
        loan(serial, snapshot="2026-04", balance=str(serial * 5_000_000))
        for serial in (2, 3, 4)
    ]
    portfolio = portfolios.build(
        spark, root / "in", appraisals=march + april, loans=loans
    )
    if request.param == "live":
        return views.live_facts(portfolio)
    workspace = Workspace(spark, str(root / "out"))
    assert close.rebuild(portfolio, workspace).ok
    return views.StarSchema(workspace.release().read).facts()


def test_group_without_incidents_retains_balance_regardless_of_measure_order(facts):
    for measures in (["incidents", "balance_crc"], ["balance_crc", "incidents"]):
        result_df = drill_across(facts, measures, ["canton"], APRIL_FILTER).select(
            "canton", "incidents", "balance_crc"
        )
        assert_same_rows(
            result_df.collect(), [("C1", 3, 25_000_000), ("C2", 0, 20_000_000)]
        )


def test_grouping_by_rule_repeats_collateral_and_running_share_reaches_one(facts):
    result_df = drill_across(
        facts,
        ["collateral_crc", "incident_share", "running_share"],
        ["rule_id"],
        APRIL_FILTER,
    )
    assert_same_rows(
        result_df.collect(),
        [("R08", 200_000_000, 2 / 3, 2 / 3), ("R02", 200_000_000, 1 / 3, 1.0)],
    )
    assert drill_across(
        facts, ["incident_share"], ["rule_id"], {"severity": ["BLOCK"]}
    ).collect() == [("R02", 1.0)]


def test_date_dimension_groups_and_filters_both_fact_tables(facts):
    result_df = drill_across(
        facts,
        ["row_count", "incidents"],
        ["year_no", "quarter_no", "month_label"],
        APRIL_FILTER,
    )
    assert_same_rows(
        result_df.collect(), [(2020, 1, "Jan 2020", 2, 3), (2026, 1, "Jan 2026", 2, 0)]
    )
    assert drill_across(
        facts, ["row_count", "incidents"], [], {"value_date": ["2020-01-01"]}
    ).first() == (3, 4)


def test_measures_drill_down_to_appraisal_grain(facts):
    result_df = drill_across(
        facts,
        ["mean_ltv", "incidents"],
        ["parcel_id"],
        {**APRIL_FILTER, "year_no": [2020]},
    )
    assert_same_rows(result_df.collect(), [("1-100002", 0.2, 1), ("1-100003", 0.3, 2)])
    points_df = ltv_scatter(
        facts["collateral"],
        {"year_month": ["2020-01"], "appraiser_id": ["PER-003"], "rule_id": []},
    )
    assert [point.parcel_id for point in points_df.collect()] == ["1-100003"]


def test_previous_rate_applies_all_filters_except_snapshot(facts):
    measures = ["previous_rate", "change_points", "direction"]
    result_df = drill_across(facts, measures, ["canton"], APRIL_FILTER)
    assert_same_rows(
        result_df.collect(), [("C1", 1 / 3, 100 / 3, "WORSE"), ("C2", 0.0, 0.0, "SAME")]
    )
    assert drill_across(facts, measures, []).collect() == [(None, None, None)]


def test_overall_rate_applies_all_filters_except_appraiser(facts):
    filters = {**APRIL_FILTER, "canton": ["C1"], "appraiser_id": ["PER-003"]}
    assert drill_across(
        facts, ["overall_rate"], ["appraiser_id"], filters
    ).collect() == [("PER-003", 2 / 3)]


def test_dashboard_accepts_custom_slicers_and_filters(facts):
    slicers = {"WHO AND WHEN": dashboard.Slicer(["appraiser_id", "year_no"])}
    filters = {**APRIL_FILTER, "rule_id": ["R08"], "appraiser_id": ["PER-001"]}
    slices_df = dashboard.compute_slice_measures(facts, slicers, filters).select(
        "member", "row_count", "incidents", "previous_rate"
    )
    assert_same_rows(
        slices_df.collect(),
        [("PER-001 / 2020", 1, 1, 1.0), ("PER-001 / 2026", 1, 0, 0.0)],
    )
    charts_df = dashboard.build_diagnostic_charts(
        facts,
        {"TYPE": dashboard.SLICERS["TYPE"]},
        {**filters, "appraiser_id": ["PER-003"]},
    )
    expected = [("RULE", "R08", 1, 1.0, 1.0), ("APPRAISER", "PER-003", 1, 1.0, 0.5)]
    assert_same_rows([row[3:] for row in charts_df.collect()], expected)


def test_unknown_measures_and_dimensions_are_rejected(facts):
    for measure, group_by, filters in [
        ("profit", [], {}),
        ("flagged", ["colour"], {}),
        ("flagged", [], {"colour": [1]}),
    ]:
        with pytest.raises(InvalidInput):
            drill_across(facts, [measure], group_by, filters)
