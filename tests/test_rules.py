"""Test each rule's boundary conditions and how the validator handles the results."""

import re

import pytest

from pledgelens import Policy, Portfolio, Rule, Validator, standard_rules
from pledgelens.errors import InvalidInput
from pledgelens.validation import control
from pledgelens.validation.validator import check_rule
from tests import portfolios
from tests.portfolios import appraisal, catalog

PASS = "PASS"
FAIL = "FAIL"
SKIP = "NOT_APPLICABLE"
NO_BUILDING_FIELDS = {"built_area": "0", "built_unit_value": "0"}
ALL_ACTIVE_CATALOG = catalog(R09={"active": True}, R10={"active": True})


def make_date_fields(inspection_date: str, value_date: str, report_date: str) -> dict:
    return {
        "inspection_date": inspection_date,
        "value_date": value_date,
        "report_date": report_date,
    }


CASES = {
    "R01": [
        ({"appraisal_id": "A"}, PASS),
        ({"appraisal_id": "A", "snapshot": "2026-04"}, PASS),
        ({"appraisal_id": "A "}, PASS),
        ({"appraisal_id": "a"}, PASS),
        *[({"appraisal_id": "B"}, FAIL)] * 2,
        *[({"appraisal_id": "N/A"}, SKIP), ({"appraisal_id": None}, SKIP)] * 2,
    ],
    "R02": [
        ({"appraiser_id": "none", "total_value": "abc"}, PASS),
        ({"built_area": "0", "built_unit_value": ""}, PASS),
        ({"built_area": "many", "built_unit_value": None}, PASS),
        ({"built_unit_value": ""}, FAIL),
        *[({"appraiser_id": marker}, FAIL) for marker in (None, "\t", "-", " n/a")],
    ],
    "R03": [
        ({"total_value": "50000500.00"}, PASS),
        ({"total_value": "49999499.99"}, FAIL),
        ({"currency": "USD", "total_value": "50000000.50"}, PASS),
        ({"currency": "USD", "total_value": "50000000.51"}, FAIL),
        (
            {"land_area": "999999999999.99", "land_unit_value": "99999999999999.99"},
            FAIL,
        ),
        *[
            (overrides, SKIP)
            for overrides in (
                {"currency": "crc"},
                {"works_value": ""},
                {"total_value": "abc"},
            )
        ],
    ],
    "R04": [
        ({"property_type": "lot", **NO_BUILDING_FIELDS}, PASS),
        ({"property_type": "lot", "built_area": "0", "built_unit_value": "1"}, FAIL),
        ({"built_area": "0.004"}, FAIL),
        *[
            (overrides, SKIP)
            for overrides in (
                {"property_type": "farm"},
                {"property_type": "House"},
                {"built_unit_value": ""},
            )
        ],
    ],
    "R05": [
        (make_date_fields("2026-03-31", "2026-03-31", "2026-03-31"), PASS),
        (make_date_fields("2025-12-16", "2026-01-15", "2026-01-30"), PASS),
        ({"inspection_date": "2025-12-15"}, FAIL),
        ({"report_date": "2026-01-31"}, FAIL),
        ({"inspection_date": "2026-01-16"}, FAIL),
        (make_date_fields("2026-03-31", "2026-03-31", "2026-04-01"), FAIL),
        (make_date_fields("2026-02-30", "2026-05-01", "2026-01-01"), SKIP),
    ],
    "R06": [
        ({"latitude": "10.044"}, PASS),
        ({"latitude": "10.046"}, FAIL),
        ({"latitude": "-84", "longitude": "10"}, FAIL),
        ({"latitude": "1e300"}, FAIL),
        ({"district": "D9", "latitude": "50"}, SKIP),
        ({"latitude": ""}, SKIP),
    ],
    "R07": [
        *[({"land_unit_value": price}, PASS) for price in ("50000", "150000")],
        *[({"land_unit_value": price}, FAIL) for price in ("49999.99", "150000.01")],
        *[
            (overrides, SKIP)
            for overrides in (
                {"property_type": "farm"},
                {"currency": "USD"},
                {"land_unit_value": "-"},
            )
        ],
    ],
    "R08": [
        ({"value_date": "2024-03-31"}, PASS),
        ({"value_date": "2024-03-30"}, FAIL),
        ({"value_date": "2024-03-31", "snapshot": "2026-04"}, FAIL),
        ({"value_date": "2024-02-28", "snapshot": "2026-02"}, PASS),
        ({"value_date": "2099-01-01"}, PASS),
        ({"value_date": ""}, SKIP),
    ],
    "R09": [
        *[({"built_area": area}, PASS) for area in ("20", "140")],
        *[({"built_area": area}, FAIL) for area in ("19.99", "140.01")],
        *[
            (overrides, SKIP)
            for overrides in (
                {"built_area": "0"},
                {"land_area": "0"},
                {"property_type": "farm"},
            )
        ],
    ],
    "R10": [
        *[({"latitude": "9", "parcel_id": "one"}, PASS)] * 2,
        ({"latitude": "9", "parcel_id": "two", "snapshot": "2026-04"}, PASS),
        *[({"latitude": "8.5", "parcel_id": parcel}, PASS) for parcel in (None, "")],
        ({"latitude": "8.0000005"}, FAIL),
        ({"latitude": "8.000001", "parcel_id": None}, FAIL),
        *[({"longitude": ""}, SKIP)] * 2,
    ],
}


@pytest.mark.parametrize("rule_id", CASES)
def test_rule_boundary_conditions(spark, tmp_path, rule_id):
    rows = [
        appraisal(n, **{"purpose": str(n), **overrides})
        for n, (overrides, _) in enumerate(CASES[rule_id], 1)
    ]
    result_df = check_rule(
        portfolios.build(spark, tmp_path, appraisals=rows),
        standard_rules(Policy())[rule_id],
    )
    statuses = dict(result_df.selectExpr("int(purpose)", "status").collect())
    assert [
        (overrides, statuses[n]) for n, (overrides, _) in enumerate(CASES[rule_id], 1)
    ] == CASES[rule_id]


def test_evidence_reports_observed_and_expected_values(spark, tmp_path):
    invalid = {
        "appraisal_id": "twice",
        "appraiser_id": "N/A",
        "purpose": None,
        "latitude": "10.09",
        "land_unit_value": "12345678.5",
        "built_area": "190",
        "built_unit_value": "0",
        **make_date_fields("2020-01-01", "2020-06-01", "2020-06-02"),
    }
    rows = [
        appraisal(1, **invalid),
        appraisal(2, **invalid),
        appraisal(3, latitude="0.00001"),
        appraisal(4),
    ]
    validator = Validator(
        portfolios.build(
            spark, tmp_path, appraisals=rows, rule_catalog=ALL_ACTIVE_CATALOG
        )
    )
    incidents = validator.incidents(validator.validate(evidence=True)).collect()
    by_rule = {row.rule_id: row for row in incidents if row.parcel_id == "1-100001"}
    assert len(by_rule) == 10 and len(incidents) == 21
    assert by_rule["R02"].field_names == "purpose; appraiser_id"
    expected_substrings = {
        "R03": ["2469135700.0000"],
        "R05": ["GAP"],
        "R06": ["within 5 km", "10.01 km"],
        "R07": ["50000.00", "150000.00", "CRC", "METRO_CORE"],
        "R08": ["2024-03-31"],
        "R09": ["0.10", "0.70"],
    }
    assert all(
        text in by_rule[rule_id].expected
        for rule_id, texts in expected_substrings.items()
        for text in texts
    )
    out_of_country = next(row for row in incidents if row.parcel_id == "1-100003")
    assert "country" in out_of_country.expected and "0.00001" in out_of_country.observed
    assert all(
        row.observed
        and row.expected
        and not re.search(r"\dE", row.observed + row.expected)
        for row in incidents
    )


def test_catalog_controls_rule_activation_and_severity(spark, tmp_path):
    stale_rows = [
        appraisal(**make_date_fields("2020-01-01", "2020-01-01", "2020-01-01"))
    ]

    def get_status_and_level(name: str, **overrides: dict) -> tuple:
        validator = Validator(
            portfolios.build(
                spark,
                tmp_path / name,
                appraisals=stale_rows,
                rule_catalog=catalog(**overrides),
            )
        )
        return tuple(
            validator.table(validator.validate()).select("r08", "level").first()
        )

    assert get_status_and_level("usual") == (FAIL, "REVIEW")
    assert get_status_and_level("severe", R08={"severity": "BLOCK"}) == (
        FAIL,
        "UNRELIABLE",
    )
    assert get_status_and_level("off", R08={"active": False}) == (None, "RELIABLE")


def test_policy_controls_thresholds(spark, tmp_path):
    input_dir = portfolios.write(tmp_path, appraisals=[appraisal()])
    assert (
        Validator(Portfolio.read(spark, input_dir, Policy(max_age_months=1)))
        .validate()
        .first()
        .r08
        == FAIL
    )


def test_custom_rule_requires_implementation(spark, tmp_path):
    catalog_rows = [*catalog(), {"rule_id": "R11", "severity": "BLOCK", "active": True}]
    portfolio = portfolios.build(
        spark,
        tmp_path,
        appraisals=[appraisal(1), appraisal(2, purpose="sale")],
        rule_catalog=catalog_rows,
    )
    with pytest.raises(InvalidInput, match="R11"):
        Validator(portfolio)
    custom_rule = Rule(
        "R11",
        "purpose IS NOT NULL",
        "purpose = 'sale'",
        "'purpose'",
        "purpose",
        "'a lending purpose'",
    )
    validator = Validator(
        portfolio, {**standard_rules(portfolio.policy), "R11": custom_rule}
    )
    assert dict(validator.validate().select("purpose", "level").collect()) == {
        "mortgage": "RELIABLE",
        "sale": "UNRELIABLE",
    }


@pytest.mark.parametrize(
    "lookup", ["districts", "property_types", "value_bands", "rule_catalog"]
)
def test_duplicate_lookup_key_is_rejected(spark, tmp_path, lookup):
    portfolio = portfolios.build(
        spark,
        tmp_path,
        appraisals=[appraisal()],
        **{lookup: portfolios.lookups()[lookup] * 2}
    )
    with pytest.raises(InvalidInput, match=lookup):
        Validator(portfolio).validate()


def test_price_rule_is_skipped_without_value_bands(spark, tmp_path):
    row = (
        Validator(
            portfolios.build(spark, tmp_path, appraisals=[appraisal()], value_bands=[])
        )
        .validate()
        .first()
    )
    assert (row.r07, row.level) == (SKIP, "RELIABLE")


def test_control_totals_detect_rows_dropped_by_validator(spark, tmp_path):
    portfolio = portfolios.build(
        spark, tmp_path, appraisals=[appraisal(1), appraisal(2, purpose=None)]
    )
    validator = Validator(portfolio)
    validated_df = validator.validate()
    partial_df = validated_df.filter("purpose IS NOT NULL")
    assert (
        not control.compute_control_totals(
            portfolio.appraisals, partial_df, validator.failures(partial_df)
        )
        .first()
        .balanced
    )
    reconciliation_df = control.coherence(
        validator, validated_df, validator.failures(partial_df)
    )
    assert [
        row.rule_id for row in reconciliation_df.filter("NOT coherent").collect()
    ] == ["R02"]
