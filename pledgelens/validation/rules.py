"""Declarative data quality rules, each defined over one appraisal row and executed by the validator.

A rule has three outcomes, because "could not be evaluated" must never count as "passed". Its expressions
can reference the raw string columns, their parsed ``typed_`` counterparts, the columns of its declared lookups
and its own derived columns.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from pledgelens.functions.calendar import snapshot_end_date
from pledgelens.functions.geo import distance_km, in_country
from pledgelens.functions.numeric import fraction
from pledgelens.functions.sql import (
    all_present,
    is_one_of,
    literal,
    map_lookup,
    only_if,
)
from pledgelens.functions.text import is_missing, concat_matching_names, plain
from pledgelens.policy import FAIL, NOT_APPLICABLE, PASS, Policy
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import APPRAISAL_FIELDS, APPRAISAL_TYPES
from pledgelens.validation.peers import with_id_rows, with_parcels_at_point

COMPUTED_TOTAL = (
    "CAST(typed_land_area * typed_land_unit_value + typed_built_area * typed_built_unit_value"
    " + typed_works_value AS DECIMAL(38, 4))"
)
_POINT_TEXT = (
    f"concat('point ', {plain('typed_latitude')}, ', ', {plain('typed_longitude')})"
)


@dataclass(frozen=True)
class Rule:
    """A data quality check defined by SQL expressions.

    ``field_names``, ``observed`` and ``expected`` are the evidence of a failure. Cross-row rules also set
    ``peers``, a function of (rows, portfolio) that adds the columns the rule needs.
    """

    rule_id: str
    evaluable: str
    fails: str
    field_names: str
    observed: str
    expected: str
    derived: Mapping[str, str] = field(default_factory=dict)
    lookups: tuple[str, ...] = ()
    peers: Callable[[DataFrame, Portfolio], DataFrame] | None = None

    @property
    def column(self) -> str:
        """The name of the rule's status column."""
        return self.rule_id.lower()

    @property
    def logic(self) -> str:
        """The concatenated SQL of all expressions that the status depends on."""
        return " ".join([self.evaluable, self.fails, *self.derived.values()])

    @property
    def typed_fields(self) -> list[str]:
        """The date and numeric fields the status depends on. Only these are parsed when the rule runs alone."""
        return [name for name in APPRAISAL_TYPES if f"typed_{name}" in self.logic]

    @property
    def status(self) -> str:
        """The SQL expression for the outcome. A null ``evaluable`` yields not applicable, never a pass."""
        pass_fail_expr = f"CASE WHEN {self.fails} THEN '{FAIL}' ELSE '{PASS}' END"
        return f"CASE WHEN {self.evaluable} THEN {pass_fail_expr} ELSE '{NOT_APPLICABLE}' END"


def unique_id() -> Rule:
    """Require ids to be unique within a snapshot. All duplicates fail, since the correct row cannot be identified."""
    return Rule(
        "R01",
        evaluable="id_rows IS NOT NULL",
        fails="id_rows > 1",
        field_names="'appraisal_id'",
        observed="concat('id ', appraisal_id, ' is on ', id_rows, ' rows')",
        expected="'an id that is used once in the snapshot'",
        peers=with_id_rows,
    )


def completeness() -> Rule:
    """Require all mandatory fields. ``built_unit_value`` is mandatory only when the built area is positive."""

    def is_field_missing(name: str) -> str:
        return is_missing(
            name, f"typed_{name} IS NULL" if name in APPRAISAL_TYPES else None
        )

    missing_conditions = {
        name: is_field_missing(name)
        for name in APPRAISAL_FIELDS
        if name != "built_unit_value"
    }
    missing_conditions["built_unit_value"] = (
        f"typed_built_area > 0 AND {is_field_missing('built_unit_value')}"
    )
    return Rule(
        "R02",
        derived={"missing_fields": concat_matching_names(missing_conditions, "; ")},
        evaluable="true",
        fails="missing_fields != ''",
        field_names="missing_fields",
        observed="concat('nothing in ', missing_fields)",
        expected="concat('a value in ', missing_fields)",
    )


def total_arithmetic(policy: Policy) -> Rule:
    """Require the declared total to equal land plus building plus works, within half the currency's rounding step."""
    tolerance = map_lookup(
        "currency",
        {code: Decimal(step) / 2 for code, step in policy.rounding_steps.items()},
    )
    return Rule(
        "R03",
        derived={"computed_total": COMPUTED_TOTAL},
        evaluable=f"{all_present('typed_total_value', 'computed_total')}"
        f" AND {is_one_of('currency', policy.rounding_steps)}",
        fails=f"abs(typed_total_value - computed_total) > {tolerance}",
        field_names="'total_value'",
        observed="concat('declared total ', typed_total_value, ' ', currency)",
        expected=f"concat('a total within ', {tolerance}, ' ', currency, ' of ', computed_total)",
    )


def building_coherence() -> Rule:
    """Require a building where the property type needs one, and none where the type forbids it."""
    return Rule(
        "R04",
        lookups=("property_types",),
        evaluable=f"{all_present('typed_built_area', 'typed_built_unit_value')}"
        " AND building IN ('REQUIRED', 'FORBIDDEN')",
        fails="CASE building WHEN 'REQUIRED' THEN typed_built_area <= 0 OR typed_built_unit_value <= 0"
        " ELSE typed_built_area > 0 OR typed_built_unit_value > 0 END",
        field_names="'built_area'",
        observed="concat(property_type, ' with built area ', typed_built_area, ' at ', typed_built_unit_value)",
        expected="CASE building WHEN 'REQUIRED' THEN 'a built area and unit value above zero'"
        " ELSE 'no built area and no unit value for it' END",
    )


def chronology(policy: Policy) -> Rule:
    """Require inspection, value and report dates in order, within the allowed gaps and not after the snapshot end."""
    has_dates = all_present(
        "typed_inspection_date", "typed_value_date", "typed_report_date"
    )
    reason = f"""CASE
        WHEN typed_inspection_date > typed_value_date OR typed_value_date > typed_report_date THEN 'OUT_OF_ORDER'
        WHEN typed_report_date > {snapshot_end_date()} THEN 'FUTURE'
        WHEN datediff(typed_value_date, typed_inspection_date) > {policy.max_days_to_value}
            OR datediff(typed_report_date, typed_value_date) > {policy.max_days_to_report} THEN 'GAP'
    END"""
    expected_by_reason = {
        "OUT_OF_ORDER": "inspection, value and report dates in that order",
        "FUTURE": "a report dated no later than the close",
        "GAP": f"at most {policy.max_days_to_value} days to the value date"
        f" and {policy.max_days_to_report} more to the report",
    }
    return Rule(
        "R05",
        derived={"date_fault": only_if(has_dates, reason)},
        evaluable=has_dates,
        fails="date_fault IS NOT NULL",
        field_names="'inspection_date; value_date; report_date'",
        observed="concat('inspected ', typed_inspection_date, ', valued ', typed_value_date,"
        " ', reported ', typed_report_date)",
        expected=f"concat({map_lookup('date_fault', expected_by_reason)}, ' (', date_fault, ')')",
    )


def district_radius(policy: Policy) -> Rule:
    """Require the point to be inside the country and within the radius of the declared district's centre."""
    is_in_country = in_country("typed_latitude", "typed_longitude", policy)
    (south, north), (west, east) = policy.latitude_range, policy.longitude_range
    country_message = f"a point in the country, latitude {south:g} to {north:g} and longitude {west:g} to {east:g}"
    return Rule(
        "R06",
        lookups=("districts",),
        derived={
            "distance_km": distance_km(
                "typed_latitude", "typed_longitude", "centre_lat", "centre_lon"
            ),
            "place_fault": f"CASE WHEN distance_km IS NULL THEN NULL WHEN NOT {is_in_country} THEN 'OUTSIDE_COUNTRY'"
            " WHEN distance_km > radius_km THEN 'TOO_FAR' END",
        },
        evaluable="distance_km IS NOT NULL",
        fails="place_fault IS NOT NULL",
        field_names="'latitude; longitude'",
        observed=_POINT_TEXT,
        expected=f"CASE place_fault WHEN 'TOO_FAR' THEN concat('a point within ', {plain('radius_km')},"
        f" ' km of the district centre, not ', {plain('distance_km', 2)}, ' km') ELSE {literal(country_message)} END",
    )


def value_band() -> Rule:
    """Require the land price to be within the value band for its zone, property type and currency."""
    return Rule(
        "R07",
        lookups=("districts", "value_bands"),
        evaluable=all_present("typed_land_unit_value", "unit_min"),
        fails="typed_land_unit_value NOT BETWEEN unit_min AND unit_max",
        field_names="'land_unit_value'",
        observed="concat('land at ', typed_land_unit_value, ' ', currency)",
        expected="concat('a land price from ', unit_min, ' to ', unit_max, ' ', currency, ' in ', zone_name)",
    )


def freshness(policy: Policy) -> Rule:
    """Require the valuation to be within the maximum age at the snapshot's end date."""
    return Rule(
        "R08",
        derived={
            "oldest_allowed": f"add_months({snapshot_end_date()}, -{policy.max_age_months})"
        },
        evaluable="typed_value_date IS NOT NULL",
        fails="typed_value_date < oldest_allowed",
        field_names="'value_date'",
        observed="concat('valued ', typed_value_date)",
        expected="concat('a value date on or after ', oldest_allowed)",
    )


def footprint_ratio() -> Rule:
    """Require the built-to-land area ratio to be within bounds. Cross-multiplying keeps the comparison exact."""
    has_positive_areas = "typed_built_area > 0 AND typed_land_area > 0"
    return Rule(
        "R09",
        lookups=("property_types",),
        derived={
            "footprint": only_if(
                has_positive_areas, fraction("typed_built_area", "typed_land_area")
            )
        },
        evaluable=all_present("footprint", "coverage_min"),
        fails="coverage_max IS NULL OR typed_built_area < coverage_min * typed_land_area"
        " OR typed_built_area > coverage_max * typed_land_area",
        field_names="'built_area'",
        observed=f"concat(typed_built_area, ' built on ', typed_land_area, ', a ratio of ', {plain('footprint')})",
        expected="concat('a ratio from ', coverage_min, ' to ', coalesce(string(coverage_max), 'a missing bound'))",
    )


def shared_location(policy: Policy) -> Rule:
    """Require each point to belong to one parcel. Identical coordinates across parcels suggest copied reports."""
    return Rule(
        "R10",
        evaluable="parcels_at_point IS NOT NULL",
        fails="parcels_at_point > 1",
        field_names="'latitude; longitude'",
        observed=f"concat({_POINT_TEXT}, ' is used for ', parcels_at_point, ' parcels')",
        expected="'a point that belongs to one parcel'",
        peers=partial(with_parcels_at_point, digits=policy.point_digits),
    )


def standard_rules(policy: Policy) -> dict[str, Rule]:
    """Return the ten built-in rules, keyed by rule id."""
    rules = [
        unique_id(),
        completeness(),
        total_arithmetic(policy),
        building_coherence(),
        chronology(policy),
        district_radius(policy),
        value_band(),
        freshness(policy),
        footprint_ratio(),
        shared_location(policy),
    ]
    return {rule.rule_id: rule for rule in rules}
