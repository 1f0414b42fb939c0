"""Denormalised views of the facts and their dimension attributes, used by marts and measures.

There are two ways to build them. ``StarSchema`` joins the stored facts to the stored dimensions. The functions
derive the same columns directly from a portfolio, computing only those that a query needs.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from pledgelens.functions.sql import with_columns, literal
from pledgelens.operators.lookups import Lookup
from pledgelens.policy import NOT_APPLICABLE, UNKNOWN
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import PLACE_KEY, ROW_KEY
from pledgelens.sources.scratch import spooled
from pledgelens.validation.validator import Validator
from pledgelens.warehouse.dimensions import UNKNOWN_KEY, calendar_attributes
from pledgelens.warehouse.facts import (
    with_appraisal_measures,
    count_rule_outcomes,
    with_balance,
    with_ranking_balance,
)

FLAGGED = "level != 'RELIABLE'"
UNRELIABLE = "level = 'UNRELIABLE'"

GEOGRAPHY = (*PLACE_KEY, "zone_name")
MEMBER_COLUMNS = (
    *GEOGRAPHY,
    "property_type",
    "building",
    "appraiser_id",
    "appraiser_active",
)
DATE_COLUMNS = ("value_date", *calendar_attributes("value_date"))

_MEASURE_COLUMNS = (
    "level",
    "currency",
    "known_district",
    "value_date",
    "age_days",
    "collateral_value",
    "has_loan",
    "balance",
    "ltv",
    "ranking_balance",
    "unreliable_exposure",
)


def map_to_dimension_members(enriched_df: DataFrame) -> DataFrame:
    """Map locations and property types with no lookup match to the dimension's unknown member."""
    return with_columns(
        enriched_df,
        **{
            name: f"if(known_district, {name}, {literal(UNKNOWN)})"
            for name in GEOGRAPHY
        },
        property_type=f"if(known_type, property_type, {literal(UNKNOWN)})",
        building=f"if(known_type, building, {literal(NOT_APPLICABLE)})",
    )


def with_appraisers(df: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Add ``appraiser_active`` and map appraisers with no lookup match to the unknown member."""
    df = portfolio.lookup("appraisers").attach(
        df, appraiser_active="active", known_appraiser="true"
    )
    return with_columns(
        df,
        appraiser_id=f"if(known_appraiser, appraiser_id, {literal(UNKNOWN)})",
        appraiser_active="if(known_appraiser, appraiser_active, false)",
    )


def grade_appraisals(portfolio: Portfolio, evidence: bool = False) -> DataFrame:
    """Return appraisals with their reliability level, rule statuses, value, age, location and property type."""
    return map_to_dimension_members(
        with_appraisal_measures(Validator(portfolio).validate(evidence))
    )


def exposure(portfolio: Portfolio, evidence: bool = False) -> DataFrame:
    """Return graded appraisals with their attributed balance."""
    return with_balance(grade_appraisals(portfolio, evidence), portfolio.loans)


def build_ranking_exposure(portfolio: Portfolio, evidence: bool = False) -> DataFrame:
    """Return graded appraisals with their balance and its FX-converted equivalent for ranking across currencies."""
    return with_ranking_balance(
        exposure(portfolio, evidence), portfolio.ranking_fx_rate
    )


def live_facts(portfolio: Portfolio) -> dict[str, DataFrame]:
    """Compute the same three facts as ``StarSchema.facts`` in a single validation pass."""
    validator = Validator(portfolio)
    df = with_appraisers(build_ranking_exposure(portfolio), portfolio)
    df = spooled(
        df.select(
            *ROW_KEY,
            *MEMBER_COLUMNS,
            *_MEASURE_COLUMNS,
            *(rule.column for rule in validator.active),
        )
    )
    df = with_columns(df, **calendar_attributes("value_date"))
    incidents = validator.failures(
        df, [*ROW_KEY, "level", "known_district", *MEMBER_COLUMNS, *DATE_COLUMNS]
    )
    rule_attrs = validator.catalog.attributes("severity", "rule_owner", "dimension")
    coverage = count_rule_outcomes(df, validator)
    return {
        "collateral": df,
        "incidents": with_columns(incidents, **rule_attrs),
        "coverage": with_columns(coverage, **rule_attrs),
    }


class StarSchema:
    """Denormalised views over a stored star schema, given a function that reads its tables by name."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table

    def facts(self) -> dict[str, DataFrame]:
        """Return all three facts, keyed by the names used in measure definitions."""
        return {
            "collateral": self.collateral,
            "incidents": self.incidents,
            "coverage": self.coverage,
        }

    @cached_property
    def collateral(self) -> DataFrame:
        return self._described("fact_collateral")

    @cached_property
    def incidents(self) -> DataFrame:
        rules = self._dimension("dim_rule", "rule_key")
        levels = self._dimension("dim_reliability", "level_key")
        return levels.attach(
            rules.attach(self._described("fact_incident"), "rule_owner", "dimension"),
            "level",
        )

    @cached_property
    def coverage(self) -> DataFrame:
        rules = self._dimension("dim_rule", "rule_key")
        return rules.attach(
            self._read("fact_rule_coverage"), "severity", "rule_owner", "dimension"
        )

    @cached_property
    def _members(self) -> tuple[Lookup, ...]:
        calendar = self._read("dim_date").withColumnRenamed(
            "date_key", "value_date_key"
        )
        return (
            Lookup.checked("dim_date", calendar, ["value_date_key"]),
            self._dimension("dim_geography", "geography_key"),
            self._dimension("dim_property_type", "type_key"),
            self._dimension("dim_appraiser", "appraiser_key"),
        )

    def _described(self, fact_name: str) -> DataFrame:
        dates, geography, property_types, appraisers = self._members
        df = dates.attach(
            self._read(fact_name).drop("value_date"),
            *DATE_COLUMNS[1:],
            value_date="calendar_date",
        )
        df = geography.attach(
            df, *GEOGRAPHY, known_district=f"geography_key != {UNKNOWN_KEY}"
        )
        df = property_types.attach(df, "property_type", "building")
        return appraisers.attach(df, "appraiser_id", appraiser_active="active")

    def _dimension(self, table_name: str, join_key: str) -> Lookup:
        return Lookup.checked(table_name, self._read(table_name), [join_key])
