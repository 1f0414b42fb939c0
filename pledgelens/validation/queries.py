"""Validation queries over the tables in an input folder."""

from pyspark.sql import DataFrame, SparkSession

from pledgelens.functions.sql import project
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import APPRAISAL_TYPES, ROW_KEY
from pledgelens.sources.scratch import spooled
from pledgelens.validation import control, peers
from pledgelens.validation.rules import standard_rules
from pledgelens.validation.staging import enrich_with_lookups, cast_columns
from pledgelens.validation.validator import Validator, check_rule


def stage_appraisals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the appraisals' date and numeric columns. Unparseable values become null."""
    portfolio = Portfolio.read(spark, data_dir)
    return cast_columns(portfolio.spread(portfolio.appraisals), APPRAISAL_TYPES)


def enrich_appraisals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each appraisal from the district, property type and value band lookups."""
    portfolio = Portfolio.read(spark, data_dir)
    return enrich_with_lookups(portfolio.appraisals, portfolio).selectExpr(
        *ROW_KEY,
        "zone_name",
        "centre_lat",
        "centre_lon",
        "radius_km",
        "building",
        "coverage_min",
        "coverage_max",
        "unit_min",
        "unit_max",
    )


def id_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appraisals per snapshot and id. A loan is attributed only when the count is one."""
    return peers.count_rows_per_id(Portfolio.read(spark, data_dir).appraisals)


def rule_unique_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each appraisal's id is unique within its snapshot."""
    return _get_rule_outcomes(spark, data_dir, "R01", id_rows="id_rows")


def rule_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each appraisal has its required fields, and list any that are missing."""
    return _get_rule_outcomes(
        spark, data_dir, "R02", missing_fields="nullif(missing_fields, '')"
    )


def rule_total_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each declared total matches the sum of the land, building and works values."""
    return _get_rule_outcomes(
        spark,
        data_dir,
        "R03",
        declared_total="typed_total_value",
        computed_total="computed_total",
    )


def rule_building_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each declared building is consistent with the property type."""
    return _get_rule_outcomes(
        spark,
        data_dir,
        "R04",
        building="building",
        **_typed_column_map("built_area", "built_unit_value"),
    )


def rule_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each appraisal's dates are in order, within the allowed gaps and not in the future."""
    date_columns = _typed_column_map("inspection_date", "value_date", "report_date")
    return _get_rule_outcomes(
        spark, data_dir, "R05", reason="date_fault", **date_columns
    )


def rule_district_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each point is inside the country and within the declared district's radius."""
    return _get_rule_outcomes(
        spark,
        data_dir,
        "R06",
        reason="place_fault",
        distance_km="distance_km",
        radius_km="radius_km",
    )


def rule_value_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each land price is within the value band for its zone, property type and currency."""
    output_columns = {
        "zone_name": "zone_name",
        **_typed_column_map("land_unit_value"),
        "unit_min": "unit_min",
        "unit_max": "unit_max",
    }
    return _get_rule_outcomes(spark, data_dir, "R07", **output_columns)


def rule_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each valuation is within the maximum age at its snapshot's end date."""
    return _get_rule_outcomes(
        spark,
        data_dir,
        "R08",
        **_typed_column_map("value_date"),
        oldest_allowed="oldest_allowed",
    )


def rule_footprint_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each ratio of built area to land area is within the coverage bounds."""
    bounds = {"coverage_min": "coverage_min", "coverage_max": "coverage_max"}
    return _get_rule_outcomes(spark, data_dir, "R09", footprint="footprint", **bounds)


def rule_shared_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each point is used for only one parcel."""
    return _get_rule_outcomes(
        spark, data_dir, "R10", parcels_at_point="parcels_at_point"
    )


def extract_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failure of an active rule, with the observed and expected values."""
    validator = Validator(Portfolio.read(spark, data_dir))
    return validator.incidents(validator.validate(evidence=True))


def rule_results_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule outcomes in long format, with one row per appraisal and active rule."""
    validator = Validator(Portfolio.read(spark, data_dir))
    return validator.results(validator.validate())


def validation_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per snapshot to check that validation neither dropped nor added rows."""
    validator = Validator(Portfolio.read(spark, data_dir))
    return control.compute_control_totals(
        validator.portfolio.appraisals, *_get_statuses_and_incidents(validator)
    )


def validator_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per active rule, that statuses, counters, levels and incidents are consistent."""
    validator = Validator(Portfolio.read(spark, data_dir))
    return control.coherence(validator, *_get_statuses_and_incidents(validator))


def _get_rule_outcomes(
    spark: SparkSession, data_dir: str, rule_id: str, **output_columns: str
) -> DataFrame:
    portfolio = Portfolio.read(spark, data_dir)
    return project(
        check_rule(portfolio, standard_rules(portfolio.policy)[rule_id]),
        *ROW_KEY,
        "status",
        **output_columns,
    )


def _typed_column_map(*names: str) -> dict[str, str]:
    return {name: f"typed_{name}" for name in names}


def _get_statuses_and_incidents(validator: Validator) -> tuple[DataFrame, DataFrame]:
    """Run the rules once and return both the statuses and the incidents that have evidence."""
    summary_columns = [
        "snapshot",
        "n_block",
        "n_review",
        "level",
        *(rule.column for rule in validator.active),
    ]
    validated_df = spooled(
        validator.validate(evidence=True).selectExpr(
            *summary_columns, *validator.evidence_columns
        )
    )
    return validated_df, validator.incidents(validated_df, ["snapshot"])
