"""Data quality reports for the extracts in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from pledgelens.portfolio import Portfolio
from pledgelens.quality import extract_checks


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate appraisal IDs, (appraisal ID, parcel ID) pairs and loan IDs within each snapshot."""
    return extract_checks.repeated_keys(Portfolio.read(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purposes, currencies and loan statuses outside their allowed domains, with occurrence counts."""
    return extract_checks.find_unlisted_values(Portfolio.read(spark, data_dir))


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing coordinates and out-of-range coordinates, land areas and total values."""
    return extract_checks.find_out_of_bounds_values(Portfolio.read(spark, data_dir))


def check_ordered_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report appraisals whose dates are out of order or whose ``works_value`` is not less than ``total_value``."""
    return extract_checks.find_out_of_order_pairs(Portfolio.read(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report locations, property types and appraisers missing from the lookups, and loans with no matching appraisal."""
    return extract_checks.find_foreign_key_violations(Portfolio.read(spark, data_dir))


def check_id_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed appraisal, parcel, appraiser and loan IDs, with occurrence counts."""
    return extract_checks.find_malformed_ids(Portfolio.read(spark, data_dir))


def check_required_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buildings missing a unit value and active loans missing an appraisal ID or a balance."""
    return extract_checks.find_missing_required_values(Portfolio.read(spark, data_dir))


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact row, null, missing and distinct counts for every column of every monthly extract."""
    return extract_checks.profile_extracts(Portfolio.read(spark, data_dir))
