"""Entry points that train and apply models on the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from pledgelens.models import defects, land_value
from pledgelens.portfolio import Portfolio
from pledgelens.validation.validator import Validator


def land_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare land prices in the latest snapshot with predictions based on location, type, area and date."""
    return land_value.predict_land_values(Portfolio.read(spark, data_dir))


def defect_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each case in the latest snapshot is confirmed in the defect log."""
    return defects.predict_defect_risk(Validator(Portfolio.read(spark, data_dir)))


def persistence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each flagged id stays flagged, so that persistent cases can be escalated."""
    return defects.persistence(Validator(Portfolio.read(spark, data_dir)))
