"""Calibration reports for the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from pledgelens.calibration import places, ranges
from pledgelens.portfolio import Portfolio


def missing_band_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank missing value bands by how much they would increase price rule coverage of the latest snapshot."""
    return ranges.missing_band_priorities(Portfolio.read(spark, data_dir).latest())


def calibrate_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose land price bands from the portfolio data, including where no band exists yet."""
    return ranges.propose_value_bands(Portfolio.read(spark, data_dir))


def calibrate_footprint_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose built-to-land ratio ranges per property type, which are needed before enabling the footprint rule."""
    return ranges.propose_footprint_ranges(Portfolio.read(spark, data_dir))


def approx_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-cost estimates of distinct appraisals, distinct parcels and median age."""
    return ranges.approximate_summary(Portfolio.read(spark, data_dir))


def location_precision_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the shared-location rule would flag at each coordinate precision."""
    portfolio = Portfolio.read(spark, data_dir)
    return places.precision_sweep(portfolio.spread(portfolio.appraisals))


def suggest_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely district for each point that is too far from its declared district."""
    return places.suggest_districts(Portfolio.read(spark, data_dir))


def fit_district_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's declared centre with the best-fit centre of its appraisals."""
    return places.fit_centres(Portfolio.read(spark, data_dir))
