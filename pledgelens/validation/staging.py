"""Cast the raw string extracts to typed columns and enrich appraisals from the lookup tables."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from pledgelens.functions.parsing import all_castable, parse_as
from pledgelens.functions.sql import all_present, project
from pledgelens.operators.lookups import Lookup
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import APPRAISAL_TYPES

ENRICHING_LOOKUPS = ("districts", "property_types", "value_bands")


def cast_columns(df: DataFrame, column_types: Mapping[str, DataType]) -> DataFrame:
    """Cast the given columns, keeping their names. Unparseable values become null; other columns are unchanged."""
    column_exprs = {
        name: (
            parse_as(name, column_types[name], "_tidy")
            if name in column_types
            else name
        )
        for name in df.columns
    }
    return project(project(df, "*", _tidy=all_castable(column_types)), **column_exprs)


def with_typed_columns(appraisals: DataFrame, *names: str) -> DataFrame:
    """Add a parsed ``typed_<name>`` column for each given date or numeric field that does not have one yet."""
    column_types = {
        name: APPRAISAL_TYPES[name]
        for name in names
        if f"typed_{name}" not in appraisals.columns
    }
    typed_exprs = {
        f"typed_{name}": parse_as(name, data_type, "_tidy")
        for name, data_type in column_types.items()
    }
    return project(
        project(appraisals, "*", _tidy=all_castable(column_types)),
        "* EXCEPT (_tidy)",
        **typed_exprs,
    )


def get_complete_value_bands(portfolio: Portfolio) -> Lookup:
    """Return the value bands that have both bounds. Draft bands with only one bound are treated as missing."""
    bands = portfolio.lookup("value_bands")
    return bands.holding(bands.rows.filter(all_present("unit_min", "unit_max")))


def enrich_with_lookups(
    df: DataFrame, portfolio: Portfolio, lookups: Collection[str] = ENRICHING_LOOKUPS
) -> DataFrame:
    """Add district, property type and value band columns. Value bands are looked up via the district's zone.

    ``known_district`` and ``known_type`` are true for matched rows and null for unmatched rows.
    """
    portfolio.prepare(lookups)
    if "districts" in lookups or "value_bands" in lookups:
        districts = portfolio.lookup("districts")
        df = districts.attach(
            df,
            "zone_name",
            "centre_lat",
            "centre_lon",
            "radius_km",
            known_district="true",
        )
    if "property_types" in lookups:
        property_types = portfolio.lookup("property_types")
        df = property_types.attach(
            df, "building", "coverage_min", "coverage_max", known_type="true"
        )
    if "value_bands" in lookups:
        df = get_complete_value_bands(portfolio).attach(df, "unit_min", "unit_max")
    return df
