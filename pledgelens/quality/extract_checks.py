"""Uniqueness, domain, format, range and foreign key checks for the appraisal and loan extracts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pledgelens.functions.parsing import parse_as
from pledgelens.functions.sql import literal, project
from pledgelens.operators import constraints
from pledgelens.operators.constraints import Bounds, OrderedPair
from pledgelens.operators.reshape import union_by_name
from pledgelens.policy import CURRENCIES, LOAN_STATUSES, PURPOSES
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import APPRAISAL_TYPES, PLACE_KEY, ROW_KEY
from pledgelens.validation.staging import with_typed_columns

APPRAISER_ID_PATTERN = "PER-[0-9]{3}"

DOMAINS = {
    "appraisals": {"purpose": PURPOSES, "currency": CURRENCIES},
    "loans": {"currency": CURRENCIES, "status": LOAN_STATUSES},
}
ID_FORMATS = {
    "appraisals": {
        "appraisal_id": "AV-[0-9]{4}-[0-9]{6,}",
        "parcel_id": "[0-9]-[0-9]{6,}(?:-[0-9]{3})?",
        "appraiser_id": APPRAISER_ID_PATTERN,
    },
    "loans": {"loan_id": "CR-[0-9]{6,}"},
}
ORDERED_PAIRS = (
    OrderedPair("inspection_date", "value_date", prefix="typed_"),
    OrderedPair("value_date", "report_date", prefix="typed_"),
    OrderedPair("works_value", "total_value", strict=True, prefix="typed_"),
)
LAND_AREA_RANGE = (30, 500_000)

# Maps each parent table to its child table and their join keys.
FOREIGN_KEYS = {
    "districts": ("appraisals", PLACE_KEY),
    "property_types": ("appraisals", ("property_type",)),
    "appraisers": ("appraisals", ("appraiser_id",)),
    "appraisals": ("loans", ("snapshot", "appraisal_id")),
}


def repeated_keys(portfolio: Portfolio) -> DataFrame:
    """Find duplicates of keys that must be unique within a snapshot."""

    def find_duplicates(df: DataFrame, id_column: str, *extra_keys: str) -> DataFrame:
        duplicates_df = constraints.repeated_keys(
            df, ["snapshot", id_column, *extra_keys]
        )
        return duplicates_df.withColumnRenamed(id_column, "record_id")

    violations = {
        "appraisal_parcel": find_duplicates(
            portfolio.appraisals, "appraisal_id", "parcel_id"
        ),
        "appraisal": find_duplicates(portfolio.appraisals, "appraisal_id"),
        "loan": find_duplicates(portfolio.loans, "loan_id"),
    }
    return _union_with_label("key_name", violations)


def find_unlisted_values(portfolio: Portfolio) -> DataFrame:
    """Find values outside their column's allowed domain."""
    violations = {
        table: constraints.find_domain_violations(portfolio.table(table), domains)
        for table, domains in DOMAINS.items()
    }
    return _union_with_label("table_name", violations)


def find_malformed_ids(portfolio: Portfolio) -> DataFrame:
    """Find IDs that don't match their expected pattern."""
    violations = {
        table: constraints.find_pattern_violations(portfolio.table(table), patterns)
        for table, patterns in ID_FORMATS.items()
    }
    return _union_with_label("table_name", violations)


def find_out_of_bounds_values(portfolio: Portfolio) -> DataFrame:
    """Find missing or out-of-country coordinates, out-of-range land areas and non-positive total values."""
    bounds = {
        "latitude": Bounds(
            "typed_latitude", *portfolio.policy.latitude_range, required=True
        ),
        "longitude": Bounds(
            "typed_longitude", *portfolio.policy.longitude_range, required=True
        ),
        "land_area": Bounds("typed_land_area", *LAND_AREA_RANGE),
        "total_value": Bounds("typed_total_value", low=0, strict=True),
    }
    return constraints.find_bounds_violations(
        with_typed_columns(portfolio.spread(portfolio.appraisals), *bounds),
        ROW_KEY,
        bounds,
    )


def find_out_of_order_pairs(portfolio: Portfolio) -> DataFrame:
    """Find date and amount pairs that are out of order, comparing their parsed values."""
    pair_columns = dict.fromkeys(
        name for pair in ORDERED_PAIRS for name in (pair.low, pair.high)
    )
    typed_df = with_typed_columns(portfolio.spread(portfolio.appraisals), *pair_columns)
    return constraints.find_order_violations(typed_df, ROW_KEY, ORDERED_PAIRS)


def find_foreign_key_violations(portfolio: Portfolio) -> DataFrame:
    """Find foreign keys with no matching parent row and return their values in ``key_1`` to ``key_3``."""
    violations = {}
    for parent, (child, join_keys) in FOREIGN_KEYS.items():
        orphans_df = constraints.find_orphan_keys(
            portfolio.table(child), portfolio.table(parent), join_keys
        )
        key_aliases = {
            f"key_{position}": key for position, key in enumerate(join_keys, 1)
        }
        violations[parent] = project(orphans_df, **key_aliases, row_count="row_count")
    return _union_with_label("parent_table", violations)


def find_missing_required_values(portfolio: Portfolio) -> DataFrame:
    """Find missing values that are conditionally required by another column in the same row."""
    has_building = f"{parse_as('built_area', APPRAISAL_TYPES['built_area'])} > 0"
    is_active = "status = 'ACTIVE'"
    requirements = {
        "appraisals": ("appraisal_id", {"built_unit_value": has_building}),
        "loans": ("loan_id", {"appraisal_id": is_active, "balance": is_active}),
    }
    violations = {
        table: constraints.find_missing_required(
            project(portfolio.table(table), "*", record_id=id_column),
            ["snapshot", "record_id"],
            conditions,
        ).selectExpr("column_name", "snapshot", "record_id")
        for table, (id_column, conditions) in requirements.items()
    }
    return _union_with_label("table_name", violations)


def profile_extracts(portfolio: Portfolio) -> DataFrame:
    """Count rows, missing values and distinct values for every column, per extract and snapshot."""
    profiles = {
        table: constraints.profile_columns(
            portfolio.spread(portfolio.table(table)), ["snapshot"]
        )
        for table in ("appraisals", "loans")
    }
    return _union_with_label("table_name", profiles)


def _union_with_label(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        project(df, f"{literal(name)} AS {label_column}", "*")
        for name, df in tables.items()
    )
