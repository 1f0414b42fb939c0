"""Explicit schemas for the input tables. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

# The fields of an appraisal delivery, in table column order.
APPRAISAL_FIELDS = (
    "appraisal_id",
    "parcel_id",
    "purpose",
    "inspection_date",
    "value_date",
    "report_date",
    "province",
    "canton",
    "district",
    "latitude",
    "longitude",
    "property_type",
    "currency",
    "land_area",
    "land_unit_value",
    "built_area",
    "built_unit_value",
    "works_value",
    "total_value",
    "appraiser_id",
)
APPRAISAL_COLUMNS = ("snapshot", *APPRAISAL_FIELDS)
LOAN_COLUMNS = (
    "snapshot",
    "loan_id",
    "appraisal_id",
    "currency",
    "balance",
    "disbursed_on",
    "status",
)

ID_KEY = ("snapshot", "appraisal_id")
ROW_KEY = (*ID_KEY, "parcel_id")
DEFECT_KEY = (*ROW_KEY, "rule_id")
PLACE_KEY = ("province", "canton", "district")
BAND_KEY = ("zone_name", "property_type", "currency")

# Extracts arrive as strings; these are the target types for their date and numeric columns.
APPRAISAL_TYPES = {
    "inspection_date": DateType(),
    "value_date": DateType(),
    "report_date": DateType(),
    "latitude": DoubleType(),
    "longitude": DoubleType(),
    "land_area": DecimalType(14, 2),
    "land_unit_value": DecimalType(16, 2),
    "built_area": DecimalType(14, 2),
    "built_unit_value": DecimalType(16, 2),
    "works_value": DecimalType(18, 2),
    "total_value": DecimalType(18, 2),
}
LOAN_TYPES = {"balance": DecimalType(18, 2), "disbursed_on": DateType()}


def build_string_schema(
    columns: Iterable[str], **type_overrides: DataType
) -> StructType:
    """Build a schema in which every column is a string unless listed in ``type_overrides``."""
    return StructType(
        [StructField(name, type_overrides.get(name, StringType())) for name in columns]
    )


TABLE_SCHEMAS = {
    "appraisals": build_string_schema(APPRAISAL_COLUMNS),
    "loans": build_string_schema(LOAN_COLUMNS),
    "known_defects": build_string_schema(DEFECT_KEY),
    "districts": build_string_schema(
        [*PLACE_KEY, "zone_name", "centre_lat", "centre_lon", "radius_km", "verified"],
        centre_lat=DoubleType(),
        centre_lon=DoubleType(),
        radius_km=DoubleType(),
        verified=BooleanType(),
    ),
    "property_types": build_string_schema(
        [
            "property_type",
            "building",
            "coverage_min",
            "coverage_max",
            "usual_currency",
            "active",
        ],
        coverage_min=DecimalType(6, 2),
        coverage_max=DecimalType(6, 2),
        active=BooleanType(),
    ),
    "value_bands": build_string_schema(
        [*BAND_KEY, "unit_min", "unit_max", "band_source"],
        unit_min=DecimalType(16, 2),
        unit_max=DecimalType(16, 2),
    ),
    "appraisers": build_string_schema(["appraiser_id", "active"], active=BooleanType()),
    "rule_catalog": build_string_schema(
        [
            "rule_id",
            "rule_name",
            "dimension",
            "severity",
            "main_field",
            "rule_owner",
            "rationale",
            "active",
            "inactive_reason",
        ],
        active=BooleanType(),
    ),
    "run_settings": build_string_schema(
        ["setting_name", "setting_value", "unit", "setting_source"],
        setting_value=DecimalType(12, 2),
    ),
}

LOOKUP_KEYS = {
    "districts": PLACE_KEY,
    "property_types": ("property_type",),
    "value_bands": BAND_KEY,
    "appraisers": ("appraiser_id",),
    "rule_catalog": ("rule_id",),
    "run_settings": ("setting_name",),
}
