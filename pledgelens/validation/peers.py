"""Cross-row counts for detecting duplicate ids and shared points within a snapshot."""

from pyspark.sql import DataFrame

from pledgelens.functions.geo import rounded_point_key
from pledgelens.functions.sql import only_if, project, summarise
from pledgelens.functions.text import is_missing
from pledgelens.operators.constraints import repeated_keys
from pledgelens.operators.key_filter import KeyFilter
from pledgelens.operators.reshape import union_by_name
from pledgelens.operators.skew import (
    ROUTING_KEY_COLUMN,
    get_hot_key_sizes,
    with_group_size,
)
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import ID_KEY

HAS_ID = f"NOT {is_missing('appraisal_id')}"
HAS_POINT = "point IS NOT NULL"
POINT_KEY = ("snapshot", "point")

# Treat a null parcel id as an empty string when counting distinct parcels.
NON_NULL_PARCEL_ID = "coalesce(parcel_id, '')"


def count_rows_per_id(appraisals: DataFrame) -> DataFrame:
    """Count rows per snapshot and id, excluding missing ids."""
    return summarise(appraisals.filter(HAS_ID), ID_KEY, row_count="count(*)")


def hot_ids(portfolio: Portfolio) -> DataFrame | None:
    """Return the ids that are hot keys within a snapshot, with their row counts, or None if there are none."""
    return portfolio.hot_keys(
        "ids", lambda appraisals: get_hot_key_sizes(appraisals, ID_KEY, HAS_ID)
    )


def with_id_rows(rows: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Add ``id_rows`` to all appraisals of a portfolio: the row count per snapshot and id, or null for a missing id."""
    return with_group_size(rows, hot_ids(portfolio), ID_KEY, HAS_ID, "id_rows")


def with_id_row_count(portfolio: Portfolio) -> DataFrame:
    """Return the appraisals with ``id_rows``. Ids are counted separately, so only possible duplicates are shuffled."""
    appraisals = portfolio.appraisals
    duplicate_filter = KeyFilter.of(
        repeated_keys(appraisals, ID_KEY).filter(HAS_ID), ID_KEY
    )
    non_duplicates = project(
        portfolio.spread(duplicate_filter.others(appraisals)),
        "*",
        id_rows=only_if(HAS_ID, "1L"),
    )
    return union_by_name(
        [
            non_duplicates,
            with_id_rows(duplicate_filter.candidates(appraisals), portfolio).drop(
                ROUTING_KEY_COLUMN
            ),
        ]
    )


def with_parcels_at_point(
    rows: DataFrame, portfolio: Portfolio, digits: int
) -> DataFrame:
    """Add ``parcels_at_point`` to all appraisals: distinct parcels per snapshot and point, or null without a point."""
    point_expr = rounded_point_key("latitude", "longitude", digits)

    def find_hot_points(appraisals: DataFrame) -> DataFrame | None:
        return get_hot_key_sizes(
            project(appraisals, "*", point=point_expr),
            POINT_KEY,
            HAS_POINT,
            NON_NULL_PARCEL_ID,
        )

    keyed_df = project(rows, "*", point=point_expr)
    hot_points = portfolio.hot_keys(f"points of {digits} digits", find_hot_points)
    return with_group_size(
        keyed_df,
        hot_points,
        POINT_KEY,
        HAS_POINT,
        "parcels_at_point",
        distinct=NON_NULL_PARCEL_ID,
    )
