"""Geospatial calibration: coordinate precision, district suggestions and district centres."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from pledgelens.functions.geo import (
    EARTH_DIAMETER_KM,
    distance_km,
    in_country,
    rounded_point_key,
)
from pledgelens.functions.sql import (
    all_present,
    literal,
    only_if,
    project,
    named_struct,
    summarise,
)
from pledgelens.operators.geometric_median import compute_geometric_medians
from pledgelens.operators.lookups import Lookup, fits_broadcast
from pledgelens.operators.reshape import unpivot
from pledgelens.policy import Policy
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import PLACE_KEY, ROW_KEY
from pledgelens.sources.scratch import spooled
from pledgelens.validation import rules
from pledgelens.validation.peers import NON_NULL_PARCEL_ID
from pledgelens.validation.staging import with_typed_columns
from pledgelens.validation.validator import check_rule
from pledgelens.warehouse.dimensions import Dimensions

SWEEP_PRECISIONS = (3, 4, 5, 6)
CELL_DEGREES = 0.1

# Planar projection used to fit centres: kilometres per degree near latitude 10.
KM_PER_LATITUDE = 111.0
KM_PER_LONGITUDE = 111.0 * math.cos(math.radians(10))
MIN_POINTS_TO_FIT = 3
FIT_TOLERANCE = 0.0009


def precision_sweep(
    appraisals: DataFrame, precisions: Sequence[int] = SWEEP_PRECISIONS
) -> DataFrame:
    """Count the rows the shared-location rule would flag, per snapshot and coordinate precision."""
    point_keys = {
        str(digits): rounded_point_key("latitude", "longitude", digits)
        for digits in precisions
    }
    df = project(appraisals, "*", parcel=NON_NULL_PARCEL_ID)
    unpivoted = unpivot(
        df, ["snapshot", "parcel"], point_keys, "digits", "point", "STRING"
    )
    group_keys = ["snapshot", "digits", "point"]
    per_parcel = summarise(unpivoted, [*group_keys, "parcel"], row_count="count(*)")
    per_point = summarise(
        per_parcel, group_keys, row_count="sum(row_count)", parcels="count(*)"
    )
    is_shared = "point IS NOT NULL AND parcels > 1"
    return summarise(
        project(
            per_point,
            "snapshot",
            "int(digits) AS digits",
            "point",
            "row_count",
            "parcels",
        ),
        ["snapshot", "digits"],
        evaluated="sum(if(point IS NULL, 0, row_count))",
        points="count(point)",
        shared_points=f"count_if({is_shared})",
        failed=f"sum(if({is_shared}, row_count, 0))",
        most_parcels="max(if(point IS NULL, 0, parcels))",
    )


def suggest_districts(portfolio: Portfolio) -> DataFrame:
    """Suggest the nearest covering district for each point that is too far from its declared district.

    Each point is compared only with the districts that overlap its grid cell. They are joined as a single array,
    which avoids join fan-out and a shuffle of the rows.
    """
    policy = portfolio.policy
    outliers = check_rule(portfolio, rules.district_radius(policy)).filter(
        "place_fault = 'TOO_FAR'"
    )
    outliers = project(
        outliers,
        "*",
        cell_row=_grid_cell("typed_latitude"),
        cell_column=_grid_cell("typed_longitude"),
    )
    with_candidates = _districts_by_cell(portfolio.table("districts"), policy).attach(
        outliers, "districts"
    )
    candidate_struct = named_struct(
        distance_km=distance_km(
            "typed_latitude", "typed_longitude", "d.centre_lat", "d.centre_lon"
        ),
        **{name: f"d.{name}" for name in (*PLACE_KEY, "radius_km")},
    )
    covering = f"filter(transform(districts, d -> {candidate_struct}), d -> d.distance_km <= d.radius_km)"
    return project(
        project(
            with_candidates, *ROW_KEY, covering=covering, nearest="array_min(covering)"
        ),
        *ROW_KEY,
        candidates="coalesce(array_size(covering), 0)",
        **{f"suggested_{name}": f"nearest.{name}" for name in PLACE_KEY},
        distance_km="nearest.distance_km",
    )


def fit_centres(portfolio: Portfolio) -> DataFrame:
    """Compare each district's declared centre with the geometric median of its points, which is robust to outliers."""
    districts = Dimensions(portfolio).districts
    raw_points = portfolio.appraisals.selectExpr(
        *PLACE_KEY, "latitude", "longitude"
    ).distinct()
    typed = with_typed_columns(raw_points, "latitude", "longitude")
    with_centres = districts.attach(typed, "geography_key", "centre_lat", "centre_lon")
    is_valid = f"geography_key IS NOT NULL AND {in_country('typed_latitude', 'typed_longitude', portfolio.policy)}"
    km_per_lon = literal(KM_PER_LONGITUDE)
    km_per_lat = literal(KM_PER_LATITUDE)
    points = spooled(
        project(
            with_centres.filter(is_valid).dropDuplicates(
                ["geography_key", "typed_latitude", "typed_longitude"]
            ),
            "geography_key",
            x=f"typed_longitude * {km_per_lon}",
            y=f"typed_latitude * {km_per_lat}",
            from_centre=f"hypot(x - centre_lon * {km_per_lon}, y - centre_lat * {km_per_lat})",
        )
    )
    district_lookup = Lookup(districts.rows, ("geography_key",), districts.small)
    declared_stats = summarise(
        points,
        district_lookup.keys,
        points="count(*)",
        declared_mean_km="avg(from_centre)",
    )
    medians = compute_geometric_medians(points, district_lookup, FIT_TOLERANCE).join(
        declared_stats, "geography_key"
    )
    return project(
        district_lookup.attach(
            medians.filter(f"points >= {MIN_POINTS_TO_FIT}"), *PLACE_KEY, "verified"
        ),
        *PLACE_KEY,
        "verified",
        "points",
        fit_lat=f"y / {km_per_lat}",
        fit_lon=f"x / {km_per_lon}",
        fitted_mean_km="mean_distance",
        declared_mean_km="declared_mean_km",
    )


def _grid_cell(degrees: str) -> str:
    return f"floor({degrees} / {literal(CELL_DEGREES)})"


def _districts_by_cell(districts: DataFrame, policy: Policy) -> Lookup:
    """Build a spatial index from each grid cell in the country to the districts whose circle may overlap it.

    A degree of longitude is shortest at the country's highest latitude, which bounds a circle's east-west
    extent. A district with invalid centre coordinates or a very large radius is listed in every cell.
    """
    (south, north), (west, east) = policy.latitude_range, policy.longitude_range
    min_lon_scale = math.cos(math.radians(max(abs(south), abs(north))))
    arc = f"(2 * radius_km / {literal(EARTH_DIAMETER_KM)})"
    is_bounded = f"abs(centre_lat) <= 90 AND abs(centre_lon) <= 180 AND {arc} < {literal(min_lon_scale / 2)}"
    extent = f"coalesce({only_if(is_bounded, f'degrees(asin(sin({arc}) / {literal(min_lon_scale)})) + 1e-6')}, double('inf'))"

    def explode_cells(centre: str, low: float, high: float) -> str:
        first = f"greatest({centre} - reach, {literal(low)})"
        last = f"least({centre} + reach, {literal(high)})"
        return f"explode({only_if(f'{first} <= {last}', f'sequence({_grid_cell(first)}, {_grid_cell(last)})')})"

    circles = districts.filter(
        f"{all_present('centre_lat', 'centre_lon')} AND radius_km >= 0"
    )
    grid_rows = project(
        project(circles, "*", reach=extent),
        "*",
        cell_row=explode_cells("centre_lat", south, north),
    )
    grid = project(grid_rows, "*", cell_column=explode_cells("centre_lon", west, east))
    keys = ("cell_row", "cell_column")
    districts_expr = f"collect_list(struct({', '.join(PLACE_KEY)}, centre_lat, centre_lon, radius_km))"
    return Lookup(
        summarise(grid, keys, districts=districts_expr),
        keys,
        small=fits_broadcast(grid),
    )
