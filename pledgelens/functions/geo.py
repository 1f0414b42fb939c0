"""Geospatial distance and coordinate expressions."""

from pledgelens.functions.parsing import parse_decimal, parse_double
from pledgelens.functions.sql import all_present, literal, only_if
from pledgelens.policy import Policy

EARTH_DIAMETER_KM = 12742.0


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the haversine distance between two points given in degrees; null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    distance = f"{literal(EARTH_DIAMETER_KM)} * asin(sqrt(greatest(0D, least(1D, {haversine}))))"
    return only_if(all_present(lat_a, lon_a, lat_b, lon_b), distance)


def in_country(lat: str, lon: str, policy: Policy) -> str:
    """Check whether a point is inside the country's bounding box, bounds inclusive."""
    (south, north), (west, east) = policy.latitude_range, policy.longitude_range
    return (
        f"({lat} BETWEEN {literal(south)} AND {literal(north)}"
        f" AND {lon} BETWEEN {literal(west)} AND {literal(east)})"
    )


def rounded_point_key(lat_text: str, lon_text: str, digits: int) -> str:
    """Build a matching key from coordinate strings rounded to ``digits`` decimal places.

    Strings are rounded as decimals, because converting to double first would round ties incorrectly. Values
    that overflow a decimal need no rounding. The key is null if either coordinate cannot be parsed.
    """

    def round_coordinate(text: str) -> str:
        return f"coalesce(string({parse_decimal(text, 38, digits)}), string({parse_double(text)}))"

    return f"concat({round_coordinate(lat_text)}, ', ', {round_coordinate(lon_text)})"
