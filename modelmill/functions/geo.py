"""Distance and coarse route features from pairs of coordinates in degrees."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    concat,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    split,
    sqrt,
    try_add,
    when,
)

from modelmill.functions.numbers import all_finite, finite

EARTH_RADIUS_METRES = 6_371_010.0


class Point(NamedTuple):
    """The names of a latitude column and a longitude column."""

    latitude: str
    longitude: str


def great_circle_metres(start: Point, end: Point) -> Column:
    """Return the haversine distance in metres, or null if any coordinate is not finite."""

    def haversine(start_col: str, end_col: str) -> Column:
        return F.pow(sin(radians(col(end_col) - col(start_col)) / 2), 2)

    cos_lat_product = cos(radians(start.latitude)) * cos(radians(end.latitude))
    lat_term = haversine(start.latitude, end.latitude)
    lon_term = cos_lat_product * haversine(start.longitude, end.longitude)
    clamped = greatest(least(lat_term + lon_term, lit(1.0)), lit(0.0))
    return when(
        all_finite([*start, *end]), 2 * EARTH_RADIUS_METRES * asin(sqrt(clamped))
    )


def location_cross(start: Point, end: Point) -> Column:
    """Encode the route as a feature cross, `POINT(lon lat)POINT(lon lat)`, on a 0.01-degree grid.

    The result is null if any coordinate is not finite.
    """
    return concat(_format_rounded_point(start), _format_rounded_point(end))


def _format_rounded_point(point: Point) -> Column:
    latitude, longitude = map(_format_coordinate, point)
    return concat(lit("POINT("), longitude, lit(" "), latitude, lit(")"))


def _format_coordinate(name: str) -> Column:
    """Round half away from zero to two decimals, with no trailing zeros, trailing point or negative zero."""
    magnitude = F.abs(finite(name))
    floored = floor(magnitude * 100)
    # Compare against the midpoint so 1.005 rounds to 1.01, although 1.005 * 100 is just below 100.5.
    hundredths = try_add(floored, (magnitude >= (floored + 0.5) / 100).cast("long"))
    sign = when(col(name) <= -0.005, "-").otherwise("")
    fractions = split(lit(" ".join(f".{i:02d}".rstrip("0.") for i in range(100))), " ")
    return concat(
        sign, floor(hundredths / 100), fractions[(hundredths % 100).cast("int")]
    )
