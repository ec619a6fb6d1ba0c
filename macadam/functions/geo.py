"""Spherical geometry functions. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    conv,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    rint,
    sin,
    sqrt,
    when,
)

from macadam.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_194.93


def has_valid_coordinates(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> Column:
    """Return whether both coordinates are non-null and in range. Never null; NaN is out of range."""
    return ((F.abs(lat) <= 90) & (F.abs(lon) <= 180)).eqNullSafe(True)


def great_circle_m(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the haversine distance in metres. Null coordinates are treated as 0, so the result is never null."""
    zero = lit(0.0)
    lat_a, lon_a, lat_b, lon_b = (
        coalesce(degrees, zero) for degrees in (lat_a, lon_a, lat_b, lon_b)
    )
    cos_product = cos(radians(lat_a)) * cos(radians(lat_b))
    # Clamp to [0, 1]: rounding can push the sum just outside that range for antipodal or out-of-range points.
    hav = greatest(
        zero,
        least(
            lit(1.0),
            _haversine(lat_b - lat_a) + cos_product * _haversine(lon_b - lon_a),
        ),
    )
    return 2 * EARTH_RADIUS_M * atan2(sqrt(hav), sqrt(1 - hav))


def to_millimetres(metres: ColumnOrName) -> Column:
    """Convert metres to integer millimetres, rounding half up. Integer lengths sum exactly in any order."""
    return floor(as_column(metres) * 1000 + 0.5)


def great_circle_mm(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return :func:`great_circle_m` in integer millimetres."""
    return to_millimetres(great_circle_m(lat_a, lon_a, lat_b, lon_b))


def unit_vector(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> tuple[Column, Column, Column]:
    """Convert coordinates to ``(x, y, z)`` on the unit sphere, avoiding special cases at the poles and antimeridian."""
    lat, lon = radians(lat), radians(lon)
    return cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)


def wrap_degrees(lon_delta: Column) -> Column:
    """Normalize a longitude difference to the range [-180, 180]."""
    return lon_delta - 360 * rint(lon_delta / 360)


def tile_index(degrees: ColumnOrName, tiles_per_degree: int) -> Column:
    """Return the row index (for a latitude) or column index (for a longitude) in a grid of square tiles."""
    return floor(as_column(degrees) * tiles_per_degree).cast("int")


def z_order_key(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return a point's Z-order (Morton) key at about one-metre resolution, or null for invalid coordinates.

    A contiguous key range covers at most two compact regions, so range partitioning by this key
    co-locates neighbouring roads even when the data is geographically skewed.
    """

    def spread_bits(degrees: Column) -> Column:
        # Parsing the binary digits as base 4 inserts a zero bit between them, ready for interleaving.
        return conv(F.bin(floor(degrees * (2**25 / 360))), 4, 10).cast("bigint")

    return when(
        has_valid_coordinates(lat, lon),
        2 * spread_bits(as_column(lat) + 90) + spread_bits(as_column(lon) + 180),
    )


def _haversine(degrees: Column) -> Column:
    half_chord = sin(radians(degrees) / 2)
    return half_chord * half_chord
