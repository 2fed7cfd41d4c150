"""Column expressions for positions on the Earth's surface.

Positions are two double columns in degrees. Every expression here is a
native Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in nautical miles and metres per nautical mile used for all
# distances in encounter work.
EARTH_RADIUS_NM = 3440.065
METRES_PER_NM = 1852.0

# Nautical miles per degree of latitude on a sphere of that radius.
NM_PER_DEGREE = EARTH_RADIUS_NM * math.pi / 180.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _haversine(degrees: Column) -> Column:
    """The haversine of an angle: the square of half its angle's sine."""
    sine = F.sin(F.radians(degrees) * 0.5)
    return sine * sine


def haversine_nm(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in nautical miles; NULL if any input is NULL.

    The haversine of the central angle is ``hav(dlat) + cos(lat1) cos(lat2)
    hav(dlon)``. Its square root and that of its complement are the sine and
    cosine of half the angle, which ``atan2`` turns back into the angle
    without losing precision for close or opposite points.
    """
    from_lat, from_lon, to_lat, to_lon = map(_col, (lat1, lon1, lat2, lon2))
    parallels = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    central = _haversine(to_lat - from_lat) + parallels * _haversine(to_lon - from_lon)
    complement = F.greatest(1.0 - central, F.lit(0.0))
    return 2.0 * EARTH_RADIUS_NM * F.atan2(F.sqrt(central), F.sqrt(complement))


def with_distance(df, lat1, lon1, lat2, lon2, out: str = "distance_nm"):
    """``df`` with a haversine distance column ``out`` between two positions."""
    return df.withColumn(out, haversine_nm(lat1, lon1, lat2, lon2))


def lat_reach_degrees(distance_nm: float) -> float:
    """Largest latitude difference two points within ``distance_nm`` can have."""
    return math.degrees(distance_nm / EARTH_RADIUS_NM)


def lon_reach_degrees(distance_nm: float, abs_lat: Column) -> Column:
    """Largest longitude difference, in degrees, for a point at ``abs_lat``.

    Two points within ``d`` satisfy ``cos(phi1) cos(phi2) sin^2(dlon/2) <=
    sin^2(d / 2R)``; the smaller cosine of the two latitudes is bounded by
    the cosine at ``abs_lat`` plus the latitude reach. Near a pole the bound
    opens to the whole circle.
    """
    half = math.sin(distance_nm / (2.0 * EARTH_RADIUS_NM))
    far_lat = F.least(abs_lat + F.lit(lat_reach_degrees(distance_nm)), F.lit(90.0))
    cos_far = F.cos(F.radians(far_lat))
    ratio = F.lit(half) / cos_far
    return F.when(cos_far <= F.lit(1e-12), F.lit(180.0)).when(ratio >= 1.0, F.lit(180.0)).otherwise(
        F.degrees(F.lit(2.0) * F.asin(ratio))
    )


def box_half_widths(center_lat: float, radius_nm: float) -> tuple[float, float]:
    """Half-widths in degrees of a latitude/longitude box holding a circle.

    The latitude half-width is ``r / 60``; the longitude one is the larger of
    ``r / (60 cos(lat))`` and the exact spherical extent, so the box never
    clips the circle, even for wide areas.
    """
    lat_half = max(radius_nm / 60.0, math.degrees(radius_nm / EARTH_RADIUS_NM))
    cos_c = math.cos(math.radians(center_lat))
    flat = radius_nm / (60.0 * cos_c) if cos_c > 0 else 180.0
    ratio = math.sin(min(radius_nm / EARTH_RADIUS_NM, math.pi / 2)) / cos_c if cos_c > 0 else 2.0
    exact = math.degrees(math.asin(ratio)) if ratio < 1.0 else 180.0
    return lat_half, max(flat, exact)


def flat_box_half_widths(center_lat: float, radius_nm: float) -> tuple[float, float]:
    """The plain ``r / 60`` by ``r / (60 cos(lat))`` box used to audit cleaning stages."""
    return radius_nm / 60.0, radius_nm / (60.0 * math.cos(math.radians(center_lat)))
