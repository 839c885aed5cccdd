"""Spherical geometry: haversine distance and unit vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km.

    The argument of asin is clamped to 1, since rounding can push it just
    above and Spark's asin returns NaN there.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """(x, y, z) of a point on the unit sphere; no special case at the poles
    or the antimeridian."""
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def chord_for_km(km: float) -> float:
    """Straight-line distance through the unit sphere for a surface distance."""
    import math
    return 2.0 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2.0)
