"""Great-circle geometry as native column expressions.

Distances use the haversine rule on a sphere of radius 6373 km:
with angles in radians, h = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2),
capped at 1, and distance = 2·R·atan2(√h, √(1−h)). A NULL coordinate gives a
NULL distance. The cap is written with ``when`` so that NULL stays NULL.

Neighbour searches bucket stations by the unit vector of their position: two
points whose great-circle distance is d lie a straight-line (chord) distance
2·sin(d / 2R) apart on the unit sphere, so a grid of cubes of side s over the
unit vectors puts every pair closer than chord s into the same or adjacent
cubes, with no special case for the poles or the date line.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxarchive.functions.columns import EARTH_RADIUS_KM


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    lat1, lon1, lat2, lon2 = (F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """The (x, y, z) unit vector of a position given in degrees."""
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (lat, lon))
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def chord_for_km(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Unit-sphere chord length of a great-circle distance in km."""
    angle = min(km / radius_km, math.pi)
    return 2.0 * math.sin(angle / 2.0)


def km_for_chord(chord: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Great-circle distance in km of a unit-sphere chord length."""
    return 2.0 * radius_km * math.asin(min(chord / 2.0, 1.0))
