"""Great-circle, kinematic and projection expressions on Spark columns.

All of them are plain built-in expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from nearpass.config import EARTH_RADIUS_KM, KNOT_KM_S, WEB_MERCATOR_RADIUS_M


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km on a sphere; NULL if any input is NULL.

    Uses 2R·asin(sqrt(min(h, 1))), which equals the atan2 form and cannot
    produce NaN from rounding when h creeps above 1.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # least() skips NULLs, so keep the NULL of h explicitly.
    h_capped = F.when(h.isNull(), F.lit(None)).otherwise(F.least(h, F.lit(1.0)))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(h_capped))


def velocity_xy(sog, cog) -> tuple[Column, Column]:
    """East and north velocity in km/s from speed (knots) and course (degrees from north)."""
    speed = _col(sog) * F.lit(KNOT_KM_S)
    course = F.radians(_col(cog))
    return speed * F.sin(course), speed * F.cos(course)


def course_difference(cog_a, cog_b) -> Column:
    """Smaller angle between two courses, 0..180 degrees."""
    d = F.abs(_col(cog_a) - _col(cog_b)) % F.lit(360.0)
    return F.least(d, F.lit(360.0) - d)


def known_course(cog, max_known: float = 359.9) -> Column:
    """True when a course is usable: not NULL and within [0, max_known]; 360 and 511 are codes."""
    c = _col(cog)
    return F.coalesce(c.between(0.0, max_known) & ~F.isnan(c), F.lit(False))


def web_mercator_xy(lon, lat) -> tuple[Column, Column]:
    """Spherical Web Mercator (EPSG:3857) coordinates in metres."""
    x = F.lit(WEB_MERCATOR_RADIUS_M) * F.radians(_col(lon))
    y = F.lit(WEB_MERCATOR_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(_col(lat)) / 2))
    return x, y


def lat_margin_deg(radius_km: float) -> float:
    """Largest latitude difference, degrees, between two points within radius_km."""
    return math.degrees(radius_km / EARTH_RADIUS_KM)


def lon_margin_deg(lat, radius_km: float) -> Column:
    """Largest longitude difference, degrees, from a point at `lat` to any point within radius_km.

    From h >= cos(lat1)·cos(lat2)·sin²(dlon/2) with cos(lat2) >= cos(|lat1| + dlat).
    Near a pole the bound degenerates and the whole circle of longitude is returned.
    """
    dlat = radius_km / EARTH_RADIUS_KM
    phi = F.radians(F.abs(_col(lat)))
    cos_prod = F.cos(phi) * F.cos(phi + F.lit(dlat))
    s = F.lit(math.sin(dlat / 2)) / F.sqrt(F.greatest(cos_prod, F.lit(1e-300)))
    margin = F.degrees(F.lit(2.0) * F.asin(F.least(s, F.lit(1.0))))
    polar = (phi + F.lit(dlat) >= F.lit(math.pi / 2)) | (s >= F.lit(1.0))
    # A tiny relative slack keeps rounding from excluding a boundary pair.
    return F.when(polar, F.lit(180.0)).otherwise(margin * F.lit(1.0 + 1e-9) + F.lit(1e-12))


def grid_cell(value, cell_deg: float) -> Column:
    """Index of the cell of size cell_deg that holds a coordinate (floor, so negatives work)."""
    return F.floor(_col(value) / F.lit(cell_deg)).cast("bigint")
