"""Great-circle distance and grid geometry as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius_km: float) -> Column:
    """Great-circle distance in km.

    h = sin²(Δφ/2) + cos φ1 cos φ2 sin²(Δλ/2), clamped to [0, 1] so rounding can never
    push the square roots out of range; NULL inputs stay NULL.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h < 0, F.lit(0.0)).when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def centre(index: Column, cells_per_degree: int, decimals: int = 6) -> Column:
    """Centre coordinate of a cell index, rounded to remove binary noise."""
    return F.round(index * F.lit(1.0 / cells_per_degree), decimals)


def snap_index(value: Column, cells_per_degree: int, decimals: int = 6) -> Column:
    """Cell index of a double coordinate written with at most `decimals` decimals,
    rounded half up in decimal arithmetic."""
    digits = len(str(cells_per_degree)) - 1
    as_text_value = F.round(value, decimals).try_cast(f"decimal(38,{decimals})")
    return (F.round(as_text_value, digits) * F.lit(cells_per_degree)).try_cast("long")


def lat_reach_deg(radius_km: Column, earth_radius_km: float) -> Column:
    """Largest latitude difference, in degrees, of a point within the radius."""
    return F.degrees(radius_km / F.lit(earth_radius_km))


def lng_reach_deg(lat: Column, radius_km: Column, earth_radius_km: float) -> Column:
    """Largest longitude difference, in degrees, of a point within the radius of a
    probe at `lat`. NULL when the circle reaches a pole (every longitude qualifies)."""
    delta = radius_km / F.lit(earth_radius_km)
    phi = F.radians(lat)
    reaches_pole = F.abs(phi) + delta >= F.lit(math.pi / 2)
    ratio = F.sin(delta) / F.cos(phi)
    return F.when(~reaches_pole & (ratio < 1), F.degrees(F.asin(ratio)))
