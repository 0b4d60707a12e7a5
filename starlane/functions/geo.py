"""Place keys and distances on a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def place_search_key(city: Column, state: Column, country: Column) -> Column:
    """``city, state - country``; an empty state keeps both separators."""
    return F.concat(city, F.lit(", "), state, F.lit(" - "), country)


def search_key_norm(key: Column) -> Column:
    """Outer white space removed and lower-cased, for matching place keys."""
    return F.lower(F.regexp_replace(key, r"^\s+|\s+$", ""))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance; longitudes wrap, so 179.9 and -179.9 are near."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The point as (x, y, z) on the unit sphere; no special case at poles or date line."""
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)
