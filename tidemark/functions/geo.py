"""Coordinate expressions: degrees-and-minutes conversion, text rendering, distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def dm_to_degrees(x: Column) -> Column:
    """Read ``DD.MMmmmm`` (degrees, then minutes x 10^4) as decimal degrees.

    The whole part is taken by truncation toward zero, so the conversion is odd:
    f(-x) = -f(x).  Minutes of 60 or more are not checked (24.75 -> 25.25).
    """
    whole = F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("double")
    whole = F.when(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), x).otherwise(whole)
    return whole + (x - whole) * F.lit(100.0) / F.lit(60.0)


def six_decimals(x: Column) -> Column:
    """Plain decimal text with exactly six fraction digits, rounded half away from zero."""
    return x.try_cast("decimal(38,6)").cast("string")


def location_text(lat: Column, lon: Column) -> Column:
    """``"lat,lon"`` with six decimals each; NULL when either half is NULL."""
    return F.concat(six_decimals(lat), F.lit(","), six_decimals(lon))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres between two points in decimal degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # least() skips NULLs, so a missing point must give NULL explicitly.
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    return F.when(known, F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a))))
