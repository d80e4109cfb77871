"""Search by distance on the globe: grid cells near a point, and stations near each other.

Cells measure one ``per_degree``-th of a degree and are numbered from the equator (``cell_y``) and
the prime meridian (``cell_x``); -180 and 180 degrees are the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import geo


def cell(lat: Column, lon: Column, per_degree: int) -> list[Column]:
    """``cell_y`` and ``cell_x`` of a point; the north pole belongs to the topmost row."""
    return [F.least(F.floor(lat * per_degree), F.lit(90 * per_degree - 1)).alias("cell_y"), _around(F.floor(lon * per_degree), per_degree).alias("cell_x")]


def _around(x: Column, per_degree: int) -> Column:
    return F.pmod(x + 180 * per_degree, F.lit(360 * per_degree)) - 180 * per_degree


def near_cells(points: DataFrame, radius_km: float | Column, per_degree: int) -> DataFrame:
    """Each point (``lat``, ``lon``) with every cell that may hold a place within ``radius_km`` of it.

    The cells cover the smallest box of parallels and meridians around the circle, which goes all
    around the globe where the circle holds a pole.  Points with a latitude beyond the poles are left out.
    """
    angle = F.lit(radius_km) / geo.EARTH_RADIUS_KM * (1 + 1e-9)
    reach = F.degrees(angle)
    wide = F.degrees(F.asin(F.least(F.lit(1.0), F.sin(angle) / F.cos(F.radians("lat"))))) + 1e-9
    wide = F.when(F.abs("lat") + reach >= 90, F.lit(180.0)).otherwise(wide)
    south = F.greatest(F.floor((F.col("lat") - reach) * per_degree), F.lit(-90 * per_degree))
    north = F.least(F.floor((F.col("lat") + reach) * per_degree), F.lit(90 * per_degree - 1))
    west, east = F.floor((F.col("lon") - wide) * per_degree), F.floor((F.col("lon") + wide) * per_degree)
    rows = points.where(F.abs("lat") <= 90).select("*", F.explode(F.sequence(south, north)).alias("cell_y"))
    return rows.select("*", F.explode(F.sequence(west, F.least(east, west + 360 * per_degree - 1))).alias("_x")).withColumn("cell_x", _around(F.col("_x"), per_degree)).drop("_x")


def interpolate(stations: DataFrame, radius_km: float = 20.0, per_degree: int = 10, least_km: float = 0.1) -> DataFrame:
    """Per hour and cell, the stations within ``radius_km`` of its centre and their mean ``value``, weighted by 1/distance².

    ``stations`` has ``hour``, ``lat``, ``lon`` and ``value``.  Distances below ``least_km`` count as that.  Sums are combined before
    they are shuffled, so many stations in one cell cost no more than a few.
    """
    middle = lambda c: (F.col(c) + 0.5) / per_degree
    near = near_cells(stations, radius_km, per_degree).withColumn("_km", geo.haversine_km(F.col("lat"), F.col("lon"), middle("cell_y"), middle("cell_x")))
    weight = 1 / F.pow(F.greatest("_km", F.lit(least_km)), 2)
    cells = near.filter(F.col("_km") <= radius_km).groupBy("hour", "cell_y", "cell_x").agg(
        F.count("*").alias("n_stations"), (F.sum(weight * F.col("value")) / F.sum(weight)).alias("_mean"), F.min("value").alias("_low"), F.max("value").alias("_high"))
    # Rounding must not carry a mean beyond the values it is made of.
    mean = F.greatest("_low", F.least("_high", "_mean"))
    return cells.select("hour", (F.col("cell_y") / per_degree).alias("cell_lat"), (F.col("cell_x") / per_degree).alias("cell_lon"), "n_stations", mean.alias("value"))


def neighbour_medians(stations: DataFrame, radius_km: float = 25.0, per_degree: int = 4) -> DataFrame:
    """Each station that has neighbours with the exact median of their ``value``.

    ``stations`` has one row per ``device_id`` and ``hour`` with ``lat``, ``lon`` and ``value``.  Neighbours are
    other devices of the same hour at most ``radius_km`` away.  A join compares only stations of the same hour in cells
    near each other, so its size follows how densely devices stand, not how long they have been measuring.
    """
    asked = near_cells(stations, radius_km, per_degree)
    others = stations.select("hour", *cell(F.col("lat"), F.col("lon"), per_degree), F.col("device_id").alias("_other"), F.col("lat").alias("_lat"),
                             F.col("lon").alias("_lon"), F.col("value").alias("_value"))
    close = geo.haversine_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")) <= radius_km
    pairs = asked.join(others, ["hour", "cell_y", "cell_x"]).filter((F.col("device_id") != F.col("_other")) & close)
    return pairs.groupBy("device_id", "hour").agg(F.first("value").alias("value"), F.median("_value").alias("median"))
