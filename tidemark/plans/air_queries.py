"""Queries on air quality between devices: maps and comparisons of neighbouring sensors.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import numbers
from tidemark.operators import nearby
from tidemark.operators import readings as rd
from tidemark.plans.readings_queries import device_readings, hourly_device_means


def pm25_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC hour, mean PM2.5 (``value``) and position over its readings with a GPS fix on the globe."""
    value = rd.num("s_d0")
    located = (rd.num("gps_fix") == 1) & (F.abs("lat") <= 90) & (F.abs("lon") <= 180)
    reads = device_readings(spark, tables_dir).filter(located & numbers.is_finite(value))
    return reads.groupBy("device_id", "hour").agg(F.avg(value).alias("value"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


def pm25_hourly_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PM2.5 in every cell of 0.1 degree whose centre lies within 20 km of a device that measured in that hour."""
    return nearby.interpolate(pm25_stations(spark, tables_dir)).withColumnRenamed("value", "pm25")


def sensor_neighbour_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each device's PM2.5 lies from the median of the devices within 25 km in the same hours."""
    difference = F.col("value") - F.col("median")
    return nearby.neighbour_medians(pm25_stations(spark, tables_dir)).groupBy("device_id").agg(
        F.count("*").alias("n_hours"), F.avg(difference).alias("mean_diff"), F.avg(F.abs(difference)).alias("mean_abs_diff"))


def day_ahead_forecasts(hours: DataFrame, first: dt.date, days: int) -> DataFrame:
    """Forecasts for the 24 hours of each of ``days`` UTC days, made at the day's midnight from what was measured before.

    ``hours`` has ``device_id``, ``hour`` and ``value``.  A forecast lies between the device's latest value and its mean so far.  How far
    the latest value counts is fitted, by least squares over all devices, to how earlier days went on.  All of this comes from sums per device and
    day, so adding a day's readings never needs the older ones again.
    """
    daily = hours.groupBy("device_id", F.floor(F.unix_seconds("hour") / 86_400).cast("int").alias("day")).agg(
        F.sum("value").alias("sum"), F.count("*").alias("n"), F.max_by("value", "hour").alias("latest"))
    wanted = F.sequence(F.unix_date(F.lit(first)), F.unix_date(F.lit(first)) + days - 1)
    # A row for every day to forecast, measured or not; days of a device are few.
    asked = daily.select("device_id").distinct().select("device_id", F.explode(wanted).alias("day"))
    earlier = Window.partitionBy("device_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = daily.join(asked.withColumn("asked", F.lit(True)), ["device_id", "day"], "full").select(
        "device_id", "day", F.coalesce("asked", F.lit(False)).alias("asked"), F.last("latest", ignorenulls=True).over(earlier).alias("latest"),
        (F.sum("sum").over(earlier) / F.sum("n").over(earlier)).alias("mean")).where("latest IS NOT NULL")

    measured = hours.select("device_id", F.floor(F.unix_seconds("hour") / 86_400).cast("int").alias("day"), "hour", F.col("value").alias("actual"))
    ahead = F.col("latest") - F.col("mean")
    fits = measured.join(known, ["device_id", "day"]).groupBy("day").agg(F.sum(ahead * (F.col("actual") - F.col("mean"))).alias("along"), F.sum(ahead * ahead).alias("square"))
    past = fits.select(F.col("day").alias("past"), "along", "square")
    span = asked.select("day").distinct()
    weights = span.join(past, F.col("past") < F.col("day"), "left").groupBy("day").agg((F.sum("along") / F.nullif(F.sum("square"), F.lit(0.0))).alias("fit"))
    weight = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce("fit", F.lit(1.0))))
    rows = known.where("asked").join(weights, "day").select("device_id", (F.col("mean") + weight * ahead).alias("forecast"), "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"))
    return (rows.withColumn("hour", F.timestamp_seconds(F.col("day").cast("long") * 86_400 + F.col("_h") * 3600))
            .join(measured.drop("day"), ["device_id", "hour"], "left").select("device_id", "hour", "forecast", "actual"))


def pm25_day_ahead_forecast(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2024, 3, 22), days: int = 7) -> DataFrame:
    """Hourly PM2.5 of every device for each day of a week, forecast at its midnight, beside what was measured."""
    means = hourly_device_means(spark, tables_dir).where(numbers.is_finite(F.col("mean_s_d0")))
    return day_ahead_forecasts(means.select("device_id", "hour", F.col("mean_s_d0").alias("value")), first, days)
