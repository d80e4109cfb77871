"""Forecasts use only the past and beat repeating the latest value."""

import datetime as dt
from statistics import fmean

from pyspark.sql import functions as F

from tidemark.plans import air_queries


def test_forecasts_equal_plain_sums_and_never_look_ahead(spark):
    start = dt.datetime(2024, 3, 1)
    values = {("a", 0): 10.0, ("a", 5): 20.0, ("a", 30): 12.0, ("a", 50): 18.0, ("b", 49): 7.0, ("b", 73): 9.0, ("c", 100): 1.0}
    hours = spark.createDataFrame([(d, start + dt.timedelta(hours=h), v) for (d, h), v in values.items()], "device_id string, hour timestamp, value double")
    made = lambda df: {(r.device_id, r.hour): (r.forecast, r.actual) for r in air_queries.day_ahead_forecasts(df, dt.date(2024, 3, 2), 3).collect()}
    got = made(hours)
    assert len(got) == 24 * (3 + 1)  # a on three days, b on the last one
    at = lambda d, h: got[d, start + dt.timedelta(hours=h)]
    assert at("a", 24) == (20.0, None) and at("a", 30) == (20.0, 12.0)  # nothing to learn from yet
    # At the second midnight a's only lesson: latest 20, mean 15, then 12 came; so the latest value counts for nothing.
    assert at("a", 48) == (14.0, None) and at("a", 50) == (14.0, 18.0)
    assert at("b", 73) == (7.0, 9.0)
    early = made(hours.where(F.col("hour") < F.lit(start + dt.timedelta(hours=48))))
    assert {k: v[0] for k, v in early.items() if k[1] < start + dt.timedelta(hours=72)} == {k: v[0] for k, v in got.items() if k[1] < start + dt.timedelta(hours=72)}


def test_better_than_repeating_the_latest_value(spark, sf001):
    rows = air_queries.pm25_day_ahead_forecast(spark, sf001).collect()
    assert len({(r.device_id, r.hour) for r in rows}) == len(rows) and all(r.forecast is not None for r in rows)
    hours = {}
    for r in air_queries.hourly_device_means(spark, sf001).collect():
        if r.mean_s_d0 is not None and abs(r.mean_s_d0) < float("inf"):
            hours.setdefault(r.device_id, {})[r.hour] = r.mean_s_d0
    errors, repeated = [], []
    for r in rows:
        midnight = r.hour.replace(hour=0)
        assert r.actual == hours[r.device_id].get(r.hour)
        if r.actual is not None:
            errors.append(abs(r.forecast - r.actual))
            repeated.append(abs(hours[r.device_id][max(h for h in hours[r.device_id] if h < midnight)] - r.actual))
    assert len(errors) > 100 and fmean(errors) < fmean(repeated)
