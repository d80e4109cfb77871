"""Maps and neighbour medians equal a comparison of everything with everything."""

import math
import statistics

from tests.compare import spark_rows
from tidemark.operators import nearby
from tidemark.plans import air_queries


def km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


#: Places at the date line, the poles, the equator and in one another's reach, made up for the test.
PLACES = [("a", 0.02, 179.97), ("b", 0.1, -179.95), ("c", 0.0, 180.0), ("d", 0.0, -180.0), ("e", 89.95, 10.0), ("f", 89.99, -170.0), ("g", 90.0, 0.0), ("h", -89.9, 77.0),
          ("i", 23.5, 120.5), ("j", 23.55, 120.55), ("k", 23.7, 120.6), ("l", 23.5, 120.5), ("m", 60.0, 179.9), ("n", 60.0, -179.8)]


def check_map(stations, found):
    cells = {}
    for hour, lat, lon, value in stations:
        for y in range(max(-900, math.floor(lat * 10) - 3), min(900, math.floor(lat * 10) + 4)):
            reach = 1800 if abs(lat) > 85 else 6
            for x in ((x + 1800) % 3600 - 1800 for x in range(math.floor(lon * 10) - reach, math.floor(lon * 10) + reach)):
                d = km(lat, lon, (y + 0.5) / 10, (x + 0.5) / 10)
                if d <= 20:
                    cells.setdefault((hour, y / 10, x / 10), []).append((max(d, 0.1), value))
    assert {(r[0], r[1], r[2]) for r in found} == set(cells) and len(found) == len(cells)
    for hour, lat, lon, n, value in found:
        own = cells[hour, lat, lon]
        assert n == len(own) and min(v for _, v in own) <= value <= max(v for _, v in own)
        assert math.isclose(value, sum(v / d**2 for d, v in own) / sum(1 / d**2 for d, _ in own), rel_tol=1e-6)


def check_medians(stations, found):
    expected = {}
    for device, hour, lat, lon, value in stations:
        near = [v for other, h, a, b, v in stations if h == hour and other != device and km(lat, lon, a, b) <= 25]
        if near:
            expected.setdefault(device, []).append(value - statistics.median(near))
    assert {r[0] for r in found} == set(expected)
    for device, n, mean, size in found:
        assert n == len(expected[device])
        assert math.isclose(mean, statistics.fmean(expected[device]), abs_tol=1e-9) and math.isclose(size, statistics.fmean(map(abs, expected[device])), abs_tol=1e-9)


def test_places_all_over_the_globe(spark):
    rows = [(d, h, lat, lon, float(i * (h + 1))) for h in (0, 1) for i, (d, lat, lon) in enumerate(PLACES)]
    stations = spark.createDataFrame(rows, "device_id string, hour int, lat double, lon double, value double")
    check_map([r[1:] for r in rows], [tuple(r) for r in nearby.interpolate(stations).collect()])
    medians = {(r.device_id, r.hour): r.median for r in nearby.neighbour_medians(stations).collect()}
    for device, hour, lat, lon, _ in rows:
        near = [v for other, h, a, b, v in rows if h == hour and other != device and km(lat, lon, a, b) <= 25]
        assert medians.get((device, hour)) == (statistics.median(near) if near else None)


def test_queries_over_all_readings(spark, sf0001):
    stations = [tuple(r) for r in air_queries.pm25_stations(spark, sf0001).select("device_id", "hour", "lat", "lon", "value").collect()]
    assert len(stations) > 100
    check_map([s[1:] for s in stations], [tuple(r) for r in air_queries.pm25_hourly_map(spark, sf0001).collect()])
    check_medians(stations, [tuple(r) for r in air_queries.sensor_neighbour_check(spark, sf0001).collect()])
    assert list(spark_rows(air_queries.pm25_hourly_map(spark, sf0001).limit(1)).columns) == ["hour", "cell_lat", "cell_lon", "n_stations", "pm25"]
