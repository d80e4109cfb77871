"""Grid-bucketed proximity links and connected components against brute force."""

import math
import random

from tidemark.operators.components import connected_components
from tidemark.plans.readings_queries import LINK_KM, proximity_edges


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def points(seed):
    # Made-up device positions: tight clusters, chains just under the link
    # distance, and scattered singles, at mid and high latitude.
    rng = random.Random(seed)
    pts = []
    for c in range(6):
        lat0, lon0 = rng.uniform(-70, 70), rng.uniform(-170, 170)
        for _ in range(rng.randint(1, 8)):
            pts.append((lat0 + rng.uniform(-0.004, 0.004), lon0 + rng.uniform(-0.004, 0.004)))
        step = 0.0044
        for k in range(4):
            pts.append((lat0 + 0.05 + k * step, lon0))
    for k in range(12):  # across the date line
        pts.append((lat0 + 0.003 * k, (180 + rng.uniform(-0.004, 0.004) + 180) % 360 - 180))
    pts += [(89.999, 10.0), (89.999, -170.0), (90.0, 0.0)]
    for _ in range(20):
        pts.append((rng.uniform(23.0, 23.2), rng.uniform(120.0, 120.2)))
    return [(f"d{i:03d}", lat, lon) for i, (lat, lon) in enumerate(pts)]


def brute_groups(pts):
    parent = {p[0]: p[0] for p in pts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            if hav(a[1:], b[1:]) <= LINK_KM:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    return {p[0]: find(p[0]) for p in pts}


def test_components_match_brute_force(spark):
    for seed in (11, 12):
        pts = points(seed)
        df = spark.createDataFrame(pts, "device_id string, lat double, lon double")
        edges = proximity_edges(df)
        near = {tuple(sorted((r.a, r.b))) for r in edges.collect()}
        for a, b in near:
            pa = next(p for p in pts if p[0] == a)
            pb = next(p for p in pts if p[0] == b)
            assert hav(pa[1:], pb[1:]) <= LINK_KM + 1e-9
        labels = {r.node: r.component for r in connected_components(edges).collect()}
        assert {p[0]: labels.get(p[0], p[0]) for p in pts} == brute_groups(pts)


def test_offset_gaps_in_small_blocks(spark, monkeypatch, tmp_path):
    # Made-up queue offsets with gaps inside and across blocks of three offsets.
    from tidemark.plans import readings_queries as rq

    present = [0, 1, 2, 5, 6, 10, 11, 12, 13, 20, 21]
    rows = [(None, b"x", "readings", 0, o, None, 0) for o in present] + [(None, b"x", "readings", 1, 7, None, 0)]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                "timestamp timestamp, timestampType int").write.parquet(str(tmp_path / "queue_records.parquet"))
    monkeypatch.setattr(rq, "OFFSETS_PER_BLOCK", 3)
    got = sorted(tuple(r) for r in rq.queue_offset_gaps(spark, str(tmp_path)).collect())
    assert got == [("readings", 0, 3, 4, 2), ("readings", 0, 7, 9, 3), ("readings", 0, 14, 19, 6)]
