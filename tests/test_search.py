"""Search results equal those of reading every document for every request."""

import json
import math
import unicodedata

from tidemark.operators import search
from tests.test_nearby import km


def words(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" or c == "_" else " " for c in text)
    return kept.lower().split()


def plain(documents, requests):
    """``documents``: (index, id, doc, lat, lon) with ``doc`` parsed, None if it is no object."""
    texts = {d[:2]: (words(" ".join(v for k, v in d[2].items() if isinstance(v, str) and k not in ("location", "date", "datetime"))), d[3], d[4]) for d in documents if isinstance(d[2], dict)}
    mean = sum(len(w) for w, _, _ in texts.values()) / len(texts)
    holding = {}
    for own, _, _ in texts.values():
        for w in set(own):
            holding[w] = holding.get(w, 0) + 1
    out = []
    for r in requests:
        asked, placed = set(words(r.query_text or "")), None not in (r.lat, r.lon, r.radius_km)
        hits = []
        for (index, doc_id), (own, lat, lon) in texts.items():
            if not (index == r.index_pattern or r.index_pattern.endswith("*") and index.startswith(r.index_pattern[:-1])):
                continue
            distance = km(lat, lon, r.lat, r.lon) if placed and lat is not None else None
            if not (asked or placed) or asked and not asked & set(own) or placed and (distance is None or distance > r.radius_km):
                continue
            score = sum(math.log(1 + (len(texts) - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * own.count(w) / (own.count(w) + 0.3 + 0.9 * len(own) / mean)
                        for w in asked if w in own) if asked else None
            hits.append((-round(score, 6) if asked else round(distance, 6), index, doc_id, score, distance))
        out += [(r.request_id, i + 1, h[1], h[2], h[3], h[4], len(hits)) for i, h in enumerate(sorted(hits, key=lambda h: h[:3])[:r.max_hits])]
    return out


def compare(found, expected):
    found = sorted(map(tuple, found))
    assert len(found) == len(expected)
    for a, b in zip(found, sorted(expected, key=lambda r: r[:2])):
        assert a[:4] + a[6:] == b[:4] + b[6:]
        assert all(x is y is None or math.isclose(x, y, abs_tol=1e-6) for x, y in zip(a[4:6], b[4:6]))


def test_small_index(spark, tmp_path):
    """Documents and requests are made up for the test."""
    docs = [("i", "a", '{"site":"Süd-Tor  süd","n":5,"location":"1,1"}', 10.0, 179.95), ("i", "b", '{"site":"tor 站點","date":"tor"}', 10.0, -179.95), ("j", "c", '{"x":"tor","y":"tor_2"}', None, None),
            ("j", "d", "[1]", 10.0, 180.0), ("j", "e", "broken", 10.0, 180.0), ("j", "f", "{}", 89.99, 3.0), ("j", "g", '{"z":{"deep":"tor"},"x":null}', 10.0, 180.0), ("k", "h", '{"x":"TOR"}', 10.0, 180.0)]
    typed = spark.createDataFrame(docs, "index_name string, doc_id string, doc string, lat double, lon double")
    search.build_index(typed, str(tmp_path / "index"))
    asked = [("*", "tor", None, None, None, 9), ("j*", "TOR, tor!", None, None, None, 9), ("i", "tor 站點 süd", 10.0, 180.0, 8.0, 9), ("*", " -- ", 10.0, 180.0, 8.0, 3), ("*", None, 90.0, 0.0, 5.0, 9),
             ("*", "?", None, None, None, 9), ("*", None, None, 1.0, 1.0, 9), ("j", "nowhere", None, None, None, 9), ("*", None, 0.0, 0.0, 30000.0, 99)]
    requests = spark.createDataFrame([(i, *r) for i, r in enumerate(asked)], "request_id long, index_pattern string, query_text string, lat double, lon double, radius_km double, max_hits int")

    def parsed(text):
        try:
            return json.loads(text)
        except ValueError:
            return None

    expected = plain([(i, d, parsed(t), lat, lon) for i, d, t, lat, lon in docs], requests.collect())
    assert len({r[0] for r in expected}) == 6
    compare(search.search(spark, str(tmp_path / "index"), requests).collect(), expected)
