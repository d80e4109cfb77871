"""Components equal those of a plain union-find on chains, stars and random graphs."""

import random

import pytest

from tidemark.operators.components import connected_components


def union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(40)],
    [(7, i) for i in range(30)] + [(100, 101), (101, 99)],
    [(5, 5), (None, 3), (2, 1)],
    [(a, b) for a, b in zip(random.Random(1).choices(range(80), k=60), random.Random(2).choices(range(80), k=60))],
], ids=["chain", "stars", "odd", "random"])
def test_components(spark, links):
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == union_find(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []
