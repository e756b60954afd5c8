"""Connected components against a plain union-find, and their number of rounds."""

from __future__ import annotations

import random

from creditwh.operators import graph


def components(spark, links):
    rows = graph.connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def union_find(links):
    parent: dict[int, int] = {}

    def root(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a

    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {a: root(a) for a in parent}


def test_random_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    links += [(5, 5), (99, 99), (None, 4), links[0]]
    assert components(spark, links) == union_find(links)


def test_no_links(spark):
    assert components(spark, []) == {}


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    rounds = []
    keep = graph.stored
    monkeypatch.setattr(graph, "stored", lambda df: rounds.append(1) or keep(df))
    nodes = list(range(1000))
    random.Random(1).shuffle(nodes)
    got = components(spark, list(zip(nodes, nodes[1:])))
    assert set(got.values()) == {0} and len(got) == 1000
    assert len(rounds) <= 20
