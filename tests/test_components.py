"""Connected components against union-find, on chains in awkward order and shared values."""

import random

import pytest

from roadlens.operators import components


def union_find(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def chain(order):
    return list(zip(order, order[1:]))


def shuffled(n):
    order = list(range(n))
    random.Random(3).shuffle(order)
    return order


@pytest.mark.parametrize("pairs", [
    chain([1, *range(200, 1, -1)]),
    chain(shuffled(1000)),
    [(0, i) for i in range(1, 3000)] + [(5000, 5001), (7, 7), (9000, 9000)],
], ids=["descending chain", "shuffled chain", "star and loops"])
def test_matches_union_find_in_few_rounds(spark, pairs, monkeypatch):
    rounds = []
    star_round = components._star_round
    monkeypatch.setattr(components, "_star_round", lambda e: rounds.append(1) or star_round(e))
    edges = spark.createDataFrame(pairs, "a long, b long")
    got = {r.node: r.label for r in components.connected_components(edges, "a", "b").collect()}
    assert got == union_find(pairs)
    assert len(rounds) <= 12


def test_shared_value_of_thousands(spark):
    pairs = [(i, "shared") for i in range(4000)] + [(4000, "own"), (10, "own"), (5000, "single")]
    edges = spark.createDataFrame(pairs, "crash long, vin string")
    got = {r.crash: r.label for r in components.bipartite_components(edges, "crash", "vin").collect()}
    assert got == {i: 0 for i in range(4001)} | {5000: 5000}


def test_no_edges(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
