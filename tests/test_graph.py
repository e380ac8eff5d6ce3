"""Connected components against a plain union-find on small edge lists."""

import random

from staylake.operators.graph import bipartite_components, connected_components


def _least_reachable(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(40)]
    zigzag = [(100, 140), (140, 101), (101, 139), (139, 102), (102, 138)]
    star = [(200, x) for x in range(201, 230)]
    loose = [(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(35)]
    edges = [(a, b) for a, b in chain + zigzag + star + loose if a != b]
    got = connected_components(spark.createDataFrame(edges + [(7, 7), (5, None)], "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == _least_reachable(edges)
    assert len(got) == len({r.node for r in got})


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_bipartite_keeps_lone_nodes(spark):
    rows = [(1, "x"), (2, "x"), (3, "y"), (2, "z"), (4, "z"), (5, None), (2, "x")]
    got = bipartite_components(spark.createDataFrame(rows, "n long, i string"), "n", "i").collect()
    assert {tuple(r) for r in got} == {(1, 1), (2, 1), (4, 1), (3, 3)}
