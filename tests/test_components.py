"""Connected components against a plain union of sets."""

import random

from sheetwise.operators.components import connected_components


def test_components(spark):
    pick = random.Random(1)
    chain = [(i, i + 1) for i in range(1000, 1300)]  # long, and given from its middle outwards
    pick.shuffle(chain)
    edges = [(pick.randint(0, 300), pick.randint(0, 300)) for _ in range(170)] + chain + [(7, None), (None, 8), (9, 9)]
    part = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            both = part.get(a, {a}) | part.get(b, {b})
            part.update({x: both for x in both})
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: min(p) for x, p in part.items()}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
