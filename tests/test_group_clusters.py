"""Clusters within each file against many differently seeded fits."""

import numpy as np

from sheetwise.operators import group_clusters
from sheetwise.operators.group_clusters import _settle, _spread, k_means


def cost(points, labels):
    return sum(((points[labels == i] - points[labels == i].mean(axis=0)) ** 2).sum() for i in set(labels.tolist()))


def test_close_to_the_best_of_many_fits():
    pick = np.random.default_rng(1)
    for n in (3, 5, 9, 40, 400, 20_000):
        points = pick.normal(size=(n, 4)) + 4 * pick.integers(0, 4, (n, 1))
        best = min(_settle(points, _spread(points, 3, 10, np.random.default_rng(s)))[0] for s in range(10 if n < 1000 else 1))
        assert cost(points, k_means(points, 3)) <= 1.05 * best + 1e-9


def test_large_groups_are_spread_over_tasks(spark, monkeypatch):
    pick = np.random.default_rng(4)
    points = pick.normal(size=(6000, 2)) + 9 * pick.integers(0, 2, (6000, 1))
    points[:3] = 500  # few rows, far away: a cluster of their own
    rows = [(1 + i % 2, *p) for i, p in enumerate(points.tolist())] + [(3, 1.0, None), (3, 5.0, None), (4, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g long, a double, b double")
    clusters = lambda: [tuple(r) for r in group_clusters.cluster_groups(df, "g", ["a", "b"], ["ma", "mb"]).orderBy("g", "cluster_id").collect()]
    whole = clusters()
    monkeypatch.setattr(group_clusters, "LARGE", 1000)
    monkeypatch.setattr(group_clusters, "STAND_INS", 500)
    spread = clusters()
    assert [r[:2] for r in spread] == [r[:2] for r in whole] and np.allclose([r[2:] for r in spread], [r[2:] for r in whole], rtol=0.02)
