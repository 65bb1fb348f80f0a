"""Grid DBSCAN against a brute-force DBSCAN on built points."""

import numpy as np

from sheetwise.operators import density
from sheetwise.operators.density import dbscan


def brute(x, eps, min_samples):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None]) ** 2).sum(-1))
    nb = d <= eps
    core = nb.sum(1) >= min_samples
    lab = -np.ones(n, dtype=int)
    c = 0
    for i in range(n):
        if not core[i] or lab[i] >= 0:
            continue
        stack = [i]
        lab[i] = c
        while stack:
            j = stack.pop()
            for k in np.flatnonzero(nb[j] & core):
                if lab[k] < 0:
                    lab[k] = c
                    stack.append(k)
        c += 1
    return core, lab, nb


def test_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(0, 0.3, (80, 3)), rng.normal(3, 0.3, (60, 3)), rng.uniform(-4, 7, (25, 3)), np.full((5, 3), 1.5)])
    eps, ms = 0.6, 4
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "id long, a double, b double, c double")
    got = dbscan(df, "id", ["a", "b", "c"], eps, ms).toPandas().sort_values("id")
    core, lab, nb = brute(x, eps, ms)
    assert (got.is_core.to_numpy() == core).all()
    gl = got.cluster.to_numpy()
    # Core points: the same partition into clusters.
    pairs = {(a, b) for a, b in zip(gl[core], lab[core])}
    assert len({a for a, _ in pairs}) == len(pairs) == len({b for _, b in pairs})
    # Non-core points: noise exactly when no core point is within eps.
    reachable = (nb[:, core].sum(1) > 0) & ~core
    assert ((gl[~core] == -1) == ~reachable[~core]).all()
    # A border point joins the cluster of one of its core neighbours.
    for i in np.flatnonzero(reachable):
        assert gl[i] in set(gl[np.flatnonzero(nb[i] & core)])


def test_crowded_cells_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(density, "PART_POINTS", 16)
    rng = np.random.default_rng(5)
    # Two crowds, a chain of single points between them, and a crowd's far-off companions.
    chain = np.column_stack([np.arange(0.0, 6.0, 0.45), np.zeros(14)])
    x = np.vstack([rng.normal(0, 0.1, (300, 2)), rng.normal(6, 0.1, (200, 2)), chain, rng.uniform(-3, 9, (40, 2))])
    df = spark.createDataFrame([(f"p{i:03d}", *map(float, v)) for i, v in enumerate(x)], "id string, a double, b double")
    got = dbscan(df, "id", ["a", "b"], 0.5, 3).toPandas().sort_values("id")
    core, lab, nb = brute(x, 0.5, 3)
    assert (got.is_core.to_numpy() == core).all()
    pairs = {(a, b) for a, b in zip(got.cluster.to_numpy()[core], lab[core])}
    assert len({a for a, _ in pairs}) == len(pairs) == len({b for _, b in pairs})
    assert ((got.cluster.to_numpy() == -1) == ~(nb[:, core].any(axis=1))).all()
