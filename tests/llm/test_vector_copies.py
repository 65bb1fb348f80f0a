"""Near copies among vectors against the full table of cosines."""

import numpy as np

from sheetwise.llm.vector_copies import COSINE, Graph, near_copy_vectors


def made_up(n=900, dims=24, seed=1):
    """Random vectors, some close copies of them, and one dense group."""
    rng = np.random.default_rng(seed)
    own = rng.normal(size=(n, dims))
    pairs = own[:100] + 0.01 * rng.normal(size=(100, dims))
    group = own[7] + 0.05 * rng.normal(size=(120, dims))
    return np.concatenate([own, pairs, group])


def test_graph_finds_all_links():
    x = made_up()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    q, v = Graph.build(x).close(x, COSINE)
    found = np.zeros((len(x), len(x)), bool)
    found[q, v] = True
    true = x @ x.T >= COSINE
    assert not (found & ~true).any()
    assert (found & true).sum() >= 0.999 * true.sum()


def test_groups_and_counts(spark, monkeypatch):
    from sheetwise.llm import vector_copies

    monkeypatch.setattr(vector_copies, "SHARD_ROWS", 300)  # several shards for each label
    x = np.float32(made_up())
    label = np.arange(len(x)) % 2
    x[11], label[11] = x[13], label[13]  # equal vectors
    rows = [(int(i), v.tolist(), int(y)) for i, (v, y) in enumerate(zip(x, label))]
    got = {r.vec_id: r for r in near_copy_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (u @ u.T >= COSINE) & (label[:, None] == label)
    low = np.arange(len(x))
    for _ in range(20):
        low = np.array([low[row].min() for row in linked])
    assert [got[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == low.tolist()
    assert all(got[i].kept == (low[i] == i) for i in range(len(x)))


def test_odd_vectors(spark):
    one = [1.0, 2.0, 3.0]
    rows = [
        (1, one, 1), (2, one, 1), (2, one, 1), (3, one, 2), (4, one, None), (5, None, 1), (6, [], 1), (7, [0.0, 0.0, 0.0], 1),
        (8, [1.0, None, 3.0], 1), (9, [1.0, float("nan"), 3.0], 1), (10, [float("inf"), 2.0, 3.0], 1), (11, [1.0, 2.0], 1), (12, [2.0, 4.0, 6.0], 1), (None, one, 1),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in near_copy_vectors(table).collect())
    alone = [(i, 0, i) for i in (3, 4, 5, 6, 7, 8, 9, 10, 11)]
    assert got == [(0, 0, 0), (1, 3, 1), (2, 3, 1), (2, 3, 1), *alone, (12, 3, 1)]
    assert near_copy_vectors(table.limit(0)).count() == 0
