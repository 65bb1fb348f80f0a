"""Exact quantiles: the counted-values path and the bracketing path agree with numpy."""

import numpy as np

from sheetwise.operators import stats


def test_global_quantiles_both_paths(spark, monkeypatch):
    rng = np.random.default_rng(8)
    v = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), [np.nan] * 3])
    df = spark.createDataFrame([(float(x),) for x in v], "x double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.9, 1.0]
    want = np.percentile(v[~np.isnan(v)], [p * 100 for p in probs])
    assert np.allclose(stats.global_quantiles(df, "x", probs), want)
    monkeypatch.setattr(stats, "DISTINCT_LIMIT", 50)
    monkeypatch.setattr(stats, "APPROX_ACCURACY", 100)
    assert np.allclose(stats.global_quantiles(df, "x", probs), want)


def test_grouped_quantiles(spark):
    rows = [("a", 1), ("a", 2), ("a", 2), ("a", 10), ("b", 5), ("b", None)]
    df = spark.createDataFrame(rows, "g string, x long")
    got = {r["g"]: (r["q1"], r["m"]) for r in stats.exact_quantiles(df, "x", [0.25, 0.5], ["q1", "m"], by=["g"]).collect()}
    assert got == {"a": (np.percentile([1, 2, 2, 10], 25), 2.0), "b": (5.0, 5.0)}


def test_grouped_quantiles_with_hot_groups(spark, monkeypatch):
    rng = np.random.default_rng(10)
    rows = [("hot", float(x)) for x in rng.normal(size=400)] + [("cold", float(x)) for x in (1, 1, 2)] + [(None, float(x)) for x in rng.normal(size=50)]
    df = spark.createDataFrame(rows, "g string, x double")
    monkeypatch.setattr(stats, "DISTINCT_LIMIT", 20)
    monkeypatch.setattr(stats, "APPROX_ACCURACY", 100)
    got = {r["g"]: (r["a"], r["b"]) for r in stats.exact_quantiles(df, "x", [0.1, 0.5], ["a", "b"], by=["g"]).collect()}
    for g in ("hot", "cold", None):
        v = [x for k, x in rows if k == g]
        assert np.allclose(got[g], np.percentile(v, [10, 50]))
