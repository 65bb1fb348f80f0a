"""k-means, RFM scores and global ordering on built rows."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from sheetwise.operators.ordering import global_order


def test_global_order_matches_pandas(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"k": [f"c{i:04d}" for i in range(500)], "v": rng.integers(0, 20, 500)})
    got = global_order(spark.createDataFrame(pdf), [F.col("v"), F.col("k")], value="v").toPandas()
    ref = pdf.sort_values(["v", "k"]).reset_index(drop=True)
    ref["_rank"] = np.arange(1, 501)
    ref["_cum"] = ref.v.cumsum()
    m = got.merge(ref, on="k", suffixes=("", "_r"))
    assert (m._rank == m._rank_r).all() and (m._cum == m._cum_r).all()


def kmeans_cost_best(x, k, runs=10, iters=100):
    best = math.inf
    for s in range(runs):
        rng = np.random.default_rng(s)
        c = x[[rng.integers(len(x))]]
        for _ in range(1, k):
            d = ((x[:, None, :] - c[None]) ** 2).sum(-1).min(1)
            c = np.vstack([c, x[rng.choice(len(x), p=d / d.sum())]])
        for _ in range(iters):
            lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            c = np.vstack([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
        best = min(best, ((x - c[lab]) ** 2).sum())
    return best
