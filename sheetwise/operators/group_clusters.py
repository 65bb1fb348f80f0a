"""K-means within every group of a table at once: thousands of small fits in one job."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.operators.stats import exact_quantiles, to_long
from sheetwise.session import cut_lineage

STARTS, ROUNDS = 24, 100
# Rows up to which all starts run side by side.
TOGETHER = 1 << 14
# Rows up to which a group is clustered in one task, and rows that stand for a larger one at first.
LARGE, STAND_INS = 1 << 17, 1 << 14
# Passes over larger groups; they end earlier once the distances fall by less than this share.
PASSES, GAIN = 12, 1e-3


def _spread(points: np.ndarray, k: int, starts: int, pick: np.random.Generator, weight: np.ndarray | float = 1.0) -> np.ndarray:
    """First centres of each start: a random point, then points picked by their squared
    distance from the centres before."""
    centres = np.empty((starts, k, points.shape[1]))
    far = np.full((starts, len(points)), np.inf)
    at = pick.integers(0, len(points), starts)
    for i in range(k):
        centres[:, i] = points[at]
        far = np.minimum(far, ((points[None] - centres[:, i, None]) ** 2).sum(axis=2))
        total = (far * weight).cumsum(axis=1)
        at = np.minimum((total < pick.random((starts, 1)) * total[:, -1:]).sum(axis=1), len(points) - 1)
    return centres


def _settle(points: np.ndarray, centres: np.ndarray, weight: np.ndarray | float = 1.0) -> tuple[float, np.ndarray]:
    """Lloyd's rounds from several starts; squared distance and labels of the best."""
    starts, k, _ = centres.shape
    labels = None
    for _ in range(ROUNDS):
        # Squared distances less the points' own squares, which are the same for all centres.
        distance = (centres**2).sum(axis=2)[:, :, None] - 2 * centres @ points.T
        now = distance.argmin(axis=1)
        if labels is not None and (now == labels).all():
            break
        labels = now
        for i in range(k):
            own = (labels == i) * weight
            size = own.sum(axis=1)
            centres[:, i] = np.where(size[:, None] > 0, own @ points / np.where(size > 0, size, 1)[:, None], centres[:, i])
    cost = (distance.min(axis=1) * weight).sum(axis=1) + ((points**2).sum(axis=1) * weight).sum()
    best = int(cost.argmin())
    return float(cost[best]), labels[best]


def k_means(points: np.ndarray, k: int, seed: int = 0, weight: np.ndarray | float = 1.0) -> np.ndarray:
    """Cluster of each point: the best of ``STARTS`` seeded fits."""
    pick = np.random.default_rng(seed)
    together = STARTS if len(points) <= TOGETHER else 1
    fits = [_settle(points, _spread(points, k, together, pick, weight), weight) for _ in range(STARTS // together)]
    return min(fits, key=lambda fit: fit[0])[1]


def _clusters(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes and mean filled values of a group's clusters, the largest first."""
    known = np.where(np.isnan(values).all(axis=0), 0.0, values)
    filled = np.where(np.isnan(known), np.nanmedian(known, axis=0), known)
    spread = filled.std(axis=0)
    scaled = np.where(spread > 0, (filled - filled.mean(axis=0)) / np.where(spread > 0, spread, 1), 0.0)
    k = min(2 if len(values) <= 3 else 3, len(np.unique(scaled, axis=0)))
    labels = k_means(scaled, k) if k > 1 else np.zeros(len(values), int)
    sizes = np.bincount(labels, minlength=k)
    order = [i for i in np.argsort(-sizes, kind="stable") if sizes[i]]
    return sizes[order], np.array([filled[labels == i].mean(axis=0) for i in order])


def _whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows of one ``key`` at a time from batches sorted by it."""
    held = []
    for batch in batches:
        for _, rows in batch.groupby(key, sort=False, dropna=False):
            if held and not held[-1][key].iloc[-1:].reset_index(drop=True).equals(rows[key].iloc[:1].reset_index(drop=True)):
                yield pd.concat(held, ignore_index=True)
                held = []
            held.append(rows)
    if held:
        yield pd.concat(held, ignore_index=True)


def _large_clusters(rows: DataFrame, key: str, x: Sequence[str]) -> list[tuple]:
    """Key, cluster number, size, percentage and means for groups too large for one task.

    Rows drawn with a chance that grows with their distance from the mean, and weighing
    accordingly, give the first centres; passes over all rows then settle them.
    """
    medians = exact_quantiles(to_long(rows, x, [key]), "v", [0.5], ["m"], by=[key, "column"])
    medians = medians.groupBy(key).agg(*[F.max(F.when(F.col("column") == c, F.col("m"))).alias(f"m{c}") for c in x])
    filled = rows.join(F.broadcast(medians), key, "left").select(key, *[F.coalesce(c, f"m{c}", F.lit(0.0)).alias(c) for c in x])
    shape = filled.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"a{c}") for c in x],
        *[F.when(F.min(c) < F.max(c), F.stddev_pop(c)).otherwise(F.lit(0.0)).alias(f"s{c}") for c in x],
    ).collect()
    sizes = F.broadcast(rows.sparkSession.createDataFrame(shape, f"{key} {rows.schema[key].dataType.simpleString()}, n long, {', '.join(f'{p}{c} double' for p in 'as' for c in x)}"))
    scaled = cut_lineage(filled.join(sizes, key).select(key, "n", *[F.when(F.col(f"s{c}") > 0, (F.col(c) - F.col(f"a{c}")) / F.col(f"s{c}")).otherwise(F.lit(0.0)).alias(c) for c in x]))
    chance = F.least(F.lit(1.0), STAND_INS / F.col("n") * (0.5 + 0.5 * sum(F.col(c) * F.col(c) for c in x) / len(x)))
    drawn = scaled.withColumn("p", chance).where(F.rand(0) < F.col("p"))

    def begin(group: pd.DataFrame) -> pd.DataFrame:
        points, weight = group[x].to_numpy(float), 1 / group["p"].to_numpy(float)
        k = min(3, len(np.unique(points, axis=0)))
        labels = k_means(points, k, weight=weight) if k > 1 else np.zeros(len(points), int)
        centres = [np.average(points[labels == i], axis=0, weights=weight[labels == i]) for i in np.unique(labels)]
        return pd.DataFrame(centres, columns=x).assign(**{key: group[key].iloc[0]})[[key, *x]]

    sums = ", ".join(f"{c} double" for c in x)
    kind = f"{key} {rows.schema[key].dataType.simpleString()}"
    centres: dict = {}
    for row in drawn.groupBy(key).applyInPandas(begin, f"{kind}, {sums}").collect():
        centres.setdefault(row[0], []).append(row[1:])
    before = np.inf
    for _ in range(PASSES):
        def assign(batches: Iterator[pd.DataFrame], centres: dict = centres) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for group, part in batch.groupby(key):
                    points, at = part[x].to_numpy(float), np.array(centres[group], float)
                    far = ((points[:, None] - at[None]) ** 2).sum(axis=2)
                    labels = far.argmin(axis=1)
                    own = labels == np.arange(len(at))[:, None]
                    yield pd.DataFrame(own @ points, columns=x).assign(**{key: group}, i=range(len(at)), size=own.sum(axis=1), cost=own @ far.min(axis=1))[[key, "i", "size", "cost", *x]]

        found = scaled.mapInPandas(assign, f"{kind}, i int, size long, cost double, {sums}").groupBy(key, "i").agg(*[F.sum(c).alias(c) for c in ("size", "cost", *x)])
        found = [r for r in found.orderBy(key, "i").collect() if r["size"]]
        centres = {}
        for r in found:
            centres.setdefault(r[key], []).append([r[c] / r["size"] for c in x])
        cost = sum(r["cost"] for r in found)
        if cost >= before * (1 - GAIN):
            break
        before = cost
    out, of = [], {r[key]: r for r in shape}
    for group in centres:
        mine = sorted((r for r in found if r[key] == group), key=lambda r: -r["size"])
        g = of[group]
        out += [(group, i + 1, r["size"], 100.0 * r["size"] / g["n"], *[g[f"a{c}"] + g[f"s{c}"] * r[c] / r["size"] for c in x]) for i, r in enumerate(mine)]
    return out


def cluster_groups(df: DataFrame, key: str, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Up to three clusters of the rows of each ``key`` by ``columns``: ``cluster_id`` by size,
    ``size``, ``pct`` of the group's rows and the columns' means under ``names``.

    Nulls take the group's median and columns are scaled within the group, so groups don't
    influence each other. Groups of one row are left out. Tasks go through their groups one
    after another; groups of more than ``LARGE`` rows are spread over all tasks.
    """
    spark, x = df.sparkSession, [f"x{i}" for i in range(len(columns))]
    rows = df.select(key, *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)])
    kind = f"{key} {df.schema[key].dataType.simpleString()}"
    schema = f"{kind}, cluster_id int, size long, pct double, {', '.join(f'{n} double' for n in names)}"
    large = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE).select(key).collect()
    many = F.broadcast(spark.createDataFrame(large, kind))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for group in _whole_groups(batches, key):
            if len(group) < 2:
                continue
            points = group[x].to_numpy(float)
            # One order for equal input, however Spark gathered it.
            sizes, means = _clusters(points[np.lexsort(points.T)])
            found += [(group[key].iloc[0], i + 1, n, 100.0 * n / len(points), *m) for i, (n, m) in enumerate(zip(sizes.tolist(), means.tolist()))]
            if len(found) >= 1000:
                yield pd.DataFrame(found, columns=[key, "cluster_id", "size", "pct", *names])
                found = []
        yield pd.DataFrame(found, columns=[key, "cluster_id", "size", "pct", *names])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    others = rows.join(many, key, "left_anti") if large else rows
    out = others.repartition(parts, key).sortWithinPartitions(key).mapInPandas(fit, schema)
    return out.unionByName(spark.createDataFrame(_large_clusters(rows.join(many, key), key, x), schema)) if large else out
