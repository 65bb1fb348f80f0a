"""Exact DBSCAN on a few numeric features, on a grid of cells.

Cells have side eps / sqrt(d), so points sharing a cell are always neighbours:

1. a cell holding at least ``min_samples`` points makes all of them core points;
   other points, at most a few per cell, count their neighbours in the cells within reach;
2. two cells with core points are linked when some pair of their core points is within
   eps. The outermost points of both cells settle most pairs. The others are compared
   point by point only where they could still join two clusters;
3. clusters are the connected components of that cell graph;
4. a non-core point joins the smallest-labelled cluster among its core neighbours, or is
   noise (-1).

Points are compared where the points of a cell are: the few that ask travel, and a crowded
cell is cut into parts of bounded size, which may lie in different tasks.

Clusters are numbered 0.. by size, largest first.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.operators.components import connected_components
from sheetwise.session import cut_lineage

# Points of a cell compared in one place; cells and clusters with more are crowded.
PART_POINTS = 8192


def _attach(rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Inner join with a ``table`` of one row per ``on``, where ``_n`` tells how many rows hold
    it. Crowded values, of which there can be few, don't gather their rows in one task."""
    crowded = F.broadcast(table.where(F.col("_n") > PART_POINTS))
    return rows.join(crowded, on).unionByName(rows.join(crowded.select(on), on, "left_anti").join(table, on))


def _meet(asking: DataFrame, points: DataFrame, key: str, features: Sequence[str], eps2: float, least: bool) -> DataFrame:
    """What ``asking`` (``_ask``, features) finds within eps in the cell ``_cell`` it looks into:
    ``_ask`` and ``_r``, the number of ``points`` there or, with ``least``, their least ``_x``.
    One row per part of a cell that holds any. ``_n`` is the cell's number of points."""
    feats, parts = list(features), F.ceil(F.col("_n") / PART_POINTS).cast("long")
    kind = asking.schema["_ask"].dataType.simpleString()
    part = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    asks = asking.select("_ask", *feats, "_cell", part.alias("_part")).select(
        F.xxhash64("_cell", "_part").alias("_box"), F.lit(1).alias("_side"), "_ask", *feats, F.lit(0).cast("long").alias("_x")
    )
    there = points.select(
        F.xxhash64("_cell", F.pmod(F.xxhash64(key), parts)).alias("_box"), F.lit(0).alias("_side"), F.lit(None).cast(kind).alias("_ask"), *feats, "_x"
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        box, held = None, []
        for batch in batches:
            for at, rows in batch.groupby("_box", sort=False):
                if at != box:
                    box, held = at, []
                here = rows[rows["_side"] == 0]
                if len(here):
                    held.append((here[feats].to_numpy(float), here["_x"].to_numpy(np.int64)))
                asks = rows[rows["_side"] == 1]
                if not len(asks) or not held:
                    continue
                held = [tuple(map(np.concatenate, zip(*held)))]
                (b, x), a = held[0], asks[feats].to_numpy(float)
                for i in range(0, len(a), 256):
                    near = sum((a[i : i + 256, None, f] - b[None, :, f]) ** 2 for f in range(len(feats))) <= eps2
                    some = near.any(axis=1)
                    found = np.where(near[some], x, np.iinfo(np.int64).max).min(axis=1) if least else near[some].sum(axis=1)
                    yield pd.DataFrame({"_ask": asks["_ask"].iloc[i : i + 256][some], "_r": found})

    n = int(asking.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    both = there.unionByName(asks).repartition(n, "_box").sortWithinPartitions("_box", "_side")
    return both.mapInPandas(compare, f"_ask {kind}, _r long")


def _apart(low: str, high: str, low2: str, high2: str) -> Column:
    """Distance of two ranges."""
    return F.greatest(F.lit(0.0), F.col(low) - F.col(high2), F.col(low2) - F.col(high))


def _cell_links(core: DataFrame, key: str, features: Sequence[str], cell_cols: Sequence[str], around: Column, eps2: float) -> DataFrame:
    """Links (``a``, ``b``) between cells with core points, enough to connect those that belong together."""
    feats = list(features)
    point = F.array(*feats)
    outer = [pick(point, F.col(f)) for f in feats for pick in (F.min_by, F.max_by)]
    cells = cut_lineage(core.groupBy("_cell", *cell_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.array(*outer).alias("_outer"),
        *[F.min(f).alias(f"_low{i}") for i, f in enumerate(feats)], *[F.max(f).alias(f"_high{i}") for i, f in enumerate(feats)],
    ))
    dims = range(len(feats))
    other = cells.select(*[F.col(c).alias(f"{c}_b") for c in cells.columns])
    pairs = cells.withColumn("_o", F.explode(around)).select("*", *[(F.col(c) + F.col("_o")[i]).alias(f"{c}_b") for i, c in enumerate(cell_cols)])
    pairs = pairs.join(other, [f"{c}_b" for c in cell_cols]).where("_cell < _cell_b")
    pairs = pairs.where(sum(_apart(f"_low{i}", f"_high{i}", f"_low{i}_b", f"_high{i}_b") ** 2 for i in dims) <= eps2 * (1 + 1e-9))
    close = lambda p, q: sum(((p[i] - q[i]) * (p[i] - q[i]) for i in dims), F.lit(0.0)) <= eps2
    linked = F.exists("_outer", lambda p: F.exists("_outer_b", lambda q: close(p, q)))
    pairs = cut_lineage(pairs.select("_cell", "_cell_b", "_n", "_n_b", *[f"_{end}{i}{s}" for end in ("low", "high") for i in dims for s in ("", "_b")], linked.alias("_linked")))
    links = pairs.where("_linked").select(F.col("_cell").alias("a"), F.col("_cell_b").alias("b"))
    if pairs.where("not _linked").isEmpty():
        return links
    known = connected_components(links, "a", "b")
    label = lambda c: known.select(F.col("id").alias(c), F.col("component").alias(f"{c}_in"))
    left = pairs.where("not _linked").join(label("_cell"), "_cell", "left").join(label("_cell_b"), "_cell_b", "left")
    left = left.where(F.coalesce("_cell_in", "_cell") != F.coalesce("_cell_b_in", "_cell_b"))
    # The points of the smaller cell look into the larger one, if they lie near enough to it.
    turn = F.col("_n") <= F.col("_n_b")
    pick = lambda c, first: F.when(turn if first else ~turn, F.col(c)).otherwise(F.col(f"{c}_b"))
    asks = left.select(
        pick("_cell", True).alias("_from"), pick("_n", True).alias("_n"), pick("_cell", False).alias("_into"), pick("_n", False).alias("_size"),
        *[pick(f"_{end}{i}", False).alias(f"_{end}{i}") for end in ("low", "high") for i in dims],
    )
    asks = cut_lineage(asks)
    if asks.isEmpty():
        return links
    froms = asks.groupBy(F.col("_from").alias("_cell")).agg(
        F.first("_n").alias("_n"), F.collect_list(F.struct("_into", "_size", *[f"_{end}{i}" for end in ("low", "high") for i in dims])).alias("_looks")
    )
    looks = _attach(core.select("_cell", *feats), froms, "_cell").select(F.col("_cell").alias("_ask"), *feats, F.explode("_looks").alias("_l"))
    gap = sum(F.greatest(F.lit(0.0), F.col(f"_l._low{i}") - F.col(f), F.col(f) - F.col(f"_l._high{i}")) ** 2 for i, f in enumerate(feats))
    looks = looks.where(gap <= eps2 * (1 + 1e-9)).select("_ask", *feats, F.col("_l._into").alias("_cell"), F.col("_l._size").alias("_n"))
    intos = asks.groupBy(F.col("_into").alias("_cell")).agg(F.first("_size").alias("_n"))
    there = _attach(core.select(key, "_cell", *feats), intos, "_cell").withColumn("_x", F.col("_cell"))
    found = _meet(looks, there, key, feats, eps2, least=True).select(F.col("_ask").alias("a"), F.col("_r").alias("b")).distinct()
    return links.unionByName(found)


def dbscan(points: DataFrame, key: str, features: Sequence[str], eps: float, min_samples: int) -> DataFrame:
    """Cluster label (``cluster``, -1 = noise) and ``is_core`` for every point."""
    feats, d = list(features), len(features)
    side, reach, eps2 = eps / math.sqrt(d), math.ceil(math.sqrt(d)), eps * eps
    cell_cols = [f"_c{i}" for i in range(d)]
    pts = points.select(key, *[F.col(f).cast("double").alias(f) for f in feats], *[F.floor(F.col(f) / side).cast("long").alias(c) for f, c in zip(feats, cell_cols)])
    pts = cut_lineage(pts.withColumn("_cell", F.xxhash64(*cell_cols)))
    around = F.array(*[F.array(*[F.lit(x) for x in o]) for o in itertools.product(range(-reach, reach + 1), repeat=d)])
    cells = cut_lineage(pts.groupBy("_cell").agg(F.count(F.lit(1)).alias("_n")))

    def near(asking: DataFrame, there: DataFrame, sizes: DataFrame, least: bool) -> DataFrame:
        """``_meet`` of points with all cells around their own; ``there`` has ``_x``."""
        looks = asking.select(F.col(key).alias("_ask"), *feats, *cell_cols, F.explode(around).alias("_o"))
        looks = looks.select("_ask", *feats, F.xxhash64(*[F.col(c) + F.col("_o")[i] for i, c in enumerate(cell_cols)]).alias("_cell")).join(sizes, "_cell")
        asked = sizes.join(looks.select("_cell").distinct(), "_cell", "left_semi")
        return _meet(looks, _attach(there, asked, "_cell"), key, feats, eps2, least)

    # Step 1: points of sparse cells count their neighbours, themselves included.
    sized = _attach(pts, cells, "_cell")
    sparse = cut_lineage(sized.where(F.col("_n") < min_samples).drop("_n"))
    counted = near(sparse, pts.withColumn("_x", F.lit(0).cast("long")), cells, least=False).groupBy("_ask").agg(F.sum("_r").alias("_r"))
    sparse_core = cut_lineage(counted.where(F.col("_r") >= min_samples).select(F.col("_ask").alias(key)))
    core = sized.where(F.col("_n") >= min_samples).drop("_n").unionByName(sparse.join(sparse_core, key, "left_semi"))
    core = cut_lineage(core)

    # Steps 2 and 3: clusters of cells; a cell without links is one by itself.
    parts = connected_components(_cell_links(core, key, feats, cell_cols, around, eps2), "a", "b").withColumnRenamed("id", "_cell")
    labels = core.groupBy("_cell").agg(F.count(F.lit(1)).alias("_n")).join(parts, "_cell", "left")
    labels = cut_lineage(labels.select("_cell", "_n", F.coalesce("component", "_cell").alias("_lab")))
    labelled = _attach(core, labels, "_cell").drop("_n")

    # Step 4: border points take the smallest label among core points within eps.
    others = sparse.join(sparse_core, key, "left_anti")
    border = near(others, labelled.withColumnRenamed("_lab", "_x"), labels.select("_cell", "_n"), least=True)
    border = border.groupBy(F.col("_ask").alias(key)).agg(F.min("_r").alias("_lab"))
    assigned = cut_lineage(labelled.select(key, "_lab", F.lit(True).alias("is_core")).unionByName(border.select(key, "_lab", F.lit(False).alias("is_core"))))
    sizes = assigned.groupBy("_lab").agg(F.count(F.lit(1)).alias("_n"))
    # One row per cluster: numbering by size spans the cluster table only.
    numbered = sizes.withColumn("cluster", (F.row_number().over(Window.orderBy(F.col("_n").desc(), F.col("_lab"))) - 1).cast("int"))
    noise = others.join(border, key, "left_anti").select(key, F.lit(-1).alias("cluster"), F.lit(False).alias("is_core"))
    return _attach(assigned, numbered, "_lab").select(key, "cluster", "is_core").unionByName(noise)
