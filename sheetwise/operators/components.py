"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.session import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per node that has an edge: ``id`` and ``component``, its smallest reachable id.

    Every round links the neighbours of each node to the smallest of them, first the
    larger ones and then the smaller ones, until the graph is a set of stars around the
    smallest ids. That takes few rounds even for long chains, needs no state beyond the
    edge table, and never gathers a node's neighbours in one place. Edges with a null end
    and loops are ignored.
    """
    stars = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    seen = None
    while True:
        ends = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(stars.select("lo", "hi"))
        low = ends.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        up = ends.join(low, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        low = up.groupBy("hi").agg(F.min("lo").alias("m"))
        down = up.join(low, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = cut_lineage(down.union(low).distinct())
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == seen or now[0] == 0:
            break
        seen = now
    return stars.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(stars.select("lo", "lo").distinct())
