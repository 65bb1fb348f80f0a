"""Near copies among embeddings, by small-world graphs.

Vectors are compared within their label. Equal vectors count as one, and the different ones
of a label are split into shards of bounded size. Each shard gets a hierarchical navigable
small-world graph: layers of links to near but diverse neighbours, the upper ones with few
vectors, so that a search gets close in a few long steps and then looks around. Every
shard's vectors search every graph of their label. A search keeps a beam of the best vectors seen,
which is widened until a brute-force audit of some searches finds no link missing. A vector
whose beam is full of links stands in a dense group, whose members are all close to the
search: it is compared with its whole shard. Links are confirmed by the exact cosine, and each search passes on counts and a spanning forest of its links rather than the
links themselves, which a dense group would have in numbers of its size squared.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.operators.components import connected_components
from sheetwise.session import cut_lineage
from sheetwise.sources.tables import read_table

COSINE = 0.98
SHARD_ROWS = 2048
# Links of a vector in the upper layers (twice as many in the lowest one), the beam while
# building, the first beam of a search, and how many vectors go together.
LINKS, BUILD_BEAM, BEAM, TOGETHER = 12, 48, 32, 256
# One of so many vectors of a search is audited by brute force.
AUDIT = 8


class Graph:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray], entry: int):
        self.vectors, self.links, self.entry = vectors, links, entry

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        n = len(vectors)
        height = np.floor(-np.log(1 - np.random.default_rng(n).random(n)) / np.log(LINKS)).astype(int)
        order = np.argsort(-height, kind="stable")  # the vectors of upper layers come first
        links = [np.full((n, LINKS * (1 if layer else 2)), -1, np.int32) for layer in range(height.max(initial=0) + 1)]
        graph, done = cls(vectors, links, int(order[0])), 1
        while done < n:
            new = order[done : done + min(TOGETHER, done)]
            start = np.full((len(new), 1), graph.entry)
            for layer in range(len(links) - 1, -1, -1):
                start, _ = graph._search(vectors[new], start, layer, BUILD_BEAM if layer <= height[new].max() else 1)
                mine = height[new] >= layer
                if mine.any():
                    graph._connect(new[mine], start[mine], layer)
            done += len(new)
        graph._reach_all()
        return graph

    def _reach_all(self) -> None:
        """Give every vector that no path of the lowest layer leads to a link from its
        nearest vector on one."""
        reached, front = np.zeros(len(self.vectors), bool), np.array([self.entry])
        while True:
            while len(front):
                reached[front] = True
                front = np.unique(self.links[0][front])
                front = front[front >= 0]
                front = front[~reached[front]]
            if reached.all():
                return
            lost, known = np.flatnonzero(~reached)[:TOGETHER], np.flatnonzero(reached)
            near = known[(self.vectors[lost] @ self.vectors[known].T).argmax(axis=1)]
            near, first = np.unique(near, return_index=True)
            more = np.full((len(self.vectors), 1), -1, np.int32)
            more[near, 0] = front = lost[first]
            self.links[0] = np.hstack([self.links[0], more])

    def _search(self, queries: np.ndarray, start: np.ndarray, layer: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found from ``start`` for each query, -1 where there
        are fewer, and their cosines."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column is for -1
        seen[:, -1] = True
        ids, best, fresh = self._keep(queries, rows, seen, np.empty((len(queries), 0), int), np.empty((len(queries), 0)), np.empty((len(queries), 0), bool), start, beam)
        while True:
            going = np.flatnonzero(fresh.any(axis=1))
            if not len(going):
                return ids, best
            # The best two vectors of each beam that have not been followed yet.
            value = np.where(fresh[going], best[going], -np.inf)
            two = np.argsort(-value, axis=1)[:, :2]
            at = np.arange(len(going))[:, None]
            follow = np.where(value[at, two] > -np.inf, ids[going][at, two], -1)
            fresh[going[:, None], two] = False
            near = np.where(follow[:, :, None] >= 0, self.links[layer][follow], -1).reshape(len(going), -1)
            ids_, best_, fresh_ = self._keep(queries[going], going[:, None], seen, ids[going], best[going], fresh[going], near, beam)
            if ids_.shape[1] > ids.shape[1]:
                more = ids_.shape[1] - ids.shape[1]
                ids, best, fresh = (np.pad(x, ((0, 0), (0, more)), constant_values=v) for x, v in ((ids, -1), (best, -np.inf), (fresh, False)))
            ids[going], best[going], fresh[going] = ids_, best_, fresh_

    def _keep(self, queries, rows, seen, ids, best, fresh, near, beam: int):
        """Add unseen ``near`` vectors to each beam and keep its best."""
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near = np.where(seen[rows, near], -1, near)
        seen[rows, near] = True
        cosine = np.where(near >= 0, np.einsum("qnd,qd->qn", self.vectors[near], queries), -np.inf)
        ids, best = np.hstack([ids, near]), np.hstack([best, cosine])
        fresh = np.hstack([fresh, near >= 0])
        top = np.argsort(-best, axis=1, kind="stable")[:, :beam]
        at = np.arange(len(ids))[:, None]
        return ids[at, top], best[at, top], fresh[at, top]

    def _connect(self, new: np.ndarray, found: np.ndarray, layer: int) -> None:
        """Link new vectors with found ones and each other, both ways."""
        every = np.hstack([found, np.broadcast_to(new, (len(new), len(new)))])
        every[every == new[:, None]] = -1
        self.links[layer][new] = self._diverse(new, every, self.links[layer].shape[1])
        ends = self.links[layer][new]
        a, b = np.repeat(new, ends.shape[1])[ends.ravel() >= 0], ends.ravel()[ends.ravel() >= 0]
        order = np.argsort(b, kind="stable")
        a, b = a[order], b[order]
        nodes, first, count = np.unique(b, return_index=True, return_counts=True)
        back = np.full((len(nodes), count.max(initial=0)), -1)
        back[np.repeat(np.arange(len(nodes)), count), np.arange(len(b)) - np.repeat(first, count)] = a
        for i in range(0, len(nodes), TOGETHER):
            part = nodes[i : i + TOGETHER]
            self.links[layer][part] = self._diverse(part, np.hstack([self.links[layer][part], back[i : i + TOGETHER]]), self.links[layer].shape[1])

    def _diverse(self, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of the ``near`` vectors of each node: first those nearer to the node
        than to one chosen before, which keeps dense groups connected, then the nearest."""
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        cosine = np.where(near >= 0, np.einsum("qnd,qd->qn", self.vectors[near], self.vectors[nodes]), -np.inf)
        at = np.arange(len(nodes))[:, None]
        top = np.argsort(-cosine, axis=1)[:, : 4 * most]
        near, cosine = near[at, top], cosine[at, top]
        between = np.matmul(self.vectors[near], self.vectors[near].transpose(0, 2, 1))
        chosen, count = np.zeros(near.shape, bool), np.zeros(len(nodes), int)
        for i in range(near.shape[1]):
            good = (near[:, i] >= 0) & (count < most) & ~(chosen & (between[:, i] > cosine[:, i, None])).any(axis=1)
            chosen[:, i] = good
            count += good
        rank = np.argsort(np.where(near < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :most]
        out = np.full((len(nodes), most), -1)
        out[:, : rank.shape[1]] = near[at, rank]
        return out

    def close(self, queries: np.ndarray, least: float) -> list[tuple[np.ndarray, np.ndarray]]:
        """Links with a cosine of at least ``least``, as arrays of queries and vectors."""
        audit = np.arange(0, len(queries), AUDIT)
        true = (queries[audit] @ self.vectors.T >= least).sum(axis=1)
        beam, out = BEAM, [np.empty(0, int)] * len(queries)
        while True:
            for i in range(0, len(queries), TOGETHER):
                part = queries[i : i + TOGETHER]
                start = np.full((len(part), 1), self.entry)
                for layer in range(len(self.links) - 1, 0, -1):
                    start, _ = self._search(part, start, layer, 1)
                ids, cosine = self._search(part, start, 0, beam)
                linked = (cosine >= least) & (ids >= 0)
                for q in range(len(part)):
                    out[i + q] = ids[q, linked[q]]
                full = np.flatnonzero(linked.sum(axis=1) == beam)
                for q, row in zip(full, part[full] @ self.vectors.T >= least):
                    out[i + q] = np.flatnonzero(row)
            if beam >= len(self.vectors) or all(len(out[q]) >= n for q, n in zip(audit, true)):
                break
            beam *= 2
        count = np.array([len(x) for x in out])
        return np.repeat(np.arange(len(queries)), count), np.concatenate(out).astype(int)


def _unit(vectors) -> np.ndarray:
    v = np.stack(vectors).astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("first")
    graph, out = Graph.build(_unit(shard["embedding"])), io.BytesIO()
    np.savez(out, *graph.links, vectors=graph.vectors, entry=graph.entry, ids=shard["first"], copies=shard["copies"])
    return pd.DataFrame({"label": shard["label"].iloc[:1], "dims": shard["dims"].iloc[:1], "shard": shard["shard"].iloc[:1], "graph": [out.getvalue()]})


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the links ``a`` - ``b`` connect: each id and its smallest."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, root = ends[: len(a)], ends[len(a) :], np.arange(len(ids))
    while True:
        low, new = np.minimum(root[x], root[y]), root.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            return ids, ids[root]
        root = new


def _search_shards(least: float):
    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for asking, graph in zip(part["asking"], part["graph"]):
                mine, other = np.load(io.BytesIO(asking)), np.load(io.BytesIO(graph))
                links = [other[f"arr_{i}"] for i in range(len(other.files) - 4)]
                q, v = Graph(other["vectors"], links, int(other["entry"])).close(mine["vectors"], least)
                a, b, copies = mine["ids"][q], other["ids"][v], other["copies"][v]
                a, b, copies = a[a != b], b[a != b], copies[a != b]
                if len(a):
                    ids, place = np.unique(a, return_inverse=True)
                    yield pd.DataFrame({"a": ids, "b": ids, "n": np.bincount(place, copies).astype(int)})
                    ids, roots = _forest(a, b)
                    yield pd.DataFrame({"a": ids, "b": roots, "n": 0})

    return search


def near_copy_vectors(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """One row for each row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``vec_id``,
    ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and their cosine is at least
    ``least``. ``n_links`` counts the other rows a row is linked with, ``component_id`` is
    the smallest id reachable by links, and ``kept`` is true for the row of that id. Rows
    without a label or an id link with nothing, and neither do vectors that are null, empty
    or all zero or have a null or non-finite component. Vectors of different length have no
    cosine and are not linked.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    good = rows.where(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).withColumn("dims", F.size("embedding"))
    single = cut_lineage(good.groupBy("label", "dims", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    shards = single.groupBy("label", "dims").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("shards"))
    single_in = single.join(shards, ["label", "dims"]).withColumn("shard", F.pmod(F.xxhash64("first"), "shards"))
    key = ["label", "dims", "shard"]
    kind = rows.schema["label"].dataType.simpleString()
    graphs = single_in.select(*key, "first", "copies", "embedding").groupBy(*key).applyInPandas(_build, f"label {kind}, dims int, shard long, graph binary")
    graphs = cut_lineage(graphs)
    pairs = graphs.join(graphs.select("label", "dims", F.col("shard").alias("other"), F.col("graph").alias("asking")), ["label", "dims"])
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = cut_lineage(pairs.repartition(n, *key, "other").select("asking", "graph").mapInPandas(_search_shards(least), "a long, b long, n long"))

    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    parts = connected_components(found.where("a != b")).select(F.col("id").alias("first"), "component")
    single = single.join(counts, "first", "left").join(parts, "first", "left")
    known = good.join(single.drop("dims"), ["label", "embedding"]).select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    rest = rows.where(~F.coalesce(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)))
    out = known.union(rest.select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links and groups of near copies among all landed embeddings."""
    return near_copy_vectors(read_table(spark, table_dir, "embeddings"))
