"""Near copies among documents, by weighted minwise signatures made from hashed darts.

A document is the weighted set of its five-word runs. A run weighs 1, or as often as it
occurs where repeats shall count. The similarity of two documents is the sum of the
smaller weights over the sum of the larger ones. For the signature, every unit of weight of
every run is a strip on which hashed darts land, each with a rank and a coordinate; the
earliest dart of each coordinate is the signature (DartMinHash). Two documents agree in a
coordinate with a probability equal to their similarity, whatever their lengths, and the
work follows the length of the text plus the size of the signature.

Documents that agree in all coordinates of a band share a bucket and are candidates. By
the exact similarity, all members of a bucket are first compared with its best connected
one, which joins most groups with one comparison per member. Members that are still apart
from the largest group of their bucket are then compared with all others in it, in
blocks, so no candidate pair is left undecided and no table of pairs is made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm import words
from sheetwise.operators.components import connected_components
from sheetwise.session import cut_lineage
from sheetwise.sources.tables import read_table

RUN_WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8, 25 bands of 5 coordinates miss a pair once in 20,000 times.
BANDS, BAND_SIZE = 25, 5
# Documents of a bucket that are compared at once, on either side.
BLOCK_ROWS = 1000

# Chance of at most 0, 1, 2, ... darts where one is expected.
_DARTS_UP_TO = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


def _weighted_runs(texts, repeats: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and weight of each distinct run; sorted by text."""
    runs, owner = words.word_runs(*words.word_hashes(texts), RUN_WORDS)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    weight = np.diff(np.append(first, len(runs)))
    return owner[first], runs[first], weight if repeats else np.ones_like(weight)


def _throw(owner, runs, weight, layers, n: int, k: int) -> np.ndarray:
    """Earliest dart per text and coordinate among the first ``layers`` rank layers of
    each text; 0 where no dart has landed."""
    # One cell for each run, unit of weight and layer; a cell expects one dart.
    strips = np.repeat(np.arange(len(runs)), weight)
    unit = np.arange(len(strips)) - np.repeat(np.cumsum(weight) - weight, weight)
    strip_hash = words.mix(runs[strips] + unit.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    tall = layers[owner[strips]]
    cells = np.repeat(np.arange(len(strips)), tall)
    layer = np.arange(len(cells)) - np.repeat(np.cumsum(tall) - tall, tall)
    cell_hash = words.mix(strip_hash[cells] ^ (layer.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F))
    darts = np.searchsorted(_DARTS_UP_TO, (cell_hash >> np.uint64(11)) / 2.0**53)
    at = np.repeat(np.arange(len(cells)), darts)
    number = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
    dart = words.mix(cell_hash[at] + (number.astype(np.uint64) + np.uint64(1)) * np.uint64(0xE7037ED1A0B428DB))
    slot = owner[strips[cells[at]]] * k + (dart % np.uint64(k)).astype(np.int64)
    rank = layer[at] + (words.mix(dart) >> np.uint64(11)) / 2.0**53
    order = np.argsort(rank)[::-1]
    out = np.zeros(n * k, np.uint64)
    out[slot[order]] = dart[order]  # the last one written is the earliest
    return out.reshape(n, k)


def signatures(texts, k: int = BANDS * BAND_SIZE, repeats: bool = False) -> np.ndarray:
    """Signature of each text: ``k`` darts; all 0 for a text without words."""
    owner, runs, weight = _weighted_runs(texts, repeats)
    n = len(texts)
    total = np.bincount(owner, weight, n)
    out = np.zeros((n, k), np.uint64)
    left = total > 0
    wanted = k * (np.log(k) + 2)  # darts that reach every coordinate of most texts
    while left.any():
        layers = np.where(left, np.ceil(wanted / np.maximum(total, 1)), 0).astype(np.int64)
        mine = left[owner]
        out = np.where(left[:, None], _throw(owner[mine], runs[mine], weight[mine], layers, n, k), out)
        left &= (out == 0).any(axis=1)
        wanted *= 2
    return out


def similarity(a: str | None, b: str | None, repeats: bool = False) -> float:
    """Exact weighted similarity of two texts; 0 if one has no words."""
    owner, runs, weight = _weighted_runs([a, b], repeats)
    one, two = owner == 0, owner == 1
    if not one.any() or not two.any():
        return 0.0
    _, i, j = np.intersect1d(runs[one], runs[two], assume_unique=True, return_indices=True)
    shared = np.minimum(weight[one][i], weight[two][j]).sum()
    return float(shared / (weight.sum() - shared))


def _fingerprints(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    band = np.arange(BANDS, dtype=np.uint64)
    for part in parts:
        texts = part["text"].tolist()
        for lo, hi in words.groups(texts):
            sig = signatures(texts[lo:hi]).reshape(hi - lo, BANDS, BAND_SIZE)
            key = np.zeros((hi - lo, BANDS), np.uint64)
            for i in range(BAND_SIZE):
                key = words.mix(key + sig[:, :, i])
            key = (words.mix(key + band) >> np.uint64(1)).astype(np.int64)
            bands = [k if full else None for k, full in zip(key, sig.any(axis=(1, 2)))]
            prints = [hashlib.blake2b(t.encode("utf-8", "replace"), digest_size=16).digest() if t and not t.isspace() else None for t in texts[lo:hi]]
            yield pd.DataFrame({"id": part["id"].iloc[lo:hi].to_numpy(), "print": prints, "bands": bands})


def _close_pairs(threshold: float):
    def check(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            close = [similarity(a, b) >= threshold for a, b in zip(part["text_a"], part["text_b"])]
            yield part.loc[close, ["a", "b"]]

    return check


def _block_links(threshold: float):
    """Links between the asking rows and all rows of each block; rows come sorted by block."""

    def links(block: pd.DataFrame) -> pd.DataFrame:
        owner, runs, weight = _weighted_runs(block["text"].tolist())
        _, run = np.unique(runs, return_inverse=True)
        total = np.bincount(owner, weight, len(block))
        ids, parts, out = block["id"].to_numpy(), block["part"].to_numpy(), []
        for i in np.flatnonzero(block["asks"].to_numpy()):
            own = np.zeros(run.max(initial=0) + 1)
            own[run[owner == i]] = weight[owner == i]
            shared = np.bincount(owner, np.minimum(own[run], weight), len(block))
            close = (shared >= threshold * (total[i] + total - shared)) & (shared > 0) & (parts != parts[i])
            # One link to each other group says as much as all of them.
            other, first = np.unique(parts[close], return_index=True)
            out.append(pd.DataFrame({"a": ids[i], "b": ids[close][first]}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            last = rows["block"].iloc[-1]
            for _, block in rows[rows["block"] != last].groupby("block"):
                yield links(block.reset_index(drop=True))
            kept = rows[rows["block"] == last]
        if kept is not None:
            yield links(kept.reset_index(drop=True))

    return stream


def _link(firsts: DataFrame, rows: DataFrame, threshold: float) -> DataFrame:
    """Verified links (``a``, ``b``) that join all documents of ``firsts`` (``id``,
    ``bands``) connected by candidate pairs of at least ``threshold``."""
    entries = firsts.select("id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    entries = cut_lineage(entries.join(shared, "bucket"))
    degree = entries.groupBy("id").agg(F.sum("n").alias("degree"))
    texts = cut_lineage(rows.join(degree.select("id"), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text")))

    # A text that others were copied from shares more buckets than they share with each
    # other, so the member with most company is the one to compare a bucket with.
    ranked = entries.join(degree, "id")
    middle = ranked.groupBy("bucket").agg(F.min(F.struct(-F.col("degree"), "id")).alias("m")).select("bucket", F.col("m.id").alias("middle"))
    pairs = entries.join(middle, "bucket").where("id != middle").select(F.col("id").alias("a"), F.col("middle").alias("b")).distinct()
    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    links = cut_lineage(pairs.join(one, "a").join(two, "b").mapInPandas(_close_pairs(threshold), "a long, b long"))

    parts = connected_components(links).withColumnRenamed("component", "part")
    members = cut_lineage(entries.where("n > 2").join(parts, "id", "left").withColumn("part", F.coalesce("part", "id")))
    main = members.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("size")).groupBy("bucket").agg(
        F.max(F.struct("size", "part")).alias("m"), F.sum("size").alias("n")
    )
    main = main.where("m.size < n").select("bucket", F.col("m.part").alias("main"), (F.col("n") - F.col("m.size")).alias("apart"))
    apart = members.join(main, "bucket").withColumn("asks", F.col("part") != F.col("main"))
    ask_blocks, all_blocks = F.ceil(F.col("apart") / BLOCK_ROWS), F.ceil(F.col("n") / BLOCK_ROWS)
    mine = lambda n: F.pmod(F.xxhash64("id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    asking = apart.where("asks").withColumn("x", mine(ask_blocks)).withColumn("y", every(all_blocks))
    asked = apart.withColumn("asks", F.lit(False)).withColumn("y", mine(all_blocks)).withColumn("x", every(ask_blocks))
    blocks = asking.unionByName(asked).select("id", "part", "asks", F.xxhash64("bucket", "x", "y").alias("block"))
    rest = blocks.join(texts, "id").repartition("block").sortWithinPartitions("block").mapInPandas(_block_links(threshold), "a long, b long")
    return links.union(rest)


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """One row per id of ``docs``: ``id_col``, ``group_id``, ``kept``.

    Documents with a similarity of ``threshold`` or more are linked, and so are equal
    texts; ``group_id`` is the smallest id reachable by links, and ``kept`` is true for
    that id alone. A null text, or one of white space only, links with nothing. Rows that
    repeat an id are one document: any of its texts may equal another's, and the smallest
    is compared for near copies. Rows without an id are left out. Other columns of
    ``docs`` are not used.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    prints = cut_lineage(rows.mapInPandas(_fingerprints, "id long, print binary, bands array<long>"))
    # Equal texts are compared once, as the document of the smallest id.
    firsts = prints.where("print is not null").groupBy("print").agg(F.min(F.struct("id", "bands")).alias("f")).select("print", "f.*")
    equal = prints.join(firsts.select("print", F.col("id").alias("first")), "print").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    links = _link(firsts.where("bands is not null").select("id", "bands"), rows, threshold)
    groups = connected_components(links.union(equal))
    out = prints.select("id").distinct().join(groups, "id", "left").withColumn("group_id", F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_col), "group_id", (F.col("id") == F.col("group_id")).alias("kept"))


def document_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of near copies among all landed documents."""
    return near_copy_groups(read_table(spark, table_dir, "documents"))
