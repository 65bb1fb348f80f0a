"""Find passages of benchmark items in documents, also when they were edited.

A passage counts by its alignment with the whole item word by word (Smith-Waterman: matches
score, differences and gaps cost), which follows a copy through replaced, added and dropped
words. Every difference or gap parts two runs of equal words, and a run has one word pair
less than words: a passage that scores s shares at least s - 1 word pairs with its item.
So only stretches with that many pairs are aligned, and no passage is missed, however many
documents have it.

The items are handled in blocks of a bounded number of seeds, each sent to every executor;
the documents never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm import words
from sheetwise.sources.tables import read_table

SEED_WORDS = 2
# Seeds of one block of items; a block takes some 40 bytes for each.
BLOCK_SEEDS = 1 << 20
# Places of seeds in items that are looked at together; they take some 60 bytes each.
PLACES = 1 << 21
# A passage counts from this share of the item's best possible score.
LEAKED = 0.4
# Fewer words than this are a common phrase: no passage scores less, and an item that is
# shorter is found only where it is the whole text.
LEAST_WORDS = 4
MATCH, DIFFERENT, GAP = 1.0, -1.0, -1.0


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two sequences of word hashes: its score, and the first
    and last word of ``text`` in it."""
    n = len(text)
    score, begin = np.zeros(n + 1), np.arange(n + 1)
    best, first, last = 0.0, 0, -1
    step = -GAP * np.arange(n + 1)
    for word in item:
        side = np.where(text == word, MATCH, DIFFERENT)
        new, start = np.zeros(n + 1), np.arange(n + 1)
        for value, origin in ((score[:-1] + side, np.where(score[:-1] > 0, begin[:-1], np.arange(n))), (score[1:] + GAP, begin[1:])):
            better = value > new[1:]
            new[1:][better], start[1:][better] = value[better], origin[better]
        # Gaps in the item: the best earlier cell less its distance.
        reach = new + step
        top = np.maximum.accumulate(reach)
        source = np.maximum.accumulate(np.where(reach == top, np.arange(n + 1), 0))
        score, begin = top - step, start[source]
        at = int(score.argmax())
        if score[at] > best:
            best, first, last = float(score[at]), int(begin[at]), at - 1
    return best, first, last


def _seeds(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of each run of seed length (shorter texts: the whole)."""
    runs, owner = words.word_runs(hashes, bounds, SEED_WORDS)
    first = np.searchsorted(owner, np.arange(len(bounds)))
    return runs, owner, np.arange(len(runs)) - first[owner]


class Block:
    """Some benchmark items, their seeds sorted for look-up."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids = ids
        self.hashes, self.bounds = words.word_hashes(texts)
        self.seeds, self.owner, _ = _seeds(self.hashes, self.bounds)
        order = np.argsort(self.seeds, kind="stable")
        self.seeds, self.owner = self.seeds[order], self.owner[order]
        self.known = np.unique(self.seeds)

    def stretches(self, hashes: np.ndarray, bounds: np.ndarray, needed: np.ndarray) -> pd.DataFrame:
        """Text, item and word at which a stretch begins that has enough of the item's seeds
        for the score ``needed``, within twice the item's length."""
        runs, text, place = _seeds(hashes, bounds)
        at = np.minimum(np.searchsorted(self.known, runs), len(self.known) - 1)
        found = self.known[at] == runs
        runs, word = runs[found], (bounds[text] + place)[found]
        lo, hi = np.searchsorted(self.seeds, runs, "left"), np.searchsorted(self.seeds, runs, "right")
        upto = np.cumsum(hi - lo)
        reach, seeds = 2 * np.diff(self.bounds), np.maximum(needed - 1, 1).astype(np.int64)
        apart = len(hashes) + int(reach.max()) + 1
        out, first = [np.empty(0, np.int64)], 0
        while first < len(runs):
            # Some of the seeds, and those that a stretch from the last of them reaches.
            end = max(int(np.searchsorted(upto, (upto[first - 1] if first else 0) + PLACES)), first + 1)
            stop = int(np.searchsorted(word, word[end - 1] + reach.max(), "right"))
            n = (hi - lo)[first:stop]
            seed = np.arange(n.sum()) + np.repeat(lo[first:stop] - (np.cumsum(n) - n), n)
            places = np.unique(self.owner[seed] * apart + np.repeat(word[first:stop], n))
            item = places // apart
            ahead = np.arange(len(places)) + seeds[item] - 1
            last = places[np.minimum(ahead, len(places) - 1)]
            enough = (ahead < len(places)) & (last - places <= reach[item]) & (places % apart <= word[end - 1])
            out.append(places[enough])
            first = end
        item, word = np.divmod(np.concatenate(out), apart)
        text = np.searchsorted(bounds, word, "right") - 1
        return pd.DataFrame({"text": text, "item": item, "begin": word - bounds[text]})

    def leaks(self, texts: list[str | None], least: float) -> Iterator[tuple[int, int, float, int, int]]:
        """Text, item, score, first and last word of the best passage of each leaked item."""
        hashes, bounds = words.word_hashes(texts)
        size = np.diff(self.bounds)
        needed = np.maximum(np.ceil(least * size - 1e-9), np.minimum(size, LEAST_WORDS))
        for (i, item), begins in self.stretches(hashes, bounds, needed).groupby(["text", "item"])["begin"]:
            own = self.hashes[self.bounds[item] : self.bounds[item + 1]]
            whole = hashes[bounds[i] : bounds[i + 1]]
            if len(own) < LEAST_WORDS and len(whole) != len(own):
                continue
            best = (0.0, 0, -1)
            end = None
            # A passage that scores is less than twice as long as its item.
            for begin in np.sort(begins.to_numpy()):
                if end is not None and begin + 2 * len(own) <= end:
                    continue  # lies in the stretch just aligned
                start = max(begin - 2 * len(own), 0)
                end = begin + 6 * len(own)
                score, first, last = align(own, whole[start:end])
                best = max(best, (score, start + first, start + last))
            if best[0] >= needed[item]:
                yield int(i), int(item), best[0] / (MATCH * len(own)), best[1], best[2]


def _blocks(items: DataFrame) -> Iterator[Block]:
    """The items with words, in blocks small enough for every executor."""
    ids, texts, size = [], [], 0
    for item_id, text in items.where("text is not null").select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text) // 2
        if size >= BLOCK_SEEDS:
            yield Block(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Block(ids, texts)


def _find(block: Block, least: float):
    """Function from texts to (text, item, score, first, last)."""

    def find(texts: list[str | None]) -> Iterator[tuple]:
        for lo, hi in words.groups(texts):
            for i, item, *rest in block.leaks(texts[lo:hi], least):
                yield lo + i, block.ids[item], *rest

    return find


def leaked_passages(docs: DataFrame, items: DataFrame, least: float = LEAKED) -> DataFrame:
    """One row for each document and benchmark item found in it: ``doc_id``, ``item_id``,
    ``score`` (1 for a whole copy) and the ``first_word`` and ``last_word`` of the passage.

    ``items`` has ``item_id`` and ``text``; those without words are never found, and neither
    is anything in a document without words. A document of several rows is searched row by
    row, and equal findings are one.
    """
    kinds = [d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (items, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, first_word int, last_word int"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(items):
        if not len(block.known):
            continue
        find = _find(block, least)

        def search(batches: Iterator[pa.RecordBatch], find=find) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(zip(*find(batch.column("text").to_pylist()))) or [()] * 5
                ids = batch.column("doc_id").take(pa.array(found[0], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64()), pa.array(found[3], pa.int32()), pa.array(found[4], pa.int32())],
                    ["doc_id", "item_id", "score", "first_word", "last_word"],
                )

        out = out.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return out.distinct()


def drop_leaked(docs: DataFrame, items: DataFrame, least: float = LEAKED) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns."""
    for block in _blocks(items):
        if not len(block.known):
            continue
        find = _find(block, least)

        def clean(batches: Iterator[pa.RecordBatch], find=find) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[i for i, *_ in find(batch.column("text").to_pylist())]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def document_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Benchmark items found in the landed documents."""
    return leaked_passages(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
