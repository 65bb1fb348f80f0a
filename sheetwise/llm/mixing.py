"""Mix the sources of a corpus to target weights.

The words of each source form one long line, document after document, which is cut into
blocks of a fixed number of words. The mix is a list of slots, dealt to output shards of a
fixed number of slots; how many slots of a shard each source gets is a multinomial draw by
target share. A source's slots go through its blocks in a pseudorandom order, without
repeating one before all have been used, and are joined with the blocks by number. So the
work is spread evenly however large one source or document is, and every shard is a fair
sample of the mix.

A mix names its sources one by one, so tables with a row per source are small; everything
else stays in Spark.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.llm.words import mix as scramble
from sheetwise.operators.ordering import global_order
from sheetwise.session import cut_lineage
from sheetwise.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
SHARD_SLOTS = 4096
# Words of the mix for each word of the corpus, and how often a source is used at most.
SHARE, MOST = 1.5, 2.0
_KEY = ["doc_id", "source", "text_hash"]


def source_weights(sources: Sequence[str | None]) -> list[float]:
    """Weights 3, 1 and 2 in turn, for sources in the order of their names."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sources))]


def target_words(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MOST) -> list[float]:
    """Share ``total`` by weight; no source gets more than ``most`` times its size, and
    what it can't take goes to the others by their weights."""
    out, left = [0.0] * len(sizes), list(range(len(sizes)))
    while left:
        unit = total / sum(weights[i] for i in left)
        full = [i for i in left if unit * weights[i] > most * sizes[i]]
        for i in full or left:
            out[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        total = max(total - sum(out[i] for i in full), 0.0)
        left = [i for i in left if i not in full]
    return out


class Shuffle:
    """A pseudorandom order of the numbers below ``n``, computed number by number."""

    def __init__(self, n: int, seed: int):
        self.n, self.half = n, max((int(n - 1).bit_length() + 1) // 2, 1)
        self.mask = np.uint64((1 << self.half) - 1)
        self.keys = scramble(np.arange(1, 5, dtype=np.uint64) + np.uint64(seed & 0xFFFFFFFF) * np.uint64(8))

    def _walk(self, x: np.ndarray, keys, back: bool) -> np.ndarray:
        x = np.asarray(x, np.uint64).copy()
        todo = np.arange(len(x))
        while len(todo):  # numbers of n and above are sent on until they fall below it
            high, low = x[todo] >> np.uint64(self.half), x[todo] & self.mask
            for key in keys:
                if back:
                    high, low = low ^ (scramble(high + key) & self.mask), high
                else:
                    high, low = low, high ^ (scramble(low + key) & self.mask)
            x[todo] = high << np.uint64(self.half) | low
            todo = todo[x[todo] >= self.n]
        return x.astype(np.int64)

    def at(self, place) -> np.ndarray:
        """The numbers at these places of the order."""
        return self._walk(place, self.keys, False)

    def place(self, number) -> np.ndarray:
        """The places of these numbers."""
        return self._walk(number, self.keys[::-1], True)


@dataclass
class Source:
    """What the mix takes of a source."""

    name: str | None
    size: int
    target: float
    seed: int

    def __post_init__(self):
        self.blocks = -(-self.size // BLOCK_WORDS)
        words = min(round(self.target), int(MOST * self.size))
        rounds, rest = divmod(words, self.size) if self.size else (0, 0)
        self.slots, self.last_words = rounds * self.blocks, BLOCK_WORDS
        if rest:
            # The source's last block is short; where it comes before the end, one more
            # slot may be needed.
            gap = self.blocks * BLOCK_WORDS - self.size
            short = int(self.order(rounds).place([self.blocks - 1])[0])
            count = -(-rest // BLOCK_WORDS)
            before = gap if short < count else 0
            count = -(-(rest + before) // BLOCK_WORDS)
            before = gap if short < count - 1 else 0
            self.last_words = rest - ((count - 1) * BLOCK_WORDS - before)
            self.slots += count

    def order(self, turn: int) -> Shuffle:
        return Shuffle(self.blocks, self.seed * 1000 + turn)


def _slots(sources: list[Source], shards: int, seed: int):
    total = max(sum(s.slots for s in sources), 1)
    shares = np.array([s.slots / total for s in sources])

    def draw(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard in part["id"]:
                count = np.random.default_rng([seed, shard]).multinomial(SHARD_SLOTS, shares / shares.sum())
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(sources)), "count": count})

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard, no, first, count in zip(part["shard"], part["source_no"], part["first"], part["count"]):
                source = sources[no]
                slot = np.arange(first, min(first + count, source.slots))
                block = np.empty(len(slot), np.int64)
                for turn in np.unique(slot // max(source.blocks, 1)):
                    own = slot // source.blocks == turn
                    block[own] = source.order(int(turn)).at(slot[own] % source.blocks)
                take = np.where(slot == source.slots - 1, source.last_words, BLOCK_WORDS)
                yield pd.DataFrame({"shard": shard, "source_no": no, "block": block, "turn": slot // max(source.blocks, 1), "take": take})

    return draw, deal


def plan_mix(docs: DataFrame, weigh: Callable[[Sequence[str | None]], Sequence[float]] = source_weights, share: float = SHARE, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``share`` times the words of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns two tables. Documents: ``doc_id``, ``source``, ``text_hash``, ``size`` in words,
    ``copies`` (rows that repeat all of this count as one document, as often as they
    stand there), ``source_size`` and ``target``. Pieces: the key of a document, ``shard``,
    ``turn`` (0 for a source's first use of its words, 1 for the second), and the ``first``
    word taken and how many ``words``; with copies, words are numbered through all of them.
    A null source is one like any other and comes last. Documents without words and
    documents without an id are planned like all others. Reruns give the same plan.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    entries = cut_lineage(rows.groupBy(*_KEY).agg(F.max("size").alias("size"), F.count(F.lit(1)).alias("copies")).withColumn("length", F.col("size") * F.col("copies")))
    sizes = {r[0]: r[1] for r in entries.groupBy("source").agg(F.sum("length")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = target_words([sizes[s] for s in names], weigh(names), share * sum(sizes.values()))
    sources = [Source(s, sizes[s], t, seed * len(names) + i) for i, (s, t) in enumerate(zip(names, targets))]
    # The running sum of lengths starts with the null source.
    begins, at = {}, 0
    for s in sorted(sizes, key=lambda s: (s is not None, s or "")):
        begins[s], at = at, at + sizes[s]
    listed = spark.createDataFrame(
        [(s.name, i, s.size, s.target, begins[s.name]) for i, s in enumerate(sources)], "name string, source_no int, source_size long, target double, begin long"
    )
    placed = global_order(entries, [F.col(c) for c in ("source", "doc_id", "text_hash")], value="length")
    placed = placed.join(F.broadcast(listed), F.col("source").eqNullSafe(F.col("name"))).withColumn("at", F.col("_cum") - F.col("length") - F.col("begin"))

    whole = F.lit(BLOCK_WORDS)
    blocks = placed.where("length > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / whole), F.floor((F.col("at") + F.col("length") - 1) / whole))))
    blocks = blocks.withColumn("lo", F.greatest(F.col("at") - F.col("block") * whole, F.lit(0))).withColumn("hi", F.least(F.col("at") + F.col("length") - F.col("block") * whole, whole))

    shards = -(-sum(s.slots for s in sources) // SHARD_SLOTS)
    draw, deal = _slots(sources, shards, seed)
    drawn = cut_lineage(spark.range(shards).mapInPandas(draw, "shard long, source_no int, count long"))
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    dealt = drawn.withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0)))
    # What the draws have left of a source's slots goes to one more shard.
    got = {r[0]: r[1] for r in drawn.groupBy("source_no").agg(F.sum("count")).collect()}
    left = [(shards, i, got.get(i, 0), s.slots - got.get(i, 0)) for i, s in enumerate(sources) if s.slots > got.get(i, 0)]
    dealt = dealt.select("shard", "source_no", "first", "count").union(spark.createDataFrame(left, "shard long, source_no int, first long, count long"))
    slots = dealt.mapInPandas(deal, "shard long, source_no int, block long, turn long, take long")

    pieces = slots.join(blocks, ["source_no", "block"]).withColumn("words", F.least("hi", "take") - F.col("lo")).where("words > 0")
    pieces = pieces.select(*_KEY, "shard", "turn", (F.col("block") * whole + F.col("lo") - F.col("at")).alias("first"), "words")
    return placed.select(*_KEY, "size", "copies", "source_size", "target"), pieces


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``: for every use of a document one row
    with its whole text, or one for each stretch of it that was taken. ``n_chars``, where
    there is such a column, follows the text."""
    planned, pieces = plan_mix(docs, **options)
    use = pieces.groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct("turn", "first", "words"))).alias("_taken"))
    columns = docs.columns
    named = docs.withColumn("_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "source", "_hash"])
    use = use.select(*[F.col(c).alias(f"_{c}") for c in _KEY], "_taken")
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("_hash") == F.col("_text_hash"))
    chosen = named.join(use, same).select(*columns, "_taken")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, texts = [], []
            for i, (text, taken) in enumerate(zip(batch.column("text").to_pylist(), batch.column("_taken").to_pylist())):
                new = _stretches(text, [tuple(t.values()) for t in taken])
                row += [i] * len(new)
                texts += new
            out = batch.select(columns).take(pa.array(row, pa.int64()))
            out = out.set_column(columns.index("text"), "text", pa.array(texts, out.schema.field("text").type))
            if "n_chars" in columns:
                at = columns.index("n_chars")
                out = out.set_column(at, "n_chars", pa.array([len(t) for t in texts], out.schema.field("n_chars").type))
            yield out

    return chosen.mapInArrow(cut, docs.schema)


def _stretches(text: str, taken: list[tuple[int, int, int]]) -> list[str]:
    """Texts of the (turn, first word, words) taken, neighbours put together; numbers beyond
    the text's words go on in its next copy."""
    starts = [m.start() for m in re.finditer(WORD, text)]
    size, runs = len(starts), []
    for turn, first, words in taken:
        while words > 0:
            copy, at = divmod(first, size)
            n = min(words, size - at)
            if runs and runs[-1][0] == (turn, copy) and runs[-1][2] == at:
                runs[-1][2] = at + n
            else:
                runs.append([(turn, copy), at, at + n])
            first, words = first + n, words - n
    return [text[starts[a] if a else 0 : starts[b] if b < size else len(text)] for _, a, b in runs]


def document_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words a mix of all landed documents takes of each."""
    planned, pieces = plan_mix(read_table(spark, table_dir, "documents"))
    taken = pieces.groupBy(*_KEY).agg(F.sum("words").alias("words"))
    same = [planned[c].eqNullSafe(taken[c]) for c in _KEY]
    out = planned.join(taken, same[0] & same[1] & same[2], "left").select(planned["doc_id"], planned["source"], "size", "source_size", "target", "copies", F.coalesce("words", F.lit(0)).alias("words"))
    # Rows that repeat a document share what is taken of it.
    copy = out.withColumn("copy", F.explode(F.sequence(F.lit(0), (F.col("copies") - 1).cast("int"))))
    taken_here = F.floor(F.col("words") / F.col("copies")) + (F.col("copy") < F.col("words") % F.col("copies")).cast("long")
    return copy.select("doc_id", "size", "source_size", "target", taken_here.cast("long").alias("taken"), "source")
