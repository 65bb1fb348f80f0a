"""Alignment of two tokenizers' tokens over the same texts.

Both token lists of a text are reduced to the byte offsets where their tokens end. The
offsets in both lists cut the text into groups: the tokens of a group spell the same bytes
in both vocabularies. The shorter list is looked up in the longer one by galloping, steps
of doubling size and then a binary search, for all its offsets at once.

Tokens that end together are linked. Of two such tokens one is the end of the other, so a
pair of ids is told by the longer token and the length of the shorter one. All possible
pairs are therefore numbered below the sum of both vocabularies' bytes, however large the
corpus is, and the corpus-wide counts of links are small enough to be sent to every task.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm import tokens
from sheetwise.llm.words import groups
from sheetwise.session import run_dir
from sheetwise.sources.tables import read_table, write_table

PIECE_FILE = "piece_bpe_32k.model"
# Words whose ids are remembered by a process; together some 100 MB.
KNOWN_WORDS = 1 << 18


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ascending ``short``, how many values of ascending ``long`` are less.

    Each search begins at a likely place in ``long``, between those found for every 16th
    value, steps away from it by 1, 2, 4, ... until the value is passed, and ends with a
    binary search of the last step.
    """
    n, order = len(long), np.arange(len(short))
    if not n or not len(short):
        return np.zeros(len(short), np.int64)
    at = np.interp(order, order[::16], gallop(short[::16], long)).astype(np.int64) if len(short) > 1 else np.zeros(1, np.int64)
    at = np.minimum(at, n - 1)
    down = long[at] >= short
    # long[lo] < value <= long[hi], where -1 and n stand for the ends.
    lo, hi = np.where(down, -1, at), np.where(down, at, n)
    step, left = 1, order
    while len(left):
        next_at = np.where(down[left], hi[left] - step, lo[left] + step)
        inside = (next_at >= 0) & (next_at < n)
        less = np.where(inside, long[np.clip(next_at, 0, n - 1)] < short[left], next_at < 0)
        lo[left[less]] = np.maximum(next_at[less], -1)
        hi[left[~less]] = np.minimum(next_at[~less], n)
        left = left[less != down[left]]
        step *= 2
    left = np.flatnonzero(hi - lo > 1)
    while len(left):
        middle = (lo[left] + hi[left]) // 2
        less = long[middle] < short[left]
        lo[left[less]], hi[left[~less]] = middle[less], middle[~less]
        left = left[hi[left] - lo[left] > 1]
    return hi


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values in both ascending lists stand in ``a`` and in ``b``."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    place = gallop(a, b)
    same = np.flatnonzero(b[np.minimum(place, len(b) - 1)] == a) if len(b) else np.empty(0, np.int64)
    same = same[place[same] < len(b)]
    return same, place[same]


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in byte-level vocabularies: printable ones for
    themselves, the others for letters from U+0100 on, in order."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = sorted(set(range(256)).difference(own))
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


class Aligned(NamedTuple):
    """Tokens of several texts in a row, and the groups that they form."""

    a: np.ndarray  # ids of the byte-level tokenizer
    b: np.ndarray  # ids of the pieces
    a_bounds: np.ndarray  # where each text begins in ``a``, and the end
    b_bounds: np.ndarray
    a_last: np.ndarray  # place in ``a`` of each group's last token
    b_last: np.ndarray


class Aligner:
    """A byte-level tokenizer and one of pieces, which puts a space before each text."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = _byte_letters()
        names = [self.first.id_to_token(i) for i in range(self.first.get_vocab_size())]
        self.a_spelled = [bytes(map(letters.__getitem__, t)) for t in names]
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.b_is_byte = np.array([self.second.is_byte(i) for i in range(len(names))])
        self.b_spelled = [bytes([int(t[3:5], 16)]) if byte else t.replace("▁", " ").encode() for t, byte in zip(names, self.b_is_byte)]
        # Words can be encoded one by one if no piece reaches from one into the next.
        self.by_word = not any("▁" in t.lstrip("▁") or "\n" in t for t in names)
        self.a_size = np.array(list(map(len, self.a_spelled)), np.int64)
        self.b_size = np.array(list(map(len, self.b_spelled)), np.int64)
        first = np.cumsum(np.concatenate([[0], self.a_size + 1, self.b_size + 1]))
        self.a_first, self.b_first, self.pairs = first[: len(self.a_size)], first[len(self.a_size) : -1], int(first[-1])
        self.known_a: dict[str, bytes] = {}
        self.known_b: dict[str, bytes] = {}

    def _pieces(self, text: str) -> bytes:
        """Ids of ``text`` with a space before it; none if they don't spell it."""
        ids = self.second.encode(text, num_threads=1)
        return np.array(ids, "<u4").tobytes() if self._spell(ids) == b" " + text.encode() else b""

    def _spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.b_spelled.__getitem__, ids))

    def encode_pieces(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text, which begins with the space that is put before it. Words
        that their pieces don't spell are left out. Every different word is encoded once."""
        if not self.by_word:
            return [np.frombuffer(self._pieces(t[1:]), "<u4") for t in texts]
        known, split = self.known_b, [tokens.words(t) for t in texts]
        new = list({w for parts in split for w in parts[1:]}.difference(known))
        for i in range(0, len(new), 4096):
            some = new[i : i + 4096]
            for w, ids in zip(some, self.second.encode(some, num_threads=1)):
                right = self._spell(ids) == b" " + w.encode()
                # After a line break a word has no space before it.
                known[w] = np.array(ids[1:] if w[0] == "\n" else ids, "<u4").tobytes() if right else b""
        joined = [(self._pieces(parts[0][1:]) if parts[0] else b"") + b"".join(map(known.__getitem__, parts[1:])) for parts in split]
        short = [w for w in new if len(w) <= tokens.WORD_CHARS]
        for w in set(new).difference(short[: max(KNOWN_WORDS - len(known) + len(new), 0)]):
            del known[w]
        return [np.frombuffer(ids, "<u4") for ids in joined]

    def align(self, texts: list[str | None]) -> Aligned:
        """Tokens and groups of ``texts``, each with a space before it. A null or empty text
        has none, nor has one that the tokens of either tokenizer don't spell."""
        spaced = [" " + t if t else "" for t in texts]
        a, b = list(tokens.encode(self.first, spaced, self.known_a)), self.encode_pieces(spaced)
        nothing = np.empty(0, "<u4")
        for i, text in enumerate(spaced):
            size = len(text.encode())
            if not size or self.a_size[a[i]].sum() != size or self.b_size[b[i]].sum() != size:
                a[i] = b[i] = nothing
        a_bounds, b_bounds = (np.cumsum([0, *map(len, ids)]) for ids in (a, b))
        a, b = (np.concatenate([nothing, *ids]) for ids in (a, b))
        return Aligned(a, b, a_bounds, b_bounds, *common_ends(np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])))

    def highest(self, counts: np.ndarray) -> np.ndarray:
        """For each id pair, the highest of ``counts`` among the pairs with its piece."""
        piece = {t: i for i, t in enumerate(self.b_spelled) if not self.b_is_byte[i]}
        single = {t: i for i, t in enumerate(self.b_spelled) if self.b_is_byte[i]}
        owner = np.full(self.pairs, len(self.b_spelled))
        for first, token in zip(self.a_first.tolist(), self.a_spelled):
            owner[first] = single.get(token[-1:], len(self.b_spelled))
            for size in range(1, len(token) + 1):
                owner[first + size] = piece.get(token[-size:], len(self.b_spelled))
        owner[self.b_first[0] :] = np.repeat(np.arange(len(self.b_spelled)), self.b_size + 1)
        most = np.zeros(len(self.b_spelled) + 1, np.int64)
        np.maximum.at(most, owner, counts)
        return most[owner]

    def links(self, found: Aligned) -> np.ndarray:
        """Number of the id pair that is linked at the end of each group."""
        a, b = found.a[found.a_last], found.b[found.b_last]
        a_size, b_size = self.a_size[a], self.b_size[b]
        # The shorter token is the end of the longer one; pieces that stand for single bytes
        # are spelled like others, so they count as length 0.
        return np.where(b_size <= a_size, self.a_first[a] + np.where(self.b_is_byte[b], 0, b_size), self.b_first[b] + a_size)


@functools.lru_cache(maxsize=2)
def _digits(n: int) -> np.ndarray:
    """Decimal digits of the numbers below ``n`` in rows of bytes, with room for a mark."""
    return np.array([str(i) for i in range(n)], f"S{len(str(n)) + 1}").view(np.uint8).reshape(n, -1)


def _decimal(ids: np.ndarray, last: np.ndarray, mark: str) -> np.ndarray:
    """``ids`` as rows of digits; a comma follows each, or ``mark`` where ``last``."""
    out = _digits(1 << max(int(ids.max(initial=0)).bit_length(), 16))[ids]
    out[:, -1] = np.where(last, ord(mark), ord(","))
    return out


def group_texts(found: Aligned) -> Iterator[bytes]:
    """Each text's groups as decimal ids: ``a1,a2|b1;a3|b2,b3``."""
    last_a, last_b = (np.zeros(len(ids), bool) for ids in (found.a, found.b))
    last_a[found.a_last] = last_b[found.b_last] = True
    # A token stands behind all tokens of the other list that belong to groups before its
    # own, and a piece also behind its own group's.
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    before_a, before_b = np.concatenate([[0], found.b_last + 1]), found.a_last + 1
    a, b = _decimal(found.a, last_a, "|"), _decimal(found.b, last_b, ";")
    out = np.zeros((len(a) + len(b), max(a.shape[1], b.shape[1])), np.uint8)
    out[np.arange(len(a)) + before_a[group_a], : a.shape[1]] = a
    out[np.arange(len(b)) + before_b[group_b], : b.shape[1]] = b
    filled = out > 0
    text = out[filled].tobytes()
    ends = np.concatenate([[0], np.cumsum(filled.sum(axis=1))])[found.a_bounds + found.b_bounds]
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield text[start : max(end - 1, start)]


@functools.lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _share(spark: SparkSession, byte_level: str | None, pieces: str | None):
    """Both tokenizers' files for all executors, which need no copy of them."""
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        data = f.read()
    with open(tokens.tokenizer_path(byte_level), encoding="utf-8") as f:
        return spark.sparkContext.broadcast((f.read(), data))


def token_groups(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Aligned tokens of every text of ``docs`` (``doc_id``, ``text``): ``doc_id``, the ids
    ``a`` of the byte-level tokenizer and ``b`` of the pieces, and ``a_last`` and ``b_last``,
    the places of each group's last tokens in them.

    Special tokens in a text are plain text. A null or empty text has no tokens, nor has a
    text that either tokenizer changes. Repeated rows are aligned one by one.
    """
    shared = _share(docs.sparkSession, byte_level, pieces)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in groups(texts):
                found = aligner.align(texts[lo:hi])
                columns = [batch.column("doc_id")[lo:hi]]
                for ids, bounds in ((found.a, found.a_bounds), (found.b, found.b_bounds)):
                    columns.append(pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32)))
                for last, bounds in ((found.a_last, found.a_bounds), (found.b_last, found.b_bounds)):
                    at = np.searchsorted(last, bounds)
                    columns.append(pa.ListArray.from_arrays(at.astype(np.int32), (last - np.repeat(bounds[:-1], np.diff(at))).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "a", "b", "a_last", "b_last"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, a array<int>, b array<int>, a_last array<int>, b_last array<int>")


def _summaries(aligner: Aligner, texts: list[str | None]) -> dict[str, pa.Array]:
    found = aligner.align(texts)
    at = np.searchsorted(found.a_last, found.a_bounds)
    links = aligner.links(found).astype("<u4").tobytes()
    return {
        "n_a": pa.array(np.diff(found.a_bounds), pa.int64()),
        "n_b": pa.array(np.diff(found.b_bounds), pa.int64()),
        "n_groups": pa.array(np.diff(at), pa.int64()),
        "groups_sha256": pa.array([hashlib.sha256(t).hexdigest() if t else "" for t in group_texts(found)]),
        "links": pa.array([links[4 * lo : 4 * hi] for lo, hi in zip(at[:-1].tolist(), at[1:].tolist())], pa.binary()),
    }


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each id pair is linked in all ``links``: ``pair`` and ``n``. Tasks count
    their own links first; a task has at most as many pairs as the vocabularies allow."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            some = np.bincount(np.frombuffer(b"".join(batch.column("links").to_pylist()), "<u4"))
            if len(some) > len(total):
                total = np.pad(total, (0, len(some) - len(total)))
            total[: len(some)] += some
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(total[pairs], pa.int64())], ["pair", "n"])

    return aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokenizers(docs: DataFrame, folder: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Alignment of both tokenizers on every text of ``docs`` (``doc_id``, ``text``), and how
    usual its links are in all texts together.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups ``n_groups`` and of
    links ``n_links``; ``n_best``, links whose id pair is the most frequent one of its piece
    (all that share the first place); ``count_sum``, the frequencies of all its links; and
    ``groups_sha256``, the SHA-256 of its groups as text, empty without tokens.

    Texts are encoded once: their links are written below ``folder``, which every executor can
    reach, counted, and read again. For odd texts see ``token_groups``.
    """
    spark = docs.sparkSession
    shared = _share(spark, byte_level, pieces)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in groups(texts):
                columns = {"doc_id": batch.column("doc_id")[lo:hi]} | _summaries(aligner, texts[lo:hi])
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
    aligned = spark.read.parquet(write_table(docs.select("doc_id", "text").mapInArrow(summarize, schema), f"{folder}/links"))
    counted = link_counts(aligned).toPandas()
    aligner = _aligner(*shared.value)
    counts = np.zeros(aligner.pairs, np.int64)
    counts[counted["pair"]] = counted["n"]
    usual = spark.sparkContext.broadcast((counts, counts == aligner.highest(counts)))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = usual.value
        for batch in batches:
            links = [np.frombuffer(v.as_py(), "<u4") for v in batch.column("links")]
            columns = {n: batch.column(n) for n in ("doc_id", "n_a", "n_b", "n_groups")}
            columns["n_links"] = pa.array(map(len, links), pa.int64())
            columns["n_best"] = pa.array([int(best[k].sum()) for k in links], pa.int64())
            columns["count_sum"] = pa.array([int(counts[k].sum()) for k in links], pa.int64())
            columns["groups_sha256"] = batch.column("groups_sha256")
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return aligned.mapInArrow(rate, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def document_alignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Alignment of both tokenizers on all landed documents."""
    return align_tokenizers(read_table(spark, table_dir, "documents"), run_dir(spark, "token-alignment"))
