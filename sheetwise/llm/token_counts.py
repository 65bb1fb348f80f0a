"""Token counts of documents that are kept up to date through edits.

A document's text is cut into short pieces at places where a new token begins whatever
stands before, and a segment tree over the pieces holds their letters and tokens. An edit
re-encodes only the pieces that it touches, and the neighbour where it touches a cut, and
then updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sheetwise.llm import tokens
from sheetwise.llm.words import groups

LEAF_CHARS = 512
TREE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
_TREE_SQL = "struct<chars: array<int>, tokens: array<int>>"


class TokenTree:
    """Sums of letters and tokens over a text's pieces; node 1 is the whole text, and
    nodes 2i and 2i + 1 are the halves of node i."""

    def __init__(self, chars: np.ndarray, count: np.ndarray):
        self.chars, self.tokens = chars, count

    @classmethod
    def over(cls, chars: list[int], count: list[int]) -> TokenTree:
        """The tree over pieces of so many letters and tokens."""
        half = 1 << max(len(chars) - 1, 0).bit_length()
        sums = np.zeros((2, 2 * half), np.int64)
        sums[:, half : half + len(chars)] = chars, count
        while half > 1:
            sums[:, half // 2 : half] = sums[:, half : 2 * half].reshape(2, -1, 2).sum(axis=2)
            half //= 2
        return cls(*sums)

    @property
    def leaves(self) -> int:
        return len(self.chars) // 2

    def find(self, at: int) -> tuple[int, int]:
        """The piece with letter ``at`` (the last one beyond the end), and where it begins."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node - self.leaves, start

    def set(self, leaf: int, chars: int, count: int) -> None:
        """Change a piece and the sums above it."""
        node = leaf + self.leaves
        more = np.array([chars - self.chars[node], count - self.tokens[node]])
        while node:
            self.chars[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2


def edit(tokenizer, text: str, tree: TokenTree, at: int, removed: int, added: str, known: dict[str, bytes]) -> tuple[str, int]:
    """Replace ``removed`` letters from ``at`` by ``added``. Updates ``tree``; returns the new
    text and how many letters were encoded again. Places beyond the end mean the end. ``known`` remembers the
    ids of words."""
    at = min(max(at, 0), len(text))
    removed = min(max(removed, 0), len(text) - at)
    # A cut holds as long as the letters on its two sides and its space stay.
    first, start = tree.find(max(at - 2, 0))
    last, end = tree.find(at + removed)
    end += int(tree.chars[last + tree.leaves])
    new = text[start:at] + added + text[at + removed : end]
    parts = list(tokens.pieces(new, LEAF_CHARS))
    room = last - first + 1
    sizes, counts = [len(p) for p in parts], [len(ids) for ids in tokens.encode(tokenizer, parts, known)]
    if len(parts) > room:  # the last piece takes what has no place of its own
        sizes[room - 1 :], counts[room - 1 :] = [sum(sizes[room - 1 :])], [sum(counts[room - 1 :])]
    for i in range(room):
        tree.set(first + i, sizes[i] if i < len(sizes) else 0, counts[i] if i < len(counts) else 0)
    return text[:start] + new + text[end:], len(new)


def _with(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` with columns replaced or added at the end."""
    held = {n: c for n, c in zip(batch.schema.names, batch.columns)} | columns
    return pa.RecordBatch.from_arrays(list(held.values()), list(held))


def _schema(docs: DataFrame, **more: str) -> str:
    held = {f.name: f.dataType.simpleString() for f in docs.schema} | more
    return ", ".join(f"`{n}` {kind}" for n, kind in held.items())


def _trees(encoder, texts: list[str | None], known: dict[str, bytes]) -> Iterator[TokenTree]:
    for lo, hi in groups(texts):
        cut = [list(tokens.pieces(text or "", LEAF_CHARS)) for text in texts[lo:hi]]
        counts = map(len, tokens.encode(encoder, [p for parts in cut for p in parts], known))
        for parts in cut:
            yield TokenTree.over([len(p) for p in parts], [next(counts) for _ in parts])


def _columns(trees: list[TokenTree]) -> dict[str, pa.Array]:
    ends = np.cumsum([0] + [len(t.chars) for t in trees]).astype(np.int32)
    sums = [pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *(getattr(t, k) for t in trees)]).astype(np.int32)) for k in ("chars", "tokens")]
    return {"n_tokens": pa.array([int(t.tokens[1]) for t in trees], pa.int64()), "token_tree": pa.StructArray.from_arrays(sums, fields=list(TREE))}


def _edit_all(encoder, texts: list[str | None], trees: list[TokenTree], edits: list, known: dict[str, bytes]) -> list[int]:
    """Apply each text's edits to it and its tree; returns how many letters were encoded again."""
    again = []
    for i, changes in enumerate(edits):
        done = 0
        for e in changes or []:
            if e is not None:
                texts[i], n = edit(encoder, texts[i] or "", trees[i], e["at"] or 0, e["removed"] or 0, e["added"] or "", known)
                done += n
        again.append(done)
    return again


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` (with ``text``) and two more columns, ``n_tokens`` and ``token_tree``, which
    replace columns of these names. A null text has no tokens and a tree of one piece."""
    shared = tokens.share(docs.sparkSession, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = tokens.load(shared.value), tokens.known_words(shared.value)
        for batch in batches:
            yield _with(batch, _columns(list(_trees(encoder, batch.column("text").to_pylist(), known))))

    return docs.mapInArrow(count, _schema(docs, n_tokens="long", token_tree=_TREE_SQL))


def apply_edits(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Apply the column ``edits`` to ``text`` and bring ``n_tokens`` and ``token_tree`` up to date.

    ``edits`` is an array of ``at``, ``removed`` and ``added``, applied in its order, each to
    the text that the ones before have left. A null array, edit or text to add changes
    nothing or adds nothing, and a null text is edited like an empty one. One more column,
    ``encoded_chars``, says how many letters were encoded again.

    Documents without a ``token_tree`` column are counted first, in the same pass, and also
    get ``tokens_before``, their tokens before the edits.
    """
    shared, counted = tokens.share(docs.sparkSession, tokenizer), "token_tree" in docs.columns

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = tokens.load(shared.value), tokens.known_words(shared.value)
        for batch in batches:
            texts, more = batch.column("text").to_pylist(), {}
            if counted:
                trees = [TokenTree(*(np.array(tree[k].values.to_numpy(), np.int64) for k in ("chars", "tokens"))) for tree in batch.column("token_tree")]
            else:
                trees = list(_trees(encoder, texts, known))
                more["tokens_before"] = pa.array([int(t.tokens[1]) for t in trees], pa.int64())
            again = _edit_all(encoder, texts, trees, batch.column("edits").to_pylist(), known)
            yield _with(batch, {"text": pa.array(texts, batch.schema.field("text").type), **_columns(trees), **more, "encoded_chars": pa.array(again, pa.int64())})

    more = {} if counted else {"tokens_before": "long"}
    return docs.mapInArrow(change, _schema(docs, n_tokens="long", token_tree=_TREE_SQL, **more, encoded_chars="long"))
