"""Quality of documents, by a logistic regression over hashed word runs.

Features are single tokens and pairs of neighbours, hashed into a fixed number of slots;
a token is a word or a run of other characters, so odd punctuation and layout count as
well as words. Pairs of token shapes (their kind and capitals) say how a text is written
whatever its words. The weights are learned one document
at a time by the follow-the-regularised-leader rule, which keeps a slot at 0 until it has
proved useful. A score is the sparse dot product of a document's features and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm import words
from sheetwise.llm.labelled import fit_curve, fitted, fold, sigmoid, training_sample
from sheetwise.sources.tables import read_table

SLOTS = 1 << 20
# Step size and its damping; penalties that keep weights at 0 and small.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 1e-4
# Documents learned from at least, by passing several times over a small sample.
STEPS = 20_000
GOOD = 0.3
FOLDS, HELD_OUT = 5, 0


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _class_bytes() -> np.ndarray:
    """Kind of each byte: 0 space, 1 part of a word, 2 anything else."""
    return np.array([1 if c >= 128 or chr(c).isalnum() else 0 if chr(c).isspace() else 2 for c in range(256)], np.int8)


_KIND = _class_bytes()


def features(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, slot and value of each feature, sorted by text. The squares of a text's values
    add up to 1, so long and short texts score alike."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    begins = np.cumsum([0] + [len(p) + 1 for p in parts])
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    kind = _KIND[data]
    first = np.flatnonzero((np.diff(kind, prepend=np.int8(0)) != 0) & (kind > 0))
    if not len(first):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    # A token runs to the next change of kind; spaces weigh nothing in its hash.
    size = np.diff(np.append(first, len(data)))
    upper = (data >= 65) & (data <= 90)
    letter = np.where(kind > 0, data + np.uint8(32) * upper, 0).astype(np.uint64)
    place = np.arange(len(data) - first[0]) - np.repeat(first - first[0], size)
    powers = words._powers(int(size.max()))
    token = words.mix(np.add.reduceat(letter[first[0] :] * powers[place], first - first[0]))
    capitals = np.add.reduceat(upper[first[0] :].astype(np.int64), first - first[0])
    shape = words.mix(np.minimum(capitals, 3).astype(np.uint64) + np.uint64(4) * kind[first].astype(np.uint64))
    owner = np.searchsorted(begins, first, "right") - 1
    same = owner[1:] == owner[:-1]
    pair = words.mix(token[:-1] * np.uint64(3) + token[1:])[same]
    shapes = words.mix(shape[:-1] * np.uint64(5) + shape[1:])[same]
    slot = np.concatenate([token, pair, shapes]) % np.uint64(SLOTS)
    code = np.sort(np.concatenate([owner, owner[1:][same], owner[1:][same]]) * SLOTS + slot.astype(np.int64))
    new = np.flatnonzero(np.diff(code, prepend=-1))
    text, slot = code[new] // SLOTS, code[new] % SLOTS
    value = np.log1p(np.diff(np.append(new, len(code))))
    norm = np.sqrt(np.bincount(text, value * value, len(texts)))
    return text, slot, value / norm[text]


def _raw(texts, weights: np.ndarray, bias: float) -> np.ndarray:
    """Sparse dot product of each text's features with the weights."""
    out = np.full(len(texts), bias)
    for lo, hi in words.groups(texts):
        text, slot, value = features(texts[lo:hi])
        out[lo:hi] += np.bincount(text, weights[slot] * value, hi - lo)
    return out


def _fit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, kept = [], []
    for part in parts:
        check = part["turn"] % 5 == 0  # these set the probabilities and are not learned from
        kept.append(part.loc[check, ["text", "label"]])
        texts, label = part.loc[~check, "text"].tolist(), part.loc[~check, "label"].to_numpy()
        for lo, hi in words.groups(texts):
            text, slot, value = features(texts[lo:hi])
            cut = np.searchsorted(text, np.arange(hi - lo + 1))
            slot, value = slot.astype(np.int32), value.astype(np.float32)
            rows += [(slot[a:b], value[a:b], y) for a, b, y in zip(cut, cut[1:], label[lo:hi])]
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weight(i):
        size = np.abs(z[i]) - L1
        return np.where(size > 0, -np.sign(z[i]) * size / ((BETA + np.sqrt(n[i])) / ALPHA + L2), 0)

    for _ in range(-(-STEPS // len(rows)) if rows else 0):
        for slot, value, y in rows:
            i, x = np.append(slot, SLOTS), np.append(value, np.float32(1))  # the last is the bias
            w = weight(i)
            g = (sigmoid(w @ x) - y) * x
            root = np.sqrt(n[i] + g * g)
            z[i] += g - (root - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    w = weight(np.arange(SLOTS + 1))
    rest = pd.concat(kept) if kept else pd.DataFrame({"text": [], "label": []})
    slope, offset = fit_curve(_raw(rest["text"].tolist(), w[:-1], w[-1]), rest["label"].to_numpy(dtype=float))
    yield pd.DataFrame({"weights": [w[:-1].astype(np.float32).tobytes()], "bias": w[-1], "slope": slope, "offset": offset})


def learn(docs: DataFrame, labels: DataFrame, folds: int = FOLDS, held_out: int = HELD_OUT) -> Model:
    """Fit the model on a bounded sample of ``labels`` (``doc_id``, ``quality``) outside the
    fold ``held_out``. Without labels every document scores one half."""
    sample = training_sample(docs, labels, "quality", folds, held_out)
    weights, *rest = fitted(sample, _fit, "weights binary, bias double, slope double, offset double")
    return Model(np.frombuffer(weights, np.float32), *rest)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better text) of each row. Texts that are
    null or blank have no features and score what the bias alone gives."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = _raw(batch.column("text").to_pylist(), model.weights, model.bias)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sigmoid(model.slope * raw + model.offset))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of every landed document, learned from labels outside the held-out fold."""
    docs = read_table(spark, table_dir, "documents")
    scored = score_documents(docs, learn(docs, read_table(spark, table_dir, "labels")))
    return scored.select(
        "doc_id",
        F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
