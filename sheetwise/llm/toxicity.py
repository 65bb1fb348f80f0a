"""Toxic passages and documents, by maximum-scoring segments of words.

Labelled documents give each five-letter window of a word its log-odds of standing in a
toxic document, against a Dirichlet prior that follows how common the window is at all.
Windows instead of whole words also find forms of a word that no label has shown. A word
scores the surest evidence among its windows, or a small loss without any. One pass over
a document then finds all its passages that score higher than any part or extension of
them. How high clean text of some length scores by chance follows an extreme-value law;
its two constants are fitted on clean documents kept from the counts, and the same
documents turn a document's best passage into a probability.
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

WINDOW = 5
SLOTS = 1 << 20
# Weight of the prior, in documents, and what a word without evidence costs a passage.
PRIOR, LOSS = 10.0, 0.25
# Evidence has at least these log-odds, and at most this share of it is expected to be chance.
LEAST_ODDS, FALSE_SHARE = 2.0, 0.01
REJECT = 0.3
FOLDS, HELD_OUT = 4, 2


@dataclass
class Model:
    evidence: np.ndarray  # score of each window slot, 0 without clear evidence
    decay: float  # chance scores s in clean text thin out as exp(-decay * s)
    rate: float  # chance passages per clean word
    slope: float
    offset: float


def _windows(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of the window at each letter, where each word begins, and the bounds of each
    text in the words. Other characters count as one space."""
    data, begins = words.join_bytes(texts)
    inside = words._IN_WORD[data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    ends = np.flatnonzero(begin)
    bounds = np.searchsorted(ends, begins)
    # Each word with one space before it.
    keep = inside.copy()
    keep[:-1] |= begin[1:]
    text = np.where(inside, data, 32)[keep].astype(np.uint64)
    if begin[0]:
        text = np.insert(text, 0, 32)
    starts = np.flatnonzero(text == 32)
    padded = np.append(text, np.full(WINDOW - 1, 32, np.uint64))
    code, inner = text.copy(), np.ones(len(text), bool)
    for i in range(1, WINDOW):  # a window ends with the space after its word
        letter = padded[i : i + len(text)]
        code |= np.where(inner, letter, 0) << np.uint64(8 * i)
        inner &= letter != 32
    return (words.mix(code) % np.uint64(SLOTS)).astype(np.int64), starts, bounds


def passages(at: np.ndarray, score: np.ndarray, loss: float = LOSS) -> list[tuple[int, int, float]]:
    """All maximal scoring passages, as (first, last, score), of a sequence that has
    ``score`` at the positions ``at`` and ``-loss`` everywhere else.

    Linear in the number of scored positions: each is put on a stack of passages, where
    it is merged with the nearest earlier one that begins lower while it ends higher.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    lower: list[int] = []  # for each, the nearest earlier one that begins lower
    total, last = 0.0, -1
    for i, s in zip(at.tolist(), score.tolist()):
        total -= loss * (i - last - 1)
        first, before = i, total
        total, last = total + s, i
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = lower[k]
            if k < 0 or found[k][3] >= total:
                break
            first, before = found[k][0], found[k][2]
            del found[k:], lower[k:]
        k = len(found) - 1
        while k >= 0 and found[k][2] >= before:
            k = lower[k]
        found.append((first, i, before, total))
        lower.append(k)
    return [(a, b, after - before) for a, b, before, after in found]


def _document_passages(texts, evidence) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Number of words and toxic passages of each text."""
    for lo, hi in words.groups(texts):
        slots, starts, bounds = _windows(texts[lo:hi])
        score = np.maximum.reduceat(evidence[slots], starts) if len(starts) else np.empty(0)
        hits = np.flatnonzero(score > 0)
        cut = np.searchsorted(hits, bounds)
        for i in range(hi - lo):
            own = hits[cut[i] : cut[i + 1]]
            yield int(bounds[i + 1] - bounds[i]), passages(own - bounds[i], score[own]) if len(own) else []


def _surprise(n: np.ndarray, best: np.ndarray, decay: float, rate: float) -> np.ndarray:
    """Minus the log of how many passages as good as ``best`` chance puts in ``n`` clean words."""
    return decay * best - np.log(rate * np.maximum(n, 1))


def _evidence(seen: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Log-odds of each window slot in toxic documents, 0 where chance may explain them.

    ``seen`` counts documents by class (clean, toxic) and slot, ``docs`` by class.
    """
    known, slots = np.flatnonzero(seen.any(axis=0)), seen.shape[1]
    seen = seen[:, known]
    both = seen.sum(axis=0)
    prior = PRIOR * (both + 0.01) / max(docs.sum(), 1)
    clean, toxic = np.log((seen + prior) / (docs[:, None] + PRIOR))
    expected = both * (docs[:, None] / max(docs.sum(), 1))
    surprise = (seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))).sum(axis=0)
    # Chernoff's bound on the chance of so many toxic documents, which holds for few as well.
    chance = np.where(seen[1] > expected[1], np.exp(-surprise), 1.0)
    # The false discovery rate over all windows seen (Benjamini and Hochberg).
    ranked = np.sort(chance)
    below = ranked[ranked <= FALSE_SHARE * np.arange(1, len(ranked) + 1) / max(len(ranked), 1)]
    out = np.zeros(slots)
    out[known] = np.where((toxic - clean > LEAST_ODDS) & (chance <= below.max(initial=0.0)), toxic - clean, 0)
    return out


def _fit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen, docs, kept = np.zeros((2, SLOTS)), np.zeros(2), []
    for part in parts:
        check = part["turn"] % 4 == 0  # these set the probabilities and are not counted
        kept.append(part.loc[check, ["text", "label"]])
        count = part[~check]
        texts, label = count["text"].tolist(), count["label"].to_numpy()
        docs += np.bincount(label, minlength=2)
        for lo, hi in words.groups(texts):
            slots, starts, bounds = _windows(texts[lo:hi])
            owner = np.repeat(np.arange(hi - lo), np.diff(np.append(starts, len(slots))[bounds]))
            pairs = np.sort(owner * SLOTS + slots)
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]  # each window once per document
            toxic = label[lo:hi][pairs // SLOTS] == 1
            seen += [np.bincount(pairs[~toxic] % SLOTS, minlength=SLOTS), np.bincount(pairs[toxic] % SLOTS, minlength=SLOTS)]
    evidence = _evidence(seen, docs)
    rest = pd.concat(kept) if kept else pd.DataFrame({"text": [], "label": []})
    found = list(_document_passages(rest["text"].tolist(), evidence))
    label = rest["label"].to_numpy(dtype=float)
    n = np.array([x for x, _ in found], float)
    best = np.array([max((s for *_, s in p), default=0.0) for _, p in found])
    chance = [s for (_, p), y in zip(found, label) if not y for *_, s in p]
    # One more passage of score 1 keeps both constants finite where clean text has none.
    decay, rate = (len(chance) + 1) / (sum(chance) + 1), (len(chance) + 1) / (n[label == 0].sum() + 1)
    slope, offset = fit_curve(_surprise(n, best, decay, rate), label)
    yield pd.DataFrame({"evidence": [evidence.astype(np.float32).tobytes()], "decay": decay, "rate": rate, "slope": slope, "offset": offset})


def learn(docs: DataFrame, labels: DataFrame, folds: int = FOLDS, held_out: int = HELD_OUT) -> Model:
    """Fit the model on a bounded sample of ``labels`` (``doc_id``, ``toxic``) outside the
    fold ``held_out``. Without labels nothing is toxic."""
    sample = training_sample(docs, labels, "toxic", folds, held_out)
    evidence, *rest = fitted(sample, _fit, "evidence binary, decay double, rate double, slope double, offset double")
    return Model(np.frombuffer(evidence, np.float32), *rest)


def _scores(texts: list[str | None], model: Model) -> tuple[np.ndarray, list]:
    found = list(_document_passages(texts, model.evidence))
    n = np.array([x for x, _ in found], float)
    best = np.array([max((s for *_, s in p), default=0.0) for _, p in found])
    score = sigmoid(model.slope * _surprise(n, best, model.decay, model.rate) + model.offset)
    # A document without any evidence is as clean as can be, however short it is.
    return np.where(best > 0, score, np.minimum(score, 0.01)), [p for _, p in found]


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``passages`` of each row: the first and last word,
    counted from 0, and the score of each toxic passage. A text without words is clean."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            values, found = _scores(batch.column("text").to_pylist(), model)
            spans = [[{"first_word": a, "last_word": b, "score": s} for a, b, s in p] for p in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values), pa.array(spans, kind)], ["doc_id", "score", "passages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, passages array<struct<first_word: int, last_word: int, score: double>>"
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, model: Model, reject: float = REJECT) -> DataFrame:
    """The rows of ``docs`` that score below ``reject``, with all their columns."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text").to_pylist(), model)[0] < reject))

    return docs.mapInArrow(clean, docs.schema)


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every landed document, learned from labels outside the held-out fold."""
    docs = read_table(spark, table_dir, "documents")
    scored = score_documents(docs, learn(docs, read_table(spark, table_dir, "labels")))
    return scored.select(
        "doc_id",
        F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= REJECT).cast("int").alias("predicted"),
        "passages",
    )
