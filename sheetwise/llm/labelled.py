"""Labelled documents to learn from: a bounded sample, the same at every run."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents that a model learns from at most. The limit bounds the one task that fits
# it and the table of labels sent to every executor.
SAMPLE_ROWS = 20_000


def fold(id_col: str, folds: int) -> Column:
    """Fold of a document: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text``, ``label`` and ``turn`` (a random number fixed by the id) of labelled documents.

    Labels of the fold ``held_out`` are never read. Where more are left, those of the
    smallest ``turn`` are taken. A document with several labels has the largest; rows
    without an id or a label are left out.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")).where("_id is not null and label is not null")
    known = known.where(fold("_id", folds) != held_out).groupBy("_id").agg(F.max("label").alias("label"))
    known = known.withColumn("turn", F.xxhash64("_id")).orderBy("turn", "_id").limit(rows)
    texts = docs.select(F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "_id").select("text", "label", "turn")


def fitted(sample: DataFrame, fit: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> tuple:
    """The one row that ``fit`` makes of the whole sample, in one task and a fixed order."""
    row = sample.repartition(1).sortWithinPartitions("turn", "text").mapInPandas(fit, schema).first()
    return tuple(row) if row else tuple(next(fit(iter(()))).iloc[0])  # an empty table may have no task


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns a raw score into a probability.

    The slope is never negative. Both classes count as if seen once more, on the wrong
    side, so that separable scores still give a finite curve.
    """
    if not len(x):
        return 1.0, 0.0
    middle, spread = x.mean(), x.std() or 1.0
    z = np.append((x - middle) / spread, [-1.0, 1.0])
    y = np.append(y, [1, 0])
    a, b = 1.0, 0.0
    for _ in range(50):
        p = sigmoid(a * z + b)
        w = p * (1 - p) + 1e-9
        grad = np.array([((p - y) * z).sum() + 1e-3 * a, (p - y).sum()])
        hess = np.array([[(w * z * z).sum() + 1e-3, (w * z).sum()], [(w * z).sum(), w.sum() + 1e-9]])
        step = np.linalg.solve(hess, grad)
        a, b = a - np.clip(step[0], -2, 2), b - np.clip(step[1], -2, 2)
    a = max(a, 0.0)
    return float(a / spread), float(b - a * middle / spread)
