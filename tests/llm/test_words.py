"""Texts are worked on a slice at a time, so memory doesn't follow how many there are."""

import tracemalloc

import numpy as np
import pandas as pd

from sheetwise.llm import near_copies, toxicity


def peak_mb(work) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_many_texts_take_little_memory():
    rnd = np.random.default_rng(5)
    texts = [" ".join(f"word{i}" for i in rnd.integers(0, 50_000, 400)) for _ in range(1000)]
    model = toxicity.Model(np.zeros(toxicity.SLOTS, np.float32), 1.0, 1e-6, 0.0, -3.0)
    assert peak_mb(lambda: toxicity._scores(texts, model)) < 40
    rows = pd.DataFrame({"id": range(len(texts)), "text": texts})
    assert peak_mb(lambda: [len(x) for x in near_copies._fingerprints(iter([rows]))]) < 40


def test_learning_takes_little_memory():
    rnd = np.random.default_rng(6)
    texts = [" ".join(f"word{i}" for i in rnd.integers(0, 5_000, 400)) for _ in range(1000)]
    rows = pd.DataFrame({"text": texts, "label": np.arange(1000) % 20 == 0, "turn": np.arange(1000)}).astype({"label": int})
    assert peak_mb(lambda: next(toxicity._fit(iter([rows])))) < 80
