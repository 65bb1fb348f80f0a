"""Toxicity and quality: held-out accuracy on made-up documents, passages, odd rows."""

import random

import numpy as np
import pytest

from sheetwise.llm import quality, toxicity
from sheetwise.llm.labelled import fold


def made_up(spark, spoil, n=1200, column="toxic", good=0):
    """Made-up documents; ``spoil`` alters every fourth one, which gets the other label."""
    pick = random.Random(1)
    words = [f"{a}{b}" for a in ("ta", "ri", "mo", "sel", "and", "per") for b in ("ne", "lo", "ti", "rum", "sa", "x")]
    docs, labels = [], []
    for i in range(n):
        text = [pick.choice(words) for _ in range(pick.randint(20, 120))]
        bad = i % 4 == 0
        docs.append((i, " ".join(spoil(text, pick) if bad else text)))
        labels.append((i, (1 - good) if bad else good))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, f"doc_id long, {column} int")


def insult(text, pick):
    at = pick.randint(0, len(text) - 3)
    return text[:at] + [f"vileword{pick.choice('abcdefgh')}{pick.choice('xyz')}" for _ in range(3)] + text[at:]


def junk(text, pick):
    return [w + pick.choice(["!!", "$$$", ""]) for w in text]


def accuracy(rows, labels, least, held):
    truth = {r.doc_id: r[1] for r in labels.collect()}
    return np.mean([(r.score >= least) == (truth[r.doc_id] == 1) for r in rows if r.doc_id in held])


def test_toxicity_on_held_out_documents(spark):
    docs, labels = made_up(spark, insult)
    held = {r[0] for r in docs.where(fold("doc_id", 4) == 2).collect()}
    model = toxicity.learn(docs, labels)
    rows = toxicity.score_documents(docs, model).collect()
    assert len(held) > 200 and accuracy(rows, labels, toxicity.REJECT, held) > 0.98
    assert toxicity.drop_toxic(docs, model).count() == sum(r.score < toxicity.REJECT for r in rows)
    text = {r.doc_id: r.text.split() for r in docs.collect()}
    for r in rows[:40:4]:
        p = max(r.passages, key=lambda p: p.score)
        assert [w[:8] for w in text[r.doc_id][p.first_word : p.last_word + 1]] == ["vileword"] * 3


def test_rare_toxic_windows_are_evidence():
    draw = np.random.default_rng(2)
    docs = np.array([500.0, 70.0])
    seen = np.zeros((2, toxicity.SLOTS))
    both = draw.integers(1, 60, 9000)
    seen[1, :9000] = draw.binomial(both, docs[1] / docs.sum())  # windows that say nothing
    seen[0, :9000] = both - seen[1, :9000]
    seen[1, 9000] = 8
    assert np.flatnonzero(toxicity._evidence(seen, docs)).tolist() == [9000]


def test_quality_on_held_out_documents(spark):
    docs, labels = made_up(spark, junk, column="quality", good=1)
    held = {r[0] for r in docs.where(fold("doc_id", 5) == 0).collect()}
    rows = quality.score_documents(docs, quality.learn(docs, labels)).collect()
    assert len(held) > 150 and accuracy(rows, labels, quality.GOOD, held) > 0.98


def test_passages_equal_all_segments():
    pick = random.Random(6)
    for _ in range(300):
        n = pick.randint(1, 12)
        score = np.array([pick.choice([-0.25, -0.25, 0.3, 1.0]) for _ in range(n)])
        at = np.flatnonzero(score > 0)
        found = toxicity.passages(at, score[at])
        want, left = [], [(0, n)]
        while left:  # by definition: the best segment, then the same on both sides of it
            lo, hi = left.pop()
            best = max(((round(score[a:b].sum(), 9), a - b, -a, a, b) for a in range(lo, hi) for b in range(a + 1, hi + 1)), default=(0,))
            if best[0] > 0:
                want.append(best[0])
                left += [(lo, best[3]), (best[4], hi)]
        assert np.isclose(sum(s for *_, s in found), sum(want)) and np.isclose(max([s for *_, s in found], default=0), max(want, default=0))


@pytest.mark.parametrize("job, column", [(toxicity, "toxic"), (quality, "quality")])
def test_odd_rows(spark, odd_docs, no_docs, job, column):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (3, None), (None, 1), (5, 0)], f"doc_id long, {column} int")
    for known in (labels, labels.limit(0)):
        rows = job.score_documents(odd_docs, job.learn(odd_docs, known)).collect()
        assert len(rows) == 10 and all(0 <= r.score <= 1 for r in rows)
    assert job.score_documents(no_docs, job.learn(no_docs, labels)).count() == 0
