"""Near copies of documents against all pairs by exact similarity."""

import random

import numpy as np

from sheetwise.llm import near_copies
from sheetwise.llm.near_copies import SIMILARITY, near_copy_groups, signatures, similarity


def by_sets(a: str, b: str) -> float:
    x, y = ({tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (a.split(), b.split()))
    return len(x & y) / len(x | y)


def test_signature_agreement_estimates_similarity():
    pick = random.Random(2)
    words = [f"w{pick.randint(0, 500)}" for _ in range(300)]
    for edits in (2, 8, 20):
        other = list(words)
        for i in pick.sample(range(300), edits):
            other[i] = "new"
        a, b = " ".join(words), " ".join(other)
        one, two = signatures([a, b], 3000)
        assert abs(similarity(a, b) - by_sets(a, b)) < 1e-9
        assert abs((one == two).mean() - by_sets(a, b)) < 0.04


def test_signature_follows_repeats_where_they_count():
    a, b = "a b c d e f " * 30 + "x y z", "a b c d e f " * 10 + "x y z"
    one, two = signatures([a, b], 3000, repeats=True)
    assert similarity(a, b) > 0.6 > similarity(a, b, repeats=True)
    assert abs((one == two).mean() - similarity(a, b, repeats=True)) < 0.04


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 20)  # large groups take several blocks
    pick = random.Random(4)
    docs = [" ".join(f"w{pick.randint(0, 4000)}" for _ in range(120)) for _ in range(80)]
    for base, copies, most in ((3, 90, 7), (5, 1, 2), (6, 4, 3)):
        for _ in range(copies):
            words = docs[base].split()
            for i in pick.sample(range(120), pick.randint(0, most)):
                words[i] = f"n{pick.randint(0, 9999)}"
            docs.append(" ".join(words))
    pick.shuffle(docs)
    group = np.arange(len(docs))
    close = np.array([[by_sets(a, b) >= SIMILARITY for a in docs] for b in docs])
    for _ in range(20):
        group = np.array([group[row].min() for row in close])
    got = {r.doc_id: r for r in near_copy_groups(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()}
    assert [got[i].group_id for i in range(len(docs))] == group.tolist()
    assert all(r.kept == (r.doc_id == r.group_id) for r in got.values())


def test_odd_rows(odd_docs, no_docs):
    got = sorted((r.doc_id, r.group_id) for r in near_copy_groups(odd_docs).collect())
    assert got == [(i, i) for i in range(1, 8)]
    assert near_copy_groups(no_docs).count() == 0
