"""Mixing sources: targets, permutations, words taken and the texts of the mix."""

import re
from collections import Counter

import numpy as np
import pytest

from sheetwise.llm import mixing
from sheetwise.llm.mixing import WORD, Shuffle, mixed_documents, plan_mix, target_words


def test_targets_stop_at_twice_the_size():
    assert target_words([100, 100, 100], [3, 1, 2], 300) == [150, 50, 100]
    assert target_words([10, 100, 100], [3, 1, 2], 270) == pytest.approx([20, 250 / 3, 500 / 3])
    assert target_words([10, 40, 200], [3, 2, 1], 375) == [20, 80, 275]
    assert target_words([0, 0], [3, 1], 0) == [0, 0]


@pytest.mark.parametrize("n", [1, 2, 3, 17, 64, 1000])
def test_shuffle_is_a_permutation(n):
    order = Shuffle(n, 5)
    numbers = order.at(np.arange(n))
    assert sorted(numbers) == list(range(n)) and (order.place(numbers) == np.arange(n)).all()


def test_words_taken(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 20)
    docs = [(i, f"s{i % 5 % 4}", " ".join(f"d{i}w{j}" for j in range(i % 50))) for i in range(200)]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string")
    planned, pieces = plan_mix(table)
    targets = {r.source: r.target for r in planned.collect()}
    taken = {r[0]: r[1] for r in pieces.groupBy("source").sum("words").collect()}
    assert {s: round(t) for s, t in targets.items()} == taken
    assert pieces.select("shard").distinct().count() > 10
    words = Counter(w for r in mixed_documents(table).collect() for w in r.text.split())
    assert max(words.values()) <= 2 and sum(words.values()) == sum(taken.values())
    key = lambda p: sorted(map(tuple, p.collect()))
    assert key(pieces) == key(plan_mix(table)[1])


def test_odd_rows(odd_docs, no_docs):
    mix = mixed_documents(odd_docs)
    planned, _ = plan_mix(odd_docs)
    size = lambda t: len(re.findall(WORD, t or ""))
    got, want = Counter(), {r.source: round(r.target) for r in planned.collect()}
    for r in mix.collect():
        got[r.source] += size(r.text)
    assert {s: n for s, n in want.items() if n} == dict(got) and mix.columns == odd_docs.columns
    assert sum(r["copies"] for r in planned.collect()) == 10
    assert mixed_documents(no_docs).count() == 0
