"""Benchmark passages in documents: whole, edited, partial and absent ones."""

import random

from sheetwise.llm import benchmark_leaks
from sheetwise.llm.benchmark_leaks import Block, align, drop_leaked, leaked_passages
from sheetwise.llm.words import word_hashes


def score_by_table(a, b) -> float:
    best, rows = 0.0, [[0.0] * (len(b) + 1)]
    for x in a:
        row = [0.0]
        for j, y in enumerate(b, 1):
            row.append(max(0.0, rows[-1][j - 1] + (1 if x == y else -1), rows[-1][j] - 1, row[-1] - 1))
        rows.append(row)
        best = max(best, *row)
    return best


def test_alignment_has_the_best_score():
    pick = random.Random(5)
    for _ in range(200):
        a, b = ([pick.choice("abcd") for _ in range(pick.randint(1, 14))] for _ in range(2))
        score, first, last = align(word_hashes([" ".join(a)])[0], word_hashes([" ".join(b)])[0])
        assert score == score_by_table(a, b)
        if score:
            assert score_by_table(a, b[first : last + 1]) == score


def test_edited_copies_are_found(spark):
    pick = random.Random(7)
    text = lambda n: [f"w{pick.randint(0, 3000)}" for _ in range(n)]
    items = [(i, text(40)) for i in range(20)]
    docs, want = [], set()
    for i, words in items:
        edited = [w if pick.random() > 0.08 else "other" for w in words if pick.random() > 0.04]
        docs += [(10 * i, text(80) + words + text(30)), (10 * i + 1, text(80) + edited + text(30)), (10 * i + 2, text(150)), (10 * i + 3, text(50) + words[:8] + text(50))]
        want |= {(10 * i, i), (10 * i + 1, i)}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    found = leaked_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert all((r.score, r.first_word, r.last_word) == (1.0, 80, 119) for r in found if r.doc_id % 10 == 0)
    assert {r.doc_id % 10 for r in drop_leaked(docs, items).collect()} == {2, 3}


def test_partial_copies_are_found_however_many_there_are(spark):
    pick = random.Random(11)
    text = lambda n: [f"w{pick.randint(0, 3000)}" for _ in range(n)]
    half, spread = text(40), text(40)
    thinned = [w if i % 4 else "other" for i, w in enumerate(spread)]
    items = spark.createDataFrame([(1, " ".join(half)), (2, " ".join(spread))], "item_id long, text string")
    for copies, others in ((1, 20), (60, 1500)):
        docs = [(i, text(60) + half[:18] + text(60)) for i in range(copies)] + [(10_000 + i, text(60) + thinned + text(60)) for i in range(copies)]
        docs += [(20_000 + i, text(100)) for i in range(others)]
        docs = spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")
        found = {(r.doc_id, r.item_id) for r in leaked_passages(docs, items).collect()}
        assert found == {(i, 1) for i in range(copies)} | {(10_000 + i, 2) for i in range(copies)}
        assert drop_leaked(docs, items).count() == others


def test_every_passage_that_scores_is_found(monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "PLACES", 50)
    pick = random.Random(13)
    text = lambda n: [pick.choice("abcdefghijkl") for _ in range(n)]
    items, docs = [text(pick.randint(4, 14)) for _ in range(12)], [text(pick.randint(0, 60)) for _ in range(60)]
    found = {(i, item): score for i, item, score, *_ in Block(list(range(12)), [" ".join(x) for x in items]).leaks([" ".join(x) for x in docs], 0.4)}
    best = {(i, k): score_by_table(item, doc) for i, doc in enumerate(docs) for k, item in enumerate(items)}
    assert found == {(i, k): s / len(items[k]) for (i, k), s in best.items() if s >= max(0.4 * len(items[k]), 4)}


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "a text without an id"), (3, "a text without an id"), (None, "word")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_passages(odd_docs, items).collect()}
    assert found == {(None, 3), (6, None)}
    assert drop_leaked(odd_docs, items).count() == 8
    assert drop_leaked(odd_docs, items.limit(0)).count() == 10
    assert leaked_passages(no_docs, items).count() == 0 and drop_leaked(no_docs, items).columns == odd_docs.columns
