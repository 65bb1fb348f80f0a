"""Keyword and vector retrieval against brute force on built papers and questions."""

import math

import numpy as np
from pyspark.sql import functions as F

from sheetwise.operators import retrieval as R

# Made-up papers and questions for the test.
PAPERS = [
    ("p1", "Demand forecasting for retail", "Forecast demand. Forecasting helps retail stores plan stock for the week ahead!"),
    ("p2", "Anomaly detection", None),
    ("p3", "Customer segmentation with RFM", "Customers are grouped. Recency frequency monetary scores drive the segments of customer data."),
    ("p4", "Pricing", "Retail pricing and revenue: a study of price, demand and sales in small shops across five cities."),
]
QUESTIONS = [(1, "  forecast demand?"), (2, "retail, pricing; revenue"), (3, "zzz"), (4, "cast"), (5, "")]


def brute(k=3):
    texts = [(i, t.lower() + " " + (a or "").lower()) for i, t, a in PAPERS]
    n = len(texts)
    out = []
    for qid, q in QUESTIONS:
        terms = []
        for tok in q.lower().split():
            tok = tok.strip(".,?!;:")
            if tok and tok not in terms:
                terms.append(tok)
        scores = []
        for pid, t in texts:
            s = 0.0
            for term in terms:
                tf = t.count(term)
                if tf:
                    df = sum(1 for _, x in texts if term in x)
                    s += tf * (math.log((n + 1) / (df + 1)) + 1)
            s = round(s, 4)
            if s > 0:
                scores.append((-s, pid))
        for r, (s, pid) in enumerate(sorted(scores)[:k]):
            out.append((qid, r + 1, pid, -s))
    return sorted(out)


def test_keyword_scores(spark):
    papers = spark.createDataFrame(PAPERS, "id string, title string, abstract string")
    docs = papers.select("id", F.concat(F.lower("title"), F.lit(" "), F.lower(F.coalesce("abstract", F.lit("")))).alias("t"))
    q = spark.createDataFrame(QUESTIONS, "qid long, text string")
    got = sorted(tuple(r) for r in R.keyword_scores(q, "qid", "text", docs, "id", F.col("t"), 3).collect())
    assert got == brute()


def test_cosine_top_k_and_hybrid(spark):
    rng = np.random.default_rng(0)
    items = rng.normal(size=(40, 8))
    items[5] = items[3]  # an exact copy: equal scores break ties by id
    queries = rng.normal(size=(6, 8))
    idf = spark.createDataFrame([(f"i{j:02d}", [float(x) for x in v]) for j, v in enumerate(items)], "id string, v array<float>")
    qdf = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(queries)], "qid long, v array<float>")
    got = sorted(tuple(r) for r in R.cosine_top_k(qdf, "qid", "v", idf, "id", "v", 3).collect())
    a = queries.astype(np.float32).astype(float)
    b = items.astype(np.float32).astype(float)
    s = (a / np.linalg.norm(a, axis=1, keepdims=True)) @ (b / np.linalg.norm(b, axis=1, keepdims=True)).T
    want = []
    for i in range(len(a)):
        order = sorted(range(len(b)), key=lambda j: (-s[i, j], f"i{j:02d}"))[:3]
        want += [(i, r + 1, f"i{j:02d}", s[i, j]) for r, j in enumerate(order)]
    assert [g[:3] for g in got] == [w[:3] for w in sorted(want)]
    assert all(math.isclose(g[3], w[3], rel_tol=1e-9) for g, w in zip(got, sorted(want)))
    vec = spark.createDataFrame([(1, 1, "x", 0.9), (1, 2, "y", 0.8)], "qid long, rank int, id string, score double")
    kw = spark.createDataFrame([(1, 1, "y", 5.0), (1, 2, "z", 4.0), (1, 3, "w", 3.0), (2, 1, "x", 1.0)], "qid long, rank int, id string, score double")
    h = sorted(tuple(r) for r in R.hybrid(vec, kw, "qid", 3).collect())
    assert h == [(1, 1, "x", "vector", 0.9), (1, 2, "y", "vector", 0.8), (1, 3, "z", "keyword", 4.0), (2, 1, "x", "keyword", 1.0)]


def test_summary_and_terms(spark):
    df = spark.createDataFrame([("Short one. This sentence has five words here! Tiny. Another sentence with enough words in it? Last sentence is also long enough.",), ("",), ("no end",)], "a string")
    got = [tuple(r) for r in df.select(R.extractive_summary(F.col("a")), R.matched_terms(F.col("a"))).collect()]
    assert got[0][0] == "This sentence has five words here! Another sentence with enough words in it? Last sentence is also long enough."
    assert got[1] == ("", []) and got[2][0] == "no end"


def test_best_matches_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(R, "QUERY_BLOCK", 40)
    monkeypatch.setattr(R, "ITEM_BLOCK", 300)
    rng = np.random.default_rng(2)
    items, queries = rng.normal(size=(1000, 6)), rng.normal(size=(100, 6))
    items[400:600] = items[7]  # equal scores: the smallest ids win
    queries[0] = items[7]
    table = lambda x, name: spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], f"{name} long, v array<double>")
    got = R.cosine_top_k(table(queries, "qid"), "qid", "v", table(items, "item"), "item", "v", 3).orderBy("qid", "rank").collect()
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    want = np.argsort(-np.round(unit(queries) @ unit(items).T, 12), axis=1, kind="stable")[:, :3]
    assert [r.id for r in got] == want.ravel().tolist() and want[0].tolist() == [7, 400, 401]


def test_roughly_equal_scores_are_told_apart():
    # Differences too small for single precision, in more columns than one product takes.
    angle = 1e-5 * np.random.default_rng(3).permutation(9000) / 9000
    found, scores = R.best_matches(np.array([[0.0, 1.0]]), np.column_stack([np.cos(angle), np.sin(angle)]), 3)
    assert found[0].tolist() == np.argsort(-angle)[:3].tolist() and (np.diff(scores[0]) < 0).all()


def test_large_tables_are_copied_to_few_blocks():
    for queries, items in ((30_000, 28_000), (300_000, 280_000), (1_800_000, 1_700_000), (1_000_000, 10), (10, 1_000_000)):
        query_blocks, item_blocks = R.block_counts(queries, items, 200)
        assert queries <= query_blocks * R.QUERY_BLOCK and items <= item_blocks * R.ITEM_BLOCK
        assert queries * item_blocks + items * query_blocks <= 16 * (queries + items)
    assert np.prod(R.block_counts(300_000, 280_000, 200)) >= 200


def test_keyword_scores_with_documents_dealt_to_many_tasks(spark, monkeypatch):
    papers = spark.createDataFrame(PAPERS, "id string, title string, abstract string")
    docs = papers.select("id", F.concat(F.lower("title"), F.lit(" "), F.lower(F.coalesce("abstract", F.lit("")))).alias("t"))
    q = spark.createDataFrame(QUESTIONS, "qid long, text string")
    for name in ("DOCS_OF_TASK", "SCORES_OF_TASK", "FEW_ROWS"):
        monkeypatch.setattr(R, name, 1)
    assert sorted(tuple(r) for r in R.keyword_scores(q, "qid", "text", docs, "id", F.col("t"), 3).collect()) == brute()
