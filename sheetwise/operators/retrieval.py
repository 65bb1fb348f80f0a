"""Keyword and vector retrieval over a paper index, for many queries at once.

Keyword scoring counts substring occurrences of each query term in a paper's text.
Because a term holds no white space, its occurrences lie inside single words, so the
work is an inverted index: distinct paper words are cut into substrings of the term
lengths in use and equi-joined with the distinct terms. Queries with the same term
set are scored once.

Vector search is a blocked matrix product: queries and papers are hashed into blocks
of bounded size, each (query block, paper block) pair is one grouped pandas call
that keeps the best k per query, and a final per-query top-k merges the blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.functions.text import U, ws_tokens
from sheetwise.session import cut_lineage

# Characters stripped from both ends of a query token.
TERM_PUNCTUATION = ".,?!;:"


def terms_of(text: Column) -> Column:
    """Distinct lower-case white-space tokens with '.,?!;:' stripped from both ends."""
    strip = "[" + "".join("\\" + c for c in TERM_PUNCTUATION) + "]+"
    toks = F.transform(ws_tokens(F.lower(text)), lambda t: F.regexp_replace(t, f"^{strip}|{strip}$", ""))
    return F.array_distinct(F.filter(toks, lambda t: t != F.lit("")))


# Documents whose words one task counts, and pairs of a term set and a document that it scores.
DOCS_OF_TASK, SCORES_OF_TASK = 5000, 1 << 20
# Rows up to which a table is sent to every task.
FEW_ROWS = 1 << 20


def _small(df: DataFrame) -> DataFrame:
    """``df``, computed once and marked to be sent to every task if it has few rows."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= FEW_ROWS else df


def keyword_scores(queries: DataFrame, qid: str, qtext: str, docs: DataFrame, did: str, dtext: Column, k: int = 3) -> DataFrame:
    """Top ``k`` documents per query by sum over terms of tf * (ln((N+1)/(df+1)) + 1),
    rounded to 4 decimals, score > 0, ties by document id. Result: qid, rank, id, score.

    Documents are dealt to tasks by number before their words are counted, since the bytes of
    a file say little about how much its texts unfold to.
    """
    spark = queries.sparkSession
    q = queries.select(F.col(qid).alias("qid"), F.array_sort(terms_of(F.col(qtext))).alias("_terms"))
    qsets = q.select("_terms").distinct().withColumn("_set", F.xxhash64("_terms"))
    qmap = q.join(qsets, "_terms").select("qid", "_set")
    set_terms = _small(qsets.select("_set", F.explode("_terms").alias("term")).distinct())
    terms = set_terms.select("term").distinct().withColumn("_len", F.length("term"))
    lengths = sorted(r[0] for r in terms.select("_len").distinct().collect())
    n_docs = docs.count()
    if not lengths or n_docs == 0:
        return spark.createDataFrame([], f"{qid} bigint, rank int, id string, score double")
    texts = docs.select(F.col(did).alias("id"), dtext.alias("text")).repartition(math.ceil(n_docs / DOCS_OF_TASK), "id")
    each = texts.select("id", F.explode(ws_tokens(F.col("text"))).alias("word"))
    words = each.groupBy("id", "word").agg(F.count(F.lit(1)).alias("wn"))
    vocab = each.select("word").distinct().withColumn("_wl", F.length("word"))
    lens = F.array(*[F.lit(n) for n in lengths])
    subs = vocab.select(
        "word",
        F.explode(
            F.flatten(
                F.transform(
                    F.filter(lens, lambda n: n <= F.col("_wl")),
                    lambda n: F.transform(F.sequence(F.lit(1), F.col("_wl") - n + 1), lambda p: F.substring(F.col("word"), p, n)),
                )
            )
        ).alias("term"),
    ).distinct()
    hits = _small(subs.join(terms, "term").select(
        "word", "term", ((F.length("word") - F.length(F.replace(F.col("word"), F.col("term"), F.lit("")))) / F.col("_len")).cast("long").alias("occ")
    ))
    tf = cut_lineage(words.join(hits, "word").groupBy("id", "term").agg(F.sum(F.col("wn") * F.col("occ")).alias("tf")))
    idf = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).select(
        "term", (F.log((F.lit(n_docs) + 1) / (F.col("df") + 1)) + 1).alias("idf")
    )
    weighted = tf.join(idf, "term").select("id", "term", (F.col("tf") * F.col("idf")).alias("w"))
    tasks = min(n_docs, math.ceil(n_docs * set_terms.select("_set").distinct().count() / SCORES_OF_TASK))
    scores = weighted.repartition(tasks, "id").join(set_terms, "term").groupBy("_set", "id").agg(F.round(F.sum("w"), 4).alias("score"))
    scores = scores.where(F.col("score") > 0)
    w = Window.partitionBy("_set").orderBy(F.col("score").desc(), F.col("id"))
    top = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return qmap.join(top, "_set").select(F.col("qid").alias(qid), "rank", "id", "score")


# Most rows of a query block and of an item block; larger blocks are copied less often.
QUERY_BLOCK = ITEM_BLOCK = 1 << 17
# Pairs of a query and an item that are worth a task of their own.
PAIRS_OF_TASK = 1 << 28
# Queries and items multiplied at once, and the strips whose maxima tell where to look.
QUERIES_AT_ONCE, ITEMS_AT_ONCE, STRIPS = 256, 16384, 128
# More than single precision can be off for a cosine.
SLACK = 1e-5


def _directions(vectors: pd.Series) -> np.ndarray:
    v = np.vstack(vectors.to_numpy()).astype(np.float64)
    with np.errstate(invalid="ignore", divide="ignore"):
        return v / np.linalg.norm(v, axis=1, keepdims=True)


def best_matches(a: np.ndarray, b: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each direction of ``a`` the numbers of its ``k`` best in ``b`` by cosine, the first of
    equal ones, and their scores; what has no direction (NaN) comes last.

    A product in single precision finds the few that can be among the best; only these are
    scored in double precision.
    """
    k, strips = min(k, len(b)), max(STRIPS, k)
    rough_a, rough_b = np.nan_to_num(a).astype(np.float32), np.zeros((-(-len(b) // strips) * strips, b.shape[1]), np.float32)
    rough_b[: len(b)] = np.nan_to_num(b)
    blank = np.flatnonzero(np.append(np.isnan(b).any(axis=1), np.ones(len(rough_b) - len(b), bool)))
    step = -(-ITEMS_AT_ONCE // strips) * strips
    best, scores = np.empty((len(a), k), np.int64), np.empty((len(a), k))
    room = np.empty(min(step, len(rough_b)) * QUERIES_AT_ONCE, np.float32)
    for i in range(0, len(a), QUERIES_AT_ONCE):
        some = np.ascontiguousarray(rough_a[i : i + QUERIES_AT_ONCE].T)
        n = some.shape[1]
        floor = np.full(n, -np.inf, np.float32)
        who, which, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for j in range(0, len(rough_b), step):
            # Queries lie side by side, so that maxima are taken of many at once.
            part = rough_b[j : j + step]
            rough = np.matmul(part, some, out=room[: len(part) * n].reshape(-1, n))
            rough[blank[(blank >= j) & (blank < j + step)] - j] = -2
            rough = rough.reshape(-1, strips, n)
            most = rough.max(axis=0)
            if j == 0:
                floor = np.partition(most, strips - k, axis=0)[strips - k]
            strip, row = np.nonzero(most >= floor - SLACK)
            layer, hit = np.nonzero(rough[:, strip, row] >= floor[row] - SLACK)
            row, col = row[hit], j + layer * strips + strip[hit]
            row, col = row[col < len(b)], col[col < len(b)]
            exact = np.concatenate([np.einsum("ij,ij->i", a[i + row[m : m + 65536]], b[col[m : m + 65536]]) for m in range(0, len(row), 65536)] or [score[:0]])
            who, which, score = np.concatenate([who, row]), np.concatenate([which, col]), np.concatenate([score, exact])
            order = np.lexsort((which, -np.nan_to_num(score, nan=-2.0), who))
            who, which, score = who[order], which[order], score[order]
            place = np.arange(len(who)) - np.searchsorted(who, who)
            who, which, score, place = (x[place < k] for x in (who, which, score, place))
            full = place == k - 1
            floor[who[full]] = np.maximum(floor[who[full]], np.nan_to_num(score[full], nan=-2.0).astype(np.float32))
        best[i : i + n], scores[i : i + n] = which.reshape(-1, k), score.reshape(-1, k)
    return best, scores


def block_counts(queries: int, items: int, tasks: int) -> tuple[int, int]:
    """Into how many blocks queries and items are dealt.

    Every query is copied once per item block and every item once per query block, so there
    are no more pairs of blocks than memory or ``tasks`` ask for, and blocks of both sides are
    about as large.
    """
    qb, ib = max(1, math.ceil(queries / QUERY_BLOCK)), max(1, math.ceil(items / ITEM_BLOCK))
    wanted = min(tasks, math.ceil(queries * items / PAIRS_OF_TASK))
    if qb * ib < wanted:
        qb = max(qb, min(wanted, round(math.sqrt(wanted * queries / items))))
        ib = max(ib, math.ceil(wanted / qb))
    return qb, ib


def cosine_top_k(queries: DataFrame, qid: str, qvec: str, items: DataFrame, iid: str, ivec: str, k: int = 3) -> DataFrame:
    """Best ``k`` items per query by cosine similarity (ties by item id ascending).
    Result: qid, rank, id, score."""
    nq, ni = queries.count(), items.count()
    qb, ib = block_counts(nq, ni, int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    id_type, qid_type = dict(items.dtypes)[iid], dict(queries.dtypes)[qid]
    q = queries.select(F.col(qid).alias("qid"), F.col(qvec).alias("qv")).withColumn(
        "qblk", F.pmod(F.xxhash64("qid"), F.lit(qb)).cast("int")
    ).withColumn("iblk", F.explode(F.sequence(F.lit(0), F.lit(ib - 1))))
    it = items.select(F.col(iid).alias("id"), F.col(ivec).alias("iv")).withColumn(
        "iblk", F.pmod(F.xxhash64("id"), F.lit(ib)).cast("int")
    ).withColumn("qblk", F.explode(F.sequence(F.lit(0), F.lit(qb - 1))))

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"qid": [], "id": [], "score": []})
        right = right.sort_values("id", kind="stable")
        found, scores = best_matches(_directions(left["qv"]), _directions(right["iv"]), k)
        return pd.DataFrame({"qid": left["qid"].to_numpy().repeat(found.shape[1]), "id": right["id"].to_numpy()[found.ravel()], "score": scores.ravel()})

    # As many tasks as pairs of blocks: the work grows with their product, not with their bytes.
    q, it = (x.repartition(qb * ib, "qblk", "iblk") for x in (q, it))
    part = q.groupBy("qblk", "iblk").cogroup(it.groupBy("qblk", "iblk")).applyInPandas(
        best, f"qid {qid_type}, id {id_type}, score double"
    )
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("id"))
    top = part.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(F.col("qid").alias(qid), "rank", "id", "score")


def hybrid(vector_hits: DataFrame, keyword_hits: DataFrame, qid: str, k: int = 3) -> DataFrame:
    """Vector hits in their order, then keyword hits not already returned, cut at ``k``."""
    v = vector_hits.select(qid, "id", "score", F.lit(0).alias("_p"), F.col("rank").alias("_r"), F.lit("vector").alias("source"))
    kw = keyword_hits.join(vector_hits.select(qid, "id"), [qid, "id"], "left_anti").select(
        qid, "id", "score", F.lit(1).alias("_p"), F.col("rank").alias("_r"), F.lit("keyword").alias("source")
    )
    w = Window.partitionBy(qid).orderBy("_p", "_r")
    both = v.unionByName(kw).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return both.select(qid, "rank", "id", "source", "score")


# Business terms looked for in abstracts, in priority order.
BUSINESS_TERMS = [
    "revenue", "sales", "forecast", "prediction", "retail", "customer", "profit", "inventory",
    "demand", "pricing", "recommendation", "anomaly", "doanh thu", "dự báo", "khách hàng", "bán lẻ",
]


def extractive_summary(text: Column, sentences: int = 3, min_words: int = 5, fallback_chars: int = 300) -> Column:
    """First ``sentences`` sentences with at least ``min_words`` words, else the first
    ``fallback_chars`` characters. Sentences end at '.', '!' or '?' before white space."""
    parts = F.split(text, U + r"(?<=[.!?])\s+")
    good = F.filter(parts, lambda s: F.size(ws_tokens(s)) >= min_words)
    return F.when(F.size(good) > 0, F.array_join(F.slice(good, 1, sentences), " ")).otherwise(F.substring(text, 1, fallback_chars))


def matched_terms(text: Column, terms: list[str] = BUSINESS_TERMS, limit: int = 3) -> Column:
    low = F.lower(text)
    return F.slice(F.filter(F.array(*[F.lit(t) for t in terms]), lambda t: F.instr(low, t) > 0), 1, limit)
