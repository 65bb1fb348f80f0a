"""Knowledge-base jobs: question language and intent tags, keyword / vector / hybrid
paper search, paper summaries, Markdown note entries, index status and the
incremental index update from fetched feed records."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sheetwise.functions.text import strip_ws
from sheetwise.operators import retrieval as R
from sheetwise.operators.tagging import language, tag
from sheetwise.session import table_home
from sheetwise.sources.tables import read_table


def question_language(spark: SparkSession, table_dir: str) -> DataFrame:
    """Vietnamese or English, per question."""
    q = read_table(spark, table_dir, "questions")
    return q.select("question_id", language(F.col("text")).alias("language"))


def question_tagging(spark: SparkSession, table_dir: str) -> DataFrame:
    """Intent tags of every analyze question by ordered keyword rules."""
    q = read_table(spark, table_dir, "questions").where(F.col("channel") == "analyze")
    return q.select("question_id", tag(F.col("text")).alias("_t")).select("question_id", "_t.*")


def paper_text(papers: DataFrame) -> DataFrame:
    return papers.select("id", F.concat(F.lower("title"), F.lit(" "), F.lower(F.coalesce("abstract", F.lit("")))).alias("_t"))


def knowledge_questions(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "questions").where(F.col("channel") == "knowledge")


def keyword_search(spark: SparkSession, table_dir: str, k: int = 3) -> DataFrame:
    """Top 3 papers per knowledge question by rarity-weighted term counts."""
    q = knowledge_questions(spark, table_dir).select("question_id", "text")
    docs = paper_text(read_table(spark, table_dir, "paper_index"))
    return R.keyword_scores(q, "question_id", "text", docs, "id", F.col("_t"), k)


def vector_search(spark: SparkSession, table_dir: str, k: int = 3) -> DataFrame:
    """The 3 papers closest in cosine similarity to each knowledge question's vector."""
    q = knowledge_questions(spark, table_dir).where(F.col("embedding").isNotNull()).select("question_id", "embedding")
    v = read_table(spark, table_dir, "paper_vectors")
    return R.cosine_top_k(q, "question_id", "embedding", v, "id", "embedding", k)


def knowledge_search(spark: SparkSession, table_dir: str, k: int = 3) -> DataFrame:
    """Up to 3 papers per knowledge question: vector hits first, then new keyword hits."""
    q = knowledge_questions(spark, table_dir).where(F.col("embedding").isNotNull())
    vec = R.cosine_top_k(q.select("question_id", "embedding"), "question_id", "embedding", read_table(spark, table_dir, "paper_vectors"), "id", "embedding", k)
    docs = paper_text(read_table(spark, table_dir, "paper_index"))
    kw = R.keyword_scores(q.select("question_id", "text"), "question_id", "text", docs, "id", F.col("_t"), k)
    return R.hybrid(vec, kw, "question_id", k)


def paper_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Short extractive summary and matched business terms of every indexed paper."""
    p = read_table(spark, table_dir, "paper_index")
    a = F.coalesce(F.col("abstract"), F.lit(""))
    return p.select("id", R.extractive_summary(a).alias("summary"), R.matched_terms(a).alias("matched"))


ENTRY_SPLIT = r"\n(?=### \[KB-\d+\] )"
ENTRY_HEAD = r"^### \[KB-(\d+)\] ([^\n]*)"


def note_entries(notes: DataFrame) -> DataFrame:
    """Entries of Markdown notes: each '### [KB-n] title' line at line start opens one."""
    chunks = notes.select("note_path", F.posexplode(F.split(F.concat(F.lit("\n"), F.col("body")), ENTRY_SPLIT)).alias("position", "_c"))
    entries = chunks.where(F.col("position") >= 1).withColumn("_c", F.regexp_replace("_c", r"^\n", ""))
    return entries.select(
        "note_path",
        F.col("position").cast("int").alias("position"),
        F.regexp_extract("_c", ENTRY_HEAD, 1).try_cast("int").alias("kb_no"),
        strip_ws(F.regexp_extract("_c", ENTRY_HEAD, 2)).alias("title"),
        strip_ws(F.regexp_replace("_c", r"^[^\n]*\n?", "")).alias("body"),
    )


def kb_entries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Knowledge notes split into numbered entries."""
    return note_entries(read_table(spark, table_dir, "kb_notes"))


def knowledge_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """Index size, Markdown entry count, their maximum, last index time and topics."""
    idx = read_table(spark, table_dir, "paper_index").agg(
        F.count(F.lit(1)).alias("index_entries"),
        F.max("indexed_at").alias("last_indexed"),
        F.array_sort(F.collect_set("topic")).alias("topics"),
        F.lit(0).alias("_k"),
    )
    md = read_table(spark, table_dir, "kb_notes").agg(
        F.coalesce(F.sum(F.regexp_count(F.col("body"), F.lit(r"(?md)^### \[KB-\d+\]"))), F.lit(0)).cast("bigint").alias("md_entries"),
        F.lit(0).alias("_k"),
    )
    out = idx.join(md, "_k")
    return out.select(
        "index_entries", "md_entries", F.greatest("index_entries", "md_entries").alias("total_entries"), "last_indexed", "topics"
    )


KNOWLEDGE_STATUS_SQL = """
with a as (select (select count(*) from paper_index) as index_entries,
       (select coalesce(sum(len(regexp_extract_all(body, '(?m)^### \\[KB-\\d+\\]'))), 0) from kb_notes)::bigint as md_entries)
select index_entries, md_entries, greatest(index_entries, md_entries) as total_entries,
       (select max(indexed_at) from paper_index) as last_indexed,
       (select list_sort(list_distinct(list(topic))) from paper_index) as topics
from a
"""


def normalise_feed(feed: DataFrame) -> DataFrame:
    """Feed records in the index schema with their md5-based ids.

    arxiv: title/abstract trimmed, line breaks read as spaces, published cut to its
    first 10 characters, id from the trimmed raw title. Other sources keep their
    values and take the id from the raw title. Null abstract/published become ''.
    """
    arxiv = F.col("source") == "arxiv"
    t_trim = strip_ws(F.col("title"))
    title = F.when(arxiv, F.replace(t_trim, F.lit("\n"), F.lit(" "))).otherwise(F.col("title"))
    abstract = F.when(arxiv, F.replace(strip_ws(F.col("abstract")), F.lit("\n"), F.lit(" "))).otherwise(F.col("abstract"))
    published = F.when(arxiv, F.substring("published", 1, 10)).otherwise(F.col("published"))
    id_src = F.when(arxiv, t_trim).otherwise(F.col("title"))
    return feed.select(
        F.substring(F.md5(F.encode(id_src, "UTF-8")), 1, 12).alias("id"),
        title.alias("title"),
        F.coalesce(abstract, F.lit("")).alias("abstract"),
        "link",
        F.coalesce(published, F.lit("")).alias("published"),
        "source",
        "topic",
        F.col("fetched_at").alias("indexed_at"),
        "entry_no",
    )


INDEX_COLUMNS = ["id", "title", "abstract", "link", "published", "source", "topic", "indexed_at"]


def new_entries(feed: DataFrame, index: DataFrame) -> DataFrame:
    """Normalised feed records whose id is not in ``index``, one per id (the earliest fetch)."""
    norm = normalise_feed(feed).join(index.select("id"), "id", "left_anti")
    first = norm.groupBy("id").agg(F.min_by(F.struct(*INDEX_COLUMNS[1:]), F.struct("indexed_at", "entry_no")).alias("_e"))
    return first.select("id", "_e.*")


def update_index(spark: SparkSession, feed: DataFrame, index: DataFrame, appended_path: str) -> DataFrame:
    """Append the new entries of ``feed`` to the index table at ``appended_path``.

    Entries already in ``index`` or already appended by an earlier (possibly
    interrupted) run are skipped, so re-running adds nothing twice. Returns the rows
    added by this run.
    """
    known = index.select("id")
    try:
        known = known.unionByName(spark.read.parquet(appended_path).select("id"))
    except AnalysisException:
        pass
    add = new_entries(feed, known)
    stage = appended_path.rstrip("/") + "_batches"
    batch = os.path.join(stage, f"run={uuid.uuid4().hex}")
    add.write.mode("overwrite").parquet(batch)
    added = spark.read.parquet(batch)
    added.write.mode("append").parquet(appended_path)
    return added


def knowledge_update(spark: SparkSession, table_dir: str, appended_path: str | None = None) -> DataFrame:
    """New papers from the fetched feeds, appended to the knowledge index.

    Each table folder has one appended index, so that a second run, or one after a stop, adds
    nothing again; it returns the same papers.
    """
    feed = read_table(spark, table_dir, "feed_entries")
    index = read_table(spark, table_dir, "paper_index")
    appended_path = appended_path or os.path.join(table_home(spark, table_dir), "paper_index_appended")
    update_index(spark, feed, index, appended_path)
    fetched = normalise_feed(feed).select("id").join(index.select("id"), "id", "left_anti")
    return spark.read.parquet(appended_path).join(fetched, "id", "left_semi").select(INDEX_COLUMNS)
