"""From landed documents to token files for training, in stages.

Each stage takes ``(spark, docs, table_dir)`` and returns what it keeps; its result is
written as Parquet and read again as the next stage's documents. All stages but the last
return the columns they were given. A stage learns and counts on the documents it gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm import benchmark_leaks, mixing, near_copies, token_files, toxicity
from sheetwise.session import cut_lineage, run_dir
from sheetwise.sources.tables import read_table, write_table


def without_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that are not toxic; documents without text stay."""
    return toxicity.drop_toxic(docs, toxicity.learn(docs, read_table(spark, table_dir, "labels")))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, an id for each different text of an id: the id itself for one of
    them, a hash for others."""
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    several = docs.select("doc_id", text.alias("_text")).distinct().groupBy("doc_id").agg(F.min("_text").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    several = cut_lineage(several)
    if several.isEmpty():
        return docs.withColumn("_key", F.col("doc_id"))
    other = F.col("_first").isNotNull() & (text != F.col("_first"))
    keyed = docs.join(several.drop("_n"), "doc_id", "left").withColumn("_key", F.when(other, F.xxhash64("doc_id", text)).otherwise(F.col("doc_id")))
    return keyed.select(*docs.columns, "_key")


def without_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near copies. Different texts under one id are different
    documents, of equal ones one stays; documents without an id can't be compared and all
    stay."""
    keyed = _keyed(docs.where(F.col("doc_id").isNotNull()))
    copies = near_copies.near_copy_groups(keyed, id_col="_key").where("not kept").select("_key")
    named = keyed.join(copies, "_key", "left_anti").dropDuplicates(["_key"])
    return named.select(docs.columns).union(docs.where(F.col("doc_id").isNull()))


def without_benchmarks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    return benchmark_leaks.drop_leaked(docs, read_table(spark, table_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The documents' text in the proportions of the mix; some of it twice, some left out."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Token files of the mix; one row per document in them, as read back."""
    return token_files.read_token_files(token_files.write_token_files(docs, run_dir(spark, "token-files")))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_copies),
    ("benchmark passages", without_benchmarks),
    ("source mix", mixed),
    ("token files", packed),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the landed documents and return the last one's result."""
    docs, folder = read_table(spark, table_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = spark.read.parquet(write_table(stage(spark, docs, table_dir), f"{folder}/{i}"))
    return docs
