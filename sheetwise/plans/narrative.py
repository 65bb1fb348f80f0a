"""Narrative jobs: one sentence per region and recommendations per uploaded file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.operators import analyses as A
from sheetwise.operators.cleaning import iqr_fences
from sheetwise.operators.insights import recommendation, region_sentence
from sheetwise.sources.tables import read_table


# Changes of a month's revenue below this are not worth advice.
STEADY_PCT = 5.0


def narrative_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """A Vietnamese and an English sentence per region: revenue, rank and margin."""
    prof = A.profitability(read_table(spark, table_dir, "revenue_rows"), "doanh_thu", "chi_phi", "khu_vuc")
    # One row per region: the ranking window spans the region table only.
    w = Window.orderBy(F.col("total_revenue").desc(), F.col("khu_vuc"))
    ranked = prof.withColumn("rank", F.row_number().over(w)).withColumn("regions", F.count(F.lit(1)).over(Window.partitionBy()))
    parts = [
        ranked.select(
            "khu_vuc", F.lit(lang).alias("language"), F.col("total_revenue").alias("revenue"), "rank", "margin_pct",
            region_sentence(F.col("khu_vuc"), F.col("total_revenue"), F.col("rank"), F.col("regions"), F.col("margin_pct"), lang).alias("text"),
        )
        for lang in ("vi", "en")
    ]
    return parts[0].unionByName(parts[1])


def recommendations(spark: SparkSession, table_dir: str, low_margin_pct: float = 10.0) -> DataFrame:
    """At most one recommendation per analysis for every revenue file, each with the fact that
    calls for it: revenue at all, a clear change from the first month to the last, lines
    beyond the IQR fences of the file, a low margin, or less than a year of data."""
    df = read_table(spark, table_dir, "revenue_rows")
    month = df.where(F.col("ngay").isNotNull()).groupBy("upload_id", F.trunc("ngay", "month").alias("m")).agg(
        F.coalesce(F.sum("doanh_thu"), F.lit(0)).alias("v")
    )
    trend = month.groupBy("upload_id").agg(
        F.min_by("v", "m").alias("first_month"), F.max_by("v", "m").alias("last_month"), F.count(F.lit(1)).alias("months")
    )
    fences = iqr_fences(df, "doanh_thu", 1.5, by=["upload_id"])
    x = F.col("doanh_thu")
    per = df.join(fences, "upload_id", "left").groupBy("upload_id").agg(
        F.count(F.when((x < F.col("lo")) | (x > F.col("hi")), 1)).alias("anomalies"),
        F.coalesce(F.sum("doanh_thu"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("chi_phi"), F.lit(0)).alias("cost"),
    )
    facts = per.join(trend, "upload_id", "left").withColumn(
        "margin_pct", F.when(F.col("revenue") != 0, F.bround((F.col("revenue") - F.col("cost")) * 100.0 / F.col("revenue"), 2))
    )
    change = F.try_divide((F.col("last_month") - F.col("first_month")) * 100.0, F.abs("first_month"))
    percent = F.round(F.abs(change)).cast("long")
    rows = []
    for lang in ("vi", "en"):
        advise = lambda analysis, fact, text: F.struct(F.lit(analysis).alias("analysis"), fact.cast("double").alias("fact"), text.alias("text"))
        items = [
            F.when(F.col("revenue") > 0, advise("ranking", F.col("revenue"), recommendation("ranking", lang))),
            F.when(change <= -STEADY_PCT, advise("trend", change, recommendation("trend_down", lang, percent))),
            F.when(change >= STEADY_PCT, advise("trend", change, recommendation("trend_up", lang, percent))),
            F.when(F.col("anomalies") > 0, advise("anomaly", F.col("anomalies"), recommendation("anomaly", lang, F.col("anomalies")))),
            F.when(F.col("margin_pct") < low_margin_pct, advise("profitability", F.col("margin_pct"), recommendation("profitability", lang, F.col("margin_pct")))),
            F.when(F.col("months") < 12, advise("forecast", F.col("months"), recommendation("forecast", lang, F.col("months")))),
        ]
        rows.append(
            facts.select("upload_id", F.explode(F.array_compact(F.array(*items))).alias("_r")).select(
                "upload_id", F.lit(lang).alias("language"), "_r.analysis", "_r.fact", F.col("_r.text").alias("recommendation")
            )
        )
    return rows[0].unionByName(rows[1])
