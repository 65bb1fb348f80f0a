"""One entry point for a question's analysis on one table: apply the structured
filters and the named period, then run the analysis named by the intent."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.operators import analyses as A
from sheetwise.operators import anomaly as AN
from sheetwise.operators import segment as G
from sheetwise.operators import series as S
from sheetwise.operators.cleaning import apply_filters, time_filter
from sheetwise.operators.profile import summarize

ANALYSES = ("ranking", "trend", "comparison", "distribution", "profitability", "summary", "anomaly", "forecast", "segmentation")


def segments(rows: DataFrame, metric: str, dimension: str, k: int = 3) -> DataFrame:
    """Up to ``k`` clusters of the values of ``dimension`` by their total of ``metric``, lines
    and mean per line: size, share and mean features of each."""
    features = ["total", "lines", "per_line"]
    value = F.col(metric).cast("double")
    each = rows.where(F.col(dimension).isNotNull()).groupBy(dimension).agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("total"), F.count(F.lit(1)).cast("double").alias("lines"), F.coalesce(F.avg(value), F.lit(0.0)).alias("per_line")
    ).cache()
    k = min(k, each.select(*features).distinct().limit(k).count())
    if k < 2:  # all alike: one segment
        return each.agg(F.lit(1).alias("cluster_id"), F.count(F.lit(1)).alias("size"), F.lit(100.0).alias("pct"), *[F.avg(f).alias(f) for f in features]).where("size > 0")
    vectors = G.assemble(each, features)
    model, _ = G.fit_best(vectors, k)
    return G.describe_clusters(each, model.transform(vectors), dimension, features, features).drop("prediction")


def analyze(
    df: DataFrame,
    analysis_type: str,
    metric: str | None = None,
    dimension: str | None = None,
    date: str | None = None,
    cost: str | None = None,
    top_n: int = 10,
    sort_order: str = "desc",
    time_filter_name: str = "all_time",
    filters: Sequence[dict] = (),
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Result table of one analysis; unknown types fall back to the summary. The period
    'custom' takes the days ``start`` to ``end``, both included."""
    rows = apply_filters(df, filters)
    if date and time_filter_name != "all_time":
        rows = time_filter(rows, date, time_filter_name, start=start, end=end)
    if analysis_type == "ranking":
        return A.rank_by(rows, metric, dimension, top_n, sort_order)
    if analysis_type == "segmentation":
        return segments(rows, metric, dimension)
    if analysis_type == "trend":
        return A.trend(rows, metric, date)
    if analysis_type == "comparison":
        return A.compare(rows, metric, dimension)
    if analysis_type == "distribution":
        return A.distribution(rows, metric)
    if analysis_type == "profitability":
        return A.profitability(rows, metric, cost, dimension)
    if analysis_type == "anomaly":
        return AN.summary(AN.iqr_flags(rows, [metric]), "iqr")
    if analysis_type == "forecast":
        daily = S.daily_series(rows.withColumn("_all", F.lit("all")), "_all", date, metric, fill_gaps=True)
        return S.simple_forecast(daily, ["_all"], date, 30).drop("_all")
    return summarize(rows)
