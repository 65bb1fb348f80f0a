"""The aggregate analyses behind business questions: ranking, trend, comparison,
distribution, profitability, summary, histogram and monthly totals.

Each function takes a DataFrame and column names and returns a DataFrame. Grouped
sums use Spark's partial (map-side) aggregation, so only one row per group and
partition crosses the shuffle. Top-k is an ``orderBy().limit()`` which Spark plans
as TakeOrderedAndProject (a per-partition heap, no full sort).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.operators.stats import exact_quantiles, global_quantiles, scalar_row


def rank_by(df: DataFrame, metric: str, dimension: str, top_n: int = 10, order: str = "desc") -> DataFrame:
    """Sum ``metric`` per ``dimension`` and keep the top (or bottom) ``top_n``.

    Rows with a null metric or dimension are ignored; ties break on the dimension
    ascending. Result: ``rank``, ``dimension``, ``value``.
    """
    sums = (
        df.where(F.col(metric).isNotNull() & F.col(dimension).isNotNull())
        .groupBy(dimension)
        .agg(F.sum(metric).alias("value"))
    )
    key = F.col("value").desc() if order == "desc" else F.col("value").asc()
    top = sums.orderBy(key, F.col(dimension).asc()).limit(top_n)
    # The window runs over at most top_n rows, after the limit.
    w = Window.orderBy(key, F.col(dimension).asc())
    return top.select(F.row_number().over(w).alias("rank"), dimension, "value")


TREND_LABELS = {
    "quarter": lambda d: F.last_day(F.add_months(F.trunc(d, "quarter"), 2)),
    "month": lambda d: F.last_day(d),
    "week": lambda d: F.date_add(F.trunc(d, "week"), 6),
    "day": lambda d: d,
}


def trend_freq(span_days: int) -> str:
    """Bucket size for a date span: > 730 days quarter, > 180 month, > 60 week, else day."""
    if span_days > 730:
        return "quarter"
    if span_days > 180:
        return "month"
    if span_days > 60:
        return "week"
    return "day"


def trend(df: DataFrame, metric: str, date: str, freq: str = "auto") -> DataFrame:
    """Sum ``metric`` per period; every period from the first to the last is present (0 if empty).

    Labels: quarter/month = last day of the period, week = the Sunday ending a
    Monday..Sunday week, day = the date. ``freq='auto'`` picks the size from the date
    span (one small aggregate). Result: ``bucket``, ``freq``, ``value``.
    """
    rows = df.where(F.col(date).isNotNull() & F.col(metric).isNotNull()).select(
        F.col(date).cast("date").alias("_d"), F.col(metric).alias("_v")
    )
    lo, hi = scalar_row(rows, F.min("_d"), F.max("_d"))
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bucket date, freq string, value bigint")
    if freq == "auto":
        freq = trend_freq((hi - lo).days)
    label = TREND_LABELS[freq]
    sums = rows.groupBy(label(F.col("_d")).alias("bucket")).agg(F.sum("_v").alias("value"))
    n = _bucket_count(lo, hi, freq)
    first = label(F.lit(lo))
    step = {
        "quarter": lambda i: F.last_day(F.add_months(F.trunc(F.lit(lo), "quarter"), i * 3 + 2)),
        "month": lambda i: F.last_day(F.add_months(F.trunc(F.lit(lo), "month"), i)),
        "week": lambda i: F.date_add(first, i * 7),
        "day": lambda i: F.date_add(first, i),
    }[freq]
    cal = spark.range(n).select(step(F.col("id").cast("int")).alias("bucket"))
    return (
        cal.join(sums, "bucket", "left")
        .select("bucket", F.lit(freq).alias("freq"), F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))
    )


def _bucket_count(lo: dt.date, hi: dt.date, freq: str) -> int:
    if freq == "day":
        return (hi - lo).days + 1
    if freq == "week":
        a = lo - dt.timedelta(days=lo.weekday())
        b = hi - dt.timedelta(days=hi.weekday())
        return (b - a).days // 7 + 1
    months = (hi.year - lo.year) * 12 + hi.month - lo.month
    if freq == "month":
        return months + 1
    return ((hi.month - 1) // 3 - (lo.month - 1) // 3 + (hi.year - lo.year) * 4) + 1


def compare(df: DataFrame, metric: str, dimension: str) -> DataFrame:
    """Total, average and count of ``metric`` per ``dimension`` (nulls ignored), total desc."""
    return (
        df.where(F.col(metric).isNotNull() & F.col(dimension).isNotNull())
        .groupBy(dimension)
        .agg(F.sum(metric).alias("total"), F.avg(metric).alias("average"), F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("total").desc(), F.col(dimension))
    )


def distribution(df: DataFrame, metric: str, by: list[str] | None = None) -> DataFrame:
    """count, mean, median, std (n-1), min, max, q25, q75 of non-null ``metric`` (per ``by``)."""
    keys = list(by or [])
    rows = df.where(F.col(metric).isNotNull())
    if not keys:
        med, q25, q75 = global_quantiles(rows, metric, [0.5, 0.25, 0.75])
        m = rows.agg(
            F.count(F.lit(1)).alias("count"), F.avg(metric).alias("mean"), F.stddev_samp(metric).alias("std"),
            F.min(metric).cast("double").alias("min"), F.max(metric).cast("double").alias("max"),
        )
        return m.select("count", "mean", F.lit(med).cast("double").alias("median"), "std", "min", "max",
                        F.lit(q25).cast("double").alias("q25"), F.lit(q75).cast("double").alias("q75"))
    moments = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(metric).alias("mean"),
        F.stddev_samp(metric).alias("std"),
        F.min(metric).cast("double").alias("min"),
        F.max(metric).cast("double").alias("max"),
    )
    qs = exact_quantiles(rows, metric, [0.5, 0.25, 0.75], ["median", "q25", "q75"], by=keys)
    joined = moments.join(qs, keys, "left")
    return joined.select(*(by or []), "count", "mean", "median", "std", "min", "max", "q25", "q75")


def profitability(
    df: DataFrame, revenue: str, cost: str, dimension: str | None = None, zero_margin: str = "null"
) -> DataFrame:
    """Revenue, cost, profit and margin (half-even, 2 dp) per ``dimension`` or overall.

    Null revenue/cost count as 0. Margin is null when revenue is 0 (per dimension) or
    0 (``zero_margin='zero'``, the whole-table form).
    """
    rows = df.where(F.col(dimension).isNotNull()) if dimension else df
    aggs = [
        F.coalesce(F.sum(revenue), F.lit(0)).cast("bigint").alias("total_revenue"),
        F.coalesce(F.sum(cost), F.lit(0)).cast("bigint").alias("total_cost"),
    ]
    out = rows.groupBy(dimension).agg(*aggs) if dimension else rows.agg(*aggs)
    out = out.withColumn("profit", F.col("total_revenue") - F.col("total_cost"))
    margin = F.bround(F.col("profit") * 100.0 / F.col("total_revenue"), 2)
    fallback = F.lit(None).cast("double") if zero_margin == "null" else F.lit(0.0)
    out = out.withColumn("margin_pct", F.when(F.col("total_revenue") != 0, margin).otherwise(fallback))
    if dimension:
        out = out.orderBy(F.col("profit").desc(), F.col(dimension))
    return out


def monthly(df: DataFrame, metric: str, date: str) -> DataFrame:
    """Total and average of ``metric`` per calendar month present (month = first day)."""
    return (
        df.where(F.col(date).isNotNull() & F.col(metric).isNotNull())
        .groupBy(F.trunc(F.col(date), "month").alias("month"))
        .agg(F.sum(metric).alias("total"), F.avg(metric).alias("average"))
    )


def histogram(df: DataFrame, metric: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins between min and max; the maximum falls in the last.

    Bin b holds lower + (b-1)w <= x < lower + b w. All bins are present (0 if empty);
    if min = max there is a single bin holding every value.
    """
    rows = df.where(F.col(metric).isNotNull()).select(F.col(metric).cast("double").alias("_x"))
    lo, hi = scalar_row(rows, F.min("_x"), F.max("_x"))
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        return rows.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(1).alias("bin"), F.lit(lo).alias("lower"), F.lit(hi).alias("upper"), "count"
        )
    width = (hi - lo) / bins
    x = F.col("_x")
    b = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1
    # Correct floating rounding so that the bin satisfies its defining inequalities.
    b = F.when(x < F.lit(lo) + (b - 1) * F.lit(width), b - 1).when(x >= F.lit(lo) + b * F.lit(width), b + 1).otherwise(b)
    b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    counts = rows.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    cal = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return cal.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def top_bottom(df: DataFrame, metric: str, dimension: str, k: int = 3, bottom_if_more_than: int = 6) -> DataFrame:
    """Top k and (when more than ``bottom_if_more_than`` groups exist) bottom k groups."""
    sums = df.where(F.col(metric).isNotNull() & F.col(dimension).isNotNull()).groupBy(dimension).agg(
        F.sum(metric).alias("value")
    )
    n = sums.count()
    top = _ranked(sums, dimension, k, "desc").withColumn("side", F.lit("top"))
    if n <= bottom_if_more_than:
        return top.select("side", "rank", dimension, "value")
    bottom = _ranked(sums, dimension, k, "asc").withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).select("side", "rank", dimension, "value")


def _ranked(sums: DataFrame, dimension: str, k: int, order: str) -> DataFrame:
    key = F.col("value").desc() if order == "desc" else F.col("value").asc()
    top = sums.orderBy(key, F.col(dimension)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(key, F.col(dimension))))


def extremes(df: DataFrame, dimension: str, measures: list[str]) -> DataFrame:
    """Per measure, the group with the largest and the smallest value (ties by group asc)."""
    rows = [
        df.agg(
            F.lit(m).alias("measure"),
            F.min_by(F.col(dimension), F.struct(-F.col(m).cast("double"), F.col(dimension))).alias("best"),
            F.max(F.col(m)).cast("double").alias("best_value"),
            F.min_by(F.col(dimension), F.struct(F.col(m).cast("double"), F.col(dimension))).alias("worst"),
            F.min(F.col(m)).cast("double").alias("worst_value"),
        )
        for m in measures
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out

