"""Answering analyze questions on their uploaded files, for all questions at once.

Each question is tagged (analysis type, metric, period, dimensions, top-n, order);
its columns are picked by business role from a common view of the three sheet kinds
(revenue, expense and stock lines); questions asking the same thing of the same file
share one request. Lines are first summed into a per-file monthly cube of the role
columns; grouped analyses join their requests to that cube, and only statistics of
single lines (distribution, summary, anomaly) join the lines themselves. Every
analysis type is one grouped Spark job over all of its requests -- no per-question loop.

Result rows (long form): question_id, analysis_type, metric, dimension, time_filter,
kind ('row' for the answer table, 'fact' for narrative facts, 'reason' where there is no
answer), label, measure, value, rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.operators.group_clusters import cluster_groups
from sheetwise.operators.stats import exact_quantiles
from sheetwise.operators.tagging import tag
from sheetwise.session import cut_lineage
from sheetwise.sources.tables import read_table

REQUEST = ["upload_id", "analysis_type", "metric", "dimension", "time_filter", "top_n", "sort_order"]

# Question dimension -> column of the common line view.
DIMENSIONS = {"product": "product", "region": "region", "customer": "customer", "category": "category", "time": "month"}


def lines_view(spark: SparkSession, table_dir: str) -> DataFrame:
    """Revenue, expense and stock lines in one schema of roles:
    (upload_id, date, product, region, customer, category, revenue, cost, quantity)."""
    rev = read_table(spark, table_dir, "revenue_rows").select(
        "upload_id", F.col("ngay").alias("date"), F.col("san_pham").alias("product"), F.col("khu_vuc").alias("region"),
        F.col("khach_hang").alias("customer"), F.col("danh_muc").alias("category"),
        F.col("doanh_thu").cast("double").alias("revenue"), F.col("chi_phi").cast("double").alias("cost"),
        F.col("so_luong").cast("double").alias("quantity"),
    )
    exp = read_table(spark, table_dir, "expense_rows").select(
        "upload_id", F.col("ngay").alias("date"), F.col("loai_chi_phi").alias("product"), F.lit(None).cast("string").alias("region"),
        F.col("nguoi_phu_trach").alias("customer"), F.col("danh_muc").alias("category"),
        F.lit(None).cast("double").alias("revenue"), F.col("so_tien").cast("double").alias("cost"), F.lit(None).cast("double").alias("quantity"),
    )
    inv = read_table(spark, table_dir, "inventory_rows").select(
        "upload_id", F.col("ngay_cap_nhat_cuoi").alias("date"), F.col("mat_hang").alias("product"), F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("customer"), F.lit(None).cast("string").alias("category"),
        (F.col("xuat_trong_ky") * F.col("gia_ban")).cast("double").alias("revenue"),
        (F.col("xuat_trong_ky") * F.col("gia_von")).cast("double").alias("cost"), F.col("xuat_trong_ky").cast("double").alias("quantity"),
    )
    return rev.unionByName(exp).unionByName(inv)


def _metric_value(metric: Column) -> Column:
    return (
        F.when(metric == "revenue", F.col("revenue"))
        .when(metric == "cost", F.col("cost"))
        .when(metric == "quantity", F.col("quantity"))
        .when(metric.isin("profit", "margin_pct"), F.col("revenue") - F.col("cost"))
    )


CUBE_KEYS = ["upload_id", "mdate", "product", "region", "customer", "category"]


def line_cube(lines: DataFrame) -> DataFrame:
    """Lines summed per (upload, month, product, region, customer, category): every
    grouped analysis and every named period (whole months up to the latest date) can
    be answered from these sums, so requests join the cube instead of the lines."""
    profit = F.col("revenue") - F.col("cost")
    return lines.groupBy(*CUBE_KEYS).agg(
        F.sum("revenue").alias("s_revenue"), F.count("revenue").alias("c_revenue"),
        F.sum("cost").alias("s_cost"), F.count("cost").alias("c_cost"),
        F.sum("quantity").alias("s_quantity"), F.count("quantity").alias("c_quantity"),
        F.sum(profit).alias("s_profit"), F.count(profit).alias("c_profit"),
        F.sum(F.when(profit.isNotNull(), F.col("revenue"))).alias("s_rev_p"),
    )


def _cube_pick(metric: Column) -> tuple[Column, Column]:
    """(sum, count) columns of the cube for a request's metric."""
    s = (
        F.when(metric == "revenue", F.col("s_revenue")).when(metric == "cost", F.col("s_cost"))
        .when(metric == "quantity", F.col("s_quantity")).otherwise(F.col("s_profit"))
    )
    c = (
        F.when(metric == "revenue", F.col("c_revenue")).when(metric == "cost", F.col("c_cost"))
        .when(metric == "quantity", F.col("c_quantity")).otherwise(F.col("c_profit"))
    )
    return s, c


def _period(tf: Column, d: Column, anchor: Column) -> Column:
    m0 = F.trunc(anchor, "month")
    y0 = F.trunc(anchor, "year")
    return (
        F.when(tf == "last_month", (d >= F.add_months(m0, -1)) & (d < m0))
        .when(tf == "last_3_months", (d >= F.add_months(m0, -3)) & (d < m0))
        .when(tf == "last_6_months", (d >= F.add_months(m0, -6)) & (d < m0))
        .when(tf == "last_year", (d >= F.add_months(y0, -12)) & (d < y0))
        .when(tf == "ytd", (d >= y0) & (d <= anchor))
        .otherwise(F.lit(True))
    )


def requests_of(spark: SparkSession, table_dir: str, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(question -> request id, distinct requests with resolved metric and dimension)."""
    q = read_table(spark, table_dir, "questions").where((F.col("channel") == "analyze") & F.col("upload_id").isNotNull())
    tagged = q.select("question_id", "upload_id", tag(F.col("text")).alias("t")).select("question_id", "upload_id", "t.*")
    # What the lines of each upload can answer with; a metric or dimension that a question
    # names but its upload lacks gives way to the first that is there.
    dims = ["product", "category", "region", "customer"]
    has = lines.groupBy("upload_id").agg(
        F.count("revenue").alias("_revenue"), F.count("cost").alias("_cost"), F.count("quantity").alias("_quantity"), F.max("date").alias("anchor"),
        *[F.count(d).alias(f"_{d}") for d in dims],
    )
    t = tagged.join(has, "upload_id")
    auto = F.when(F.col("_revenue") > 0, "revenue").when(F.col("_cost") > 0, "cost").otherwise("quantity")
    asked = F.col("metric")
    there = F.when(asked.isin("profit", "margin_pct"), (F.col("_revenue") > 0) & (F.col("_cost") > 0))
    for m in ("revenue", "cost", "quantity"):
        there = there.when(asked == m, F.col(f"_{m}") > 0)
    metric = F.when(there, asked).otherwise(auto)
    dim_map = F.create_map(*[F.lit(x) for kv in DIMENSIONS.items() for x in kv])
    named = F.coalesce(dim_map[F.coalesce(F.try_element_at(F.col("dimensions"), F.lit(1)), F.lit("product"))], F.lit("product"))
    dimension = F.when(~named.isin(*dims), named)
    for d in dims:
        dimension = dimension.when((named == d) & (F.col(f"_{d}") > 0), d)
    for d in dims:
        dimension = dimension.when(F.col(f"_{d}") > 0, d)
    dimension = dimension.otherwise("month")
    t = t.withColumn("metric", metric).withColumn("dimension", dimension)
    t = t.withColumn("req", F.xxhash64(*REQUEST))
    # Tagging runs Python once per question; the tagged table is materialised once
    # because every analysis branch reads it.
    t = cut_lineage(t.select("question_id", "req", *REQUEST, "anchor"))
    qmap = t.select("question_id", "req")
    reqs = t.select("req", *REQUEST, "anchor").dropDuplicates(["req"])
    return qmap, reqs


def _grouped(rows: DataFrame) -> DataFrame:
    """Per (request, label) over cube rows: value of the metric (margin as a ratio of sums)."""
    s_col, c_col = _cube_pick(F.col("metric"))
    g = rows.withColumn("_s", s_col).withColumn("_c", c_col).where(F.col("_c") > 0).groupBy("req", "label").agg(
        F.sum("_s").alias("_s"), F.sum("_c").alias("_n"), F.sum("s_rev_p").alias("_rev"), F.first("metric").alias("metric"),
        F.first("top_n").alias("top_n"), F.first("sort_order").alias("sort_order"), F.first("analysis_type").alias("analysis_type"),
        F.coalesce(F.sum("s_revenue"), F.lit(0.0)).alias("_revenue"), F.coalesce(F.sum("s_cost"), F.lit(0.0)).alias("_cost"),
    )
    value = F.when(F.col("metric") == "margin_pct", F.when(F.col("_rev") != 0, F.col("_s") * 100.0 / F.col("_rev"))).otherwise(F.col("_s"))
    return g.withColumn("value", value)


def _measures(**values: Column) -> Column:
    """An array of ``measure`` and ``value`` for each named value."""
    return F.array(*[F.struct(F.lit(name).alias("measure"), v.cast("double").alias("value")) for name, v in values.items()])


def _top(g: DataFrame, by_asc: Column | None = None) -> DataFrame:
    key = F.when(F.col("sort_order") == "asc", F.col("value")).otherwise(-F.col("value"))
    w = Window.partitionBy("req").orderBy(key.asc_nulls_last(), F.col("label"))
    return g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("top_n"))


def analyze_question(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answer rows and facts for every analyze question on its upload."""
    lines = lines_view(spark, table_dir).withColumn("mdate", F.trunc("date", "month"))
    qmap, reqs = requests_of(spark, table_dir, lines)
    a = F.col("analysis_type")
    line_types = ["distribution", "summary", "anomaly", "segmentation"]
    # Grouped analyses read the cube; statistics of single lines read the lines, and
    # only for the requests that need them.
    cube = cut_lineage(line_cube(lines))
    crows = reqs.where(~a.isin(line_types)).join(cube, "upload_id").where(_period(F.col("time_filter"), F.col("mdate"), F.col("anchor")))
    crows = crows.withColumn("month", F.date_format("mdate", "yyyy-MM"))
    rows = reqs.where(a.isin(line_types)).join(lines, "upload_id").where(_period(F.col("time_filter"), F.col("date"), F.col("anchor")))
    rows = rows.withColumn("_v", _metric_value(F.col("metric")))
    dim_col = F.coalesce(*[F.when(F.col("dimension") == d, F.col(d)) for d in ("product", "region", "customer", "category", "month")])
    out = []

    # Rankings, comparisons and profitability: per-group values, top-n.
    gr = crows.where(a.isin("ranking", "comparison", "profitability")).withColumn("label", dim_col).where(F.col("label").isNotNull())
    g = _top(_grouped(gr))
    profit = F.col("_revenue") - F.col("_cost")
    margin = F.when(F.col("_revenue") != 0, F.bround(profit * 100.0 / F.col("_revenue"), 2))
    measures = (
        F.when(F.col("analysis_type") == "comparison", _measures(total=F.col("_s"), mean=F.col("_s") / F.col("_n"), count=F.col("_n")))
        .when(F.col("analysis_type") == "profitability", _measures(total_revenue=F.col("_revenue"), total_cost=F.col("_cost"), profit=profit, margin_pct=margin))
        .otherwise(F.array(F.struct(F.col("metric").alias("measure"), F.col("value").cast("double").alias("value"))))
    )
    out.append(g.select("req", F.lit("row").alias("kind"), "label", "rank", F.explode(measures).alias("_m")).select("req", "kind", "label", "_m.measure", "_m.value", "rank"))

    # Segmentation: groups of similar lines among those asked for.
    segment_values = ["quantity", "revenue", "cost"]
    sg = cluster_groups(rows.where(a == "segmentation"), "req", segment_values, segment_values)
    shown = _measures(size=F.col("size"), pct=F.col("pct"), **{f"mean_{c}": F.col(c) for c in segment_values})
    out.append(sg.select("req", F.lit("row").alias("kind"), F.concat(F.lit("segment "), F.col("cluster_id").cast("string")).alias("label"), F.col("cluster_id").alias("rank"), F.explode(shown).alias("_m")).select(
        "req", "kind", "label", "_m.measure", "_m.value", "rank"))

    # Trend: monthly totals in month order.
    tr = crows.where((a == "trend") & F.col("month").isNotNull()).withColumn("label", F.col("month"))
    tg = _grouped(tr)
    out.append(tg.select("req", F.lit("row").alias("kind"), "label", "value",
                         F.row_number().over(Window.partitionBy("req").orderBy("label")).alias("rank")))

    # Distribution and summary: statistics of the line values.
    ds = rows.where(a.isin("distribution", "summary") & F.col("_v").isNotNull())
    stats = ds.groupBy("req").agg(
        F.count(F.lit(1)).cast("double").alias("count"), F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("std"),
        F.min("_v").alias("min"), F.max("_v").alias("max"), F.sum("_v").alias("total"),
    )
    qs = exact_quantiles(ds, "_v", [0.25, 0.5, 0.75], ["q25", "median", "q75"], by=["req"])
    names = ["count", "mean", "median", "std", "min", "max", "q25", "q75", "total"]
    st = stats.join(qs, "req", "left").select(
        "req", F.explode(F.array(*[F.struct(F.lit(n).alias("label"), F.col(n).alias("value"), F.lit(i + 1).alias("rank")) for i, n in enumerate(names)])).alias("_x")
    )
    out.append(st.select("req", F.lit("fact").alias("kind"), "_x.label", "_x.value", "_x.rank"))

    # Anomaly: lines outside the request's 1.5 IQR fences.
    an = rows.where((a == "anomaly") & F.col("_v").isNotNull())
    fq = exact_quantiles(an, "_v", [0.25, 0.75], ["q1", "q3"], by=["req"])
    flagged = an.join(fq, "req").groupBy("req").agg(
        F.count(F.lit(1)).cast("double").alias("total_rows"),
        F.count(F.when((F.col("_v") < F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) | (F.col("_v") > F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))), 1)).cast("double").alias("anomaly_count"),
    ).withColumn("anomaly_pct", F.round(F.col("anomaly_count") * 100 / F.col("total_rows"), 2))
    out.append(flagged.select("req", F.explode(F.array(*[F.struct(F.lit(n).alias("label"), F.col(n).alias("value"), F.lit(i + 1).alias("rank")) for i, n in enumerate(["total_rows", "anomaly_count", "anomaly_pct"])])).alias("_x")).select(
        "req", F.lit("fact").alias("kind"), "_x.label", "_x.value", "_x.rank"))

    # Forecast: next month from the last three monthly totals and their trend.
    fc = _grouped(crows.where((a == "forecast") & F.col("month").isNotNull()).withColumn("label", F.col("month")))
    wl = Window.partitionBy("req").orderBy(F.col("label").desc())
    last3 = fc.withColumn("_r", F.row_number().over(wl)).where(F.col("_r") <= 3)
    proj = last3.groupBy("req").agg(
        F.avg("value").alias("sma"), F.regr_slope("value", (3 - F.col("_r")).cast("double")).alias("slope"), F.count(F.lit(1)).alias("_n")
    ).select("req", F.when(F.coalesce(F.col("slope"), F.lit(0.0)) > 0, F.col("sma") * 1.02).otherwise(F.col("sma") * 0.99).alias("value"))
    out.append(proj.select("req", F.lit("fact").alias("kind"), F.lit("next_month").alias("label"), "value", F.lit(1).alias("rank")))

    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o, allowMissingColumns=True)
    info = reqs.select("req", "analysis_type", "metric", "dimension", "time_filter")
    # Questions without an answer say why.
    asked = read_table(spark, table_dir, "questions").where("channel = 'analyze'").select("question_id", "upload_id")
    answers = qmap.join(cut_lineage(res), "req")
    open_ones = asked.join(answers.select("question_id"), "question_id", "left_anti").join(qmap, "question_id", "left")
    reason = (
        F.when(F.col("upload_id").isNull(), "the question names no file")
        .when(F.col("req").isNull(), "the file has no lines")
        .otherwise("the file has no such values in the period")
    )
    reasons = open_ones.select("question_id", "req", F.lit("reason").alias("kind"), reason.alias("label"))
    return answers.unionByName(reasons, allowMissingColumns=True).join(info, "req", "left").select(
        "question_id", "analysis_type", "metric", "dimension", "time_filter", "kind", "label", "measure", "value", F.col("rank").cast("int").alias("rank")
    )
