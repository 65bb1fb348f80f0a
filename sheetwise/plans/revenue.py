"""Revenue reports over ``revenue_rows``: rankings, trend, comparisons, distribution,
profitability, histogram, ABC classes, period comparison, correlations, box plots
and narrative facts.

Each job reads the table folder it is given. The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their names; the tests compare the
Spark jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.operators import analyses as A
from sheetwise.operators.ordering import global_order
from sheetwise.operators.stats import exact_quantiles, scalar_row
from sheetwise.sources.tables import read_table

REV = "revenue_rows"
NUMERIC_COLS = ["so_luong", "don_gia", "doanh_thu", "chi_phi"]


def revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, REV)


def product_ranking(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top 10 and bottom 10 products by total revenue."""
    df = revenue(spark, table_dir)
    parts = [
        A.rank_by(df, "doanh_thu", "san_pham", 10, order).select(
            F.lit(order).alias("sort_order"), "rank", "san_pham", "value"
        )
        for order in ("desc", "asc")
    ]
    return parts[0].unionByName(parts[1])


PRODUCT_RANKING_SQL = """
with s as (select san_pham, sum(doanh_thu) as value from revenue_rows
           where doanh_thu is not null and san_pham is not null group by san_pham)
select 'desc' as sort_order, cast(row_number() over (order by value desc, san_pham) as integer) as rank, san_pham, value
from s qualify rank <= 10
union all
select 'asc', cast(row_number() over (order by value asc, san_pham) as integer), san_pham, value
from s qualify row_number() over (order by value asc, san_pham) <= 10
"""


def revenue_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Revenue per quarter, month, week or day (chosen by the date span), gaps as 0."""
    return A.trend(revenue(spark, table_dir), "doanh_thu", "ngay")


REVENUE_TREND_SQL = """
with r as (select ngay, doanh_thu from revenue_rows where ngay is not null and doanh_thu is not null),
f as (select case when datediff('day', min(ngay), max(ngay)) > 730 then 'quarter' when datediff('day', min(ngay), max(ngay)) > 180 then 'month'
                  when datediff('day', min(ngay), max(ngay)) > 60 then 'week' else 'day' end as freq, min(ngay) as lo, max(ngay) as hi from r),
b as (select (case freq when 'quarter' then last_day(date_trunc('quarter', ngay) + interval 2 month) when 'month' then last_day(ngay)
                        when 'week' then date_trunc('week', ngay) + interval 6 day else ngay end)::date as bucket, doanh_thu from r, f),
g as (select unnest(generate_series(
        case freq when 'quarter' then date_trunc('quarter', lo) when 'month' then date_trunc('month', lo) when 'week' then date_trunc('week', lo) + interval 6 day else lo end,
        case freq when 'quarter' then date_trunc('quarter', hi) when 'month' then date_trunc('month', hi) when 'week' then date_trunc('week', hi) + interval 6 day else hi end,
        case freq when 'quarter' then interval 3 month when 'month' then interval 1 month when 'week' then interval 7 day else interval 1 day end)) as s, freq from f),
cal as (select (case freq when 'quarter' then last_day(s + interval 2 month) when 'month' then last_day(s) else s end)::date as bucket, freq from g)
select cal.bucket, cal.freq, coalesce(sum(b.doanh_thu), 0)::bigint as value from cal left join b using (bucket) group by all
"""


def region_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """Total, average and count of line revenue per region, total first."""
    return A.compare(revenue(spark, table_dir), "doanh_thu", "khu_vuc")


REGION_COMPARISON_SQL = """
select khu_vuc, sum(doanh_thu) as total, avg(doanh_thu) as average, count(*) as count
from revenue_rows where doanh_thu is not null and khu_vuc is not null group by khu_vuc
"""


def revenue_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """count, mean, median, sample std, min, max and quartiles of line revenue."""
    return A.distribution(revenue(spark, table_dir), "doanh_thu")


REVENUE_DISTRIBUTION_SQL = """
select count(*) as count, avg(doanh_thu) as mean, median(doanh_thu) as median,
       stddev_samp(doanh_thu) as std, min(doanh_thu)::double as min, max(doanh_thu)::double as max,
       quantile_cont(doanh_thu, 0.25) as q25, quantile_cont(doanh_thu, 0.75) as q75
from revenue_rows where doanh_thu is not null
"""


def profit_by_region(spark: SparkSession, table_dir: str) -> DataFrame:
    """Revenue, cost, profit and margin per region, most profitable first."""
    return A.profitability(revenue(spark, table_dir), "doanh_thu", "chi_phi", "khu_vuc").select(
        "khu_vuc", "total_revenue", "total_cost", "profit", "margin_pct"
    )


PROFIT_BY_REGION_SQL = """
with s as (select khu_vuc, coalesce(sum(doanh_thu), 0)::bigint as total_revenue,
                  coalesce(sum(chi_phi), 0)::bigint as total_cost
           from revenue_rows where khu_vuc is not null group by khu_vuc)
select khu_vuc, total_revenue, total_cost, total_revenue - total_cost as profit,
       case when total_revenue = 0 then null
            else round_even(100.0 * (total_revenue - total_cost) / total_revenue, 2) end as margin_pct
from s
"""


def profit_overall(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whole-table revenue, cost, profit and margin (0 when there is no revenue)."""
    return A.profitability(revenue(spark, table_dir), "doanh_thu", "chi_phi", None, zero_margin="zero")


PROFIT_OVERALL_SQL = """
with s as (select coalesce(sum(doanh_thu), 0)::bigint as total_revenue, coalesce(sum(chi_phi), 0)::bigint as total_cost
           from revenue_rows)
select total_revenue, total_cost, total_revenue - total_cost as profit,
       case when total_revenue = 0 then 0.0
            else round_even(100.0 * (total_revenue - total_cost) / total_revenue, 2) end as margin_pct
from s
"""


def monthly_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Total and average line revenue per calendar month."""
    return A.monthly(revenue(spark, table_dir), "doanh_thu", "ngay")


MONTHLY_TOTALS_SQL = """
select date_trunc('month', ngay)::date as month, sum(doanh_thu) as total, avg(doanh_thu) as average
from revenue_rows where ngay is not null and doanh_thu is not null group by 1
"""


def revenue_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Line revenue counted in 30 equal-width bins."""
    return A.histogram(revenue(spark, table_dir), "doanh_thu", 30)


def top_bottom_facts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top 3 products and, with more than 6 products, bottom 3 by revenue."""
    return A.top_bottom(revenue(spark, table_dir), "doanh_thu", "san_pham", 3, 6)


TOP_BOTTOM_FACTS_SQL = """
with s as (select san_pham, sum(doanh_thu) as value from revenue_rows where doanh_thu is not null and san_pham is not null group by san_pham)
select 'top' as side, cast(row_number() over (order by value desc, san_pham) as integer) as rank, san_pham, value
from s qualify rank <= 3
union all
select 'bottom', cast(row_number() over (order by value asc, san_pham) as integer), san_pham, value
from s where (select count(*) from s) > 6 qualify row_number() over (order by value asc, san_pham) <= 3
"""


def abc_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """ABC (Pareto) class per product from its cumulative share of revenue."""
    df = revenue(spark, table_dir)
    sums = df.where(F.col("san_pham").isNotNull()).groupBy("san_pham").agg(F.sum("doanh_thu").alias("revenue"))
    total = scalar_row(sums, F.sum("revenue"))[0] or 0
    ordered = global_order(
        sums.withColumn("_r0", F.coalesce("revenue", F.lit(0))),
        [F.col("revenue").desc_nulls_last(), F.col("san_pham").asc()],
        value="_r0",
    )
    share = F.col("_cum") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return ordered.select(
        "san_pham",
        "revenue",
        share.alias("cum_share"),
        F.when(F.col("_rank") == 1, "A")
        .when(share <= 0.7, "A")
        .when(share <= 0.9, "B")
        .otherwise("C")
        .alias("class"),
    )


ABC_CLASSES_SQL = """
with s as (select san_pham, sum(doanh_thu) as revenue from revenue_rows where san_pham is not null group by san_pham),
c as (select san_pham, revenue,
             sum(coalesce(revenue, 0)) over (order by revenue desc nulls last, san_pham rows between unbounded preceding and current row)
               / (select sum(revenue) from s) as cum_share,
             row_number() over (order by revenue desc nulls last, san_pham) as rn
      from s)
select san_pham, revenue, cum_share,
       case when rn = 1 or cum_share <= 0.7 then 'A' when cum_share <= 0.9 then 'B' else 'C' end as class
from c
"""


def number_format(spark: SparkSession, table_dir: str) -> DataFrame:
    """Display text of revenue total and average per product."""
    from sheetwise.functions.formatting import display_number

    df = revenue(spark, table_dir)
    sums = (
        df.where(F.col("san_pham").isNotNull() & F.col("doanh_thu").isNotNull())
        .groupBy("san_pham")
        .agg(F.sum("doanh_thu").alias("total"), F.avg("doanh_thu").alias("average"))
    )
    return sums.select(
        "san_pham",
        "total",
        F.format_number(F.col("total"), 0).alias("total_text"),
        "average",
        display_number(F.col("average")).alias("average_text"),
    )


def period_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """Revenue per region in the last full month before the latest date vs the month before."""
    df = revenue(spark, table_dir)
    anchor = scalar_row(df, F.max("ngay"))[0]
    if anchor is None:
        return spark.createDataFrame([], "khu_vuc string, current_total bigint, prior_total bigint, change_pct double")
    this_month = anchor.replace(day=1)
    cur_start = (this_month - dt.timedelta(days=1)).replace(day=1)
    prior_start = (cur_start - dt.timedelta(days=1)).replace(day=1)
    d = F.col("ngay")
    in_cur = (d >= F.lit(cur_start)) & (d < F.lit(this_month))
    in_prior = (d >= F.lit(prior_start)) & (d < F.lit(cur_start))
    out = (
        df.where(F.col("khu_vuc").isNotNull())
        .groupBy("khu_vuc")
        .agg(
            F.coalesce(F.sum(F.when(in_cur, F.col("doanh_thu"))), F.lit(0)).cast("bigint").alias("current_total"),
            F.coalesce(F.sum(F.when(in_prior, F.col("doanh_thu"))), F.lit(0)).cast("bigint").alias("prior_total"),
        )
    )
    return out.withColumn(
        "change_pct",
        F.when(
            F.col("prior_total") != 0,
            F.lit(100.0) * (F.col("current_total") - F.col("prior_total")) / F.col("prior_total"),
        ),
    )


PERIOD_COMPARISON_SQL = """
with a as (select date_trunc('month', max(ngay))::date as m from revenue_rows),
b as (select m, (m - interval 1 month)::date as c, (m - interval 2 month)::date as p from a)
select khu_vuc,
       coalesce(sum(doanh_thu) filter (where ngay >= c and ngay < m), 0)::bigint as current_total,
       coalesce(sum(doanh_thu) filter (where ngay >= p and ngay < c), 0)::bigint as prior_total,
       case when coalesce(sum(doanh_thu) filter (where ngay >= p and ngay < c), 0) = 0 then null
            else 100.0 * (coalesce(sum(doanh_thu) filter (where ngay >= c and ngay < m), 0)
                          - coalesce(sum(doanh_thu) filter (where ngay >= p and ngay < c), 0))
                 / coalesce(sum(doanh_thu) filter (where ngay >= p and ngay < c), 0) end as change_pct
from revenue_rows, b where khu_vuc is not null group by khu_vuc
"""


def correlation_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric revenue columns; null where one is constant."""
    df = revenue(spark, table_dir)
    means = df.agg(*[F.avg(c).alias(c) for c in NUMERIC_COLS]).first()
    aggs = []
    for a in NUMERIC_COLS:
        for b in NUMERIC_COLS:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            # Values less their column's mean keep the sums of squares exact enough.
            x, y = (F.when(both, F.col(c).cast("double") - F.lit(means[c] or 0.0)) for c in (a, b))
            n, sx, sy = F.count(x), F.sum(x), F.sum(y)
            dx, dy = n * F.sum(x * x) - sx * sx, n * F.sum(y * y) - sy * sy
            varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
            val = F.lit(1.0) if a == b else (n * F.sum(x * y) - sx * sy) / (F.sqrt(dx) * F.sqrt(dy))
            aggs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.when(varies, val).alias("corr")))
    return df.agg(F.array(*aggs).alias("_m")).select(F.explode("_m").alias("_x")).select("_x.*")


CORRELATION_MATRIX_SQL = """
with pairs as (select a.c as col_a, b.c as col_b from (values ('so_luong'), ('don_gia'), ('doanh_thu'), ('chi_phi')) a(c),
                                                  (values ('so_luong'), ('don_gia'), ('doanh_thu'), ('chi_phi')) b(c)),
l as (select upload_id, row_no, 'so_luong' as c, so_luong::double as v from revenue_rows
      union all select upload_id, row_no, 'don_gia', don_gia::double from revenue_rows
      union all select upload_id, row_no, 'doanh_thu', doanh_thu::double from revenue_rows
      union all select upload_id, row_no, 'chi_phi', chi_phi::double from revenue_rows)
select p.col_a, p.col_b,
       case when p.col_a = p.col_b then (case when stddev_pop(x.v) > 0 then 1.0 end) else corr(x.v, y.v) end as corr
from pairs p join l x on x.c = p.col_a join l y on y.c = p.col_b and y.upload_id = x.upload_id and y.row_no = x.row_no
where x.v is not null and y.v is not null
group by p.col_a, p.col_b
"""


def box_plot_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five-number summary, whiskers and outlier count of line revenue per category."""
    df = revenue(spark, table_dir).where(F.col("danh_muc").isNotNull() & F.col("doanh_thu").isNotNull())
    q = exact_quantiles(df, "doanh_thu", [0.0, 0.25, 0.5, 0.75, 1.0], ["min", "q1", "median", "q3", "max"], by=["danh_muc"])
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    x = F.col("doanh_thu").cast("double")
    w = (
        df.join(q.select("danh_muc", "_lo", "_hi"), "danh_muc")
        .groupBy("danh_muc")
        .agg(
            F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
            F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
            F.count(F.when((x < F.col("_lo")) | (x > F.col("_hi")), F.lit(1))).alias("outliers"),
        )
    )
    return q.join(w, "danh_muc").select(
        "danh_muc", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker", "outliers"
    )


BOX_PLOT_STATS_SQL = """
with r as (select danh_muc, doanh_thu::double as x from revenue_rows where danh_muc is not null and doanh_thu is not null),
q as (select danh_muc, min(x) as min, quantile_cont(x, 0.25) as q1, median(x) as median, quantile_cont(x, 0.75) as q3,
             max(x) as max from r group by danh_muc)
select q.danh_muc, q.min, q.q1, q.median, q.q3, q.max,
       min(x) filter (where x >= q1 - 1.5 * (q3 - q1)) as lower_whisker,
       max(x) filter (where x <= q3 + 1.5 * (q3 - q1)) as upper_whisker,
       count(*) filter (where x < q1 - 1.5 * (q3 - q1) or x > q3 + 1.5 * (q3 - q1)) as outliers
from q join r using (danh_muc) group by all
"""


def margin_benchmark(spark: SparkSession, table_dir: str, benchmark_pct: float = 30.0) -> DataFrame:
    """Regions whose margin falls below a sector benchmark margin."""
    m = profit_by_region(spark, table_dir)
    return m.select(
        "khu_vuc",
        "margin_pct",
        F.when(F.col("margin_pct").isNull(), F.lit(None))
        .when(F.col("margin_pct") < benchmark_pct, "below")
        .otherwise("ok")
        .alias("status"),
    )


def comparison_facts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Highest and lowest region for each comparison measure."""
    return A.extremes(region_comparison(spark, table_dir), "khu_vuc", ["total", "average", "count"])


COMPARISON_FACTS_SQL = """
with c as (select khu_vuc, sum(doanh_thu)::double as total, avg(doanh_thu) as average, count(*)::double as count
           from revenue_rows where doanh_thu is not null and khu_vuc is not null group by khu_vuc),
l as (select khu_vuc, 'total' as measure, total as v from c union all select khu_vuc, 'average', average from c
      union all select khu_vuc, 'count', count from c)
select measure, arg_min(khu_vuc, (-v, khu_vuc)) as best, max(v) as best_value,
       arg_min(khu_vuc, (v, khu_vuc)) as worst, min(v) as worst_value
from l group by measure
"""


MARGIN_BENCHMARK_SQL = """
with p as (""" + PROFIT_BY_REGION_SQL + """)
select khu_vuc, margin_pct, case when margin_pct is null then null when margin_pct < 30 then 'below' else 'ok' end as status from p
"""


def profit_facts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Total profit, mean margin, best and worst region by profit, and profit/loss status."""
    m = profit_by_region(spark, table_dir)
    return m.agg(
        F.sum("profit").cast("bigint").alias("total_profit"),
        F.avg("margin_pct").alias("mean_margin"),
        F.min_by("khu_vuc", F.struct(-F.col("profit"), F.col("khu_vuc"))).alias("best"),
        F.min_by("khu_vuc", F.struct(F.col("profit"), F.col("khu_vuc"))).alias("worst"),
    ).withColumn("status", F.when(F.col("total_profit") < 0, "loss").otherwise("profit"))


PROFIT_FACTS_SQL = """
with p as (""" + PROFIT_BY_REGION_SQL + """)
select sum(profit)::bigint as total_profit, avg(margin_pct) as mean_margin, arg_min(khu_vuc, (-profit, khu_vuc)) as best,
       arg_min(khu_vuc, (profit, khu_vuc)) as worst, case when sum(profit) < 0 then 'loss' else 'profit' end as status
from p
"""


def approx_revenue_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate revenue quartiles per category (bounded memory per group), exact counts."""
    df = revenue(spark, table_dir).where(F.col("danh_muc").isNotNull() & F.col("doanh_thu").isNotNull())
    q = F.percentile_approx(F.col("doanh_thu").cast("double"), [0.25, 0.5, 0.75], 10000)
    return df.groupBy("danh_muc").agg(q.alias("_q"), F.count(F.lit(1)).alias("count")).select(
        "danh_muc", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "count"
    )


def approx_distinct_customers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++, 2 % target error) and exact lines per region."""
    df = revenue(spark, table_dir).where(F.col("khu_vuc").isNotNull())
    return df.groupBy("khu_vuc").agg(
        F.approx_count_distinct("khach_hang", 0.02).cast("bigint").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def monthly_region_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly revenue, cost, profit, margin, lines, customers and best product per region."""
    df = revenue(spark, table_dir).where(F.col("ngay").isNotNull() & F.col("khu_vuc").isNotNull())
    df = df.withColumn("month", F.trunc("ngay", "month"))
    keys = ["month", "khu_vuc"]
    base = df.groupBy(*keys).agg(
        F.coalesce(F.sum("doanh_thu"), F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce(F.sum("chi_phi"), F.lit(0)).cast("bigint").alias("cost"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("khach_hang").alias("customers"),
    )
    prod = (
        df.where(F.col("san_pham").isNotNull())
        .groupBy(*keys, "san_pham")
        .agg(F.sum("doanh_thu").alias("_r"))
        .groupBy(*keys)
        .agg(
            F.min_by("san_pham", F.struct(F.col("_r").isNull(), -F.col("_r"), F.col("san_pham"))).alias("top_product")
        )
    )
    out = base.join(prod, keys, "left").withColumn("profit", F.col("revenue") - F.col("cost"))
    out = out.withColumn(
        "margin_pct", F.when(F.col("revenue") != 0, F.bround(F.col("profit") * 100.0 / F.col("revenue"), 2))
    )
    return out.select("month", "khu_vuc", "revenue", "cost", "profit", "margin_pct", "lines", "customers", "top_product")


MONTHLY_REGION_REPORT_SQL = """
with r as (select *, date_trunc('month', ngay)::date as month from revenue_rows where ngay is not null and khu_vuc is not null),
b as (select month, khu_vuc, coalesce(sum(doanh_thu), 0)::bigint as revenue, coalesce(sum(chi_phi), 0)::bigint as cost,
             count(*) as lines, count(distinct khach_hang) as customers from r group by all),
p as (select month, khu_vuc, san_pham, sum(doanh_thu) as s from r where san_pham is not null group by all),
t as (select month, khu_vuc, san_pham as top_product from p
      qualify row_number() over (partition by month, khu_vuc order by s desc nulls last, san_pham) = 1)
select b.month, b.khu_vuc, revenue, cost, revenue - cost as profit,
       case when revenue = 0 then null else round_even(100.0 * (revenue - cost) / revenue, 2) end as margin_pct,
       lines, customers, top_product
from b left join t using (month, khu_vuc)
"""


def profit_by_product(spark: SparkSession, table_dir: str) -> DataFrame:
    """Revenue, cost, profit and margin per product, most profitable first."""
    return A.profitability(revenue(spark, table_dir), "doanh_thu", "chi_phi", "san_pham").select(
        "san_pham", "total_revenue", "total_cost", "profit", "margin_pct"
    )


PROFIT_BY_PRODUCT_SQL = PROFIT_BY_REGION_SQL.replace("khu_vuc", "san_pham")


def numeric_column_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sum and mean of each measure column of the revenue lines (summary bar data)."""
    df = revenue(spark, table_dir)
    items = [F.struct(F.lit(c).alias("column"), F.sum(c).cast("double").alias("sum"), F.avg(c).alias("mean")) for c in NUMERIC_COLS]
    return df.agg(F.array(*items).alias("_a")).select(F.explode("_a").alias("_x")).select("_x.*")


NUMERIC_COLUMN_BARS_SQL = """
select 'so_luong' as column, sum(so_luong)::double as sum, avg(so_luong) as mean from revenue_rows
union all select 'don_gia', sum(don_gia)::double, avg(don_gia) from revenue_rows
union all select 'doanh_thu', sum(doanh_thu)::double, avg(doanh_thu) from revenue_rows
union all select 'chi_phi', sum(chi_phi)::double, avg(chi_phi) from revenue_rows
"""


def profit_loss_statement(spark: SparkSession, table_dir: str, start: str = "2024-11-15", end: str = "2025-03-10") -> DataFrame:
    """Profit and loss per calendar month for a range of days, both included, from revenue
    and expense sheets together; months without lines are 0."""
    day = F.col("ngay").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    part = lambda table, **sums: read_table(spark, table_dir, table).where(day).groupBy(F.trunc("ngay", "month").alias("month")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for n, c in sums.items()]
    )
    first, last = F.trunc(F.lit(start).cast("date"), "month"), F.lit(end).cast("date")
    months = spark.range(1).where(F.lit(start) <= F.lit(end)).select(F.explode(F.sequence(first, F.greatest(first, last), F.expr("interval 1 month"))).alias("month"))
    out = months.join(part("revenue_rows", revenue="doanh_thu", cost_of_goods="chi_phi"), "month", "left").join(part("expense_rows", expenses="so_tien"), "month", "left")
    out = out.fillna(0).withColumn("gross_profit", F.col("revenue") - F.col("cost_of_goods")).withColumn("net_profit", F.col("gross_profit") - F.col("expenses"))
    margin = F.try_divide(F.col("net_profit") * 100.0, F.col("revenue"))
    return out.select("month", "revenue", "cost_of_goods", "gross_profit", "expenses", "net_profit", margin.alias("net_margin_pct"))


PROFIT_LOSS_STATEMENT_SQL = """
with m as (select unnest(generate_series(date '2024-11-01', date '2025-03-01', interval 1 month))::date as month),
r as (select date_trunc('month', ngay)::date as month, coalesce(sum(doanh_thu), 0)::bigint as revenue, coalesce(sum(chi_phi), 0)::bigint as cost_of_goods
      from revenue_rows where ngay between date '2024-11-15' and date '2025-03-10' group by 1),
e as (select date_trunc('month', ngay)::date as month, coalesce(sum(so_tien), 0)::bigint as expenses
      from expense_rows where ngay between date '2024-11-15' and date '2025-03-10' group by 1),
t as (select month, coalesce(revenue, 0) as revenue, coalesce(cost_of_goods, 0) as cost_of_goods, coalesce(expenses, 0) as expenses
      from m left join r using (month) left join e using (month))
select month, revenue, cost_of_goods, revenue - cost_of_goods as gross_profit, expenses, revenue - cost_of_goods - expenses as net_profit,
       case when revenue <> 0 then (revenue - cost_of_goods - expenses) * 100.0::double / revenue end as net_margin_pct from t
"""
