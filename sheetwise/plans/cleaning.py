"""Cleaning jobs over the loaded sheet tables: trimming, repeated lines, sparse
columns, missing-value fills, scaling, outlier removal, filters and profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.operators import cleaning as C
from sheetwise.operators.profile import profile, summarize
from sheetwise.operators.spelling import unify_spellings
from sheetwise.operators.stats import scalar_row
from sheetwise.session import run_dir
from sheetwise.sources.tables import read_table, write_table

NUMERIC = ["so_luong", "don_gia", "doanh_thu", "chi_phi"]
TEXT = ["san_pham", "danh_muc", "khu_vuc", "khach_hang"]
KEY = ["upload_id", "row_no"]


def value_trim(spark: SparkSession, table_dir: str) -> DataFrame:
    """Revenue lines with surrounding white space stripped from every text value."""
    df = read_table(spark, table_dir, "revenue_rows").select(*KEY, *TEXT)
    return C.trim_values(df, TEXT)


def dedupe_with_counts(df: DataFrame, out_path: str | None) -> tuple[DataFrame, DataFrame]:
    """Repeated lines removed per file (smallest row_no kept) and the per-file counts.

    When ``out_path`` is given the kept lines are written there and the counts read
    the written table, so the de-duplication runs once.
    """
    kept = C.drop_repeats(df, "row_no")
    if out_path:
        kept.write.mode("overwrite").parquet(out_path)
        kept = df.sparkSession.read.parquet(out_path)
    lines = df.groupBy("upload_id").agg(F.count(F.lit(1)).alias("lines"))
    k = kept.groupBy("upload_id").agg(F.count(F.lit(1)).alias("kept"))
    counts = lines.join(k, "upload_id", "left").select(
        "upload_id", "lines", F.coalesce("kept", F.lit(0)).alias("kept")
    ).withColumn("removed", F.col("lines") - F.col("kept"))
    return kept, counts


def duplicate_removal(spark: SparkSession, table_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the revenue lines without repeats and return per-file line counts."""
    df = read_table(spark, table_dir, "revenue_rows")
    out_path = out_path or os.path.join(run_dir(spark, "duplicate_removal"), "revenue_rows")
    return dedupe_with_counts(df, out_path)[1]


DUPLICATE_REMOVAL_SQL = """
with k as (select upload_id, count(*) as kept from (select distinct upload_id, ngay, san_pham, danh_muc, khu_vuc, khach_hang,
           so_luong, don_gia, doanh_thu, chi_phi from revenue_rows) group by upload_id)
select upload_id, count(*) as lines, k.kept, count(*) - k.kept as removed from revenue_rows join k using (upload_id)
group by upload_id, k.kept
"""


def sparse_column_drop(spark: SparkSession, table_dir: str, out_path: str | None = None) -> DataFrame:
    """Missing share per expense column; columns at or above one half are dropped from
    the written table."""
    df = read_table(spark, table_dir, "expense_rows")
    ratios = C.null_ratios(df).withColumn("dropped", F.col("missing_ratio") >= 0.5)
    ratios = ratios.cache()
    dropped = [r["column"] for r in ratios.where("dropped").collect()]
    out_path = out_path or os.path.join(run_dir(spark, "sparse_column_drop"), "expense_rows")
    df.drop(*dropped).write.mode("overwrite").parquet(out_path)
    return ratios


SPARSE_COLUMN_DROP_SQL = """
select column_name as column, missing_ratio, missing_ratio >= 0.5 as dropped from (
  unpivot (select count(*) filter (where upload_id is null) / count(*) as upload_id,
                  count(*) filter (where row_no is null) / count(*) as row_no,
                  count(*) filter (where ngay is null) / count(*) as ngay,
                  count(*) filter (where loai_chi_phi is null) / count(*) as loai_chi_phi,
                  count(*) filter (where mo_ta is null) / count(*) as mo_ta,
                  count(*) filter (where so_tien is null) / count(*) as so_tien,
                  count(*) filter (where nguoi_phu_trach is null) / count(*) as nguoi_phu_trach,
                  count(*) filter (where danh_muc is null) / count(*) as danh_muc,
                  count(*) filter (where ghi_chu is null) / count(*) as ghi_chu
           from expense_rows)
  on columns(*) into name column_name value missing_ratio)
"""


def cleaning_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per file: repeated lines removed and, among kept lines, nulls filled per column
    (numeric cells take the whole-table median, text cells 'Unknown')."""
    df = read_table(spark, table_dir, "revenue_rows")
    kept, counts = dedupe_with_counts(df, None)
    dup = counts.where(F.col("removed") > 0).select(
        "upload_id", F.lit("duplicates_removed").alias("action"), F.lit(None).cast("string").alias("column"), F.col("removed").alias("count")
    )
    aggs = []
    for c in NUMERIC + TEXT:
        aggs.append(F.struct(F.lit(c).alias("column"), F.count(F.when(F.col(c).isNull(), 1)).alias("count")))
    filled = (
        kept.groupBy("upload_id")
        .agg(F.array(*aggs).alias("_a"))
        .select("upload_id", F.explode("_a").alias("_x"))
        .select("upload_id", F.lit("filled").alias("action"), "_x.column", F.col("_x.count").cast("bigint").alias("count"))
        .where(F.col("count") > 0)
    )
    return dup.unionByName(filled)


CLEANING_LOG_SQL = """
with k as (select upload_id, ngay, san_pham, danh_muc, khu_vuc, khach_hang, so_luong, don_gia, doanh_thu, chi_phi
           from revenue_rows group by all),
removed as (select upload_id, (select count(*) from revenue_rows r where r.upload_id = x.upload_id) - count(*) as n from k x group by upload_id),
nulls as (unpivot (select upload_id,
            count(*) filter (where so_luong is null) as so_luong, count(*) filter (where don_gia is null) as don_gia,
            count(*) filter (where doanh_thu is null) as doanh_thu, count(*) filter (where chi_phi is null) as chi_phi,
            count(*) filter (where san_pham is null) as san_pham, count(*) filter (where danh_muc is null) as danh_muc,
            count(*) filter (where khu_vuc is null) as khu_vuc, count(*) filter (where khach_hang is null) as khach_hang
          from k group by upload_id) on columns(* exclude (upload_id)) into name col value n)
select upload_id, 'duplicates_removed' as action, null::varchar as column, n as count from removed where n > 0
union all select upload_id, 'filled', col, n from nulls where n > 0
"""


STRUCTURED_FILTER_PARAMS = [
    {"column": "khu_vuc", "operator": "eq", "value": "Hà Nội"},
    {"column": "so_luong", "operator": "gte", "value": 5},
    {"column": "danh_muc", "operator": "in", "value": ["Đồ uống", "Combo"]},
    {"column": "san_pham", "operator": "contains", "value": "phê"},
]


def structured_filter(spark: SparkSession, table_dir: str, filters: list[dict] | None = None) -> DataFrame:
    """Revenue lines satisfying every filter of a structured filter list."""
    df = read_table(spark, table_dir, "revenue_rows")
    return C.apply_filters(df, filters or STRUCTURED_FILTER_PARAMS).select(*KEY, "san_pham", "khu_vuc", "so_luong")


STRUCTURED_FILTER_SQL = """
select upload_id, row_no, san_pham, khu_vuc, so_luong from revenue_rows
where khu_vuc = 'Hà Nội' and so_luong >= 5 and danh_muc in ('Đồ uống', 'Combo') and contains(san_pham, 'phê')
"""


def period_filter(spark: SparkSession, table_dir: str) -> DataFrame:
    """Revenue lines tagged with every named period they fall in (anchor = latest date), one scan."""
    df = read_table(spark, table_dir, "revenue_rows").select(*KEY, "ngay")
    anchor = scalar_row(df, F.max("ngay"))[0]
    if anchor is None:
        return spark.createDataFrame([], "period string, upload_id bigint, row_no bigint, ngay date")
    tags = F.array(*[F.when(C.in_period("ngay", p, anchor), F.lit(p)) for p in C.PERIODS])
    return (
        df.where(F.col("ngay").isNotNull())
        .select(F.explode(F.array_compact(tags)).alias("period"), *KEY, "ngay")
    )


def fill_missing_median(spark: SparkSession, table_dir: str) -> DataFrame:
    """Revenue lines with null numeric cells set to the column's median."""
    df = read_table(spark, table_dir, "revenue_rows").select(*KEY, *NUMERIC)
    return C.fill_with_medians(df, NUMERIC)


FILL_MISSING_MEDIAN_SQL = """
with m as (select median(so_luong) as a, median(don_gia) as b, median(doanh_thu) as c, median(chi_phi) as d from revenue_rows)
select upload_id, row_no, coalesce(so_luong::double, a) as so_luong, coalesce(don_gia::double, b) as don_gia,
       coalesce(doanh_thu::double, c) as doanh_thu, coalesce(chi_phi::double, d) as chi_phi
from revenue_rows, m
"""


def fill_missing_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Expense amounts with nulls set to the column mean ('mean') or to 0 ('zero')."""
    df = read_table(spark, table_dir, "expense_rows").select(*KEY, "so_tien")
    mean = scalar_row(df, F.avg(F.col("so_tien").cast("double")))[0]
    strategies = F.array(
        F.struct(F.lit("mean").alias("strategy"), F.lit(mean).cast("double").alias("fill")),
        F.struct(F.lit("zero").alias("strategy"), F.lit(0.0).alias("fill")),
    )
    return df.select(*KEY, "so_tien", F.explode(strategies).alias("_s")).select(
        F.col("_s.strategy").alias("strategy"), *KEY, F.coalesce(F.col("so_tien").cast("double"), F.col("_s.fill")).alias("so_tien")
    )


FILL_MISSING_MEAN_SQL = """
select s.strategy, upload_id, row_no,
       coalesce(so_tien::double, case when s.strategy = 'mean' then (select avg(so_tien) from expense_rows) else 0.0 end) as so_tien
from expense_rows, (values ('mean'), ('zero')) s(strategy)
"""


def interpolate_fill(spark: SparkSession, table_dir: str) -> DataFrame:
    """Null revenue filled by straight-line interpolation over line order within each file."""
    df = read_table(spark, table_dir, "revenue_rows").select(*KEY, "doanh_thu")
    return C.interpolate(df, "doanh_thu", "row_no", ["upload_id"])


INTERPOLATE_FILL_SQL = """
with p as (select upload_id, row_no, doanh_thu::double as v, row_number() over (partition by upload_id order by row_no) as pos
           from revenue_rows),
q as (select *, last_value(case when v is not null then pos end ignore nulls) over (partition by upload_id order by pos rows between unbounded preceding and current row) as p0,
             last_value(v ignore nulls) over (partition by upload_id order by pos rows between unbounded preceding and current row) as v0,
             first_value(case when v is not null then pos end ignore nulls) over (partition by upload_id order by pos rows between current row and unbounded following) as p1,
             first_value(v ignore nulls) over (partition by upload_id order by pos rows between current row and unbounded following) as v1
      from p)
select upload_id, row_no,
       case when v is not null then v when p0 is null then v1 when p1 is null then v0
            else v0 + (v1 - v0) * (pos - p0) / (p1 - p0) end as doanh_thu
from q
"""


def fill_mode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Null category / person cells set to the column's most frequent value ('mode') or 'Unknown'."""
    cols = ["danh_muc", "nguoi_phu_trach"]
    df = read_table(spark, table_dir, "expense_rows").select(*KEY, *cols)
    found = {c: C.mode_value(df, c) for c in cols}
    modes = {c: "Unknown" if m is None else m for c, m in found.items()}  # an empty text is a value
    mode_part = df.select(F.lit("mode").alias("strategy"), *KEY, *[F.coalesce(F.col(c), F.lit(modes[c])).alias(c) for c in cols])
    unknown_part = df.select(F.lit("unknown").alias("strategy"), *KEY, *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in cols])
    return mode_part.unionByName(unknown_part)


FILL_MODE_SQL = """
with m1 as (select danh_muc as m from expense_rows where danh_muc is not null group by 1 order by count(*) desc, 1 limit 1),
m2 as (select nguoi_phu_trach as m from expense_rows where nguoi_phu_trach is not null group by 1 order by count(*) desc, 1 limit 1)
select 'mode' as strategy, upload_id, row_no, coalesce(danh_muc, (select m from m1), 'Unknown') as danh_muc,
       coalesce(nguoi_phu_trach, (select m from m2), 'Unknown') as nguoi_phu_trach from expense_rows
union all
select 'unknown', upload_id, row_no, coalesce(danh_muc, 'Unknown'), coalesce(nguoi_phu_trach, 'Unknown') from expense_rows
"""


def forward_fill(spark: SparkSession, table_dir: str) -> DataFrame:
    """Blank merged category/region cells filled from the line above within each file
    ('ffill'), then leading blanks from the line below ('ffill_bfill')."""
    cols = ["danh_muc", "khu_vuc"]
    df = read_table(spark, table_dir, "revenue_rows").select(*KEY, *cols)
    ff = C.forward_fill(df, cols, ["row_no"], ["upload_id"]).select(F.lit("ffill").alias("strategy"), *KEY, *cols)
    fb = C.forward_fill(df, cols, ["row_no"], ["upload_id"], backward=True).select(F.lit("ffill_bfill").alias("strategy"), *KEY, *cols)
    return ff.unionByName(fb)


FORWARD_FILL_SQL = """
with f as (select upload_id, row_no,
  last_value(danh_muc ignore nulls) over (partition by upload_id order by row_no rows between unbounded preceding and current row) as d1,
  first_value(danh_muc ignore nulls) over (partition by upload_id order by row_no rows between current row and unbounded following) as d2,
  last_value(khu_vuc ignore nulls) over (partition by upload_id order by row_no rows between unbounded preceding and current row) as k1,
  first_value(khu_vuc ignore nulls) over (partition by upload_id order by row_no rows between current row and unbounded following) as k2
  from revenue_rows)
select 'ffill' as strategy, upload_id, row_no, d1 as danh_muc, k1 as khu_vuc from f
union all select 'ffill_bfill', upload_id, row_no, coalesce(d1, d2), coalesce(k1, k2) from f
"""


def standard_scale(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quantity, revenue and cost scaled to zero mean and unit population deviation."""
    cols = ["so_luong", "doanh_thu", "chi_phi"]
    return C.standard_scale(read_table(spark, table_dir, "revenue_rows").select(*KEY, *cols), cols)


STANDARD_SCALE_SQL = """
select upload_id, row_no,
  case when stddev_pop(so_luong) over () = 0 then (case when so_luong is not null then 0.0 end) else (so_luong - avg(so_luong) over ()) / stddev_pop(so_luong) over () end as so_luong,
  case when stddev_pop(doanh_thu) over () = 0 then (case when doanh_thu is not null then 0.0 end) else (doanh_thu - avg(doanh_thu) over ()) / stddev_pop(doanh_thu) over () end as doanh_thu,
  case when stddev_pop(chi_phi) over () = 0 then (case when chi_phi is not null then 0.0 end) else (chi_phi - avg(chi_phi) over ()) / stddev_pop(chi_phi) over () end as chi_phi
from revenue_rows
"""


def minmax_scale(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quantity, revenue and cost scaled to 0..1."""
    cols = ["so_luong", "doanh_thu", "chi_phi"]
    return C.minmax_scale(read_table(spark, table_dir, "revenue_rows").select(*KEY, *cols), cols)


MINMAX_SCALE_SQL = """
select upload_id, row_no,
  case when max(so_luong) over () = min(so_luong) over () then (case when so_luong is not null then 0.0 end)
       else (so_luong - min(so_luong) over ()) / (max(so_luong) over () - min(so_luong) over ()) end as so_luong,
  case when max(doanh_thu) over () = min(doanh_thu) over () then (case when doanh_thu is not null then 0.0 end)
       else (doanh_thu - min(doanh_thu) over ()) / (max(doanh_thu) over () - min(doanh_thu) over ()) end as doanh_thu,
  case when max(chi_phi) over () = min(chi_phi) over () then (case when chi_phi is not null then 0.0 end)
       else (chi_phi - min(chi_phi) over ()) / (max(chi_phi) over () - min(chi_phi) over ()) end as chi_phi
from revenue_rows
"""


def iqr_outlier_removal(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines kept inside the 1.5 IQR fences: expense amounts, and revenue then cost
    (cost fences computed on the lines that survived the revenue fences)."""
    exp = read_table(spark, table_dir, "expense_rows").select(*KEY, "so_tien")
    rev = read_table(spark, table_dir, "revenue_rows").select(*KEY, "doanh_thu", "chi_phi")
    a = C.remove_iqr_outliers(exp, ["so_tien"]).select(F.lit("expense").alias("run"), *KEY)
    b = C.remove_iqr_outliers(rev, ["doanh_thu", "chi_phi"]).select(F.lit("revenue").alias("run"), *KEY)
    return a.unionByName(b)


IQR_OUTLIER_REMOVAL_SQL = """
with e as (select quantile_cont(so_tien, 0.25) as q1, quantile_cont(so_tien, 0.75) as q3 from expense_rows),
r1q as (select quantile_cont(doanh_thu, 0.25) as q1, quantile_cont(doanh_thu, 0.75) as q3 from revenue_rows),
r1 as (select r.* from revenue_rows r, r1q where doanh_thu between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1)),
r2q as (select quantile_cont(chi_phi, 0.25) as q1, quantile_cont(chi_phi, 0.75) as q3 from r1)
select 'expense' as run, upload_id, row_no from expense_rows, e where so_tien between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1)
union all
select 'revenue', upload_id, row_no from r1, r2q where chi_phi between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1)
"""


def zscore_outlier_removal(spark: SparkSession, table_dir: str) -> DataFrame:
    """Expense lines whose amount lies within 1.5 population deviations of the mean."""
    df = read_table(spark, table_dir, "expense_rows").select(*KEY, "so_tien")
    return C.remove_zscore_outliers(df, "so_tien", 1.5)


ZSCORE_OUTLIER_REMOVAL_SQL = """
with s as (select avg(so_tien) as m, stddev_pop(so_tien) as sd from expense_rows)
select upload_id, row_no, so_tien from expense_rows, s
where so_tien is not null and (sd = 0 or abs((so_tien - m) / sd) < 1.5)
"""


def column_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Profile of every revenue column: missing, distinct, ranges, spread, top values."""
    return profile(read_table(spark, table_dir, "revenue_rows")).drop("kind")


def table_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Long summary of every expense column plus a '*' row with row and column counts."""
    return summarize(read_table(spark, table_dir, "expense_rows"))


def expense_review(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per expense file: lines, repeats removed, null amounts, amount outliers (file IQR
    fences) and the total of the remaining amounts."""
    df = read_table(spark, table_dir, "expense_rows")
    kept, counts = dedupe_with_counts(df, None)
    fences = C.iqr_fences(kept, "so_tien", 1.5, by=["upload_id"])
    x = F.col("so_tien")
    outside = (x < F.col("lo")) | (x > F.col("hi"))
    per = (
        kept.join(fences, "upload_id", "left")
        .groupBy("upload_id")
        .agg(
            F.count(F.when(x.isNull(), 1)).alias("null_amounts"),
            F.count(F.when(x.isNotNull() & outside, 1)).alias("outliers"),
            F.sum(F.when(x.isNotNull() & ~outside, x)).alias("kept_total"),
        )
    )
    return counts.join(per, "upload_id", "left").select(
        "upload_id",
        "lines",
        F.col("removed").alias("duplicates"),
        F.coalesce("null_amounts", F.lit(0)).cast("bigint").alias("null_amounts"),
        F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"),
        F.col("kept_total").cast("bigint").alias("kept_total"),
    )


EXPENSE_REVIEW_SQL = """
with k as (select upload_id, ngay, loai_chi_phi, mo_ta, so_tien, nguoi_phu_trach, danh_muc, ghi_chu, min(row_no) as row_no
           from expense_rows group by all),
q as (select upload_id, quantile_cont(so_tien, 0.25) as q1, quantile_cont(so_tien, 0.75) as q3 from k group by upload_id),
f as (select k.*, so_tien < q1 - 1.5 * (q3 - q1) or so_tien > q3 + 1.5 * (q3 - q1) as o from k left join q using (upload_id)),
a as (select upload_id, count(*) as kept, count(*) filter (where so_tien is null) as null_amounts,
             count(*) filter (where so_tien is not null and o) as outliers,
             sum(so_tien) filter (where so_tien is not null and not o)::bigint as kept_total from f group by upload_id),
l as (select upload_id, count(*) as lines from expense_rows group by upload_id)
select upload_id, lines, lines - kept as duplicates, null_amounts, outliers, kept_total from l join a using (upload_id)
"""


def session_expiry(spark: SparkSession, table_dir: str, as_of=None, ttl_hours: int = 24) -> DataFrame:
    """Sessions whose last upload activity is older than ``ttl_hours`` before ``as_of``
    (default: the latest activity in the table)."""
    df = read_table(spark, table_dir, "uploads")
    if as_of is None:
        as_of = scalar_row(df, F.max("last_access_at"))[0]
    per = df.groupBy("session_id").agg(F.max("last_access_at").alias("last_activity"), F.count(F.lit(1)).alias("n_uploads"))
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(ttl_hours)} HOURS")
    return per.withColumn("expired", F.col("last_activity") < cutoff)


SESSION_EXPIRY_SQL = """
select session_id, max(last_access_at) as last_activity, count(*) as n_uploads,
       max(last_access_at) < (select max(last_access_at) from uploads) - interval 24 hour as expired
from uploads group by session_id
"""


def expense_monthly_by_type(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly expense total, line count and largest amount per expense type (exact names)."""
    df = read_table(spark, table_dir, "expense_rows").where(F.col("ngay").isNotNull() & F.col("loai_chi_phi").isNotNull())
    return df.groupBy(F.trunc("ngay", "month").alias("month"), "loai_chi_phi").agg(
        F.coalesce(F.sum("so_tien"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("lines"),
        F.max("so_tien").alias("largest"),
    )


EXPENSE_MONTHLY_BY_TYPE_SQL = """
select date_trunc('month', ngay)::date as month, loai_chi_phi, coalesce(sum(so_tien), 0)::bigint as total, count(*) as lines,
       max(so_tien) as largest
from expense_rows where ngay is not null and loai_chi_phi is not null group by all
"""


MERGED = ["danh_muc", "khu_vuc"]


def clean_sales_table(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Revenue lines with merged cells filled, one spelling per value and no repeated lines.

    Below ``out_dir``, 'sales' holds the table and 'log' per file how many merged cells were
    filled and how many lines removed.
    """
    out_dir = out_dir or run_dir(spark, "clean-sales")
    columns = ["upload_id", "row_no", "ngay", *TEXT, "so_luong", "don_gia", "doanh_thu", "chi_phi"]
    rows = read_table(spark, table_dir, "revenue_rows").select(columns)
    filled = C.forward_fill(rows, MERGED, ["row_no"], ["upload_id"])
    sales = C.drop_repeats(unify_spellings(filled, TEXT), "row_no")
    done = spark.read.parquet(write_table(sales, os.path.join(out_dir, "sales")))
    first = {c: F.min(F.when(F.col(c).isNotNull(), F.col("row_no"))).alias(f"first_{c}") for c in MERGED}
    before = rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias("before"), *first.values())
    # A blank cell was filled where a value stands above it.
    blank = rows.select("upload_id", "row_no", *[F.col(c).isNull().alias(c) for c in MERGED]).where(" or ".join(MERGED)).join(before, "upload_id")
    cells = blank.groupBy("upload_id").agg(*[F.count_if(F.col(c) & (F.col("row_no") > F.col(f"first_{c}"))).alias(f"{c}_filled") for c in MERGED])
    after = done.groupBy("upload_id").agg(F.count(F.lit(1)).alias("after"))
    log = before.join(after, "upload_id").join(cells, "upload_id", "left")
    filled_cells = [F.coalesce(f"{c}_filled", F.lit(0)).alias(f"{c}_filled") for c in MERGED]
    write_table(log.select("upload_id", *filled_cells, (F.col("before") - F.col("after")).alias("lines_removed")), os.path.join(out_dir, "log"))
    return done


CLEAN_SALES_TABLE_SQL = """
with f as (select * replace (
    last_value(danh_muc ignore nulls) over w as danh_muc, last_value(khu_vuc ignore nulls) over w as khu_vuc) from revenue_rows
  window w as (partition by upload_id order by row_no rows between unbounded preceding and current row)),
v as (select col, value, trim(nfc_normalize(value), ' \t\n\r') as form, count(*) as n
      from (unpivot f on san_pham, danh_muc, khu_vuc, khach_hang into name col value value) group by all),
b as (select col, lower(form) as k, first(form order by n desc, form) as spelling
      from (select col, form, sum(n) as n from v group by all) group by all),
m as (select v.col, value, spelling from v join b on v.col = b.col and lower(v.form) = b.k)
select f.upload_id, min(f.row_no) as row_no, ngay, p.spelling as san_pham, d.spelling as danh_muc, k.spelling as khu_vuc, c.spelling as khach_hang,
       so_luong, don_gia, doanh_thu, chi_phi
from f left join m p on p.col = 'san_pham' and p.value = f.san_pham left join m d on d.col = 'danh_muc' and d.value = f.danh_muc
  left join m k on k.col = 'khu_vuc' and k.value = f.khu_vuc left join m c on c.col = 'khach_hang' and c.value = f.khach_hang
group by f.upload_id, ngay, p.spelling, d.spelling, k.spelling, c.spelling, so_luong, don_gia, doanh_thu, chi_phi
"""
