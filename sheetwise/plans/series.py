"""Per-product daily revenue series: rolling statistics, changes, facts, simple and
seasonal forecasts, hold-out and rolling-origin evaluation, and series anomaly flags."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.operators import series as S
from sheetwise.operators.model_choice import choose_and_forecast
from sheetwise.session import run_dir
from sheetwise.sources.tables import read_table, write_table

KEY, DATE = "san_pham", "ngay"


def product_days(spark: SparkSession, table_dir: str, fill_gaps: bool = False) -> DataFrame:
    """Daily revenue per product (exact names); gap days as 0 with ``fill_gaps``."""
    df = read_table(spark, table_dir, "revenue_rows").select(KEY, DATE, "doanh_thu")
    return S.daily_series(df, KEY, DATE, "doanh_thu", fill_gaps)


def long_series(series: DataFrame, min_days: int) -> DataFrame:
    n = F.count(F.lit(1)).over(Window.partitionBy(KEY))
    return series.withColumn("_len", n).where(F.col("_len") >= min_days).drop("_len")


def rolling_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trailing 7-day rolling mean, deviation and quartiles of each product's daily revenue."""
    s = S.rolling(product_days(spark, table_dir), KEY, DATE, 7)
    return s.select(KEY, DATE, F.col("value").cast("bigint").alias("value"), "roll_mean", "roll_std", "roll_q25", "roll_q75")


DAILY_SQL = """with d as (select san_pham, ngay, coalesce(sum(doanh_thu), 0) as value from revenue_rows
           where san_pham is not null and ngay is not null group by all)"""

ROLLING_STATS_SQL = DAILY_SQL + """,
r as (select san_pham, ngay, value, row_number() over w as rn,
        avg(value) over (w rows between 6 preceding and current row) as m7, stddev_samp(value) over (w rows between 6 preceding and current row) as s7,
        avg(value) over (partition by san_pham) as ma, stddev_samp(value) over (partition by san_pham) as sa,
        quantile_cont(value, 0.25) over (w rows between 6 preceding and current row) as q25,
        quantile_cont(value, 0.75) over (w rows between 6 preceding and current row) as q75
      from d window w as (partition by san_pham order by ngay))
select san_pham, ngay, value::bigint as value, case when rn >= 7 then m7 else ma end as roll_mean,
       case when coalesce(case when rn >= 7 then s7 else sa end, 0) = 0 then 0.0001 else case when rn >= 7 then s7 else sa end end as roll_std,
       case when rn >= 7 then q25 end as roll_q25, case when rn >= 7 then q75 end as roll_q75
from r
"""


def pct_change(spark: SparkSession, table_dir: str) -> DataFrame:
    """Day-over-day relative change of each product's daily revenue."""
    return S.pct_change(product_days(spark, table_dir), KEY, DATE).select(KEY, DATE, "pct_change", "is_infinite")


PCT_CHANGE_SQL = DAILY_SQL + """,
l as (select *, lag(value) over (partition by san_pham order by ngay) as prev from d)
select san_pham, ngay, case when prev is null or prev = 0 then null else (value - prev) / prev end as pct_change,
       coalesce(prev = 0 and value != 0, false) as is_infinite
from l
"""


def moving_average(spark: SparkSession, table_dir: str) -> DataFrame:
    """Three-point trailing moving average of each product's daily revenue."""
    return S.moving_average(product_days(spark, table_dir), KEY, DATE, 3).select(KEY, DATE, "ma_3")


MOVING_AVERAGE_SQL = DAILY_SQL + """
select san_pham, ngay, avg(value) over (partition by san_pham order by ngay rows between 2 preceding and current row) as ma_3 from d
"""


def series_facts(spark: SparkSession, table_dir: str) -> DataFrame:
    """First, last, change, peak, trough, recent mean, EWMA level and slope per product."""
    return S.facts(product_days(spark, table_dir), KEY, DATE)


SERIES_FACTS_SQL = DAILY_SQL + """,
r as (select san_pham, ngay, value::double as v, row_number() over (partition by san_pham order by ngay) as rn,
             row_number() over (partition by san_pham order by ngay desc) as rd, count(*) over (partition by san_pham) as n from d),
w as (select *, least(n, 3) as m, 2.0 / (least(n, 3) + 1) as a from r),
agg as (select san_pham, count(*) as n, arg_min(v, ngay) as first, arg_max(v, ngay) as last, max(v) as peak,
               arg_min(ngay, (-v, ngay)) as peak_date, min(v) as trough, arg_min(ngay, (v, ngay)) as trough_date,
               avg(v) filter (where rd <= 3) as sma_3,
               sum(case when rn = 1 then pow(1 - a, n - 1) else a * pow(1 - a, rd - 1) end * v) as ewma,
               case when max(n) >= 3 then (sum(v) filter (where rd = 1) - sum(v) filter (where rd = 3)) / 2
                    when max(n) = 2 then sum(v) filter (where rd = 1) - sum(v) filter (where rd = 2) end as slope
        from w group by san_pham)
select san_pham, n, first, last, last - first as change, case when first = 0 then null else (last - first) * 100.0 / first end as change_pct,
       peak, peak_date, trough, trough_date, sma_3, ewma, slope from agg
"""


def simple_forecast(spark: SparkSession, table_dir: str, periods: int = 30) -> DataFrame:
    """30-day projection of each product's gap-filled daily revenue."""
    return S.simple_forecast(product_days(spark, table_dir, True), [KEY], DATE, periods)


SIMPLE_FORECAST_SQL = DAILY_SQL + """,
span as (select san_pham, min(ngay) as lo, max(ngay) as hi from d group by san_pham),
cal as (select san_pham, unnest(generate_series(lo, hi, interval 1 day))::date as ngay from span),
s as (select cal.san_pham, cal.ngay, coalesce(d.value, 0)::double as value from cal left join d using (san_pham, ngay)),
r as (select *, row_number() over (partition by san_pham order by ngay desc) as rd, count(*) over (partition by san_pham) as n from s),
st as (select san_pham, n, max(ngay) as last, avg(value) filter (where rd <= 3) as sma,
              (sum(value) filter (where rd = 1) - sum(value) filter (where rd = 3)) / 2 as slope, stddev_samp(value) as sd,
              max(value) filter (where rd = 1) as lastv from r group by san_pham, n),
f as (select san_pham, (last + i::integer) as date,
             case when (case when n >= 3 then slope else 0 end) > 0 then sma * (1 + 0.02 * i) else sma * (1 - 0.01 * i) end as p,
             case when n = 1 then lastv * 0.1 else sd end as std
      from st, range(1, 31) t(i))
select san_pham, date, round(p, 2) as predicted, round(p - 1.5 * std, 2) as lower, round(p + 1.5 * std, 2) as upper from f
"""


def forecast_holdout(spark: SparkSession, table_dir: str, holdout: int = 7) -> DataFrame:
    """Simple-forecast errors on each product's last 7 days (series of 10+ days)."""
    s = long_series(product_days(spark, table_dir, True), 10)
    s = s.withColumn("_rd", F.row_number().over(Window.partitionBy(KEY).orderBy(F.col(DATE).desc())))
    n = s.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    train = s.where(F.col("_rd") > holdout).drop("_rd")
    test = s.where(F.col("_rd") <= holdout).select(KEY, F.col(DATE).alias("date"), F.col("value").alias("actual"))
    fc = S.simple_forecast(train, [KEY], DATE, holdout)
    err = S.forecast_errors(fc.join(test, [KEY, "date"]), [KEY])
    return n.join(err, KEY).select(KEY, "n", "mape", "rmse", "mae", "mad", "mase")


FORECAST_HOLDOUT_SQL = DAILY_SQL + """,
span as (select san_pham, min(ngay) as lo, max(ngay) as hi from d group by san_pham),
cal as (select san_pham, unnest(generate_series(lo, hi, interval 1 day))::date as ngay from span),
s as (select cal.san_pham, cal.ngay, coalesce(d.value, 0)::double as value from cal left join d using (san_pham, ngay)),
r as (select *, row_number() over (partition by san_pham order by ngay desc) as rd, count(*) over (partition by san_pham) as n from s),
l as (select * from r where n >= 10),
st as (select san_pham, n, max(ngay) as last, avg(value) filter (where rd - 7 <= 3) as sma,
              (sum(value) filter (where rd = 8) - sum(value) filter (where rd = 10)) / 2 as slope, stddev_samp(value) as sd
       from l where rd > 7 group by san_pham, n),
f as (select san_pham, n, (last + i::integer) as date,
             round(case when slope > 0 then sma * (1 + 0.02 * i) else sma * (1 - 0.01 * i) end, 2) as p from st, range(1, 8) t(i)),
j as (select f.san_pham, f.n, f.p, l.value as a, avg(l.value) over (partition by f.san_pham) as ma
      from f join l on l.san_pham = f.san_pham and l.ngay = f.date)
select san_pham, n, 100 * avg(abs(a - p) / case when a = 0 then 1 else abs(a) end) as mape, sqrt(avg((a - p) * (a - p))) as rmse,
       avg(abs(a - p)) as mae, avg(abs(a - ma)) as mad, avg(abs(a - p)) / greatest(avg(abs(a - ma)), 0.0001) as mase
from j group by san_pham, n
"""


ROLLING_ORIGIN_EVAL_SQL = DAILY_SQL + """,
span as (select san_pham, min(ngay) as lo, max(ngay) as hi from d group by san_pham),
cal as (select san_pham, unnest(generate_series(lo, hi, interval 1 day))::date as ngay from span),
s as (select cal.san_pham, cal.ngay, coalesce(d.value, 0)::double as value from cal left join d using (san_pham, ngay)),
c as (select san_pham, lo, (hi - k::integer) as cutoff from span, (values (7), (14), (21), (28)) t(k)),
c2 as (select * from c where cutoff - lo + 1 >= 3),
tr as (select c2.san_pham, c2.cutoff, s.ngay, s.value, row_number() over (partition by c2.san_pham, c2.cutoff order by s.ngay desc) as rd,
              count(*) over (partition by c2.san_pham, c2.cutoff) as n
       from c2 join s on s.san_pham = c2.san_pham and s.ngay <= c2.cutoff),
st as (select san_pham, cutoff, avg(value) filter (where rd <= 3) as sma,
              case when max(n) >= 3 then (sum(value) filter (where rd = 1) - sum(value) filter (where rd = 3)) / 2 else 0 end as slope
       from tr group by san_pham, cutoff),
f as (select san_pham, cutoff, (cutoff + i::integer) as date,
             round(case when slope > 0 then sma * (1 + 0.02 * i) else sma * (1 - 0.01 * i) end, 2) as p from st, range(1, 8) t(i)),
j as (select f.*, s.value as a from f join s on s.san_pham = f.san_pham and s.ngay = f.date)
select san_pham, cutoff, 100 * avg(abs(a - p) / case when a = 0 then 1 else abs(a) end) as mape, sqrt(avg((a - p) * (a - p))) as rmse,
       avg(abs(a - p)) as mae
from j group by san_pham, cutoff
"""


def rolling_origin_eval(spark: SparkSession, table_dir: str, horizon: int = 7) -> DataFrame:
    """Simple-forecast errors at cut-offs 7, 14, 21 and 28 days before each product's
    last date (with at least 3 training days)."""
    s = product_days(spark, table_dir, True)
    span = s.groupBy(KEY).agg(F.min(DATE).alias("_lo"), F.max(DATE).alias("_hi"))
    cuts = span.select(KEY, "_lo", F.explode(F.array(*[F.date_sub("_hi", d) for d in (7, 14, 21, 28)])).alias("cutoff"))
    cuts = cuts.where(F.datediff("cutoff", "_lo") + 1 >= 3).drop("_lo")
    rows = s.join(cuts, KEY).where(F.col(DATE) <= F.date_add("cutoff", horizon))
    train = rows.where(F.col(DATE) <= F.col("cutoff"))
    test = rows.where(F.col(DATE) > F.col("cutoff")).select(KEY, "cutoff", F.col(DATE).alias("date"), F.col("value").alias("actual"))
    fc = S.simple_forecast(train, [KEY, "cutoff"], DATE, horizon)
    err = S.forecast_errors(fc.join(test, [KEY, "cutoff", "date"]), [KEY, "cutoff"])
    return err.select(KEY, "cutoff", "mape", "rmse", "mae")


def seasonal_naive_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """14-day forecast of each product's daily revenue from the value 7 days earlier."""
    return S.seasonal_naive(product_days(spark, table_dir, True), KEY, DATE, 7, 14)


def series_rolling_zscore(spark: SparkSession, table_dir: str, window: int = 7, threshold: float = 3.0) -> DataFrame:
    """Days deviating more than 3 rolling deviations from the trailing 7-day window, with
    the window including the day ('include_current') or only the days before it
    ('exclude_current'); both variants share one sort of each series."""
    s = long_series(product_days(spark, table_dir, True), window + 1)
    r = S.rolling(S.rolling(s, KEY, DATE, window, prefix="i_"), KEY, DATE, window, exclude_current=True, prefix="e_")
    variants = []
    for variant, p in (("include_current", "i_"), ("exclude_current", "e_")):
        z = (F.col("value") - F.col(f"{p}mean")) / F.col(f"{p}std")
        variants.append(
            F.struct(
                F.lit(variant).alias("variant"),
                z.alias("z"),
                (F.abs(z) > threshold).alias("is_anomaly"),
                (F.col(f"{p}mean") - threshold * F.col(f"{p}std")).alias("lower"),
                (F.col(f"{p}mean") + threshold * F.col(f"{p}std")).alias("upper"),
            )
        )
    out = r.select(KEY, DATE, F.explode(F.array(*variants)).alias("_v"))
    return out.select("_v.variant", KEY, DATE, "_v.z", "_v.is_anomaly", "_v.lower", "_v.upper")


SERIES_ROLLING_IQR_SQL = DAILY_SQL + """,
span as (select san_pham, min(ngay) as lo, max(ngay) as hi from d group by san_pham),
cal as (select san_pham, unnest(generate_series(lo, hi, interval 1 day))::date as ngay from span),
s as (select cal.san_pham, cal.ngay, coalesce(d.value, 0)::double as value from cal left join d using (san_pham, ngay)),
l as (select * from s where san_pham in (select san_pham from s group by san_pham having count(*) >= 8))
select san_pham, ngay, coalesce(row_number() over w >= 7 and (value < q1 - 1.5 * (q3 - q1) or value > q3 + 1.5 * (q3 - q1)), false) as is_anomaly
from (select *, quantile_cont(value, 0.25) over (partition by san_pham order by ngay rows between 6 preceding and current row) as q1,
             quantile_cont(value, 0.75) over (partition by san_pham order by ngay rows between 6 preceding and current row) as q3 from l)
window w as (partition by san_pham order by ngay)
"""

SERIES_ROLLING_ZSCORE_SQL = DAILY_SQL + """,
span as (select san_pham, min(ngay) as lo, max(ngay) as hi from d group by san_pham),
cal as (select san_pham, unnest(generate_series(lo, hi, interval 1 day))::date as ngay from span),
s as (select cal.san_pham, cal.ngay, coalesce(d.value, 0)::double as value from cal left join d using (san_pham, ngay)),
l as (select * from s where san_pham in (select san_pham from s group by san_pham having count(*) >= 8)),
w as (select *, row_number() over o as rn,
        avg(value) over (o rows between 6 preceding and current row) as mi, stddev_samp(value) over (o rows between 6 preceding and current row) as si,
        avg(value) over (o rows between 7 preceding and 1 preceding) as me, stddev_samp(value) over (o rows between 7 preceding and 1 preceding) as se,
        avg(value) over (partition by san_pham) as ma, stddev_samp(value) over (partition by san_pham) as sa
      from l window o as (partition by san_pham order by ngay)),
v as (select 'include_current' as variant, san_pham, ngay, value, case when rn >= 7 then mi else ma end as m, case when rn >= 7 then si else sa end as sd from w
      union all
      select 'exclude_current', san_pham, ngay, value, case when rn >= 8 then me else ma end, case when rn >= 8 then se else sa end from w),
z as (select *, case when sd is null or sd = 0 then 0.0001 else sd end as s2 from v)
select variant, san_pham, ngay, (value - m) / s2 as z, abs((value - m) / s2) > 3 as is_anomaly, m - 3 * s2 as lower, m + 3 * s2 as upper from z
"""

SERIES_JUMP_FLAGS_SQL = DAILY_SQL + """,
span as (select san_pham, min(ngay) as lo, max(ngay) as hi from d group by san_pham),
cal as (select san_pham, unnest(generate_series(lo, hi, interval 1 day))::date as ngay from span),
s as (select cal.san_pham, cal.ngay, coalesce(d.value, 0)::double as value from cal left join d using (san_pham, ngay)),
l as (select * from s where san_pham in (select san_pham from s group by san_pham having count(*) >= 8))
select san_pham, ngay, case when prev is null then false when prev = 0 then value != 0 else abs(value - prev) / abs(prev) > 0.5 end as is_anomaly
from (select *, lag(value) over (partition by san_pham order by ngay) as prev from l)
"""

SEASONAL_NAIVE_FORECAST_SQL = DAILY_SQL + """,
span as (select san_pham, min(ngay) as lo, max(ngay) as hi from d group by san_pham),
cal as (select san_pham, unnest(generate_series(lo, hi, interval 1 day))::date as ngay from span),
s as (select cal.san_pham, cal.ngay, coalesce(d.value, 0)::double as value from cal left join d using (san_pham, ngay)),
f as (select san_pham, lo, (hi + i::integer) as date, (hi + (i - 7 * ceil(i / 7.0))::integer) as src from span, range(1, 15) t(i))
select f.san_pham, f.date, case when f.src >= f.lo then s.value end as predicted
from f left join s on s.san_pham = f.san_pham and s.ngay = f.src
"""


def series_rolling_iqr(spark: SparkSession, table_dir: str) -> DataFrame:
    """Days outside the 1.5 IQR fences of the trailing 7-day window."""
    s = long_series(product_days(spark, table_dir, True), 8)
    return s.select(KEY, DATE, S.iqr_flags(s, KEY, DATE, 7, 1.5).alias("is_anomaly"))


def series_jump_flags(spark: SparkSession, table_dir: str, threshold: float = 0.5) -> DataFrame:
    """Days whose revenue changed by more than 50 % from the day before."""
    s = long_series(product_days(spark, table_dir, True), 8)
    prev = F.lag("value").over(Window.partitionBy(KEY).orderBy(DATE))
    v = F.col("value").cast("double")
    flag = F.when(prev.isNull(), False).when(prev == 0, v != 0).otherwise(F.abs(v - prev) / F.abs(prev) > threshold)
    return s.select(KEY, DATE, flag.alias("is_anomaly"))


def _model_forecast(spark: SparkSession, table_dir: str, method: str, with_fit: bool = False) -> DataFrame:
    from sheetwise.operators.forecast import forecast

    holidays = read_table(spark, table_dir, "holidays")
    return forecast(product_days(spark, table_dir, True), KEY, DATE, method, 30, holidays, with_fit)


def additive_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Additive trend + weekly + yearly + holiday model per product, 30 days with an 80 % interval."""
    return _model_forecast(spark, table_dir, "additive", with_fit=True)


def ets_arima_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Holt-Winters (7-day season) or autoregressive forecast per product, chosen by AIC."""
    return _model_forecast(spark, table_dir, "ets_arima")


def forecast_auto(spark: SparkSession, table_dir: str) -> DataFrame:
    """Forecast per product with the method routed by series length, with fallbacks."""
    return _model_forecast(spark, table_dir, "auto")


# Periods ahead, and how many of the last ones a forecast follows, for weeks and months.
PERIODS = {"W": (13, 26), "M": (3, 12)}


def weekly_monthly_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weekly and monthly revenue per product about 90 days ahead, with its history.

    The forecast continues the straight line through the last half year of weeks or year of
    months; series of fewer than 4 periods continue at their mean. The 80 % interval follows
    from how far the periods lie from the line.
    """
    lines = read_table(spark, table_dir, "revenue_rows").where("san_pham is not null and ngay is not null and doanh_thu is not null")
    epoch = F.lit("1970-01-05").cast("date")  # a Monday
    number = {"W": F.floor(F.datediff("ngay", epoch) / 7), "M": F.year("ngay") * 12 + F.month("ngay") - 1}
    date = {"W": F.date_add(epoch, (F.col("p") * 7 + 6).cast("int")), "M": F.last_day(F.make_date(F.floor(F.col("p") / 12).cast("int"), (F.col("p") % 12 + 1).cast("int"), F.lit(1)))}
    parts = []
    for freq, (ahead, recent) in PERIODS.items():
        sums = lines.groupBy(KEY, number[freq].cast("long").alias("p")).agg(F.sum("doanh_thu").alias("actual"))
        every = sums.groupBy(KEY).agg(F.min("p").alias("a"), F.max("p").alias("end")).withColumn("p", F.explode(F.sequence("a", "end")))
        history = every.join(sums, [KEY, "p"], "left").withColumn("actual", F.coalesce("actual", F.lit(0)))
        x, y = (F.col("p") - F.col("end")).cast("double"), F.col("actual").cast("double")
        fit = history.where(F.col("p") > F.col("end") - recent).groupBy(KEY, "end").agg(
            F.count(y).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"), F.regr_sxx(y, x).alias("sxx"), F.regr_sxy(y, x).alias("sxy"), F.regr_syy(y, x).alias("syy")
        )
        slope = F.when(F.col("n") >= 4, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
        spread = F.sqrt(F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0)) / F.greatest(F.col("n") - 2, F.lit(1)))
        coming = fit.withColumn("slope", slope).withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(ahead)))).withColumn("p", F.col("end") + F.col("h"))
        predicted = F.col("my") + F.col("slope") * (F.col("h") - F.col("mx"))
        width = 1.2816 * spread * F.sqrt(1 + F.col("h") / F.col("n"))
        none = F.lit(None).cast("double")
        for rows, kind, actual, values in (
            (history, "history", F.col("actual").cast("bigint"), [none, none, none]),
            (coming, "forecast", F.lit(None).cast("bigint"), [predicted, predicted - width, predicted + width]),
        ):
            named = [v.alias(n) for v, n in zip(values, ("predicted", "lower", "upper"))]
            parts.append(rows.select(F.lit(freq).alias("freq"), KEY, date[freq].alias("date"), F.lit(kind).alias("kind"), actual.alias("actual"), *named))
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def forecast_model_choice(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """30-day forecast of each product's daily revenue by the method that did best on its past.

    Below ``out_dir``, 'errors' holds the error of every method per product.
    """
    out_dir = out_dir or run_dir(spark, "model-choice")
    chosen = choose_and_forecast(product_days(spark, table_dir, True), KEY, DATE, 30, read_table(spark, table_dir, "holidays"))
    done = spark.read.parquet(write_table(chosen, os.path.join(out_dir, "forecasts")))
    errors = done.groupBy(KEY).agg(F.first("errors").alias("errors")).select(KEY, F.explode("errors").alias("method", "rmse"))
    write_table(errors, os.path.join(out_dir, "errors"))
    return done.drop("errors")
