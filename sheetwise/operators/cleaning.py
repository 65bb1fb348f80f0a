"""Cleaning operators: trimming, repeated-line removal, missing-value filling,
scaling, outlier removal and column filters.

Order-dependent fills (forward fill, interpolation) take explicit ``order_by`` and
``partition_by`` columns: a spreadsheet's line order only has meaning within its file.
They run on range-partitioned chunks with carries between chunks, so neither the
table nor one very large file has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwise.functions.text import strip_ws
from sheetwise.operators.ordering import fill_along, interpolate_along
from sheetwise.operators.stats import exact_quantiles, global_quantiles, medians, scalar_row


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def numeric_columns(df: DataFrame) -> list[str]:
    kinds = ("tinyint", "smallint", "int", "bigint", "float", "double")
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in kinds or f.dataType.simpleString().startswith("decimal")]


def trim_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Strip surrounding white space from string columns; null stays null."""
    cols = set(cols if cols is not None else string_columns(df))
    return df.select(*[strip_ws(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_repeats(df: DataFrame, order_col: str = "row_no") -> DataFrame:
    """Remove lines equal in every column but ``order_col`` (null equals null), keeping the
    smallest ``order_col``. Lines are dealt to tasks before they are grouped: few are repeats,
    and grouping a large file as it is read would hold nearly all its lines in one task."""
    keys = [c for c in df.columns if c != order_col]
    return df.repartition(*keys).groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(*df.columns)


def null_ratios(df: DataFrame) -> DataFrame:
    """Share of null cells per column over the whole table (one pass): ``column``, ``missing_ratio``."""
    n = F.count(F.lit(1))
    items = [F.struct(F.lit(c).alias("column"), (F.count(F.when(F.col(c).isNull(), 1)) / n).alias("missing_ratio")) for c in df.columns]
    return df.agg(F.array(*items).alias("_a")).select(F.explode("_a").alias("_x")).select("_x.*")


def fill_with_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast ``cols`` to double and fill their nulls with the column's exact median."""
    med = medians(df, cols)
    return df.select(
        *[
            F.coalesce(F.col(c).cast("double"), F.lit(med.get(c)).cast("double")).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def mode_value(df: DataFrame, col: str) -> Column | None:
    """Most frequent non-null value of ``col``; ties go to the smallest value."""
    r = scalar_row(
        df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")),
        F.min_by(col, F.struct(-F.col("n"), F.col(col))),
    )
    return r[0]


def forward_fill(df: DataFrame, cols: Sequence[str], order_by: Sequence[str], partition_by: Sequence[str], backward: bool = False) -> DataFrame:
    """Fill nulls from the last non-null value earlier in the order (then, with
    ``backward``, leading nulls from the first later value), within each partition key.

    Runs chunk by chunk on a range partitioning of (key, order), so a key larger than
    one task (a very large file) is still split across tasks.
    """
    out = fill_along(df, partition_by, order_by, cols, backward=False)
    if backward:
        out = fill_along(out, partition_by, order_by, cols, backward=True)
    return out


def interpolate(df: DataFrame, col: str, order_by: str, partition_by: Sequence[str]) -> DataFrame:
    """Straight-line interpolation of ``col`` over line position within each key;
    leading nulls take the first value, trailing nulls the last (chunked like
    ``forward_fill``)."""
    return interpolate_along(df, partition_by, order_by, col)


def standard_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - mean) / population std per column; a constant column becomes 0; null stays null."""
    stats = scalar_row(df, *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols], *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols])
    exprs = {}
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        x = F.col(c).cast("double")
        exprs[c] = F.when(x.isNull(), None).when(F.lit(s is None or s == 0), F.lit(0.0)).otherwise((x - F.lit(m)) / F.lit(s or 1.0))
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def minmax_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min) per column; a constant column becomes 0; null stays null."""
    stats = scalar_row(df, *[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols], *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols])
    exprs = {}
    for c in cols:
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        x = F.col(c).cast("double")
        span = (hi - lo) if lo is not None else None
        exprs[c] = F.when(x.isNull(), None).when(F.lit(not span), F.lit(0.0)).otherwise((x - F.lit(lo)) / F.lit(span or 1.0))
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def iqr_fences(df: DataFrame, col: str, k: float = 1.5, by: Sequence[str] = ()) -> DataFrame:
    """Lower and upper fences q1 - k IQR and q3 + k IQR (linear quartiles) per ``by``."""
    q = exact_quantiles(df, col, [0.25, 0.75], ["q1", "q3"], by=by)
    return q.select(*by, "q1", "q3", (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lo"), (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("hi"))


def remove_iqr_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5, sequential: bool = True) -> DataFrame:
    """Keep rows inside the IQR fences of every column (rows with null values go).

    With ``sequential`` the fences of each column are computed on the rows kept by the
    previous columns; otherwise all fences come from the input table.
    """
    out = df
    fences = {}
    for c in cols:
        src = out if sequential else df
        q1, q3 = global_quantiles(src, c, [0.25, 0.75])
        lo, hi = (q1 - k * (q3 - q1), q3 + k * (q3 - q1)) if q1 is not None else (None, None)
        fences[c] = (lo, hi)
        if sequential:
            out = out.where((F.col(c) >= F.lit(lo)) & (F.col(c) <= F.lit(hi))) if lo is not None else out.limit(0)
    if not sequential:
        for c, (lo, hi) in fences.items():
            out = out.where((F.col(c) >= F.lit(lo)) & (F.col(c) <= F.lit(hi))) if lo is not None else out.limit(0)
    return out


def remove_zscore_outliers(df: DataFrame, col: str, threshold: float = 1.5) -> DataFrame:
    """Keep rows with |x - mean| / population std < threshold; nulls go; a constant
    column keeps every non-null row."""
    m, s = scalar_row(df, F.avg(F.col(col).cast("double")), F.stddev_pop(F.col(col).cast("double")))
    x = F.col(col).cast("double")
    if s is None:
        return df.where(F.lit(False))
    if s == 0:
        return df.where(x.isNotNull())
    return df.where(x.isNotNull() & (F.abs((x - F.lit(m)) / F.lit(s)) < threshold))


FILTER_OPS = ("eq", "neq", "gt", "lt", "gte", "lte", "in", "contains")


def predicate(column: str, op: str, value) -> Column:
    """Column predicate of a structured filter. A null cell makes it null, which a
    filter treats as false; the plain comparison lets Parquet scans skip data."""
    c = F.col(column)
    if op == "eq":
        p = c == F.lit(value)
    elif op == "neq":
        p = c != F.lit(value)
    elif op == "gt":
        p = c > F.lit(value)
    elif op == "lt":
        p = c < F.lit(value)
    elif op == "gte":
        p = c >= F.lit(value)
    elif op == "lte":
        p = c <= F.lit(value)
    elif op == "in":
        p = c.isin(list(value))
    elif op == "contains":
        p = c.contains(F.lit(value))
    else:
        raise ValueError(f"unknown filter operator {op!r}; expected one of {FILTER_OPS}")
    return p


def apply_filters(df: DataFrame, filters: Sequence[dict]) -> DataFrame:
    """Keep rows satisfying every ``{column, operator, value}`` filter (AND); pushed to the scan."""
    out = df
    for f in filters:
        out = out.where(predicate(f["column"], f.get("operator", f.get("op")), f["value"]))
    return out


PERIODS = ("last_month", "last_3_months", "last_6_months", "last_year", "ytd", "all_time")


def period_bounds(period: str, anchor, start=None, end=None):
    """Half-open [start, end) dates of a named period anchored at ``anchor`` (a date).
    'custom' takes the days ``start`` to ``end``, both included; null leaves a side open."""
    import datetime as dt

    def month_start(d, back):
        y, m = d.year, d.month - back
        while m <= 0:
            m += 12
            y -= 1
        return dt.date(y, m, 1)

    this_month = anchor.replace(day=1)
    if period == "last_month":
        return month_start(anchor, 1), this_month
    if period == "last_3_months":
        return month_start(anchor, 3), this_month
    if period == "last_6_months":
        return month_start(anchor, 6), this_month
    if period == "last_year":
        return dt.date(anchor.year - 1, 1, 1), dt.date(anchor.year, 1, 1)
    if period == "ytd":
        return dt.date(anchor.year, 1, 1), anchor + dt.timedelta(days=1)
    if period == "all_time":
        return None, None
    if period == "custom":
        return start, end + dt.timedelta(days=1) if end else None
    raise ValueError(f"unknown period {period!r}")


def in_period(date_col: str, period: str, anchor, start=None, end=None) -> Column:
    lo, hi = period_bounds(period, anchor, start, end)
    c = F.col(date_col)
    p = c.isNotNull()
    if lo is not None:
        p = p & (c >= F.lit(lo))
    if hi is not None:
        p = p & (c < F.lit(hi))
    return p


def time_filter(df: DataFrame, date_col: str, period: str, as_of=None, start=None, end=None) -> DataFrame:
    """Rows whose date lies in the named period; the anchor defaults to the latest date.
    The period 'custom' takes the days ``start`` to ``end``, both included."""
    if as_of is None:
        as_of = scalar_row(df, F.max(date_col))[0]
    if as_of is None:
        return df.limit(0)
    return df.where(in_period(date_col, period, as_of, start, end))


def snake_names(names: Sequence[str]) -> list[str]:
    """Unique snake-case names for a header (the rules of the landed-sheet header repair)."""
    import re
    import unicodedata

    out, seen = [], set()
    for i, raw in enumerate(names):
        h = unicodedata.normalize("NFC", str(raw)) if raw is not None else ""
        if h.strip() == "" or h.startswith("Unnamed:"):
            base = f"column_{i}"
        else:
            s = re.sub(r"[\s\-]+", "_", h.strip().lower())
            s = re.sub(r"[^\w]", "_", s)
            s = re.sub(r"_+", "_", s).strip("_")
            base = s or f"col_{i}"
        name, k = base, 0
        while name in seen:
            k += 1
            name = f"{base}_{k}"
        seen.add(name)
        out.append(name)
    return out


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename the columns to unique snake-case names (header metadata, no data pass)."""
    return df.toDF(*snake_names(df.columns))


def clean_table(df: DataFrame, remove_duplicates: bool = True) -> DataFrame:
    """Header repair, value trimming and exact-duplicate removal of an uploaded table."""
    out = trim_values(normalize_names(df))
    return out.dropDuplicates() if remove_duplicates else out


def fill_missing(
    df: DataFrame, numeric: str = "median", categorical: str = "unknown", drop_threshold: float | None = 0.5
) -> DataFrame:
    """Drop columns missing at least ``drop_threshold`` of their cells, then fill numeric
    columns ('median', 'mean' or 'zero') and text columns ('mode' or 'unknown')."""
    out = df
    if drop_threshold is not None:
        ratios = {r["column"]: r["missing_ratio"] for r in null_ratios(df).collect()}
        out = df.drop(*[c for c, r in ratios.items() if r is not None and r >= drop_threshold])
    nums, texts = numeric_columns(out), string_columns(out)
    if numeric == "median":
        out = fill_with_medians(out, nums)
    elif numeric == "mean":
        means = scalar_row(out, *[F.avg(c).alias(c) for c in nums]) if nums else None
        out = out.select(*[F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(c) if c in nums else F.col(c) for c in out.columns])
    elif numeric == "zero":
        out = out.fillna(0, subset=nums)
    for c in texts:
        value = mode_value(out, c) if categorical == "mode" else None
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("Unknown" if value is None else value)))
    return out
