"""Statistics helpers shared by the operators.

Exact quantiles are computed on (value, count) pairs: the rows are first combined
per distinct value (a map-side combined aggregate), so the final quantile step holds
one entry per distinct value of a group instead of one per row. Whole-column
quantiles of columns with very many distinct values use a bracketing search instead
(``global_quantiles``), so no step holds a whole column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Linear-interpolation quantiles (as pandas / numpy) of non-null ``value`` per ``by``.

    Groups are answered from their counted distinct values. A group with very many
    distinct values (more than ``DISTINCT_LIMIT``, found by one approximate pass) is
    instead answered by the bracketing search of ``global_quantiles``; there can be at
    most rows / DISTINCT_LIMIT such groups.
    """
    rows = df.where(F.col(value).isNotNull())
    if not by:
        vals = global_quantiles(rows, value, probs)
        return df.sparkSession.createDataFrame([tuple(vals)], ", ".join(f"`{n}` double" for n in names))
    est = rows.groupBy(*by).agg(F.approx_count_distinct(value).alias("_nd"))
    hot = est.where(F.col("_nd") > DISTINCT_LIMIT).select(*by).collect()
    if not hot:
        return _counted_quantiles(rows, value, probs, names, by)
    spark = df.sparkSession
    hot_df = spark.createDataFrame(hot, rows.select(*by).schema)
    cold = _counted_quantiles(rows.join(F.broadcast(hot_df), list(by), "left_anti"), value, probs, names, by)
    found = []
    for r in hot:
        cond = None
        for c in by:
            e = F.col(c).eqNullSafe(r[c])
            cond = e if cond is None else cond & e
        found.append((*[r[c] for c in by], *global_quantiles(rows.where(cond), value, probs)))
    hot_out = spark.createDataFrame(found, ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*by).schema.fields] + [f"`{n}` double" for n in names]))
    return cold.unionByName(hot_out)


def _counted_quantiles(rows: DataFrame, value: str, probs: Sequence[float], names: Sequence[str], by: Sequence[str]) -> DataFrame:
    pairs = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    q = F.percentile(F.col(value).cast("double"), F.array(*[F.lit(float(p)) for p in probs]), F.col("_n"))
    out = pairs.groupBy(*by).agg(q.alias("_q"))
    return out.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def scalar_row(df: DataFrame, *aggs: Column):
    """Run one global aggregate and return its single Row (a small driver-side result)."""
    return df.agg(*aggs).first()


def to_long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric ``cols`` into rows (``column``, ``v`` double), keeping ``keep``."""
    items = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols]
    return df.select(*keep, F.explode(F.array(*items)).alias("_x")).select(*keep, "_x.column", "_x.v")


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact quantiles of several columns in one job: one row per column name."""
    return exact_quantiles(to_long(df, cols), "v", probs, names, by=["column"])


def medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column over its non-null values."""
    return {c: q[0] for c, q in global_column_quantiles(df, cols, [0.5]).items()}


def global_column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of several whole columns: one pass estimates each column's
    distinct count; columns with few distinct values share one counted-values job, the
    others use the bracketing search of ``global_quantiles``."""
    cols = list(cols)
    est = df.agg(*[F.approx_count_distinct(F.col(c)).alias(c) for c in cols]).first()
    narrow = [c for c in cols if est[c] <= DISTINCT_LIMIT]
    out: dict[str, list[float | None]] = {}
    if narrow:
        names = [f"q{i}" for i in range(len(probs))]
        counted = _counted_quantiles(to_long(df, narrow), "v", probs, names, ["column"])
        got = {r["column"]: [r[n] for n in names] for r in counted.collect()}
        for c in narrow:
            out[c] = got.get(c, [None for _ in probs])
    for c in cols:
        if c not in out:
            out[c] = global_quantiles(df, c, probs)
    return out


# Distinct values one final aggregation (or the driver) may hold for an exact quantile.
DISTINCT_LIMIT = 1_000_000
APPROX_ACCURACY = 10_000


def global_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Exact linear-interpolation quantiles of a whole column (as numpy / pandas).

    With few distinct values, one pass counts each value and interpolates. Otherwise
    the rank of each needed value is bracketed with approximate quantiles and counts
    (each pass keeps about 6 / accuracy of the remaining rows) until the bracket holds
    few enough distinct values to be read in order. No pass moves the column into one
    task.
    """
    base = df.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    n, nd = base.agg(F.count(F.lit(1)), F.approx_count_distinct("_v")).first()
    if not n:
        return [None for _ in probs]
    if nd <= DISTINCT_LIMIT:
        r = _counted_quantiles(base, "_v", probs, [f"q{i}" for i in range(len(probs))], ()).first()
        return [r[f"q{i}"] for i in range(len(probs))]
    out = []
    for p in probs:
        pos = p * (n - 1)
        k0 = int(math.floor(pos))
        k1 = min(k0 + 1, n - 1)
        v0, v1 = _values_at_ranks(base, n, [k0, k1])
        out.append(v0 + (v1 - v0) * (pos - k0))
    return out


def _values_at_ranks(base: DataFrame, n: int, ranks: list[int]) -> list[float]:
    lo = hi = None
    below, inside = 0, n
    margin = 3.0 / APPROX_ACCURACY
    while True:
        sub = base if lo is None else base.where((F.col("_v") >= lo) & (F.col("_v") <= hi))
        distinct = sub.agg(F.approx_count_distinct("_v")).first()[0]
        if distinct <= DISTINCT_LIMIT:
            pairs = sub.groupBy("_v").agg(F.count(F.lit(1)).alias("c")).orderBy("_v").collect()
            out, seen, i = [], below, 0
            for r in sorted(ranks):
                while seen + pairs[i]["c"] <= r:
                    seen += pairs[i]["c"]
                    i += 1
                out.append(pairs[i]["_v"])
            return out
        rel = [(r - below) / inside for r in ranks]
        a, b = max(0.0, min(rel) - margin), min(1.0, max(rel) + margin)
        lo2, hi2 = sub.agg(F.percentile_approx("_v", [a, b], APPROX_ACCURACY)).first()[0]
        c_less, c_in = sub.agg(
            F.count(F.when(F.col("_v") < lo2, 1)), F.count(F.when((F.col("_v") >= lo2) & (F.col("_v") <= hi2), 1))
        ).first()
        if below + c_less <= min(ranks) and below + c_less + c_in > max(ranks):
            lo, hi, below, inside = lo2, hi2, below + c_less, c_in
        else:
            margin *= 4  # the approximate bracket missed: widen and retry
