"""Order-dependent work (global row numbers, running sums, fills and interpolation
along a key's order) without moving a whole table or a whole key into one task.

The rows are range-partitioned on the order key, numbered inside each partition,
and materialised once in the checkpoint folder; the per-partition counts and sums
(one row per partition, a bounded result) then give each partition its offset,
which a broadcast join adds back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.session import cut_lineage


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_order(
    df: DataFrame, order: Sequence[Column], value: str | None = None, rank_col: str = "_rank", cum_col: str = "_cum"
) -> DataFrame:
    """Add a global 1-based row number (``rank_col``) in ``order`` and, if ``value`` is
    given, the running sum of ``value`` in that order (``cum_col``).

    ``order`` must be a total order (end it with a unique key) for stable results.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(_partitions(df), *order).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid").orderBy(*order)
    local = ranged.withColumn("_lrn", F.row_number().over(w))
    if value is not None:
        local = local.withColumn("_lcum", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = cut_lineage(local)
    aggs = [F.count(F.lit(1)).alias("n")]
    if value is not None:
        aggs.append(F.sum(value).alias("s"))
    sizes = sorted(local.groupBy("_pid").agg(*aggs).collect(), key=lambda r: r["_pid"])
    offs, n_off, s_off = [], 0, 0
    for r in sizes:
        offs.append((r["_pid"], n_off, s_off))
        n_off += r["n"]
        if value is not None:
            s_off += r["s"] or 0
    off_df = spark.createDataFrame(offs, "_pid int, _noff long, _soff " + _sum_type(df, value))
    out = local.join(F.broadcast(off_df), "_pid").withColumn(rank_col, (F.col("_lrn") + F.col("_noff")).cast("long"))
    if value is not None:
        out = out.withColumn(cum_col, F.col("_lcum") + F.col("_soff"))
    return out.drop("_pid", "_lrn", "_lcum", "_noff", "_soff")


def _sum_type(df: DataFrame, value: str | None) -> str:
    if value is None:
        return "long"
    t = df.schema[value].dataType.simpleString()
    return "double" if t in ("double", "float") else "long"


# Rows per chunk when the order is a line number: chunks are cut arithmetically.
LINE_CHUNK = 1_000_000
_INTEGRAL = ("tinyint", "smallint", "int", "bigint")


def ordered_chunks(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Tag each row with its chunk (``_pid``) along (keys, order).

    When the order is a single integer line number, chunk = line // LINE_CHUNK: fixed
    by the data, so nothing needs materialising. Otherwise the rows are range-
    partitioned on (keys, order), tagged with their partition and materialised so
    that chunk ids stay fixed. Either way a key larger than one chunk (a very large
    file) spans several consecutive chunks.
    """
    if len(order) == 1 and dict(df.dtypes)[order[0]] in _INTEGRAL:
        return df.withColumn("_pid", F.floor(F.col(order[0]) / LINE_CHUNK))
    ranged = df.repartitionByRange(_partitions(df), *[F.col(c) for c in (*keys, *order)])
    return cut_lineage(ranged.withColumn("_pid", F.spark_partition_id()))


def _carry(chunks: DataFrame, keys: Sequence[str], cols: Sequence[str], order: Sequence[str], backward: bool) -> DataFrame:
    """Per (chunk, key): the last (or, backward, the first) non-null value of each column
    among the earlier (later) chunks of the same key -- a table of one row per chunk and key."""
    pos = F.struct(*[F.col(o) for o in order])
    pick = F.min_by if backward else F.max_by
    edge = chunks.groupBy("_pid", *keys).agg(*[pick(F.col(c), F.when(F.col(c).isNotNull(), pos)).alias(c) for c in cols])
    w = Window.partitionBy(*keys).orderBy(F.col("_pid").desc() if backward else F.col("_pid"))
    frame = w.rowsBetween(Window.unboundedPreceding, -1)
    return edge.select("_pid", *keys, *[F.last(F.col(c), ignorenulls=True).over(frame).alias(f"_carry_{c}") for c in cols])


def fill_along(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], backward: bool = False) -> DataFrame:
    """Forward fill (or, with ``backward``, backward fill) of ``cols`` along ``order``
    within each key, without holding any key in one task."""
    chunks = ordered_chunks(df, keys, order)
    w = Window.partitionBy("_pid", *keys).orderBy(*[F.col(o).desc() if backward else F.col(o) for o in order])
    frame = w.rowsBetween(Window.unboundedPreceding, 0)
    local = chunks.select("*", *[F.last(F.col(c), ignorenulls=True).over(frame).alias(f"_loc_{c}") for c in cols])
    carry = _carry(chunks, keys, cols, order, backward)
    out = local.join(carry, ["_pid", *keys], "left")
    return out.select(*[F.coalesce(f"_loc_{c}", f"_carry_{c}").alias(c) if c in cols else F.col(c) for c in df.columns])


def interpolate_along(df: DataFrame, keys: Sequence[str], order: str, col: str) -> DataFrame:
    """Straight-line interpolation of ``col`` over the row position within each key
    (leading nulls take the first value, trailing nulls the last), chunk by chunk."""
    chunks = ordered_chunks(df, keys, [order])
    w = Window.partitionBy("_pid", *keys).orderBy(order)
    sizes = chunks.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *keys, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    t = chunks.join(offsets, ["_pid", *keys]).withColumn("_pos", F.row_number().over(w) + F.col("_off"))
    t = t.withColumn("_pv", F.when(F.col(col).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(col).cast("double").alias("v"))))
    prev = fill_values(t, keys, "_pos", "_pv", backward=False)
    nxt = fill_values(t, keys, "_pos", "_pv", backward=True)
    j = prev.join(nxt.select("_pid", *keys, "_pos", F.col("_pv_fill").alias("_next")), ["_pid", *keys, "_pos"]).withColumnRenamed("_pv_fill", "_prev")
    p0, v0, p1, v1 = F.col("_prev.p"), F.col("_prev.v"), F.col("_next.p"), F.col("_next.v")
    val = (
        F.when(F.col(col).isNotNull(), F.col(col).cast("double"))
        .when(F.col("_prev").isNull(), v1)
        .when(F.col("_next").isNull(), v0)
        .otherwise(v0 + (v1 - v0) * (F.col("_pos") - p0) / (p1 - p0))
    )
    return j.select(*[val.alias(c) if c == col else F.col(c) for c in df.columns])


def fill_values(t: DataFrame, keys: Sequence[str], order: str, col: str, backward: bool) -> DataFrame:
    """``t`` (already chunked, with ``_pid``) plus ``<col>_fill``: the last non-null ``col``
    at or before each row (or at or after, with ``backward``) within its key."""
    w = Window.partitionBy("_pid", *keys).orderBy(F.col(order).desc() if backward else F.col(order))
    local = t.withColumn("_loc", F.last(F.col(col), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    carry = _carry(t, keys, [col], [order], backward)
    return local.join(carry, ["_pid", *keys], "left").withColumn(f"{col}_fill", F.coalesce("_loc", f"_carry_{col}")).drop("_loc", f"_carry_{col}")
