"""Versioned result tables written from ``foreachBatch``.

Each micro-batch writes a complete new version of a (small) result table under
``<path>/v=<batch id>``; replaying a batch after a restart rewrites the same version,
so the table never double counts. Readers take the highest version.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from sheetwise.sources.fs import exists, list_names


def _versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in list_names(spark, path):
        m = re.fullmatch(r"v=(\d+)", name)
        if m and exists(spark, os.path.join(path, name, "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete version of the table, or an empty frame of ``schema``."""
    v = _versions(spark, path)
    if not v:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(os.path.join(path, f"v={v[-1]}"))


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"v={batch_id}"))


def previous(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The newest complete version older than ``batch_id`` (what a replayed batch builds on)."""
    v = [x for x in _versions(spark, path) if x < batch_id]
    if not v:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(os.path.join(path, f"v={v[-1]}"))
