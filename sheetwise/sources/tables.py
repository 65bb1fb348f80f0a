"""Access to the landed Parquet tables of a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read ``<table_dir>/<name>.parquet``; filters and projections push down to the scan."""
    return spark.read.parquet(os.path.join(table_dir, f"{name}.parquet"))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    df.write.mode(mode).parquet(path)
    return path
