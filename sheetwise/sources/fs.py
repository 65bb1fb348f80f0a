"""File-system checks through Spark's Hadoop file system, so that paths on cluster
storage (HDFS, object stores) work the same as local ones."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def publish(spark: SparkSession, written: str, path: str) -> None:
    """Give the finished folder ``written`` its final name ``path``, which must be free."""
    fs, source = _fs(spark, written)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(path)
