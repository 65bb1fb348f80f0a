"""Streaming jobs: revenue ingest, daily revenue totals and hourly request counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.streaming import tables as T

REVENUE_SCHEMA = (
    "upload_id bigint, row_no bigint, ngay date, san_pham string, danh_muc string, khu_vuc string, "
    "khach_hang string, so_luong bigint, don_gia bigint, doanh_thu bigint, chi_phi bigint"
)
REQUEST_SCHEMA = "request_id bigint, client_key string, endpoint string, ts timestamp, status int, logged_at timestamp"


def read_landed(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of the Parquet files landing in ``source_dir`` (oldest first)."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, schema: str = REVENUE_SCHEMA, files_per_batch: int = 1) -> DataFrame:
    """Append every landed line to ``table_path`` exactly once.

    The file sink records committed batches in its own log and the checkpoint records
    consumed files, so re-running (or restarting after a stop) adds no line twice and
    loses none. Returns the table.
    """
    q = (
        read_landed(spark, source_dir, schema, files_per_batch)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(schema).parquet(table_path)


DAILY_SCHEMA = "ngay date, total bigint, lines bigint"


def daily_revenue(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Daily revenue totals and line counts kept current as revenue lines land.

    The running totals live in the streaming aggregation state (one entry per day,
    without a watermark so that lines months late still update their day); each
    micro-batch merges the days it changed into a new version of the result table.
    """
    lines = read_landed(spark, source_dir, REVENUE_SCHEMA, files_per_batch).where(F.col("ngay").isNotNull())
    agg = lines.groupBy("ngay").agg(F.sum("doanh_thu").alias("total"), F.count(F.lit(1)).alias("lines"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        old = T.previous(spark, table_path, batch_id, DAILY_SCHEMA)
        new = old.join(batch.select("ngay"), "ngay", "left_anti").unionByName(batch.select("ngay", "total", "lines"))
        T.write_version(new.coalesce(1), table_path, batch_id)

    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return T.latest(spark, table_path, DAILY_SCHEMA).select("ngay", F.col("total").cast("bigint"), F.col("lines").cast("bigint"))


COUNTS_SCHEMA = "hour timestamp, endpoint string, client_key string, requests bigint, errors bigint"


def request_counts(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, max_delay: str = "4 days", files_per_batch: int = 1) -> DataFrame:
    """Hourly request, error and distinct-client counts per endpoint while the log streams.

    Repeated log lines (same request id and log time) are dropped within the watermark
    on the log time; per (hour, endpoint, client) running counts live in the
    aggregation state and each micro-batch merges the changed entries into a new
    version of a per-client table, from which the per-endpoint result is read.
    """
    log = read_landed(spark, source_dir, REQUEST_SCHEMA, files_per_batch).withWatermark("logged_at", max_delay)
    once = log.dropDuplicatesWithinWatermark(["request_id"])
    hour = F.date_trunc("hour", F.col("ts")).alias("hour")
    agg = once.groupBy(hour, "endpoint", "client_key").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("status") >= 400, 1)).alias("errors")
    )
    keys = ["hour", "endpoint", "client_key"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        old = T.previous(spark, table_path, batch_id, COUNTS_SCHEMA)
        new = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch.select(*keys, "requests", "errors"))
        T.write_version(new, table_path, batch_id)

    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    per_client = T.latest(spark, table_path, COUNTS_SCHEMA)
    return per_client.groupBy("hour", "endpoint").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.count(F.lit(1)).cast("bigint").alias("clients"),
    )


def job_dirs(root: str, name: str) -> tuple[str, str]:
    """(table path, checkpoint path) of a streaming job below ``root``."""
    return os.path.join(root, name, "table"), os.path.join(root, name, "checkpoint")
