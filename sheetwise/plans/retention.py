"""Removal of everything that belongs to sessions idle for too long."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.session import run_dir
from sheetwise.sources.fs import exists, publish
from sheetwise.sources.tables import read_table, write_table

# Tables to clean -> the column that ties their rows to a session or to one of its uploads.
OWNERS = {
    "revenue_rows": "upload_id", "expense_rows": "upload_id", "inventory_rows": "upload_id", "raw_cells": "upload_id",
    "questions": "session_id", "uploads": "session_id",
}
AS_OF = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)


def expired_sessions(uploads: DataFrame, as_of: dt.datetime, idle_hours: int = 24) -> DataFrame:
    """Sessions whose uploads were all last accessed over ``idle_hours`` before ``as_of``."""
    sessions = uploads.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(F.max("last_access_at").alias("last_activity"))
    return sessions.where(F.col("last_activity") < F.lit(as_of - dt.timedelta(hours=idle_hours)))


def expired_data_purge(spark: SparkSession, table_dir: str, out_dir: str | None = None, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Rows removed per expired session and table.

    ``out_dir`` receives the six tables without those rows, under their own names, so that it
    can take the place of ``table_dir``. A table appears there only when it is complete. After
    a stop, a run with the same ``out_dir`` writes what is missing. ``table_dir`` is not changed.
    """
    out_dir = out_dir or run_dir(spark, "purge")
    uploads = read_table(spark, table_dir, "uploads")
    expired = expired_sessions(uploads, as_of)
    owned = {
        "session_id": expired.select("session_id", F.col("session_id").alias("_session")),
        "upload_id": uploads.join(expired, "session_id", "left_semi").select("upload_id", F.col("session_id").alias("_session")).distinct(),
    }

    def finish(df: DataFrame, name: str) -> None:
        path = os.path.join(out_dir, f"{name}.parquet")
        if not exists(spark, path):
            publish(spark, write_table(df, run_dir(spark, name)), path)

    report = expired
    for name, owner in OWNERS.items():
        # Rows are counted per owner before they meet the sessions.
        counts = read_table(spark, table_dir, name).groupBy(owner).agg(F.count(F.lit(1)).alias("_n"))
        removed = counts.join(owned[owner], owner).groupBy(F.col("_session").alias("session_id")).agg(F.sum("_n").alias(name))
        report = report.join(removed, "session_id", "left")
    columns = ["uploads", "revenue_rows", "expense_rows", "inventory_rows", "raw_cells", "questions"]
    finish(report.fillna(0, columns).select("session_id", "last_activity", *columns), "purge_report")
    for name, owner in OWNERS.items():
        finish(read_table(spark, table_dir, name).join(owned[owner], owner, "left_anti"), name)
    return spark.read.parquet(os.path.join(out_dir, "purge_report.parquet"))


EXPIRED_DATA_PURGE_SQL = """
with e as (select session_id, max(last_access_at) as last_activity from uploads where session_id is not null group by session_id
           having max(last_access_at) < timestamp '2025-07-31 00:00:00'),
u as (select distinct upload_id, session_id from uploads join e using (session_id))
select session_id, last_activity, (select count(*) from uploads t where t.session_id = e.session_id) as uploads,
       (select count(*) from revenue_rows join u using (upload_id) where u.session_id = e.session_id) as revenue_rows,
       (select count(*) from expense_rows join u using (upload_id) where u.session_id = e.session_id) as expense_rows,
       (select count(*) from inventory_rows join u using (upload_id) where u.session_id = e.session_id) as inventory_rows,
       (select count(*) from raw_cells join u using (upload_id) where u.session_id = e.session_id) as raw_cells,
       (select count(*) from questions q where q.session_id = e.session_id) as questions
from e
"""
