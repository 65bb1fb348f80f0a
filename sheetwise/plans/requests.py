"""Service request-log jobs: the per-client sliding-hour quota."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetwise.operators.quota import quota
from sheetwise.sources.tables import read_table


def request_quota(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether each logged request is admitted by its client's sliding-hour limit."""
    return quota(read_table(spark, table_dir, "api_requests"))
