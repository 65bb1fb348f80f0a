"""Jobs that bring files as they land into typed, cleanly named cells."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions import parse as P
from sheetwise.functions.naming import base_name, unique_names
from sheetwise.session import run_dir
from sheetwise.sources.landed import landed_lines
from sheetwise.sources.tables import read_table, write_table

SHEET = ["file_id", "sheet"]
COLUMN = [*SHEET, "col_no"]

# Shares from which a column counts as dates (of its filled cells) or numbers (of all lines).
DATE_SHARE, NUMBER_SHARE = 0.6, 0.8


def typed_cells(lines: DataFrame) -> DataFrame:
    """Filled data cells of ``landed_lines``: ``text`` and, where the whole column holds them,
    the ``number`` or ``day``."""
    good = lines.where("sheet is not null and reason is null")
    cell = good.select(*SHEET, "row_no", F.posexplode("cells").alias("_at", "_cell")).select(
        *SHEET, "row_no", (F.col("_at") + 1).alias("col_no"), "_cell.*"
    )
    names = unique_names(cell.where("row_no = 0").select(*COLUMN, base_name(F.col("text"), F.col("col_no")).alias("name")), SHEET)
    text = F.col("text")
    data = cell.where((F.col("row_no") > 0) & (text != "")).select(
        *SHEET, "row_no", "col_no", "text",
        # A workbook's own numbers are exact; their text could be read another way.
        F.when(F.col("day").isNull(), F.coalesce("number", P.vn_number(text))).alias("_number"),
        F.coalesce("day", F.when(F.col("number").isNull(), P.vn_date(text))).alias("_day"),
    )
    sizes = good.where("row_no > 0").groupBy(*SHEET).agg(F.count(F.lit(1)).alias("_lines"))
    kinds = data.groupBy(*COLUMN).agg(F.count(F.lit(1)).alias("_n"), F.count("_number").alias("_numbers"), F.count("_day").alias("_days")).join(sizes, SHEET)
    dates = F.col("_days") >= DATE_SHARE * F.col("_n")
    kinds = kinds.select(*COLUMN, dates.alias("_dates"), (~dates & (F.col("_numbers") > NUMBER_SHARE * F.col("_lines"))).alias("_is_number"))
    return data.join(names.join(kinds, COLUMN), COLUMN).select(
        *SHEET, "row_no", "col_no", "name", "text",
        F.when(F.col("_is_number"), F.col("_number")).alias("number"), F.when(F.col("_dates"), F.col("_day")).alias("day"),
    )


def landed_file_ingest(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed cells of every landed text file and workbook.

    Below ``out_dir``, 'cells' holds the result, 'files_set_aside' the files that can't be
    read with the reason, and 'rejected_lines' text lines with more fields than the header.
    """
    out_dir = out_dir or run_dir(spark, "landed-files")
    files = read_table(spark, table_dir, "landed_files")
    # Files are parsed once; everything below reads their lines.
    cores = spark.sparkContext.defaultParallelism
    spread = files.select("file_id", "file_name", "content").repartition(max(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))), "file_id")
    lines = spark.read.parquet(write_table(landed_lines(spread), os.path.join(out_dir, "lines")))
    aside = lines.where("sheet is null").select("file_id", "reason")
    write_table(aside.join(files.select("file_id", "file_name", "landed_at"), "file_id"), os.path.join(out_dir, "files_set_aside"))
    rejected = lines.where("sheet is not null and reason is not null")
    write_table(rejected.select("file_id", "row_no", F.col("cells.text").alias("fields"), "reason"), os.path.join(out_dir, "rejected_lines"))
    return spark.read.parquet(write_table(typed_cells(lines), os.path.join(out_dir, "cells")))
