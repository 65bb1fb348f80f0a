"""One sales table out of the landed sheets, whatever their layout, and a profile of every
landed column."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.functions import parse as P
from sheetwise.functions.naming import ROLE_RULES, base_name, role_of, unique_names
from sheetwise.functions.text import nfc, plain_letters, strip_marks, strip_ws
from sheetwise.plans.sheets import COLUMN, DATE_PARSE_SQL, HEADER_NAMES_SQL, SHEET, cells, column_type_table, data_cells, header_table
from sheetwise.session import run_dir
from sheetwise.sources.tables import write_table

# Column of the sales table -> the role of the sheet column that it comes from.
SALES_ROLES = {
    "sale_date": "date",
    "product": "dimension_product",
    "region": "dimension_region",
    "customer": "dimension_customer",
    "quantity": "metric_quantity",
    "revenue": "metric_revenue",
    "cost": "metric_cost",
}

# Whole words that give a header its role, in rule order, without accents.
ROLE_PATTERNS = [(role, "(^| )(" + "|".join(strip_marks(word) for word in words) + ")( |$)") for role, words, _ in ROLE_RULES]


def header_roles(df: DataFrame) -> DataFrame:
    """The column of each sheet for each role that its headers name: upload_id, sheet, role, col_no."""
    words = plain_letters(F.regexp_replace("name", "_", " "))
    role = F.coalesce(*[F.when(F.col("_words").rlike(pattern), F.lit(name)) for name, pattern in ROLE_PATTERNS])
    named = header_table(df).withColumn("_words", words).withColumn("role", role).where(F.col("role").isNotNull())
    return named.groupBy(*SHEET, "role").agg(F.min("col_no").alias("col_no"))


def sales_lines(df: DataFrame, roles: DataFrame) -> DataFrame:
    """One sales line per data line of ``df``, from the columns that ``roles`` names; lines without any value go."""
    named = data_cells(df).join(roles.where(F.col("role").isin(*SALES_ROLES.values())), COLUMN)
    cell = lambda role: F.max(F.when(F.col("role") == role, F.col("value")))
    lines = named.groupBy(*SHEET, "row_no").agg(*[cell(role).alias(name) for name, role in SALES_ROLES.items()])
    text = lambda name: F.nullif(strip_ws(nfc(F.col(name))), F.lit(""))
    currency = F.when(P.plain_number("revenue").isNotNull(), F.coalesce(P.currency_of("revenue"), F.lit("VND")))
    sales = lines.select(
        *SHEET, "row_no", P.vn_date("sale_date").alias("sale_date"),
        *[text(name).alias(name) for name in ("product", "region", "customer")],
        *[P.plain_number(name).alias(name) for name in ("quantity", "revenue", "cost")],
        currency.alias("currency"),
    )
    return sales.where(F.coalesce(*[F.col(name).cast("string") for name in SALES_ROLES]).isNotNull())


def unified_sales_table(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lines of all landed sheets with a revenue column as one sales table.

    Below ``out_dir``, 'sales' holds the table and 'without_revenue' lists the other sheets.
    """
    out_dir = out_dir or run_dir(spark, "unified-sales")
    df = cells(spark, table_dir)
    roles = header_roles(df)
    selling = roles.where(F.col("role") == SALES_ROLES["revenue"]).select(*SHEET)
    sales = sales_lines(df, roles.join(selling, SHEET, "left_semi"))
    write_table(df.select(*SHEET).distinct().join(selling, SHEET, "left_anti"), os.path.join(out_dir, "without_revenue"))
    return spark.read.parquet(write_table(sales, os.path.join(out_dir, "sales")))


UNIFIED_SALES_TABLE_SQL = (
    "with names as (" + HEADER_NAMES_SQL + "), dates as (" + DATE_PARSE_SQL + "),"
    + r"""
w as (select upload_id, sheet, col_no, replace(strip_accents(replace(name, '_', ' ')), 'đ', 'd') as words from names),
p as (select upload_id, sheet, min(col_no) as col_no, case """
    + " ".join(f"when regexp_matches(words, '{pattern}') then '{role}'" for role, pattern in ROLE_PATTERNS)
    + r""" end as role from w group by upload_id, sheet, role),
c as (select upload_id, sheet, row_no, role, parsed, nullif(trim(nfc_normalize(value), E' \t\n\r'), '') as text, value,
             regexp_replace(value, '[^0-9.,\-]', '', 'g') as kept
      from raw_cells join p using (upload_id, sheet, col_no) join dates using (upload_id, sheet, row_no, col_no)
      where (upload_id, sheet) in (select (upload_id, sheet) from p where role = 'metric_revenue')),
n as (select *, try_cast(case when regexp_matches(kept, '[.,][0-9]{1,2}$')
                  then regexp_replace(regexp_replace(kept, '[.,][0-9]{1,2}$', ''), '[.,]', '', 'g') || '.' || regexp_extract(kept, '[.,]([0-9]{1,2})$', 1)
                  else regexp_replace(kept, '[.,]', '', 'g') end as double) as number from c),
s as (select upload_id, sheet, row_no, max(parsed) filter (where role = 'date') as sale_date,
             max(text) filter (where role = 'dimension_product') as product, max(text) filter (where role = 'dimension_region') as region,
             max(text) filter (where role = 'dimension_customer') as customer, max(number) filter (where role = 'metric_quantity') as quantity,
             max(number) filter (where role = 'metric_revenue') as revenue, max(number) filter (where role = 'metric_cost') as cost,
             max(case when contains(value, '₫') or contains(value, 'đ') or contains(upper(value), 'VND') then 'VND'
                      when contains(value, '$') then 'USD' when contains(value, '€') then 'EUR' else 'VND' end)
               filter (where role = 'metric_revenue' and number is not null) as currency
      from n group by all)
select * from s where coalesce(sale_date::varchar, product, region, customer, quantity::varchar, revenue::varchar, cost::varchar) is not null
"""
)

TOP_VALUES = 10


def _typed_number(kind: Column, value: Column) -> Column:
    """The number in a cell, read as its column's semantic type says."""
    return (
        F.when(kind == "numeric", P.vn_number(value))
        .when(kind == "currency", P.digits_number(value))
        .when(kind == "percentage", P.percent_value(strip_ws(value)))
    )


def column_profiles(df: DataFrame) -> DataFrame:
    """Name, type, role, missing cells and the statistics that suit the type, per landed column.

    Frequencies and medians come from a table of the different values of each column, which
    is counted before it is shuffled; the other figures are one aggregate over the cells.
    """
    heads = df.groupBy(*COLUMN).agg(F.max(F.when(F.col("row_no") == 0, F.col("value"))).alias("raw"))
    names = unique_names(heads.withColumn("name", base_name(F.col("raw"), F.col("col_no"))), SHEET)
    kind, value = F.col("semantic_type"), F.col("value")
    columns = names.select(*COLUMN, "name").join(column_type_table(df), COLUMN, "left").fillna("empty", ["semantic_type"])
    columns = columns.withColumn("role", role_of(F.regexp_replace("name", "_", " "), kind))

    typed = data_cells(df).join(columns.select(*COLUMN, "semantic_type"), COLUMN)
    typed = typed.withColumn("_number", _typed_number(kind, value)).withColumn("_day", F.when(kind == "datetime", P.vn_date(value)))
    sign = F.when(kind == "currency", P.currency_of(value))
    figures = typed.withColumn("_sign", sign).groupBy(*COLUMN).agg(
        F.count(F.when(value.isNull(), 1)).alias("missing"),
        F.min("_number").alias("min"), F.max("_number").alias("max"), F.avg("_number").alias("mean"), F.stddev_samp("_number").alias("_std"),
        F.min(F.when(F.col("_sign").isNotNull(), F.struct("row_no", "_sign")))["_sign"].alias("_sign"),
        F.min("_day").alias("first_day"), F.max("_day").alias("last_day"),
    )
    counts = typed.where(value.isNotNull()).groupBy(*COLUMN, "semantic_type", "value").agg(F.count(F.lit(1)).alias("count"))
    place = F.row_number().over(Window.partitionBy(*COLUMN).orderBy(F.col("count").desc(), "value"))
    frequent = counts.where(kind == "categorical").withColumn("_place", place).where(F.col("_place") <= TOP_VALUES)
    top = frequent.groupBy(*COLUMN).agg(F.array_sort(F.collect_list(F.struct("_place", "value", "count"))).alias("_top"))
    middle = F.when(kind.isin("numeric", "currency"), _typed_number(kind, value))
    spread = counts.groupBy(*COLUMN).agg(F.count(F.lit(1)).alias("distinct"), F.percentile(middle, 0.5, F.col("count")).alias("median"))

    out = columns.join(figures, COLUMN, "left").join(spread, COLUMN, "left").join(top, COLUMN, "left").fillna(0, ["missing", "distinct"])
    return out.select(
        *COLUMN, "name", "semantic_type", "role", "missing", "distinct", "min", "max", "mean", "median",
        F.when(kind == "numeric", F.col("_std")).alias("std"),
        F.when(kind == "currency", F.coalesce("_sign", F.lit("VND"))).alias("currency"),
        "first_day", "last_day",
        F.transform("_top", lambda v: F.struct(v["value"].alias("value"), v["count"].alias("count"))).alias("top_values"),
    )


def sheet_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Profile of every column of every landed sheet."""
    return column_profiles(cells(spark, table_dir))
