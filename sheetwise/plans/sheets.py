"""Jobs over landed spreadsheet files: the upload guard, sheet listing, header names,
per-line records, cell parsers, semantic column types, roles, the typed ingest and the
per-upload quality report.

Landed files arrive as ``raw_cells`` (upload_id, sheet, row_no, col_no, value) with
the header on line 0. A column is identified by (upload_id, sheet, col_no); per-column
decisions are grouped aggregates joined back to the cells.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions import parse as P
from sheetwise.functions.naming import base_name, canonical_term, role_of, unique_names
from sheetwise.functions.text import nfc, strip_ws
from sheetwise.session import run_dir
from sheetwise.sources.tables import read_table

SHEET = ["upload_id", "sheet"]
COLUMN = ["upload_id", "sheet", "col_no"]
CELL = ["upload_id", "sheet", "row_no", "col_no"]

# Extensions accepted for upload and the size limit in MB.
ALLOWED_EXTENSIONS = [".xlsx", ".xls", ".csv", ".tsv"]
MAX_UPLOAD_MB = 50


def cells(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "raw_cells")


def data_cells(df: DataFrame) -> DataFrame:
    return df.where(F.col("row_no") > 0)


def guard(uploads: DataFrame) -> DataFrame:
    """Extension and size check of each upload: ext, size_mb, accepted, reason."""
    name = F.col("file_name")
    ext = F.when(name.contains("."), F.lower(F.regexp_extract(name, r"(\.[^.]*)$", 1))).otherwise(F.lit(""))
    size_mb = F.col("size_bytes") / 1048576.0
    ok_ext = ext.isin(ALLOWED_EXTENSIONS)
    reason = F.when(~ok_ext, F.lit("extension")).when(size_mb > MAX_UPLOAD_MB, F.lit("size"))
    return uploads.select("upload_id", ext.alias("ext"), size_mb.alias("size_mb"), reason.isNull().alias("accepted"), reason.alias("reason"))


def upload_guard(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept or reject each upload by extension and size; writes the accepted list and
    the rejected files with their reason."""
    out_dir = out_dir or run_dir(spark, "upload_guard")
    checked = guard(read_table(spark, table_dir, "uploads"))
    path = os.path.join(out_dir, "checked")
    checked.write.mode("overwrite").parquet(path)
    done = spark.read.parquet(path)
    done.where("accepted").select("upload_id").write.mode("overwrite").parquet(os.path.join(out_dir, "accepted"))
    done.where(~F.col("accepted")).select("upload_id", "ext", "size_mb", "reason").write.mode("overwrite").parquet(
        os.path.join(out_dir, "rejected")
    )
    return done


UPLOAD_GUARD_SQL = """
with e as (select upload_id, size_bytes, case when contains(file_name, '.') then lower(regexp_extract(file_name, '(\\.[^.]*)$', 1)) else '' end as ext
           from uploads)
select upload_id, ext, size_bytes / 1048576.0 as size_mb,
       ext in ('.xlsx', '.xls', '.csv', '.tsv') and size_bytes / 1048576.0 <= 50 as accepted,
       case when ext not in ('.xlsx', '.xls', '.csv', '.tsv') then 'extension' when size_bytes / 1048576.0 > 50 then 'size' end as reason
from e
"""


def sheet_listing(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every sheet of every landed file with its data lines, columns and empty cells."""
    df = cells(spark, table_dir)
    data = F.col("row_no") > 0
    return df.groupBy(*SHEET).agg(
        F.countDistinct(F.when(data, F.col("row_no"))).alias("n_rows"),
        F.countDistinct("col_no").alias("n_cols"),
        F.count(F.when(data & F.col("value").isNull(), 1)).alias("n_empty"),
    )


SHEET_LISTING_SQL = """
select upload_id, sheet, count(distinct row_no) filter (where row_no > 0) as n_rows, count(distinct col_no) as n_cols,
       count(*) filter (where row_no > 0 and value is null) as n_empty
from raw_cells group by upload_id, sheet
"""


def header_table(df: DataFrame) -> DataFrame:
    """(upload_id, sheet, col_no, raw, name): unique snake-case name per column."""
    heads = df.where(F.col("row_no") == 0).select(*COLUMN, F.col("value").alias("raw"))
    heads = heads.withColumn("name", base_name(F.col("raw"), F.col("col_no")))
    return unique_names(heads, SHEET)


def header_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Repaired, normalised and de-duplicated header name of every sheet column."""
    return header_table(cells(spark, table_dir)).select(*COLUMN, "raw", "name")


HEADER_NAMES_SQL = """
with h as (select upload_id, sheet, col_no, value as raw, nfc_normalize(value) as n from raw_cells where row_no = 0),
b as (select *, case when n is null or trim(n, ' \t\n\r') = '' or starts_with(n, 'Unnamed:') then 'column_' || (col_no - 1)::varchar
                     else coalesce(nullif(trim(regexp_replace(regexp_replace(regexp_replace(lower(trim(n, ' \t\n\r')),
                            '[\\s\\-]+', '_', 'g'), '[^\\p{L}\\p{N}_]', '_', 'g'), '_+', '_', 'g'), '_'), ''),
                          'col_' || (col_no - 1)::varchar) end as base from h),
u as (select *, row_number() over (partition by upload_id, sheet, base order by col_no) - 1 as k from b)
select upload_id, sheet, col_no, raw, case when k = 0 then base else base || '_' || k::varchar end as name from u
"""


def records(df: DataFrame) -> DataFrame:
    """One row per data line: a map from column name to the cell value as stored."""
    names = header_table(df).select(*COLUMN, "name")
    joined = data_cells(df).join(names, COLUMN)
    return joined.groupBy(*SHEET, "row_no").agg(
        F.array_sort(F.collect_list(F.struct("col_no", F.struct("name", "value").alias("kv")))).alias("_e"),
    ).select(*SHEET, "row_no", F.map_from_entries(F.transform("_e", lambda e: e["kv"])).alias("cells"))


def sheet_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed cells turned into one record per data line keyed by column name."""
    return records(cells(spark, table_dir))


def number_cells(df: DataFrame) -> DataFrame:
    """Per data cell its Vietnamese-style number and its column's parsed share."""
    d = data_cells(df).withColumn("value", P.vn_number(F.col("value")))
    ratio = d.groupBy(*COLUMN).agg((F.count("value") / F.count(F.lit(1))).alias("parsed_ratio"))
    return d.join(ratio, COLUMN).select(
        *CELL, "value", "parsed_ratio", (F.col("parsed_ratio") > 0.8).alias("numeric"), (F.col("parsed_ratio") > 0.6).alias("currency")
    )


def number_parse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parsed numbers of landed cells and which columns count as numeric / currency."""
    return number_cells(cells(spark, table_dir))


NUMBER_PARSE_SQL = """
with c as (select upload_id, sheet, row_no, col_no,
                  replace(regexp_replace(regexp_replace(value, '[^0-9.,\\-]', '', 'g'), '\\.([0-9]{3})', '\\1', 'g'), ',', '.') as t
           from raw_cells where row_no > 0),
v as (select *, case when regexp_full_match(t, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') then try_cast(t as double) end as value from c),
r as (select upload_id, sheet, col_no, count(value) / count(*) as parsed_ratio from v group by all)
select v.upload_id, v.sheet, v.row_no, v.col_no, v.value, r.parsed_ratio, r.parsed_ratio > 0.8 as numeric, r.parsed_ratio > 0.6 as currency
from v join r using (upload_id, sheet, col_no)
"""


def money_parse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Amount and currency of every landed data cell by the five money patterns."""
    d = data_cells(cells(spark, table_dir)).withColumn("_m", P.money(strip_ws(F.col("value"))))
    return d.select(*CELL, F.col("_m.amount").alias("amount"), F.col("_m.currency").alias("currency"))


MONEY_PARSE_SQL = """
with c as (select upload_id, sheet, row_no, col_no, regexp_replace(value, '^\\s+|\\s+$', '', 'g') as t from raw_cells where row_no > 0),
m as (select *, case
        when regexp_matches(t, '(?i)([0-9,]+(?:\\.[0-9]+)?)\\s*[₫đ]') then regexp_extract(t, '(?i)([0-9,]+(?:\\.[0-9]+)?)\\s*[₫đ]', 1)
        when regexp_matches(t, '(?i)[₫đ]\\s*([0-9,]+(?:\\.[0-9]+)?)') then regexp_extract(t, '(?i)[₫đ]\\s*([0-9,]+(?:\\.[0-9]+)?)', 1)
        when regexp_matches(t, '(?i)([0-9,]+(?:\\.[0-9]+)?)\\s*VND') then regexp_extract(t, '(?i)([0-9,]+(?:\\.[0-9]+)?)\\s*VND', 1)
        when regexp_matches(t, '\\$\\s*([0-9,]+(?:\\.[0-9]+)?)') then regexp_extract(t, '\\$\\s*([0-9,]+(?:\\.[0-9]+)?)', 1)
        when regexp_matches(t, '([0-9,]+(?:\\.[0-9]+)?)\\s*€') then regexp_extract(t, '([0-9,]+(?:\\.[0-9]+)?)\\s*€', 1)
      end as n from c)
select upload_id, sheet, row_no, col_no, try_cast(replace(n, ',', '') as double) as amount,
       case when n is null then null when contains(t, '₫') or contains(t, 'đ') or contains(upper(t), 'VND') then 'VND'
            when contains(t, '$') then 'USD' when contains(t, '€') then 'EUR' else 'VND' end as currency
from m
"""


def currency_guess(spark: SparkSession, table_dir: str) -> DataFrame:
    """Currency of each landed column from its first data cell carrying a currency sign."""
    d = data_cells(cells(spark, table_dir)).withColumn("_c", P.currency_of(F.col("value")))
    first = F.min(F.when(F.col("_c").isNotNull(), F.struct("row_no", "_c")))
    return d.groupBy(*COLUMN).agg(first.alias("_f")).select(*COLUMN, F.coalesce(F.col("_f._c"), F.lit("VND")).alias("currency"))


CURRENCY_GUESS_SQL = """
with c as (select upload_id, sheet, col_no, row_no,
                  case when contains(value, '₫') or contains(value, 'đ') or contains(upper(value), 'VND') then 'VND'
                       when contains(value, '$') then 'USD' when contains(value, '€') then 'EUR' end as cur
           from raw_cells where row_no > 0)
select upload_id, sheet, col_no, coalesce(arg_min(cur, row_no) filter (where cur is not null), 'VND') as currency from c group by all
"""

PERCENT_PARSE_SQL = """
with c as (select upload_id, sheet, row_no, col_no, regexp_replace(value, '^\\s+|\\s+$', '', 'g') as t from raw_cells where row_no > 0),
v as (select *, regexp_full_match(t, '-?[0-9,]+(?:\\.[0-9]+)?\\s*%') or regexp_full_match(t, '(?i)[0-9]+(?:\\.[0-9]+)?\\s*percent') as hit,
             replace(regexp_replace(t, '[%\\s]', '', 'g'), ',', '.') as s from c),
w as (select *, case when regexp_full_match(s, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') then try_cast(s as double) end as value from v),
r as (select upload_id, sheet, col_no, count(t) as n, count(*) filter (where hit) as h, count(value) filter (where t is not null) as k
      from w group by all)
select w.upload_id, w.sheet, w.row_no, w.col_no, w.value, r.n > 0 and r.h >= 0.5 * r.n and r.k >= 0.5 * r.n as is_percent
from w join r using (upload_id, sheet, col_no)
"""


def date_cells(df: DataFrame) -> DataFrame:
    d = data_cells(df).withColumn("parsed", P.vn_date(F.col("value")))
    ratio = d.groupBy(*COLUMN).agg((F.count("parsed") / F.count(F.lit(1))).alias("parsed_ratio"))
    return d.join(ratio, COLUMN).select(*CELL, "parsed", "parsed_ratio", (F.col("parsed_ratio") > 0.5).alias("is_date"))


def date_parse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parsed dates of landed cells and which columns are dates."""
    return date_cells(cells(spark, table_dir))


DATE_PARSE_SQL = """
with c as (select upload_id, sheet, row_no, col_no, lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) as t from raw_cells where row_no > 0),
p as (select *, case
        when regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') then try_strptime(t, '%d/%m/%Y')
        when regexp_full_match(t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') then try_strptime(t, '%d-%m-%Y')
        when regexp_full_match(t, '[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}') then try_strptime(t, '%d.%m.%Y')
        when regexp_full_match(t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') then try_strptime(t, '%Y/%m/%d')
        when regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') then try_strptime(t, '%Y-%m-%d')
        when regexp_full_match(t, 'tháng\\s+([0-9]{1,2})\\s+năm\\s+([0-9]{4})') then
             try_strptime(regexp_extract(t, 'năm\\s+([0-9]{4})', 1) || '-' || regexp_extract(t, 'tháng\\s+([0-9]{1,2})', 1) || '-1', '%Y-%m-%d')
        when regexp_full_match(t, 'ngày\\s+([0-9]{1,2})\\s+tháng\\s+([0-9]{1,2})\\s+năm\\s+([0-9]{4})') then
             try_strptime(regexp_extract(t, 'năm\\s+([0-9]{4})', 1) || '-' || regexp_extract(t, 'tháng\\s+([0-9]{1,2})', 1) || '-'
                          || regexp_extract(t, 'ngày\\s+([0-9]{1,2})', 1), '%Y-%m-%d')
        when regexp_full_match(t, 't([0-9]{1,2})/([0-9]{4})') then
             try_strptime(regexp_extract(t, '/([0-9]{4})', 1) || '-' || regexp_extract(t, 't([0-9]{1,2})', 1) || '-1', '%Y-%m-%d')
      end::date as parsed from c),
r as (select upload_id, sheet, col_no, count(parsed) / count(*) as parsed_ratio from p group by all)
select p.upload_id, p.sheet, p.row_no, p.col_no, p.parsed, r.parsed_ratio, r.parsed_ratio > 0.5 as is_date from p join r using (upload_id, sheet, col_no)
"""


def percent_cells(df: DataFrame) -> DataFrame:
    d = data_cells(df).withColumn("_t", strip_ws(F.col("value")))
    d = d.withColumn("_hit", P.percent_match(F.col("_t"))).withColumn("value", P.percent_value(F.col("_t")))
    per = d.groupBy(*COLUMN).agg(
        F.count("_t").alias("_n"),
        F.count(F.when(F.col("_hit"), 1)).alias("_h"),
        F.count(F.when(F.col("_t").isNotNull(), F.col("value"))).alias("_v"),
    )
    flag = (F.col("_n") > 0) & (F.col("_h") >= 0.5 * F.col("_n")) & (F.col("_v") >= 0.5 * F.col("_n"))
    return d.join(per.select(*COLUMN, flag.alias("is_percent")), COLUMN).select(*CELL, "value", "is_percent")


def percent_parse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Percentage values of landed cells and which columns hold percentages."""
    return percent_cells(cells(spark, table_dir))


def column_type_table(df: DataFrame) -> DataFrame:
    """Semantic type per landed column by the ordered rules, over all of its data cells
    (one aggregate per column; the distinct count is a second grouped aggregate)."""
    d = data_cells(df).withColumn("_t", strip_ws(F.col("value")))
    t = F.col("_t")
    per = d.groupBy(*COLUMN).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(t).alias("n"),
        F.count(P.vn_number(F.col("value"))).alias("num_ok"),
        F.count(F.when(P.date_like(t), 1)).alias("date_like"),
        F.count(P.vn_date(t)).alias("date_ok"),
        F.count(F.when(P.money_like(t), 1)).alias("money_like"),
        F.count(P.digits_number(t)).alias("money_num"),
        F.count(F.when(P.percent_match(t), 1)).alias("pct_like"),
        F.count(F.when(t.isNotNull(), P.percent_value(t))).alias("pct_ok"),
    )
    distinct = d.where(t.isNotNull()).groupBy(*COLUMN).agg(F.countDistinct("_t").alias("distinct"))
    j = per.join(distinct, COLUMN, "left")
    n = F.col("n")
    kind = (
        F.when(n == 0, "empty")
        # Digits of dates like 09/01/2024 also read as numbers, so dates come first.
        .when((F.col("date_like") >= 0.6 * n) & (F.col("date_ok") >= 0.7 * n), "datetime")
        .when(F.col("num_ok") / F.col("cells") > 0.8, "numeric")
        .when((F.col("money_like") >= 0.4 * n) & (F.col("money_num") >= 0.5 * n), "currency")
        .when((F.col("pct_like") >= 0.5 * n) & (F.col("pct_ok") >= 0.5 * n), "percentage")
        .when((F.col("distinct") / n < 0.1) & (n > 10), "categorical")
        .otherwise("text")
    )
    return j.select(*COLUMN, kind.alias("semantic_type"))


def column_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """Semantic type (empty, numeric, datetime, currency, percentage, categorical, text) per landed column."""
    return column_type_table(cells(spark, table_dir))


def role_table(df: DataFrame) -> DataFrame:
    names = header_table(df).select(*COLUMN, F.regexp_replace("name", "_", " ").alias("_h"))
    types = column_type_table(df)
    return names.join(types, COLUMN, "left").select(*COLUMN, role_of(F.col("_h"), F.col("semantic_type")).alias("role"))


def role_suggest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Business role of each landed column from its header words and semantic type."""
    return role_table(cells(spark, table_dir))


ID_WORDS = ["name", "id", "customer", "product", "tên", "mã", "khách", "sản phẩm"]


def _rule(*rules) -> F.Column:
    """Number of the first of ``rules`` that holds; null if none does."""
    return F.coalesce(*[F.when(rule, F.lit(i)) for i, rule in enumerate(rules)])


def role_columns(df: DataFrame) -> DataFrame:
    """The columns of each sheet that an analysis should use: the first that fits the first
    rule which any column fits. Each choice is one minimum over the sheet's columns."""
    values = data_cells(df).groupBy(*COLUMN).agg((F.min("value") != F.max("value")).alias("varied"))
    names = header_table(df).select(*COLUMN, "name")
    columns = names.join(column_type_table(df), COLUMN, "left").join(values, COLUMN, "left")
    words, kind = F.regexp_replace("name", "_", " "), F.col("semantic_type")
    columns = columns.withColumn("role", role_of(words, kind))
    role, any_column = F.col("role"), F.lit(True)
    named = F.exists(F.array(*[F.lit(w) for w in ID_WORDS]), lambda w: words.contains(w))
    rules = {
        "metric": _rule(role == "metric_revenue", role == "metric_profit", role == "metric", role.startswith("metric"), kind.isin("numeric", "currency"), any_column),
        "date": _rule(role == "date", any_column),
        "dimension": _rule(role == "dimension_product", role == "dimension_region", role == "dimension", role.startswith("dimension"), kind == "categorical", any_column),
    }
    pick = lambda rule: F.struct(rule.alias("rule"), "col_no", "name")
    ids = pick(_rule(named, kind.isin("text", "categorical") & F.col("varied")))
    sheets = columns.groupBy(*SHEET).agg(
        *[F.min(pick(rule))["name"].alias(f"{name}_column") for name, rule in rules.items()],
        F.array_sort(F.collect_list(F.when(ids["rule"].isNotNull(), ids))).alias("_ids"),
    )
    free = F.filter("_ids", lambda c: (c["name"] != F.col("metric_column")) & (c["name"] != F.col("date_column")))
    return sheets.withColumn("id_column", F.get(free, F.lit(0))["name"]).drop("_ids")


def sheet_role_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Metric, date, dimension and id column of every landed sheet."""
    return role_columns(cells(spark, table_dir))


def synonym_canonical(spark: SparkSession, table_dir: str) -> DataFrame:
    """Canonical business term of each landed header through the synonym groups."""
    names = header_table(cells(spark, table_dir))
    words = F.lower(nfc(F.regexp_replace("name", "_", " ")))
    return names.select(*COLUMN, canonical_term(words).alias("canonical"))


def upload_ingest(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, cleanly named records of the accepted uploads' landed sheets.

    Rejected uploads are written to a quarantine table with their reason; repeated data
    lines (equal after trimming) are dropped; each remaining non-null cell is typed by
    its column's semantic type. Writes the records and one profile row per column;
    re-running overwrites the same outputs with the same content.
    """
    out_dir = out_dir or run_dir(spark, "upload_ingest")
    checked = guard(read_table(spark, table_dir, "uploads"))
    checked.where(~F.col("accepted")).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    ok = checked.where("accepted").select("upload_id")
    raw = cells(spark, table_dir).join(ok, "upload_id", "left_semi")
    names = header_table(raw).select(*COLUMN, "name")
    types = column_type_table(raw)
    d = data_cells(raw).withColumn("text", strip_ws(F.col("value")))
    lines = d.groupBy(*SHEET, "row_no").agg(F.array_sort(F.collect_list(F.struct("col_no", "text"))).alias("_sig"))
    kept = lines.groupBy(*SHEET, "_sig").agg(F.min("row_no").alias("row_no")).select(*SHEET, "row_no")
    typed = (
        d.where(F.col("text").isNotNull())
        .join(kept, [*SHEET, "row_no"], "left_semi")
        .join(names, COLUMN)
        .join(types, COLUMN)
    )
    st = F.col("semantic_type")
    number = (
        F.when(st.isin("numeric", "currency"), P.vn_number(F.col("value")))
        .when(st == "percentage", P.percent_value(F.col("text")))
    )
    day = F.when(st == "datetime", P.vn_date(F.col("text")))
    out = typed.select(*SHEET, "row_no", "name", "semantic_type", "text", number.alias("number"), day.alias("day"))
    path = os.path.join(out_dir, "records")
    out.write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    found = result.groupBy(*SHEET, "name").agg(
        F.count(F.lit(1)).alias("cells"), F.count("number").alias("numbers"), F.count("day").alias("days"),
        F.min("number").alias("min_number"), F.max("number").alias("max_number"), F.min("day").alias("min_day"), F.max("day").alias("max_day"),
    )
    # Columns without values have a row too.
    columns = names.join(types, COLUMN, "left").select(*SHEET, "name", F.coalesce("semantic_type", F.lit("empty")).alias("semantic_type"))
    columns.join(found, [*SHEET, "name"], "left").fillna(0, ["cells", "numbers", "days"]).write.mode("overwrite").parquet(os.path.join(out_dir, "profile"))
    return result


def upload_quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per upload: accepted or not, sheets, columns, data cells, empty share and column type counts."""
    raw = cells(spark, table_dir)
    checked = guard(read_table(spark, table_dir, "uploads"))
    data = F.col("row_no") > 0
    sizes = raw.groupBy("upload_id").agg(
        F.countDistinct("sheet").alias("sheets"),
        F.countDistinct("sheet", "col_no").alias("columns"),
        F.count(F.when(data, 1)).alias("data_cells"),
        F.count(F.when(data & F.col("value").isNull(), 1)).alias("_empty"),
    )
    types = (
        column_type_table(raw)
        .groupBy("upload_id", "semantic_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("upload_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("semantic_type", "n"))).alias("types"))
    )
    out = checked.select("upload_id", "accepted").join(sizes, "upload_id", "left").join(types, "upload_id", "left")
    return out.select(
        "upload_id",
        "accepted",
        F.coalesce("sheets", F.lit(0)).cast("bigint").alias("sheets"),
        F.coalesce("columns", F.lit(0)).cast("bigint").alias("columns"),
        F.coalesce("data_cells", F.lit(0)).cast("bigint").alias("data_cells"),
        F.when(F.col("data_cells") > 0, F.col("_empty") * 100.0 / F.col("data_cells")).alias("empty_pct"),
        "types",
    )


def encoding_detect(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text encoding of each landed text file, detected from its first 50 kB."""
    from sheetwise.sources.files import encoding_of

    files = read_table(spark, table_dir, "landed_files")
    text = files.where(F.lower("file_name").rlike(r"\.(csv|tsv|txt)$"))
    return text.select("file_id", "file_name", encoding_of(F.col("content")).alias("encoding"))
