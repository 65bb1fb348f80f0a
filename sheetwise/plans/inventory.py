"""Stock-sheet jobs over ``inventory_rows``: turnover, balance validation, slow stock."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.operators.stats import scalar_row
from sheetwise.session import run_dir
from sheetwise.functions.text import nfc, strip_ws
from sheetwise.sources.tables import read_table


def inventory_turnover(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cost of goods issued over average stock value, per item."""
    df = read_table(spark, table_dir, "inventory_rows")
    ok = F.col("xuat_trong_ky").isNotNull() & F.col("gia_von").isNotNull() & F.col("ton_dau_ky").isNotNull() & F.col("ton_cuoi_ky").isNotNull()
    cogs = F.col("xuat_trong_ky").cast("double") * F.col("gia_von")
    stock = (F.col("ton_dau_ky") + F.col("ton_cuoi_ky")).cast("double") / 2 * F.col("gia_von")
    out = df.groupBy("mat_hang").agg(F.sum(F.when(ok, cogs)).alias("cogs"), F.sum(F.when(ok, stock)).alias("avg_stock"))
    return out.withColumn("turnover", F.when(F.col("avg_stock") != 0, F.col("cogs") / F.col("avg_stock")))


INVENTORY_TURNOVER_SQL = """
select mat_hang,
  sum(xuat_trong_ky::double * gia_von) filter (where xuat_trong_ky is not null and gia_von is not null and ton_dau_ky is not null and ton_cuoi_ky is not null) as cogs,
  sum((ton_dau_ky + ton_cuoi_ky)::double / 2 * gia_von) filter (where xuat_trong_ky is not null and gia_von is not null and ton_dau_ky is not null and ton_cuoi_ky is not null) as avg_stock,
  case when avg_stock = 0 then null else cogs / avg_stock end as turnover
from inventory_rows group by mat_hang
"""


def inventory_balance_check(spark: SparkSession, table_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Stock lines breaking closing = opening + received - issued (or missing a part);
    the failing lines are written to a quarantine table."""
    df = read_table(spark, table_dir, "inventory_rows")
    expected = F.col("ton_dau_ky") + F.col("nhap_trong_ky") - F.col("xuat_trong_ky")
    parts = ["ton_dau_ky", "nhap_trong_ky", "xuat_trong_ky", "ton_cuoi_ky"]
    missing = F.lit(False)
    for c in parts:
        missing = missing | F.col(c).isNull()
    checked = df.withColumn("expected", expected).withColumn(
        "problem", F.when(missing, "missing").when(F.col("ton_cuoi_ky") != F.col("expected"), "mismatch")
    )
    bad = checked.where(F.col("problem").isNotNull())
    quarantine_path = quarantine_path or os.path.join(run_dir(spark, "inventory_balance_check"), "quarantine")
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path).select("upload_id", "row_no", "expected", "problem")


INVENTORY_BALANCE_CHECK_SQL = """
select upload_id, row_no, ton_dau_ky + nhap_trong_ky - xuat_trong_ky as expected,
  case when ton_dau_ky is null or nhap_trong_ky is null or xuat_trong_ky is null or ton_cuoi_ky is null then 'missing' else 'mismatch' end as problem
from inventory_rows
where ton_dau_ky is null or nhap_trong_ky is null or xuat_trong_ky is null or ton_cuoi_ky is null
   or ton_cuoi_ky != ton_dau_ky + nhap_trong_ky - xuat_trong_ky
"""


def slow_stock(spark: SparkSession, table_dir: str, top_n: int = 20) -> DataFrame:
    """The items longest without a stock update, with their stock on that last date."""
    df = read_table(spark, table_dir, "inventory_rows").where(F.col("ngay_cap_nhat_cuoi").isNotNull())
    latest = scalar_row(df, F.max("ngay_cap_nhat_cuoi"))[0]
    if latest is None:
        return spark.createDataFrame([], "mat_hang string, last_update date, days_idle int, stock bigint")
    per = df.groupBy("mat_hang").agg(
        F.max("ngay_cap_nhat_cuoi").alias("last_update"),
    )
    stock = (
        df.join(per.select("mat_hang", "last_update"), "mat_hang")
        .where(F.col("ngay_cap_nhat_cuoi") == F.col("last_update"))
        .groupBy("mat_hang", "last_update")
        .agg(F.sum("ton_cuoi_ky").alias("stock"))
    )
    out = stock.withColumn("days_idle", F.datediff(F.lit(latest), F.col("last_update")))
    return out.orderBy(F.col("days_idle").desc(), "mat_hang").limit(top_n).select("mat_hang", "last_update", "days_idle", "stock")


SLOW_STOCK_SQL = """
with d as (select * from inventory_rows where ngay_cap_nhat_cuoi is not null),
l as (select mat_hang, max(ngay_cap_nhat_cuoi) as last_update from d group by mat_hang),
s as (select l.mat_hang, l.last_update, (select max(ngay_cap_nhat_cuoi) from d) - l.last_update as days_idle, sum(d.ton_cuoi_ky) as stock
      from l join d on d.mat_hang = l.mat_hang and d.ngay_cap_nhat_cuoi = l.last_update group by all)
select mat_hang, last_update, days_idle::integer as days_idle, stock from s order by days_idle desc, mat_hang limit 20
"""


def inventory_abc_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """ABC class per stock item by its share of the cost of goods issued (A up to 70 %,
    B up to 90 %, C the rest; the first item is A)."""
    from sheetwise.operators.ordering import global_order
    from sheetwise.operators.stats import scalar_row

    df = read_table(spark, table_dir, "inventory_rows")
    cogs = df.groupBy("mat_hang").agg(F.coalesce(F.sum(F.col("xuat_trong_ky") * F.col("gia_von")), F.lit(0)).alias("cogs"))
    total = scalar_row(cogs, F.sum("cogs"))[0] or 0
    ordered = global_order(cogs, [F.col("cogs").desc(), F.col("mat_hang").asc()], value="cogs")
    share = F.col("_cum") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return ordered.select(
        "mat_hang", F.col("cogs").cast("bigint").alias("cogs"), share.alias("cum_share"),
        F.when(F.col("_rank") == 1, "A").when(share <= 0.7, "A").when(share <= 0.9, "B").otherwise("C").alias("class"),
    )


INVENTORY_ABC_CLASSES_SQL = """
with s as (select mat_hang, coalesce(sum(xuat_trong_ky * gia_von), 0) as cogs from inventory_rows group by mat_hang),
c as (select mat_hang, cogs, sum(cogs) over (order by cogs desc, mat_hang rows between unbounded preceding and current row)
             / (select sum(cogs) from s) as cum_share, row_number() over (order by cogs desc, mat_hang) as rn from s)
select mat_hang, cogs::bigint as cogs, cum_share,
       case when rn = 1 or cum_share <= 0.7 then 'A' when cum_share <= 0.9 then 'B' else 'C' end as class from c
"""


def _item(name: str) -> Column:
    """Item name apart from case, surrounding white space and Unicode form."""
    return F.lower(strip_ws(nfc(F.col(name))))


def latest_stock(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest stock line of each item (``item``); lines without a date count as oldest."""
    order = F.struct(F.col("ngay_cap_nhat_cuoi").alias("stock_date"), "upload_id", "row_no", F.col("gia_von").alias("unit_cost"), F.col("gia_ban").alias("list_price"), F.col("ton_cuoi_ky").alias("stock"))
    lines = read_table(spark, table_dir, "inventory_rows").where("mat_hang is not null").withColumn("item", _item("mat_hang"))
    return lines.groupBy("item").agg(F.max(order).alias("s")).select("item", "s.unit_cost", "s.list_price", "s.stock", "s.stock_date")


def sales_stock_link(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every revenue line with the cost, price and stock of its item from the stock sheets."""
    sales = read_table(spark, table_dir, "revenue_rows").select("upload_id", "row_no", "san_pham", "doanh_thu", "so_luong")
    # Spellings are unified once for each different name, not for each line.
    names = sales.select("san_pham").where("san_pham is not null").distinct().withColumn("item", _item("san_pham"))
    known = names.join(latest_stock(spark, table_dir), "item").drop("item").withColumn("matched", F.lit(True))
    out = sales.join(known, "san_pham", "left")
    margin = F.col("doanh_thu") - F.col("so_luong") * F.col("unit_cost")
    return out.select("upload_id", "row_no", F.coalesce("matched", F.lit(False)).alias("matched"), "unit_cost", "list_price", "stock", "stock_date", margin.alias("stock_margin"))


SALES_STOCK_LINK_SQL = """
with s as (select lower(trim(nfc_normalize(mat_hang), e' \\t\\n\\r')) as item, gia_von, gia_ban, ton_cuoi_ky, ngay_cap_nhat_cuoi,
             row_number() over (partition by lower(trim(nfc_normalize(mat_hang), e' \\t\\n\\r')) order by ngay_cap_nhat_cuoi desc nulls last, upload_id desc, row_no desc) as k
           from inventory_rows where mat_hang is not null)
select upload_id, row_no, s.item is not null as matched, gia_von as unit_cost, gia_ban as list_price, ton_cuoi_ky as stock,
       ngay_cap_nhat_cuoi as stock_date, doanh_thu - so_luong * gia_von as stock_margin
from revenue_rows left join s on s.k = 1 and s.item = lower(trim(nfc_normalize(san_pham), e' \\t\\n\\r'))
"""


def stock_cover_report(spark: SparkSession, table_dir: str, days: int = 90) -> DataFrame:
    """How many days the stock of each item lasts at the rate of its last 90 days of sales."""
    sales = read_table(spark, table_dir, "revenue_rows").where("san_pham is not null")
    last = read_table(spark, table_dir, "revenue_rows").agg(F.max("ngay")).first()[0]
    recent = F.col("ngay") > F.date_sub(F.lit(last).cast("date"), days)
    sold = sales.groupBy("san_pham").agg(F.sum(F.when(recent, F.col("so_luong"))).alias("sold"), F.max("ngay").alias("last_sale"))
    sold = sold.withColumn("item", _item("san_pham")).groupBy("item").agg(F.sum("sold").alias("sold"), F.max("last_sale").alias("last_sale"))
    out = sold.join(latest_stock(spark, table_dir).select("item", "stock"), "item", "full").withColumn("sold", F.coalesce("sold", F.lit(0)))
    cover = F.when(F.col("sold") > 0, F.col("stock") / (F.col("sold") / F.lit(float(days))))
    return out.select("item", "stock", "sold", cover.alias("days_cover"), "last_sale")
