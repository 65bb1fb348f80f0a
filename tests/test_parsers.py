"""Cell parsers and header names on small built rows, including odd values."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from sheetwise.functions import parse as P
from sheetwise.functions.naming import base_name, canonical_term, role_of, unique_names


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_vn_number(spark):
    vals = ["8.500.000đ", "12,5", "1.2345", "1,234,567", "₫1,200,000", None, "", "-", "-3,5", "abc", "1.200.000 ₫"]
    assert _one(spark, vals, P.vn_number) == [8500000.0, 12.5, 12345.0, None, None, None, None, None, -3.5, None, 1200000.0]


def test_money_patterns(spark):
    vals = ["1.200.000 ₫", "₫1,200,000", "1200000 VND", "$12.50", "12.50 €", "8.500.000đ", "1,200,000", None, "đ 300", "50 vnd"]
    got = _one(spark, vals, lambda c: P.money(c))
    assert [(g["amount"], g["currency"]) if g else None for g in got] == [
        (200.0, "VND"), (1200000.0, "VND"), (1200000.0, "VND"), (12.5, "USD"), (12.5, "EUR"), (500.0, "VND"),
        (None, None), (None, None), (300.0, "VND"), (50.0, "VND"),
    ]


def test_vn_dates(spark):
    vals = ["31/12/2024", "31-12-2024", "31.12.2024", "2024/12/31", "2024-12-31", "tháng 6 năm 2025",
            "ngày 5 tháng 6 năm 2025", "T6/2025", "THÁNG 6 NĂM 2025", "30/02/2024", "5/6/24", " 1/2/2024 ", "hello", None]
    d = dt.date
    assert _one(spark, vals, P.vn_date) == [
        d(2024, 12, 31), d(2024, 12, 31), d(2024, 12, 31), d(2024, 12, 31), d(2024, 12, 31), d(2025, 6, 1),
        d(2025, 6, 5), d(2025, 6, 1), d(2025, 6, 1), None, None, d(2024, 2, 1), None, None,
    ]


def test_percent(spark):
    vals = ["12%", "-3.5 %", "7 percent", "12,5%", "abc", "1,234%"]
    assert _one(spark, vals, P.percent_match) == [True, True, True, True, False, True]
    assert _one(spark, vals, P.percent_value) == [12.0, -3.5, None, 12.5, None, 1.234]


def test_header_names(spark):
    rows = [(1, "  Doanh Thu "), (2, None), (3, "Unnamed: 3"), (4, "a-b c"), (5, "doanh_thu"), (6, "%%%"), (7, "Ngày  bán"),
            (8, "doanh thu"), (9, "   ")]
    df = spark.createDataFrame(rows, "col_no int, raw string").withColumn("sheet", F.lit("s"))
    named = unique_names(df.withColumn("name", base_name(F.col("raw"), F.col("col_no"))), ["sheet"])
    got = dict(named.select("col_no", "name").collect())
    assert got == {1: "doanh_thu", 2: "column_1", 3: "column_2", 4: "a_b_c", 5: "doanh_thu_1", 6: "col_5", 7: "ngày_bán",
                   8: "doanh_thu_2", 9: "column_8"}


def test_header_nfc(spark):
    decomposed = unicodedata.normalize("NFD", "Ngày")
    df = spark.createDataFrame([(1, decomposed)], "col_no int, raw string")
    assert df.select(base_name(F.col("raw"), F.col("col_no"))).first()[0] == "ngày"


def test_roles_and_synonyms(spark):
    rows = [("doanh thu", "numeric"), ("doanh thu", "text"), ("ngay ban", "text"), ("ngày", "numeric"), ("khách hàng", "categorical"),
            ("so luong", "numeric"), ("foo", "numeric"), ("foo", "categorical"), ("foo", "datetime"), ("foo", "text")]
    df = spark.createDataFrame(rows, "h string, t string")
    got = [r[0] for r in df.select(role_of(F.col("h"), F.col("t"))).collect()]
    assert got == ["metric_revenue", "other", "other", "date", "dimension_customer", "metric", "metric", "dimension", "date", "other"]
    syn = [r[0] for r in df.select(canonical_term(F.col("h"))).collect()]
    assert syn[0] == "revenue" and syn[4] == "customer" and syn[6] is None
