"""Question answering over small built tables: each question's answer equals the
single-table analysis run on its own upload."""

import datetime as dt
import os

import pandas as pd
import pytest

from sheetwise.operators import analyses as A
from sheetwise.plans.analyze import analyze_question


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    d = tmp_path_factory.mktemp("ask")
    day = dt.date(2025, 1, 1)
    rev = []
    for i in range(60):
        rev.append((10, i + 1, day + dt.timedelta(days=i * 3), ["Trà", "Cà phê", "Bánh"][i % 3], "Đồ uống", ["Hà Nội", "Huế"][i % 2],
                    f"KH{i % 5}", 2, 1000, 1000 * (i % 7 + 1), 500))
    rev.append((20, 1, day, "Xôi", "Đồ ăn", "Huế", None, 1, 5, 5, 1))
    pd.DataFrame(rev, columns=["upload_id", "row_no", "ngay", "san_pham", "danh_muc", "khu_vuc", "khach_hang", "so_luong", "don_gia",
                               "doanh_thu", "chi_phi"]).to_parquet(os.path.join(d, "revenue_rows.parquet"))
    exp = [(30, 1, day, "Lương", "mô tả", 9_000_000, None, "Cố định", None), (30, 2, day, "Điện", "mô tả", 1_000_000, None, "Biến đổi", None)]
    pd.DataFrame(exp, columns=["upload_id", "row_no", "ngay", "loai_chi_phi", "mo_ta", "so_tien", "nguoi_phu_trach", "danh_muc",
                               "ghi_chu"]).astype({"nguoi_phu_trach": "string", "ghi_chu": "string"}).to_parquet(
        os.path.join(d, "expense_rows.parquet"))
    inv = pd.DataFrame([(40, 1, "Trà", 10, 5, 3, 12, 100, 150, day)],
                       columns=["upload_id", "row_no", "mat_hang", "ton_dau_ky", "nhap_trong_ky", "xuat_trong_ky", "ton_cuoi_ky", "gia_von",
                                "gia_ban", "ngay_cap_nhat_cuoi"])
    inv.to_parquet(os.path.join(d, "inventory_rows.parquet"))
    # Made-up questions for the test.
    q = pd.DataFrame(
        [
            (1, "s", 10, "analyze", dt.datetime(2025, 6, 1), "top 2 sản phẩm doanh thu cao nhất"),
            (2, "s", 10, "analyze", dt.datetime(2025, 6, 1), "doanh thu theo khu vực so sánh"),
            (3, "s", 30, "analyze", dt.datetime(2025, 6, 1), "chi phí theo loại cao nhất"),
            (4, "s", 10, "analyze", dt.datetime(2025, 6, 1), "revenue trend over time"),
            (5, "s", None, "knowledge", dt.datetime(2025, 6, 1), "forecasting"),
            (6, "s", 10, "analyze", dt.datetime(2025, 6, 1), "bất thường doanh thu"),
            (7, "s", 10, "analyze", dt.datetime(2025, 6, 1), "segment the customers"),
            (8, "s", 99, "analyze", dt.datetime(2025, 6, 1), "top products"),
            (9, "s", None, "analyze", dt.datetime(2025, 6, 1), "top products"),
            (10, "s", 10, "analyze", dt.datetime(2025, 6, 1), "profit by region"),
        ],
        columns=["question_id", "session_id", "upload_id", "channel", "asked_at", "text"],
    )
    q.astype({"upload_id": "Int64"}).to_parquet(os.path.join(d, "questions.parquet"), coerce_timestamps="us")
    return str(d)


def test_answers_match_single_table_analyses(spark, tables):
    out = analyze_question(spark, tables).toPandas()
    assert set(out.question_id) == {1, 2, 3, 4, 6, 7, 8, 9, 10}
    rev = spark.read.parquet(os.path.join(tables, "revenue_rows.parquet")).where("upload_id = 10")
    q1 = out[out.question_id == 1].sort_values("rank")
    want = A.rank_by(rev, "doanh_thu", "san_pham", 2).toPandas()
    assert list(q1.label) == list(want.san_pham) and list(q1.value) == list(want.value.astype(float))
    q2 = out[out.question_id == 2].sort_values("rank")
    assert q2.analysis_type.iloc[0] == "comparison" and set(q2.label) == {"Hà Nội", "Huế"}
    q3 = out[out.question_id == 3].sort_values("rank")
    assert list(q3.label) == ["Cố định", "Biến đổi"] and q3.metric.iloc[0] == "cost" and q3.dimension.iloc[0] == "category"
    q4 = out[out.question_id == 4].sort_values("rank")
    months = rev.groupBy(__import__("pyspark.sql.functions", fromlist=["trunc"]).trunc("ngay", "month").alias("m")).sum("doanh_thu").orderBy("m").toPandas()
    assert q4.analysis_type.iloc[0] == "trend" and list(q4.value) == list(months["sum(doanh_thu)"].astype(float))
    q6 = out[out.question_id == 6].set_index("label")
    assert q6.loc["total_rows", "value"] == 60

    q7 = out[(out.question_id == 7) & (out.measure == "size")]
    assert q7.value.sum() == 60 and list(q7.sort_values("rank").label) == ["segment 1", "segment 2", "segment 3"]
    assert {i: out[out.question_id == i].label.iloc[0] for i in (8, 9)} == {8: "the file has no lines", 9: "the question names no file"}
    by_region = A.profitability(rev, "doanh_thu", "chi_phi", "khu_vuc").toPandas().set_index("khu_vuc")
    q10 = out[out.question_id == 10].pivot(index="label", columns="measure", values="value")
    for name in ("total_revenue", "total_cost", "profit", "margin_pct"):
        assert (q10[name] - by_region[name].astype(float)).abs().max() < 1e-6
