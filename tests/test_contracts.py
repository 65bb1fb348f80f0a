"""Rules of single jobs on small tables: constant columns, empty texts, ties, unique names."""

import datetime as dt
from sheetwise.functions.naming import unique_names
from sheetwise.plans.cleaning import fill_mode
from sheetwise.plans.inventory import stock_cover_report
from sheetwise.plans.narrative import narrative_lines, recommendations
from sheetwise.plans.revenue import correlation_matrix
from sheetwise.plans.series import weekly_monthly_forecast

LINE = "upload_id long, row_no long, ngay date, san_pham string, danh_muc string, khu_vuc string, khach_hang string, so_luong long, don_gia long, doanh_thu long, chi_phi long"


def test_correlation_of_a_constant_column_is_null(spark, tmp_path):
    rows = [(1, i, None, None, None, None, None, q, 7, 3 * q if q else None, -q if q else 5) for i, q in enumerate([1, 2, None, 4])]
    spark.createDataFrame(rows, LINE).write.parquet(f"{tmp_path}/revenue_rows.parquet")
    got = {(r.col_a, r.col_b): r["corr"] for r in correlation_matrix(spark, str(tmp_path)).collect()}
    assert len(got) == 16 and all(v is None for k, v in got.items() if "don_gia" in k)
    assert got["so_luong", "so_luong"] == 1.0
    assert abs(got["so_luong", "doanh_thu"] - 1) < 1e-12 and abs(got["so_luong", "chi_phi"] + 1) < 1e-12


def test_an_empty_text_can_be_the_mode(spark, tmp_path):
    rows = [(1, 1, "", None), (1, 2, "", None), (1, 3, "x", None), (1, 4, None, None)]
    spark.createDataFrame(rows, "upload_id long, row_no long, danh_muc string, nguoi_phu_trach string").write.parquet(f"{tmp_path}/expense_rows.parquet")
    got = {(r.strategy, r.row_no): (r.danh_muc, r.nguoi_phu_trach) for r in fill_mode(spark, str(tmp_path)).collect()}
    assert got["mode", 4] == ("", "Unknown") and got["unknown", 4] == ("Unknown", "Unknown")


def test_names_are_unique_in_a_sheet(spark):
    names = ["a", "a", "a_1", "b", "a", "a_1_1"]
    df = spark.createDataFrame([("s", i, n) for i, n in enumerate(names)] + [("t", 0, "a")], "sheet string, col_no int, name string")
    got = unique_names(df, ["sheet"]).orderBy("sheet", "col_no").collect()
    assert [r.name for r in got] == ["a", "a_1", "a_1_1", "b", "a_2", "a_1_1_1", "a"]


def test_weekly_and_monthly_forecasts(spark, tmp_path):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    line = lambda i, name, value: (1, i, day(i), name, None, None, None, 1, 1, value, 0)
    rows = [line(7 * w, "steady", 700) for w in range(40)] + [line(7 * w, "rising", 100 * (w + 1)) for w in range(40)] + [line(3, "once", 50)]
    spark.createDataFrame(rows, LINE).write.parquet(f"{tmp_path}/revenue_rows.parquet")
    got = weekly_monthly_forecast(spark, str(tmp_path)).where("kind = 'forecast'").toPandas()
    assert got.groupby(["freq", "san_pham"]).size().to_dict() == {(f, p): n for f, n in (("W", 13), ("M", 3)) for p in ("steady", "rising", "once")}
    assert (got.lower <= got.predicted).all() and (got.predicted <= got.upper).all()
    week = got[got.freq == "W"].sort_values("date")
    assert all(abs(v - 700) < 1e-6 for v in week[week.san_pham == "steady"].predicted)
    assert all(abs(v - 100 * (41 + i)) < 1e-6 for i, v in enumerate(week[week.san_pham == "rising"].predicted))
    assert all(d.weekday() == 6 for d in week.date)


def test_stock_cover_lists_items_of_either_table(spark, tmp_path):
    rows = [(1, 1, dt.date(2025, 5, 1), " TRÀ ", None, None, None, 30, 1, 1, 1), (1, 2, dt.date(2024, 5, 1), "Trà", None, None, None, 500, 1, 1, 1), (1, 3, None, "Bánh", None, None, None, 5, 1, 1, 1)]
    spark.createDataFrame(rows, LINE).write.parquet(f"{tmp_path}/revenue_rows.parquet")
    stock = [(1, 1, "trà", 10, 1, 2, None), (1, 2, "Trà", 60, 1, 2, dt.date(2025, 1, 1)), (1, 3, "Kẹo", 7, 1, 2, None)]
    spark.createDataFrame(stock, "upload_id long, row_no long, mat_hang string, ton_cuoi_ky long, gia_von long, gia_ban long, ngay_cap_nhat_cuoi date").write.parquet(f"{tmp_path}/inventory_rows.parquet")
    got = {r["item"]: (r.stock, r.sold, r.days_cover) for r in stock_cover_report(spark, str(tmp_path)).collect()}
    assert got == {"trà": (60, 30, 180.0), "bánh": (None, 0, None), "kẹo": (7, 0, None)}
