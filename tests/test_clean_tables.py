"""The clean sales table, role columns and semantic types on small tables made for the tests."""

import datetime as dt
import unicodedata

from sheetwise.plans.cleaning import clean_sales_table
from sheetwise.plans.sheets import column_types, currency_guess, sheet_role_columns
from sheetwise.plans.series import series_jump_flags


def landed(spark, path, sheets):
    """Write ``{(upload, sheet): [header, line, ...]}`` as landed cells."""
    rows = [(u, s, i, j, v) for (u, s), lines in sheets.items() for i, line in enumerate(lines) for j, v in enumerate(line, 1)]
    spark.createDataFrame(rows, "upload_id long, sheet string, row_no long, col_no int, value string").write.parquet(f"{path}/raw_cells.parquet")


def test_clean_sales_table(spark, tmp_path):
    day, nfd = dt.date(2024, 1, 1), unicodedata.normalize("NFD", "Cà phê")
    rows = [
        (1, 1, day, "Cà phê", "Drinks", None, "c1", 1, 2, 3, 4),
        (1, 2, day, " CÀ PHÊ", None, None, "c1", 1, 2, 3, 4),
        (1, 3, day, nfd, "drinks ", "North", None, 1, 2, 3, None),
        (1, 4, None, "Tea", None, None, "C1", 1, 2, 3, 4),
        (1, 5, None, "tea", None, None, "C1", 1, 2, 3, 4),
        (2, 1, day, "Cà phê", None, None, None, 1, 2, 3, 4),
    ]
    names = "upload_id long, row_no long, ngay date, san_pham string, danh_muc string, khu_vuc string, khach_hang string, so_luong long, don_gia long, doanh_thu long, chi_phi long"
    spark.createDataFrame(rows, names).write.parquet(str(tmp_path / "revenue_rows.parquet"))
    clean = clean_sales_table(spark, str(tmp_path), str(tmp_path / "out"))
    got = sorted((r.upload_id, r.row_no, r.san_pham, r.danh_muc or "", r.khu_vuc or "", r.khach_hang or "") for r in clean.collect())
    assert got == [(1, 1, "Cà phê", "drinks", "", "C1"), (1, 3, "Cà phê", "drinks", "North", ""), (1, 4, "Tea", "drinks", "North", "C1"), (2, 1, "Cà phê", "", "", "")]
    log = {r.upload_id: (r.danh_muc_filled, r.khu_vuc_filled, r.lines_removed) for r in spark.read.parquet(str(tmp_path / "out/log")).collect()}
    assert log == {1: (3, 2, 2), 2: (0, 0, 0)}
    clean.write.parquet(str(tmp_path / "again/revenue_rows.parquet"))
    assert sorted(clean_sales_table(spark, str(tmp_path / "again"), str(tmp_path / "out2")).collect()) == sorted(clean.collect())


def test_dates_before_numbers_and_currencies(spark, tmp_path):
    landed(spark, tmp_path, {(1, "s"): [["Day", "Paid", "Price"], ["09/01/2024", "100 vnd", "$3"], ["10/01/2024", "$7", "4 Vnd"]], (2, "s"): [["x"], ["ĐỒNG"], ["5 €"]]})
    types = {(r.upload_id, r.col_no): r.semantic_type for r in column_types(spark, str(tmp_path)).collect()}
    assert types[1, 1] == "datetime"
    found = {(r.upload_id, r.col_no): r.currency for r in currency_guess(spark, str(tmp_path)).collect()}
    assert found == {(1, 1): "VND", (1, 2): "VND", (1, 3): "USD", (2, 1): "EUR"}


def test_role_columns(spark, tmp_path):
    landed(spark, tmp_path, {
        (1, "a"): [["Ghi chú", "Ngày", "Mã hàng", "Lợi nhuận", "Doanh thu"], ["x", "01/02/2024", "PA", "3", "5"], ["y", "02/02/2024", "PB", "4", "6"]],
        (1, "b"): [["Code", "Text"], ["same", "one"], ["same", "two"]],
        (2, "a"): [["Số", "Tên"], ["5", "An"]],
        (3, "a"): [["only"], ["x"], ["y"]],
    })
    got = {(r.upload_id, r.sheet): (r.metric_column, r.date_column, r.dimension_column, r.id_column) for r in sheet_role_columns(spark, str(tmp_path)).collect()}
    assert got == {
        (1, "a"): ("doanh_thu", "ngày", "mã_hàng", "mã_hàng"),
        (1, "b"): ("code", "code", "code", "text"),
        (2, "a"): ("số", "số", "số", "tên"),
        (3, "a"): ("only", "only", "only", None),
    }


def test_jumps_from_negative_days(spark, tmp_path):
    days = [5, -100, 100, 100, 0, 0, 7, 8, 8]
    rows = [(1, i, dt.date(2024, 1, 1 + i), "p", v) for i, v in enumerate(days)]
    spark.createDataFrame(rows, "upload_id long, row_no long, ngay date, san_pham string, doanh_thu long").write.parquet(str(tmp_path / "revenue_rows.parquet"))
    flags = [r.is_anomaly for r in series_jump_flags(spark, str(tmp_path)).orderBy("ngay").collect()]
    assert flags == [False, True, True, False, True, False, True, False, False]


def test_rows_without_a_value_stay_spread(spark):
    from sheetwise.operators.spelling import unify_spellings

    # As with tables too large to broadcast.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.createDataFrame([(i, None if i % 4 else " A" if i % 8 else "A") for i in range(800)], "id long, name string")
        got = unify_spellings(rows, ["name"]).selectExpr("*", "spark_partition_id() as part").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.id, r.name) for r in got) == [(i, None if i % 4 else "A") for i in range(800)]
    assert len({r.part for r in got if r.name is None}) > 4
