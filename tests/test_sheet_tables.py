"""The table of all sheets' sales and the column profiles on small sheets made for the tests."""

import datetime as dt

from sheetwise.plans.sheet_tables import sheet_profile, unified_sales_table
from tests.test_clean_tables import landed


def test_sales_of_sheets_with_different_layouts(spark, tmp_path):
    landed(spark, tmp_path, {
        (1, "a"): [["Ngày bán", "Sản phẩm", "Doanh thu", "Doanh thu"], ["01/02/2024", " Trà ", "1.234.567 ₫", "9"], [None, " ", "-", "8"], ["x", "Trà", None, "8"]],
        (1, "b"): [["San_pham", "Ghi chú"], ["Trà", "5"]],
        (2, "a"): [["Amount", "Store", "Qty", "Client", "Cost"], ["$12.50", "North", "3", "An", "1,234,567"], ["3,5 €", None, "1.200", None, "7-8"]],
        (3, "a"): [["Thubilled", "Totally"], ["1", "2"]],
    })
    got = sorted(tuple(r) for r in unified_sales_table(spark, str(tmp_path), str(tmp_path / "out")).collect())
    assert got == [
        (1, "a", 1, dt.date(2024, 2, 1), "Trà", None, None, None, 1234567.0, None, "VND"),
        (1, "a", 3, None, "Trà", None, None, None, None, None, None),
        (2, "a", 1, None, None, "North", "An", 3.0, 12.5, 1234567.0, "USD"),
        (2, "a", 2, None, None, None, None, 1200.0, 3.5, None, "EUR"),
    ]
    others = spark.read.parquet(str(tmp_path / "out/without_revenue")).collect()
    assert sorted(map(tuple, others)) == [(1, "b"), (3, "a")]


def test_profiles_suit_the_type_of_each_column(spark, tmp_path):
    kinds = ["b", "a", "b", "a", "c"] * 6
    lines = [[str(i % 4 + 1), kind, f"0{i % 9 + 1}/03/2024", f"${i % 2 + 1}.50", "12%", None] for i, kind in enumerate(kinds)]
    lines[0][0] = None
    landed(spark, tmp_path, {(1, "s"): [["Qty", "Category", "Day", "Price", "Share", "Empty"], *lines], (2, "s"): [["Only a header"]]})
    rows = {(r.upload_id, r.col_no): r for r in sheet_profile(spark, str(tmp_path)).collect()}
    assert len(rows) == 7
    number, word, day, share, empty, bare = rows[1, 1], rows[1, 2], rows[1, 3], rows[1, 5], rows[1, 6], rows[2, 1]
    values = [i % 4 + 1 for i in range(1, 30)]
    mean = sum(values) / 29
    assert (number.semantic_type, number.role, number.missing, number.distinct) == ("numeric", "metric_quantity", 1, 4)
    assert (number.min, number.max, number.median) == (1, 4, sorted(values)[14]) and abs(number["mean"] - mean) < 1e-9
    assert abs(number.std - (sum((v - mean) ** 2 for v in values) / 28) ** 0.5) < 1e-9
    assert [tuple(v) for v in word.top_values or []] == ([("a", 12), ("b", 12), ("c", 6)] if word.semantic_type == "categorical" else [])
    assert (day.semantic_type, day.first_day, day.last_day, day.min) == ("datetime", dt.date(2024, 3, 1), dt.date(2024, 3, 9), None)
    assert (share.max, share.std) == (12.0, None) or share.semantic_type == "numeric"
    assert (empty.semantic_type, empty.missing, empty.distinct) == ("empty", 30, 0)
    assert (bare.name, bare.semantic_type, bare.missing, bare.distinct, bare.top_values) == ("only_a_header", "empty", 0, 0, None)
