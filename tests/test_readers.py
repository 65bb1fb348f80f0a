"""Readers of uploaded files and feeds, on small files written by the test."""

import io
import json
import os
import zipfile

from pyspark.sql import functions as F

from sheetwise.operators.cleaning import clean_table, fill_missing, snake_names
from sheetwise.operators.dispatch import analyze
from sheetwise.sources import readers as R


def _xlsx(path):
    # A minimal workbook made up for the test: one shared-string sheet.
    parts = {
        "[Content_Types].xml": "<Types xmlns='http://schemas.openxmlformats.org/package/2006/content-types'/>",
        "xl/workbook.xml": "<workbook xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main' "
        "xmlns:r='http://schemas.openxmlformats.org/officeDocument/2006/relationships'><sheets>"
        "<sheet name='Doanh thu' sheetId='1' r:id='rId1'/></sheets></workbook>",
        "xl/_rels/workbook.xml.rels": "<Relationships xmlns='http://schemas.openxmlformats.org/package/2006/relationships'>"
        "<Relationship Id='rId1' Target='worksheets/sheet1.xml'/></Relationships>",
        "xl/sharedStrings.xml": "<sst xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main'>"
        "<si><t>Sản phẩm</t></si><si><t>Doanh thu</t></si><si><t>Cà phê</t></si></sst>",
        "xl/worksheets/sheet1.xml": "<worksheet xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main'><sheetData>"
        "<row r='1'><c r='A1' t='s'><v>0</v></c><c r='B1' t='s'><v>1</v></c></row>"
        "<row r='2'><c r='A2' t='s'><v>2</v></c><c r='B2'><v>1200000</v></c></row>"
        "<row r='3'><c r='B3'><v>5</v></c><c r='C3' s='1'><v>45662</v></c><c r='D3' s='2'><v>45662.5</v></c><c r='E3' s='3'><v>45662</v></c></row></sheetData></worksheet>",
        "xl/styles.xml": "<styleSheet xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main'><numFmts><numFmt numFmtId='164' formatCode='dd/mm/yyyy hh:mm'/>"
        "<numFmt numFmtId='165' formatCode='0.0 &quot;days&quot;'/></numFmts><cellXfs><xf numFmtId='0'/><xf numFmtId='14'/><xf numFmtId='164'/><xf numFmtId='165'/></cellXfs></styleSheet>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for k, v in parts.items():
            z.writestr(k, v)
    with open(path, "wb") as f:
        f.write(buf.getvalue())


def test_delimited_and_workbooks(spark, tmp_path):
    semi = tmp_path / "a.csv"
    semi.write_text("Ngày;Doanh thu;Ghi chú\n2025-01-05;100;x\n2025-01-06;200;\n2025-01-07;300;y;extra\n", encoding="utf-8")
    df = R.read_delimited(spark, str(semi))
    rows = df.collect()
    assert df.columns == ["Ngày", "Doanh thu", "Ghi chú", "_corrupt_record"] and len(rows) == 3 and rows[0]["Doanh thu"] == "100"
    good, rejected = R.split_rejected(df)
    assert good.columns == ["Ngày", "Doanh thu", "Ghi chú"] and good.count() == 2
    assert [r[0] for r in rejected.collect()] == ["2025-01-07;300;y;extra"]
    tsv = tmp_path / "b.tsv"
    tsv.write_text("a\tb\n1\t2\n", encoding="utf-8")
    assert R.read_delimited(spark, str(tsv)).columns[:2] == ["a", "b"]
    _xlsx(str(tmp_path / "w.xlsx"))
    cells = {(r.sheet, r.row_no, r.col_no): r.value for r in R.read_workbook_cells(spark, str(tmp_path / "*.xlsx")).collect()}
    assert cells == {("Doanh thu", 0, 1): "Sản phẩm", ("Doanh thu", 0, 2): "Doanh thu", ("Doanh thu", 1, 1): "Cà phê",
                     ("Doanh thu", 1, 2): "1200000", ("Doanh thu", 2, 2): "5", ("Doanh thu", 2, 3): "2025-01-05",
                     ("Doanh thu", 2, 4): "2025-01-05 12:00:00", ("Doanh thu", 2, 5): "45662"}


def test_feeds_and_records(spark, tmp_path):
    # Made-up feed pages for the test.
    atom = ("<feed xmlns='http://www.w3.org/2005/Atom'><entry><id>http://arxiv.example/abs/1</id>"
            "<title>\n  A title\n</title><summary> An abstract. </summary><published>2023-04-05T13:00:00Z</published></entry></feed>")
    (tmp_path / "a.xml").write_text(atom, encoding="utf-8")
    a = R.read_atom_feed(spark, str(tmp_path / "a.xml"), "t").first()
    assert a["published"].startswith("2023-04-05") and "A title" in a["title"]
    (tmp_path / "s.json").write_text(json.dumps({"data": [{"title": "P", "abstract": None, "url": "u", "year": 2020}]}), encoding="utf-8")
    s = R.read_json_feed(spark, str(tmp_path / "s.json"), "t").first()
    assert (s["title"], s["link"], s["published"], s["source"]) == ("P", "u", "2020", "semantic_scholar")
    out = R.write_records(spark.createDataFrame([(1, "x")], "a long, b string"), str(tmp_path / "out"))
    assert os.path.isdir(out)


def test_clean_fill_and_dispatch(spark):
    assert snake_names([" Doanh Thu ", "Unnamed: 1", "a-b", "doanh_thu", "", "%"]) == ["doanh_thu", "column_1", "a_b", "doanh_thu_1", "column_4", "col_5"]
    df = spark.createDataFrame(
        [(" A ", 1.0, None), (" A ", 1.0, None), ("B", None, None), (None, 4.0, None)], "`Tên hàng` string, `Doanh Thu` double, `Ghi chú` string"
    )
    c = clean_table(df)
    assert c.columns == ["tên_hàng", "doanh_thu", "ghi_chú"] and c.count() == 3
    f = fill_missing(c, numeric="median", categorical="unknown")
    assert f.columns == ["tên_hàng", "doanh_thu"] and {r["tên_hàng"] for r in f.collect()} == {"A", "B", "Unknown"}
    assert f.where(F.col("doanh_thu").isNull()).count() == 0
    r = analyze(c, "ranking", "doanh_thu", "tên_hàng", top_n=1).collect()
    assert [tuple(x) for x in r] == [(1, "A", 1.0)]
    s = analyze(c, "unknown", "doanh_thu")
    assert "kind" in s.columns


def test_typed_columns(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("ngay;tien;ten;trong\n05/01/2025;1.200.000 ₫;A1;\n6/1/2025;3,5;B2;\n7/1/2025;-40;3;\n8/1/2025;1,200,000;x;\nkhông;2.5;y;\n", encoding="utf-8")
    df = R.read_delimited(spark, str(path), typed=True)
    assert dict(df.dtypes) | {"_corrupt_record": ""} == {"ngay": "date", "tien": "double", "ten": "string", "trong": "string", "_corrupt_record": ""}
    assert [r.tien for r in df.collect()] == [1200000.0, 3.5, -40.0, 1200000.0, 2.5]
    assert [str(r.ngay) for r in df.collect()] == ["2025-01-05", "2025-01-06", "2025-01-07", "2025-01-08", "None"]
    assert analyze(df, "ranking", "tien", "ten", top_n=1).first()[2] == 1200000.0


def test_segments_and_custom_periods(spark):
    import datetime as dt

    rows = [(f"c{i}", dt.date(2025, 1, 1 + d), 1000.0 if i < 3 else 10.0 + i % 2) for i in range(12) for d in range(4)]
    df = spark.createDataFrame(rows, "customer string, day date, amount double")
    got = analyze(df, "segmentation", "amount", "customer").collect()
    assert sum(r["size"] for r in got) == 12 and 3 in {r["size"] for r in got} and max(r["total"] for r in got) == 4000.0
    part = analyze(df, "ranking", "amount", "customer", date="day", top_n=1, time_filter_name="custom", start=dt.date(2025, 1, 2), end=dt.date(2025, 1, 3))
    assert part.first()[2] == 2000.0
    assert analyze(df.where("customer = 'c0'"), "segmentation", "amount", "customer").first()["size"] == 1
