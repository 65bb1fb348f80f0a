"""Landed files into typed cells. File contents are made up for the tests."""

import datetime as dt
import io
import zipfile

from sheetwise.plans.landing import landed_file_ingest

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(*sheets: str) -> bytes:
    """An .xlsx file of sheets given as XML rows; style 1 shows numbers as dates."""
    out, rel = io.BytesIO(), "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(out, "w") as z:
        names = "".join(f'<sheet name="S{i}" sheetId="{i}" r:id="r{i}"/>' for i in range(1, len(sheets) + 1))
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{rel}"><sheets>{names}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1)) + "</Relationships>")
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, rows in enumerate(sheets, 1):
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {NS}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def inline(ref: str, text: str) -> str:
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


BOOK = workbook(
    f'<row r="2">{inline("A2", "Day")}{inline("B2", "Sum")}</row>'
    '<row r="4"><c r="A4" s="1"><v>45300</v></c><c r="B4"><v>0.127</v></c></row>'
    f'<row r="5"><c r="A5" s="1"><v>45301</v></c><c r="B5"><v>1.5E3</v></c>{inline("D5", "beyond")}</row>',
    "",
)
FILES = {
    1: ("a.CSV", 'Ngày,Doanh thu,Doanh thu,Note\n01/02/2024,"1.200.000 ₫",5,"two\nlines, ""quoted"""\n\n,,,\n1,2,3,4,5\n03/02/2024,7,x,\n'.encode()),
    2: ("b.tsv", "a;b\tc\r\n1\t2\r\n".encode("utf-16")),
    3: ("c.txt", "a;b,c;d\n1;2;3\n".encode()),
    4: ("d.xlsx", BOOK),
    5: ("e.xlsx", BOOK[: len(BOOK) // 2]),
    6: ("f.pdf", b"%PDF"),
    7: ("g.csv", b""),
    8: ("h.csv", "Désignation;Prix\nCrème brûlée;3,5\n".encode("cp1252")),
    9: ("i.csv", ("x,y\n" + "1,a\n" * 20_000 + "2,é\n").encode()),
}


def test_landed_files(spark, tmp_path):
    rows = [(i, name, dt.datetime(2024, 1, 1), content) for i, (name, content) in FILES.items()]
    spark.createDataFrame(rows, "file_id long, file_name string, landed_at timestamp, content binary").write.parquet(str(tmp_path / "landed_files.parquet"))
    cells = landed_file_ingest(spark, str(tmp_path), str(tmp_path / "out")).cache()
    got = {i: {(r.sheet, r.row_no, r.col_no): (r.name, r.text, r.number, r.day) for r in cells.where(cells.file_id == i).collect()} for i in FILES if i != 9}
    assert got[1] == {
        ("data", 1, 1): ("ngày", "01/02/2024", None, dt.date(2024, 2, 1)),
        ("data", 1, 2): ("doanh_thu", "1.200.000 ₫", 1200000.0, None),
        ("data", 1, 3): ("doanh_thu_1", "5", None, None),
        ("data", 1, 4): ("note", 'two\nlines, "quoted"', None, None),
        ("data", 3, 1): ("ngày", "03/02/2024", None, dt.date(2024, 2, 3)),
        ("data", 3, 2): ("doanh_thu", "7", 7.0, None),
        ("data", 3, 3): ("doanh_thu_1", "x", None, None),
    }
    assert got[2] == {("data", 1, 1): ("a_b", "1", 1.0, None), ("data", 1, 2): ("c", "2", 2.0, None)}
    assert sorted(v[0] for v in got[3].values()) == ["a", "b_c", "d"]
    assert got[4] == {
        ("S1", 1, 1): ("day", "2024-01-09", None, dt.date(2024, 1, 9)), ("S1", 1, 2): ("sum", "0.127", 0.127, None),
        ("S1", 2, 1): ("day", "2024-01-10", None, dt.date(2024, 1, 10)), ("S1", 2, 2): ("sum", "1500", 1500.0, None),
        ("S1", 2, 4): ("column_3", "beyond", None, None),
    }
    assert got[8][("data", 1, 1)][1] == "Crème brûlée" and got[8][("data", 1, 2)][2] == 3.5
    assert cells.where("file_id = 9").count() == 40_002 and cells.where("file_id = 9 and text = 'é'").count() == 1
    aside = {r.file_id: r.reason for r in spark.read.parquet(str(tmp_path / "out/files_set_aside")).collect()}
    assert aside == {5: "unreadable workbook: BadZipFile", 6: "unsupported file type", 7: "empty file"}
    rejected = spark.read.parquet(str(tmp_path / "out/rejected_lines")).collect()
    assert [(r.file_id, r.row_no, r.fields) for r in rejected] == [(1, 2, ["1", "2", "3", "4", "5"])]


def test_large_text_is_read_as_a_stream():
    import tracemalloc

    from sheetwise.sources.landed import text_lines

    content = b"name;amount\n" + b"tea;1\n" * 1_000_000
    tracemalloc.start()
    try:
        assert next(text_lines(content, ".csv")) == ["name", "amount"]
        # Finding the encoding decodes the file once; its lines are not kept.
        assert tracemalloc.get_traced_memory()[1] < 2 * len(content)
    finally:
        tracemalloc.stop()
