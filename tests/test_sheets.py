"""Landed-cell jobs on small built sheets: guard, records, types and ingest."""

import os

import pandas as pd
import pytest

from sheetwise.plans import sheets as SH


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("tables")
    # Made-up uploads and cells for the test.
    uploads = pd.DataFrame({
        "upload_id": [1, 2, 3, 4, 5],
        "session_id": ["s"] * 5,
        "file_name": ["a.CSV", "b.csv.zip", "noext", "big.xlsx", "c.tsv"],
        "size_bytes": [10, 10, 10, 60 * 1048576, 0],
    })
    header = ["Ngày", "Doanh thu", "Khu vực", " Khu  vực ", "Tỷ lệ"]
    data = [
        ["01/02/2024", "1.200.000đ", "Hà Nội", "x", "12%"],
        ["2024-02-03", "800.000đ", "Huế", "y", "3,5%"],
        ["tháng 3 năm 2024", "900.000đ", "Hà Nội", None, None],
        ["01/02/2024 ", " 1.200.000đ", "Hà Nội ", "x", "12%"],
    ]
    cells = []
    for c, h in enumerate(header, 1):
        cells.append((1, "S", 0, c, h))
    for r, line in enumerate(data, 1):
        for c, v in enumerate(line, 1):
            cells.append((1, "S", r, c, v))
    cells.append((2, "S", 0, 1, "x"))
    cells.append((2, "S", 1, 1, "1"))
    pd.DataFrame(cells, columns=["upload_id", "sheet", "row_no", "col_no", "value"]).astype({"col_no": "int32"}).to_parquet(os.path.join(d, "raw_cells.parquet"))
    uploads.to_parquet(os.path.join(d, "uploads.parquet"))
    return str(d)


def test_guard(spark, landed):
    got = {r["upload_id"]: (r["ext"], r["accepted"], r["reason"]) for r in SH.upload_guard(spark, landed).collect()}
    assert got == {1: (".csv", True, None), 2: (".zip", False, "extension"), 3: ("", False, "extension"),
                   4: (".xlsx", False, "size"), 5: (".tsv", True, None)}


def test_records_types_and_ingest(spark, landed):
    rec = {r["row_no"]: r["cells"] for r in SH.sheet_records(spark, landed).where("upload_id = 1").collect()}
    assert rec[3]["khu_vực_1"] is None and rec[4]["ngày"] == "01/02/2024 " and set(rec[1]) == {"ngày", "doanh_thu", "khu_vực", "khu_vực_1", "tỷ_lệ"}
    types = {r["col_no"]: r["semantic_type"] for r in SH.column_types(spark, landed).where("upload_id = 1").collect()}
    # Percent cells parse as numbers too, so a percentage column is one whose number
    # share (over all cells, nulls included) stays at or below 0.8.
    assert types == {1: "datetime", 2: "numeric", 3: "text", 4: "text", 5: "percentage"}
    out = SH.upload_ingest(spark, landed).toPandas()
    assert set(out.upload_id) == {1}
    assert sorted(out.row_no.unique()) == [1, 2, 3]  # line 4 repeats line 1 after trimming
    day = out[(out.name == "ngày") & (out.row_no == 3)].day.iloc[0]
    assert str(day) == "2024-03-01"
    assert out[(out.name == "tỷ_lệ") & (out.row_no == 2)].number.iloc[0] == 3.5
