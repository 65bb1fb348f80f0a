"""Encoding detection from file bytes and the declared-encoding normaliser."""

from pyspark.sql import functions as F

from sheetwise.sources import files


def test_sniff_and_files(spark, tmp_path):
    text = "Doanh thu tháng 6, Hà Nội"
    (tmp_path / "a.csv").write_bytes(text.encode("utf-8"))
    (tmp_path / "b.csv").write_bytes(b"\xef\xbb\xbf" + text.encode("utf-8"))
    (tmp_path / "c.csv").write_bytes(text.encode("utf-16"))
    (tmp_path / "d.csv").write_bytes("Doanh thu, Hà Nam, giá".encode("cp1258"))
    (tmp_path / "e.csv").write_bytes(b"plain ascii")
    got = {r.path.rsplit("/", 1)[1]: r.encoding for r in files.file_encodings(spark, str(tmp_path / "*.csv")).collect()}
    assert got == {"a.csv": "utf-8", "b.csv": "utf-8", "c.csv": "utf-16", "d.csv": "cp1258", "e.csv": "ascii"}
    cut = ("x" * 10 + "ộ").encode("utf-8")[:-1]
    assert files.sniff_encoding(cut) == "utf-8"
    inv = files.file_inventory(spark, str(tmp_path / "*.csv"))
    assert inv.count() == 5 and "content" not in inv.columns
    decl = spark.createDataFrame([("UTF8",), ("utf-8-sig",), (" Latin_1 ",), ("cp1258",), ("koi8-r",), (None,)], "d string")
    assert [r[0] for r in decl.select(files.normalise_encoding(F.col("d"))).collect()] == ["utf-8", "utf-8", "latin-1", "cp1258", None, None]


def test_code_pages_are_told_apart():
    french = "Libellé;Quantité reçue;Prix à l'unité\nThé glacé;3;12 €\n"
    vietnamese = "Sa\u0309n phẩm;Số lượng;Giá tiền\nCà phê đen;3;12 ₫\n"
    import unicodedata

    # The Vietnamese code page writes most tones as marks after their letter.
    marks = "".join(c if len(c.encode("cp1258", "ignore")) else _split(c) for c in unicodedata.normalize("NFC", vietnamese))
    assert files.sniff_encoding(french.encode("cp1252")) == "cp1252"
    assert files.sniff_encoding(marks.encode("cp1258")) == "cp1258"


def _split(letter: str) -> str:
    """A letter without its tone, and the tone."""
    import unicodedata

    parts = unicodedata.normalize("NFD", letter)
    tone = next(c for c in parts if c in "\u0300\u0301\u0303\u0309\u0323")
    return unicodedata.normalize("NFC", parts.replace(tone, "")) + tone
