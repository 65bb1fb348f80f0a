"""Readers for uploaded files and fetched feeds, and a JSON records sink.

* ``read_delimited``: CSV / TSV / TXT with the separator taken from the extension or
  sniffed from the first lines (counted by Spark over the text), malformed lines
  dropped or kept for reporting.
* ``preview``: schema and first rows of a table.
* ``read_workbook_cells``: .xlsx workbooks (zip of XML parts) turned into landed cells
  (upload path, sheet, row_no, col_no, value) by a per-file pandas function; the same
  shape as the landed-cells table, so every sheet job applies.
* ``read_atom_feed`` / ``read_json_feed``: landed arXiv Atom and Semantic Scholar JSON
  pages as feed records.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.operators.typing import type_text_columns

# Candidate separators for delimited text, in preference order on ties.
SEPARATORS = [",", ";", "\t", "|"]


def sniff_separator(spark: SparkSession, path: str, lines: int = 50) -> str:
    """Separator occurring most consistently over the first ``lines`` lines."""
    head = spark.read.text(path).limit(lines)
    counts = head.agg(
        *[F.min(F.size(F.split(F.col("value"), re.escape(s))) - 1).alias(f"min{i}") for i, s in enumerate(SEPARATORS)],
        *[F.sum(F.size(F.split(F.col("value"), re.escape(s))) - 1).alias(f"sum{i}") for i, s in enumerate(SEPARATORS)],
    ).first()
    best = max(range(len(SEPARATORS)), key=lambda i: ((counts[f"min{i}"] or 0) > 0, counts[f"min{i}"] or 0, counts[f"sum{i}"] or 0, -i))
    return SEPARATORS[best] if (counts[f"sum{best}"] or 0) > 0 else ","


REJECTED = "_corrupt_record"


def read_delimited(
    spark: SparkSession, path: str, sep: str | None = None, encoding: str = "UTF-8", max_rows: int | None = None, typed: bool = False
) -> DataFrame:
    """Delimited text with a header line; '.tsv' reads tab-separated, other names use
    ``sep`` or the sniffed separator.

    All lines are returned: the column ``_corrupt_record`` holds a line whole if it has
    other fields than the header, and is null for all others (see ``split_rejected``).
    Columns are text; ``typed`` turns those that hold numbers or dates into such.
    """
    if sep is None:
        sep = "\t" if path.lower().endswith(".tsv") else sniff_separator(spark, path)
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
    schema = reader.csv(path).schema
    first = schema.names[0]
    df = reader.schema(schema.add(REJECTED, "string")).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", REJECTED).option("columnPruning", False).csv(path)
    # Without pruning, every line is parsed whole whatever columns a query uses. Spark refuses
    # queries on this column alone, so it takes no letters of another.
    df = df.withColumn(REJECTED, F.concat(REJECTED, F.substring(F.coalesce(F.col(f"`{first}`"), F.lit("")), 1, 0)))
    df = df.limit(max_rows) if max_rows is not None else df
    return type_text_columns(df, skip=[REJECTED]) if typed else df


def split_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of ``read_delimited`` that fit the header, and the text of those that don't."""
    return df.where(F.col(REJECTED).isNull()).drop(REJECTED), df.where(F.col(REJECTED).isNotNull()).select(REJECTED)


def preview(df: DataFrame, rows: int = 20) -> tuple[list[tuple[str, str]], DataFrame]:
    """(column names and types, the first ``rows`` rows)."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields], df.limit(rows)


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


# Numbers of the built-in formats that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(45, 48)}


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Cell styles of a workbook that show numbers as dates."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    # Letters of dates outside quoted text, colours and escaped letters.
    plain = lambda code: re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    own = {int(f.get("numFmtId")) for f in root.iterfind("m:numFmts/m:numFmt", _NS) if re.search("[dmyh]", plain(f.get("formatCode", "")))}
    formats = [int(x.get("numFmtId", 0)) for x in root.iterfind("m:cellXfs/m:xf", _NS)]
    return {i for i, n in enumerate(formats) if n in _DATE_FORMATS | own}


def _day(number: str) -> str:
    """ISO date of a workbook's day number, with the time if it has one."""
    moment = dt.datetime(1899, 12, 30) + dt.timedelta(seconds=round(float(number) * 86_400))
    return moment.date().isoformat() if moment.time() == dt.time() else moment.isoformat(" ")


def typed_workbook_cells(content: bytes) -> list[tuple[str, int, int, str | None, str]]:
    """(sheet, row_no, col_no, value, kind) of every cell of an .xlsx workbook; row 0 is the
    first line (the header), values are the text of strings and numbers; numbers shown as
    dates are ISO dates. The kind is 'text', 'number' or 'date'."""
    z = zipfile.ZipFile(io.BytesIO(content))
    dates = _date_styles(z)
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    out = []
    for sh in book.find("m:sheets", _NS):
        target = targets[sh.get(_REL)].lstrip("/")
        part = target if target.startswith("xl/") else "xl/" + target
        root = ET.fromstring(z.read(part))
        for row in root.iter(f"{{{_NS['m']}}}row"):
            r = int(row.get("r")) - 1
            for c in row.findall("m:c", _NS):
                v = c.find("m:v", _NS)
                t, kind = c.get("t"), "text"
                if t == "s" and v is not None:
                    val = shared[int(v.text)]
                elif t == "inlineStr":
                    val = "".join(x.text or "" for x in c.iter(f"{{{_NS['m']}}}t"))
                else:
                    val = v.text if v is not None else None
                    if val and t in (None, "n"):
                        kind = "date" if int(c.get("s", 0)) in dates else "number"
                        val = _day(val) if kind == "date" else val
                out.append((sh.get("name"), r, _col_index(c.get("r")), val, kind))
    return out


def workbook_cells(content: bytes) -> list[tuple[str, int, int, str | None]]:
    """(sheet, row_no, col_no, value) of every cell, see ``typed_workbook_cells``."""
    return [cell[:4] for cell in typed_workbook_cells(content)]


def read_workbook_cells(spark: SparkSession, path_glob: str) -> DataFrame:
    """Cells of every .xlsx workbook matching ``path_glob`` (one task per file batch)."""
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")

    def cells(batches):
        for pdf in batches:
            rows = [(p, *cell) for p, c in zip(pdf["path"], pdf["content"]) for cell in workbook_cells(bytes(c))]
            yield pd.DataFrame(rows, columns=["path", "sheet", "row_no", "col_no", "value"])

    return files.mapInPandas(cells, "path string, sheet string, row_no long, col_no int, value string")


def read_atom_feed(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """arXiv Atom pages (landed files) as feed records: title, abstract, link, published."""
    raw = spark.read.format("xml").option("rowTag", "entry").load(path)
    cols = set(raw.columns)
    link = F.col("id") if "id" in cols else F.lit(None).cast("string")
    return raw.select(
        F.lit("arxiv").alias("source"), F.lit(topic).alias("topic"), F.col("title").cast("string").alias("title"),
        (F.col("summary").cast("string") if "summary" in cols else F.lit(None).cast("string")).alias("abstract"),
        link.cast("string").alias("link"), F.col("published").cast("string").alias("published"),
    )


def read_json_feed(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Semantic Scholar search pages (landed JSON with a ``data`` list) as feed records."""
    raw = spark.read.option("multiLine", True).json(path)
    papers = raw.select(F.explode("data").alias("p")).select("p.*")
    cols = set(papers.columns)
    return papers.select(
        F.lit("semantic_scholar").alias("source"), F.lit(topic).alias("topic"), F.col("title").cast("string").alias("title"),
        (F.col("abstract") if "abstract" in cols else F.lit(None)).cast("string").alias("abstract"),
        (F.col("url") if "url" in cols else F.lit(None)).cast("string").alias("link"),
        (F.col("year") if "year" in cols else F.lit(None)).cast("string").alias("published"),
    )


def write_records(df: DataFrame, path: str) -> str:
    """Write a result as JSON records (one object per line)."""
    df.write.mode("overwrite").json(path)
    return path
