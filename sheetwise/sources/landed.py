"""Landed files' bytes as lines of cells: text files and .xlsx workbooks.

Tasks read whole files, which an upload limit keeps small; every line becomes a row, so
that all further work is spread by lines, not by files.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import unicodedata
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame

from sheetwise.sources.files import sniff_encoding
from sheetwise.sources.readers import typed_workbook_cells

TEXT_EXTENSIONS, WORKBOOK_EXTENSION = (".csv", ".tsv", ".txt"), ".xlsx"
TEXT_SHEET = "data"
LINE = "file_id long, sheet string, row_no long, cells array<struct<text: string, number: double, day: date>>, reason string"
# Lines handed to Spark at once.
BATCH = 5_000

_DAY = re.compile(r"\d{4}-\d\d-\d\d(?= |$)")


def text_lines(content: bytes, extension: str) -> Iterator[list[str]]:
    """Fields of each line of a delimited file. Quotes protect separators, line breaks and
    doubled quotes; lines of empty fields are left out."""
    encoding = sniff_encoding(content)
    # Decoded as it is read: a large file is never held as text.
    text = lambda newline: io.TextIOWrapper(io.BytesIO(content), {"utf-8": "utf-8-sig"}.get(encoding, encoding), "replace", newline)
    header = next((line for lines in text(None) for line in lines.splitlines() if line.strip(',;\t" ')), "")
    separator = "\t" if extension == ".tsv" else max(",;\t", key=header.count)
    csv.field_size_limit(len(content) + 1)
    return (fields for fields in csv.reader(text(""), delimiter=separator) if any(fields))


def _text_sheet(content: bytes, extension: str) -> Iterator[tuple]:
    width = 0
    for row, fields in enumerate(text_lines(content, extension)):
        width = width or len(fields)
        cells = [{"text": unicodedata.normalize("NFC", f).strip(), "number": None, "day": None} for f in fields]
        yield TEXT_SHEET, row, cells, "more fields than the header" if len(fields) > width else None


def _workbook_cell(text: str | None, kind: str) -> dict:
    """A cell of a workbook: dates and numbers are also kept as such."""
    text, number, day = (text or "").strip(), None, None
    if kind == "date" and (shown := _DAY.match(text)):
        text, day = shown[0], dt.date.fromisoformat(shown[0])
    elif kind == "number" and text:
        number = float(text)
        text = format(Decimal(repr(number)), "f").removesuffix(".0")
    return {"text": unicodedata.normalize("NFC", text), "number": number, "day": day}


def _workbook_sheets(content: bytes) -> Iterator[tuple]:
    sheets: dict[str, dict[int, dict[int, dict]]] = {}
    for sheet, row, col, text, kind in typed_workbook_cells(content):
        if text:
            sheets.setdefault(sheet, {}).setdefault(row, {})[col] = _workbook_cell(text, kind)
    for sheet, rows in sheets.items():
        # Cells may stand beyond the last header; their columns have none.
        width = max(max(cells) for cells in rows.values())
        for i, row in enumerate(sorted(rows)):
            yield sheet, i, [rows[row].get(c, {"text": "", "number": None, "day": None}) for c in range(1, width + 1)], None


def _lines(name: str, content: bytes | None) -> Iterator[tuple]:
    extension = os.path.splitext(name or "")[1].lower()
    if extension not in (*TEXT_EXTENSIONS, WORKBOOK_EXTENSION):
        yield None, None, None, "unsupported file type"
    elif not content:
        yield None, None, None, "empty file"
    elif extension == WORKBOOK_EXTENSION:
        try:
            yield from list(_workbook_sheets(bytes(content)))
        except (zipfile.BadZipFile, ET.ParseError, KeyError, EOFError, ValueError, IndexError) as error:
            yield None, None, None, f"unreadable workbook: {type(error).__name__}"
    else:
        yield from _text_sheet(bytes(content), extension)


def landed_lines(files: DataFrame) -> DataFrame:
    """One row per line of all ``files`` (``file_id``, ``file_name``, ``content``): ``sheet``,
    ``row_no`` (0 for the header), its ``cells`` in order and, where the line can't be used,
    the ``reason``. A file that can't be read has one row with a reason and no sheet.

    Text is trimmed and in NFC form; numbers and dates of workbooks are also kept as such.
    """

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["file_id", "sheet", "row_no", "cells", "reason"]
        frame = lambda rows: pd.DataFrame(rows, columns=names).astype({"row_no": "Int64"})
        for part in parts:
            rows = []
            for file_id, name, content in zip(part["file_id"], part["file_name"], part["content"]):
                for line in _lines(name, content):
                    rows.append((file_id, *line))
                    if len(rows) == BATCH:
                        yield frame(rows)
                        rows = []
            yield frame(rows)

    return files.select("file_id", "file_name", "content").mapInPandas(read, LINE)
