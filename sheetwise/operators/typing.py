"""Types for the text columns of an uploaded table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwise.functions.parse import date_like, vn_date, vn_number
from sheetwise.functions.text import strip_ws

# Share of a column's filled cells that must parse.
PARSED = 0.8


def _number(text: Column) -> Column:
    """Plain numbers as they are, others in the Vietnamese way; null where letters say
    that it is no amount."""
    plain = text.rlike(r"^[+-]?\d+(\.\d+)?$")
    amount = text.rlike(r"(?i)^[\s\d.,+\-₫đ$€]*\d[\s\d.,₫đ$€]*(vnd)?$")
    # 1,200,000 has commas between thousands, which no decimal comma can be.
    commas = text.rlike(r"\d(,\d{3}){2,}|\d,\d{3}\.\d")
    return F.when(plain & ~text.rlike(r"^[+-]?\d{1,3}\.\d{3}$"), text.try_cast("double")).when(amount & commas, vn_number(F.replace(text, F.lit(","), F.lit("")))).when(amount, vn_number(text))


def type_text_columns(df: DataFrame, share: float = PARSED, skip: Sequence[str] = ()) -> DataFrame:
    """Turn each text column into dates or else numbers if at least ``share`` of its filled
    cells are such; its other cells become null. One pass decides for all columns. Columns
    without filled cells and those in ``skip`` stay text."""
    names = [f.name for f in df.schema if f.dataType.simpleString() == "string" and f.name not in skip]
    if not names:
        return df
    cell = {c: strip_ws(F.col(f"`{c}`")) for c in names}
    counts = []
    for i, c in enumerate(names):
        filled = F.when(cell[c] != "", cell[c])
        dates = F.when(date_like(filled), vn_date(filled))
        counts += [F.count(filled).alias(f"n{i}"), F.count(dates).alias(f"d{i}"), F.count(_number(filled)).alias(f"x{i}")]
    found = df.agg(*counts).first()
    typed = {}
    for i, c in enumerate(names):
        least = max(found[f"n{i}"] * share, 1)
        if found[f"d{i}"] >= least:
            typed[c] = vn_date(cell[c])
        elif found[f"x{i}"] >= least:
            typed[c] = _number(cell[c])
    return df.withColumns(typed) if typed else df
