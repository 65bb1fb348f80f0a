"""Text helpers that stay inside Spark expressions (NFC normalisation is the one
Python helper, since Spark has no Unicode normalisation function)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Java regexes are ASCII-only for \s, \w and \b unless UNICODE_CHARACTER_CLASS is on.
U = "(?U)"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (like Python ``str.strip()``)."""
    return F.regexp_replace(_col(c), U + r"^\s+|\s+$", "")


def ws_tokens(c: Column | str) -> Column:
    """Array of white-space separated tokens with empty tokens removed (``str.split()``)."""
    return F.filter(F.split(_col(c), U + r"\s+"), lambda t: t != F.lit(""))


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (null stays null)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_marks(text: str) -> str:
    """``text`` without accents; đ becomes d."""
    bare = "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))
    return bare.replace("đ", "d").replace("Đ", "D")


@F.pandas_udf(StringType())
def plain_letters(s: pd.Series) -> pd.Series:
    """Each value without accents (null stays null)."""
    return s.map(lambda v: strip_marks(v) if isinstance(v, str) else v)
