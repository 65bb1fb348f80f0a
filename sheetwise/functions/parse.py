"""Parsing of the text formats found in landed spreadsheet cells.

All parsers are native Spark expressions (regular expressions, ``try_cast``,
``try_to_date``), so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetwise.functions.text import U, _col, strip_ws

# Amount token of the money patterns: digits or commas, optional decimal part.
AMOUNT = r"([\d,]+(?:\.\d+)?)"

# The five money patterns, tried in this order; group 1 is the amount.
MONEY_PATTERNS = [
    r"(?iu)" + AMOUNT + r"\s*[₫đ]",
    r"(?iu)[₫đ]\s*" + AMOUNT,
    r"(?i)" + AMOUNT + r"\s*VND",
    r"\$\s*" + AMOUNT,
    AMOUNT + r"\s*€",
]

# Whole-text date forms: (regex, day group or None, month group, year group).
DATE_FORMS = [
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 1, 2, 3),
    (r"^(\d{1,2})-(\d{1,2})-(\d{4})$", 1, 2, 3),
    (r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$", 1, 2, 3),
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})$", 3, 2, 1),
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 3, 2, 1),
    (r"^tháng\s+(\d{1,2})\s+năm\s+(\d{4})$", None, 1, 2),
    (r"^ngày\s+(\d{1,2})\s+tháng\s+(\d{1,2})\s+năm\s+(\d{4})$", 1, 2, 3),
    (r"^t(\d{1,2})/(\d{4})$", None, 1, 2),
]

# Percentage cell forms.
PERCENT_FORMS = [r"^-?[\d,]+(?:\.\d+)?\s*%$", r"(?i)^\d+(?:\.\d+)?\s*percent$"]


def vn_number(c: Column | str) -> Column:
    """Vietnamese-style number text to double.

    Keeps digits, '.', ',' and '-'; drops each '.' followed by three digits (thousands
    dots); turns ',' into '.'; parses the rest or gives null. '8.500.000đ' -> 8500000,
    '12,5' -> 12.5, '1,234,567' -> null.
    """
    s = F.regexp_replace(_col(c), r"[^\d.,\-]", "")
    s = F.regexp_replace(s, r"\.(?=\d{3})", "")
    s = F.regexp_replace(s, ",", ".")
    return F.when(s.rlike(r"^-?(\d+\.?\d*|\.\d+)$"), s.try_cast("double"))


def currency_of(c: Column | str) -> Column:
    """Currency code of one text by its sign: '₫', 'đ' or 'VND' in any case first, then '$', then '€'."""
    x = _col(c)
    return (
        F.when(x.contains("₫") | x.contains("đ") | F.upper(x).contains("VND"), F.lit("VND"))
        .when(x.contains("$"), F.lit("USD"))
        .when(x.contains("€"), F.lit("EUR"))
    )


def money(c: Column | str) -> Column:
    """Struct(amount double, currency string) from the first money pattern found in the text."""
    x = _col(c)
    amount = None
    for pat in reversed(MONEY_PATTERNS):
        raw = F.regexp_extract(x, pat, 1)
        hit = x.rlike(pat)
        val = F.regexp_replace(raw, ",", "").try_cast("double")
        amount = F.when(hit, val) if amount is None else F.when(hit, val).otherwise(amount)
    found = F.lit(False)
    for pat in MONEY_PATTERNS:
        found = found | x.rlike(pat)
    cur = F.when(found, F.coalesce(currency_of(x), F.lit("VND")))
    return F.struct(amount.alias("amount"), cur.alias("currency"))


def vn_date(c: Column | str) -> Column:
    """Date from the day-first and Vietnamese whole-text forms; invalid dates give null."""
    x = F.lower(strip_ws(_col(c)))
    out = None
    for pat, dg, mg, yg in reversed(DATE_FORMS):
        p = U + pat
        day = F.lit("1") if dg is None else F.regexp_extract(x, p, dg)
        mon = F.regexp_extract(x, p, mg)
        year = F.regexp_extract(x, p, yg)
        txt = F.concat_ws("-", year, F.lpad(mon, 2, "0"), F.lpad(day, 2, "0"))
        val = F.try_to_date(txt, "yyyy-MM-dd")
        out = F.when(x.rlike(p), val) if out is None else F.when(x.rlike(p), val).otherwise(out)
    return out


def date_like(c: Column | str) -> Column:
    """True when the trimmed text has one of the date forms (valid or not)."""
    x = F.lower(strip_ws(_col(c)))
    hit = F.lit(False)
    for pat, *_ in DATE_FORMS:
        hit = hit | x.rlike(U + pat)
    return hit


def percent_match(c: Column | str) -> Column:
    x = _col(c)
    return x.rlike(PERCENT_FORMS[0]) | x.rlike(PERCENT_FORMS[1])


def percent_value(c: Column | str) -> Column:
    """Text with '%' and white space removed and ',' read as '.', parsed as a number."""
    s = F.regexp_replace(F.regexp_replace(_col(c), U + r"[%\s]", ""), ",", ".")
    return F.when(s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), s.try_cast("double"))


def money_like(c: Column | str) -> Column:
    """True when any money pattern occurs in the text."""
    x = _col(c)
    hit = F.lit(False)
    for pat in MONEY_PATTERNS:
        hit = hit | x.rlike(pat)
    return hit


def digits_number(c: Column | str) -> Column:
    """Number after deleting every character but digits, '.' and '-' (null if unparsable)."""
    s = F.regexp_replace(_col(c), r"[^\d.\-]", "")
    return F.when(s.rlike(r"^-?(\d+\.?\d*|\.\d+)$"), s.try_cast("double"))


def plain_number(c: Column | str) -> Column:
    """Number in a text of any of the usual forms: a '.' or ',' before one or two final digits is
    the decimal mark, all others separate thousands. '1.234.567 ₫' -> 1234567, '$12.50' -> 12.5."""
    s = F.regexp_replace(_col(c), r"[^\d.,\-]", "")
    whole = F.regexp_replace(F.regexp_replace(s, r"[.,]\d{1,2}$", ""), "[.,]", "")
    s = F.concat(whole, F.regexp_replace(F.regexp_extract(s, r"[.,]\d{1,2}$", 0), ",", "."))
    return F.when(s.rlike(r"^-?(\d+|\d*\.\d+)$"), s.try_cast("double"))
