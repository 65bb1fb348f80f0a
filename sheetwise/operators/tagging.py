"""Tagging of business questions: analysis, metric, period, chart, top-n, dimensions, sort
order, confidence and language, over a table of questions.

Each field has a vocabulary of phrases for its values. The longest phrase in a question
decides, so "profit margin" beats "profit". Phrases are looked up with their accents; those
of several words are also found without, as people type them. A single toneless syllable
can mean too many things to decide anything.
"""

from __future__ import annotations

import functools
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from sheetwise.functions.text import ws_tokens

ANALYSES = {
    "ranking": ["bán chạy", "nhiều nhất", "cao nhất", "lớn nhất", "tốt nhất", "hàng đầu", "xếp hạng", "top", "best", "highest", "largest", "rank", "leading"],
    "ranking_low": ["thấp nhất", "ít nhất", "nhỏ nhất", "bán chậm", "tệ nhất", "lowest", "smallest", "worst", "fewest", "slowest"],
    "trend": ["xu hướng", "biến động", "tăng hay giảm", "qua các tháng", "thay đổi ra sao", "trend", "over time", "growing", "declining", "month by month", "what happened to"],
    "comparison": ["so sánh", "so với", "khác nhau", "chênh lệch", "compare", "comparison", "versus", "difference between"],
    "distribution": ["phân bố", "phân phối", "tỷ trọng", "cơ cấu", "distribution", "histogram", "breakdown", "spread of"],
    "anomaly": ["bất thường", "khác thường", "đáng ngờ", "sai lệch", "unusual", "anomalies", "anomaly", "outliers", "outlier", "suspicious"],
    "profitability": ["lợi nhuận", "lãi lỗ", "lãi", "lỗ", "tỷ suất lợi nhuận", "tỷ lệ lợi nhuận", "biên lợi nhuận", "profit", "profitable", "profit margin", "loss making"],
    "segmentation": ["phân nhóm", "phân khúc", "chia nhóm", "nhóm khách hàng", "cluster", "clusters", "segment", "segments", "group customers"],
    "forecast": ["dự báo", "dự đoán", "dự kiến", "sắp tới", "tháng tới", "forecast", "predict", "projection", "next month", "next quarter", "next year"],
    "summary": ["tổng quan", "tóm tắt", "khái quát", "overview", "summary", "summarize"],
}

METRICS = {
    "revenue": ["doanh thu", "doanh số", "tiền bán hàng", "revenue", "sales", "turnover", "order value"],
    "profit": ["lợi nhuận", "tiền lãi", "lãi", "profit", "earnings"],
    "cost": ["chi phí", "giá vốn", "tiền chi", "cost", "costs", "expenses", "spent on"],
    "quantity": ["số lượng", "bao nhiêu cái", "sản lượng", "quantity", "units", "units sold", "pieces"],
    "margin_pct": ["tỷ lệ lợi nhuận", "tỷ suất lợi nhuận", "biên lợi nhuận", "phần trăm lãi", "profit margin", "profit ratio", "margin"],
}

PERIODS = {
    "last_month": ["tháng này", "tháng trước", "tháng vừa qua", "this month", "last month", "past month"],
    "last_3_months": ["quý này", "quý trước", "3 tháng", "ba tháng", "this quarter", "last quarter", "3 months", "three months"],
    "last_6_months": ["nửa năm", "6 tháng", "sáu tháng", "half a year", "6 months", "six months"],
    "last_year": ["năm ngoái", "năm trước", "một năm qua", "12 tháng", "last year", "past year", "12 months"],
    "ytd": ["năm nay", "từ đầu năm", "this year", "year to date", "since january"],
}

CHARTS = {
    "bar": ["biểu đồ cột", "bar chart", "column chart"],
    "line": ["biểu đồ đường", "line chart", "line graph"],
    "pie": ["biểu đồ tròn", "pie chart", "donut chart"],
    "scatter": ["biểu đồ phân tán", "scatter plot", "scatter chart"],
    "heatmap": ["bản đồ nhiệt", "heatmap", "heat map"],
}

# What a result can be split by; a question names it after or before one of these words.
DIMENSIONS = {
    "product": (["sản phẩm", "mặt hàng"], ["product", "item", "products", "items"]),
    "region": (["khu vực", "vùng miền", "chi nhánh", "cửa hàng", "tỉnh thành"], ["region", "area", "store", "branch", "city"]),
    "customer": (["khách hàng", "người mua"], ["customer", "client", "buyer"]),
    "time": (["tháng", "tuần", "ngày", "quý"], ["month", "week", "day", "quarter"]),
    "category": (["danh mục", "loại", "loại hàng", "ngành hàng"], ["category", "product type"]),
    "employee": (["nhân viên", "người bán"], ["employee", "salesperson"]),
}
BEFORE_VI, AFTER_VI, BEFORE_EN = ("theo", "theo từng", "giữa các", "mỗi"), ("nào",), ("by", "per", "for each", "which", "across")

DEFAULT_TOP = 10

# Vietnamese letters that do not occur in English text (precomposed forms).
VI_LETTERS = "àáảãạâầấẩẫậăằắẳẵặèéẻẽẹêềếểễệìíỉĩịòóỏõọôồốổỗộơờớởỡợùúủũụưừứửữựỳýỷỹỵđ"

# Toneless Vietnamese words that mark a question as Vietnamese.
VI_TONELESS_WORDS = [
    "pham", "nao", "chay", "nhieu", "khong", "co", "khach", "hang", "thang", "nam", "tuan", "gi", "la", "cua",
    "cho", "voi", "tren", "duoi", "rat", "qua", "lam", "bi", "duoc", "se", "dang", "da", "chua", "moi", "cu",
    "hon", "nhat", "nua", "roi", "nhe", "nha", "di", "ra", "vao", "len", "xuong", "toi", "minh", "ban", "anh",
    "chi", "em", "ong", "ba", "chu", "bac", "may",
]


def language(text: Column) -> Column:
    """'vi' when the lower-cased text holds a Vietnamese letter, or shares at least 2
    toneless Vietnamese words (1 when it has at most 3 distinct tokens); else 'en'."""
    t = F.lower(text)
    toks = F.array_distinct(ws_tokens(t))
    overlap = F.size(F.array_intersect(toks, F.array(*[F.lit(w) for w in VI_TONELESS_WORDS])))
    has_letter = t.rlike("[" + VI_LETTERS + "]")
    vi = has_letter | (overlap >= 2) | ((F.size(toks) <= 3) & (overlap >= 1))
    return F.when(F.coalesce(vi, F.lit(False)), F.lit("vi")).otherwise(F.lit("en"))


def _toneless(phrase: str) -> str:
    bare = unicodedata.normalize("NFD", phrase).replace("đ", "d")
    return "".join(c for c in bare if not unicodedata.combining(c))


def _phrases(dimension: str) -> list[str]:
    vi, en = DIMENSIONS[dimension]
    return [f"{w} {n}" for n in vi for w in BEFORE_VI] + [f"{n} {w}" for n in vi for w in AFTER_VI] + [f"{w} {n}" for n in en for w in BEFORE_EN]


@functools.cache
def _lookup() -> tuple[dict, dict, int]:
    """What each phrase says, by the phrase and by its toneless form (of several words only),
    as (field, length, number of the value, value); and the words of the longest phrase."""
    fields = [ANALYSES, METRICS, PERIODS, CHARTS, {d: _phrases(d) for d in DIMENSIONS}]
    exact, toneless = {}, {}
    for field, vocabulary in enumerate(fields):
        for i, (value, phrases) in enumerate(vocabulary.items()):
            for phrase in phrases:
                meaning = (field, len(phrase), -i, value)
                exact.setdefault(phrase, []).append(meaning)
                if " " in phrase:
                    toneless.setdefault(_toneless(phrase), []).append(meaning)
    return exact, toneless, max(p.count(" ") + 1 for p in exact)


_NO_WORD = re.compile(r"[^\w%\u0300-\u036f]+")
_TOP = re.compile(r" (?:top|first|đầu) (\d{1,6}) ")
_BARE = str.maketrans(VI_LETTERS, _toneless(VI_LETTERS))
READ = StructType(
    [StructField(n, StringType()) for n in ("text", "analysis", "metric", "period", "chart")]
    + [StructField("dimensions", ArrayType(StringType())), StructField("top", IntegerType())]
)


def _read(text: str | None) -> tuple:
    """The question in lower case and NFC form, and the value of each field that its longest
    phrase there stands for; of equally long ones the first value."""
    exact, toneless, most = _lookup()
    text = unicodedata.normalize("NFC", text or "").strip().lower()
    line = _NO_WORD.sub(" ", f" {text} ")
    found = [[] for _ in range(5)]
    for words, phrases in ((line.split(), exact), (line.translate(_BARE).split(), toneless)):
        for i in range(len(words)):
            for n in range(i + 1, min(i + most, len(words)) + 1):
                for field, *rest in phrases.get(" ".join(words[i:n]), ()):
                    found[field].append(rest)
    top = _TOP.search(line)
    dimensions = {value for *_, value in found[4]}
    best = [max(f)[-1] if f else None for f in found[:4]]
    return (text, *best, [d for d in DIMENSIONS if d in dimensions], int(top[1]) if top else None)


@F.pandas_udf(READ)
def _read_all(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_read(t) for t in texts], columns=READ.names).astype({"top": "Int32"})


def tag(text: Column) -> Column:
    """Struct of what a question asks for. ``confidence`` is the share of analysis, metric,
    period and dimension that the question states and that are not defaults. Questions
    for the lowest values are rankings in ascending order. A null question has all defaults."""
    read = _read_all(text)
    analysis, stated = read["analysis"], [read[f].isNotNull() for f in ("analysis", "metric", "period")] + [F.size(read["dimensions"]) > 0]
    low = F.coalesce(analysis == "ranking_low", F.lit(False))
    return F.struct(
        F.when(low, "ranking").otherwise(F.coalesce(analysis, F.lit("summary"))).alias("analysis_type"),
        F.coalesce(read["metric"], F.lit("auto")).alias("metric"),
        # A forecast's "next three months" are its horizon, not the data to use.
        F.when(analysis == "forecast", "all_time").otherwise(F.coalesce(read["period"], F.lit("all_time"))).alias("time_filter"),
        F.coalesce(read["chart"], F.lit("auto")).alias("chart_preference"),
        F.when(read["top"] > 0, read["top"]).otherwise(F.lit(DEFAULT_TOP)).alias("top_n"),
        read["dimensions"].alias("dimensions"),
        F.when(low, F.lit("asc")).otherwise(F.lit("desc")).alias("sort_order"),
        language(read["text"]).alias("language"),
        (sum((s.cast("int") for s in stated[1:]), stated[0].cast("int")) / len(stated)).alias("confidence"),
    )
