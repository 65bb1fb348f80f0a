"""Header repair and normalisation into unique snake-case names, and business-term
lookups on names (roles, synonyms)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwise.functions.text import U, nfc, strip_ws


def base_name(raw: Column, col_no: Column) -> Column:
    """Snake-case name of one header cell before de-duplication.

    Null, blank or 'Unnamed: ...' headers become 'column_<col_no-1>'. Otherwise the
    NFC text is trimmed and lower-cased, runs of white space or '-' become '_', any
    character other than a Unicode letter, digit or '_' becomes '_', runs of '_'
    collapse and outer '_' go; an empty result becomes 'col_<col_no-1>'.
    """
    h = nfc(raw)
    pos = (col_no - 1).cast("string")
    s = F.lower(strip_ws(h))
    s = F.regexp_replace(s, U + r"[\s\-]+", "_")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_]", "_")
    s = F.regexp_replace(s, "_+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    unnamed = h.isNull() | (strip_ws(h) == "") | h.startswith("Unnamed:")
    return (
        F.when(unnamed, F.concat(F.lit("column_"), pos))
        .when(s == "", F.concat(F.lit("col_"), pos))
        .otherwise(s)
    )


def unique_names(headers: DataFrame, sheet_keys: list[str], col_no: str = "col_no", name: str = "name") -> DataFrame:
    """Give each name that a smaller ``col_no`` of its sheet has taken the first free suffix
    of '_1', '_2', ..., so that names are unique even where a header ends like a suffix."""
    rest = [c for c in headers.columns if c not in sheet_keys]
    sheets = headers.groupBy(*sheet_keys).agg(F.array_sort(F.collect_list(F.struct(F.col(col_no).alias("_at"), *rest))).alias("_cols"))

    def free(used: Column, own: Column) -> Column:
        others = F.transform(F.sequence(F.lit(1), F.size(used) + 1), lambda i: F.concat(own, F.lit("_"), i.cast("string")))
        return F.when(~F.array_contains(used, own), own).otherwise(F.get(F.filter(others, lambda x: ~F.array_contains(used, x)), F.lit(0)))

    names = F.aggregate("_cols", F.array().cast("array<string>"), lambda used, c: F.array_append(used, free(used, c[name])))
    out = sheets.withColumn("_names", names).select(*sheet_keys, F.explode(F.arrays_zip("_cols", "_names")).alias("_x"))
    return out.select(*[F.col(c) if c in sheet_keys else F.col("_x._names").alias(c) if c == name else F.col(f"_x._cols.{c}").alias(c) for c in headers.columns])


# Role keywords, in rule order, with the semantic types each rule accepts (None = any).
ROLE_RULES = [
    ("date", ["date", "time", "ngày", "tháng", "năm", "thời gian", "created", "updated"], None),
    ("metric_revenue", ["revenue", "sales", "amount", "total", "income", "doanh thu", "doanh số", "bán", "tiền", "thu nhập", "giá trị", "thanh toán", "gross"], ["numeric", "currency"]),
    ("metric_cost", ["cost", "expense", "chi phí", "giá vốn", "cogs", "spend", "mua", "nhập", "purchase"], ["numeric", "currency"]),
    ("metric_quantity", ["quantity", "qty", "count", "volume", "units", "số lượng", "sl", "khối lượng", "pieces", "items"], ["numeric"]),
    ("dimension_product", ["product", "item", "sku", "brand", "category", "sản phẩm", "mặt hàng", "hàng hóa", "mã", "tên hàng", "name", "dịch vụ"], ["categorical", "text"]),
    ("dimension_region", ["region", "area", "city", "location", "store", "branch", "vùng", "khu vực", "tỉnh", "thành phố", "chi nhánh", "cửa hàng", "địa điểm"], ["categorical", "text"]),
    ("dimension_customer", ["customer", "client", "khách", "buyer", "người mua", "user", "account"], ["categorical", "text"]),
    ("metric_profit", ["profit", "margin", "lợi nhuận", "lãi", "lời", "net"], ["numeric", "currency", "percentage"]),
]

# Fallback role by semantic type when no keyword rule applies.
TYPE_ROLES = {"numeric": "metric", "categorical": "dimension", "datetime": "date"}


def role_of(words: Column, semantic_type: Column) -> Column:
    """Business role from header words (``'_'`` read as space) and the column's semantic type."""
    out = None
    for role, keywords, types in ROLE_RULES:
        hit = F.lit(False)
        for kw in keywords:
            hit = hit | words.contains(kw)
        if types is not None:
            hit = hit & semantic_type.isin(types)
        out = F.when(hit, F.lit(role)) if out is None else out.when(hit, F.lit(role))
    for t, r in TYPE_ROLES.items():
        out = out.when(semantic_type == t, F.lit(r))
    return out.otherwise(F.lit("other"))


# Synonym groups: canonical business term -> the names that mean it.
SYNONYMS = {
    "revenue": ["doanh thu", "doanh số", "tiền bán", "tiền về", "thu nhập", "sales", "income", "revenue", "doanh thu bán hàng"],
    "profit": ["lợi nhuận", "lãi", "lời", "profit", "margin", "net income", "lợi nhuận ròng"],
    "cost": ["chi phí", "phí", "cost", "expense", "spending", "giá vốn", "cogs", "chi tiêu"],
    "quantity": ["số lượng", "sl", "quantity", "count", "volume", "pieces", "units", "items", "số cái"],
    "product": ["sản phẩm", "mặt hàng", "hàng hóa", "product", "item", "sku", "tên hàng", "hàng"],
    "region": ["vùng", "khu vực", "tỉnh", "thành phố", "chi nhánh", "cửa hàng", "region", "city", "store", "branch", "location"],
    "customer": ["khách hàng", "khách", "customer", "client", "buyer", "người mua"],
    "month": ["tháng", "month"],
    "year": ["năm", "year"],
}


def canonical_term(words: Column) -> Column:
    """Canonical business term whose synonym list holds the whole (NFC, lower-case) name."""
    out = None
    for term, names in SYNONYMS.items():
        hit = words.isin(names)
        out = F.when(hit, F.lit(term)) if out is None else out.when(hit, F.lit(term))
    return out
