"""Narrative facts and sentences: regional sentences in Vietnamese or English and
rule-based recommendations per analysis, written as Spark expressions so they run
for every group of a table at once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetwise.functions.formatting import display_number

# Advice per finding (Vietnamese, English); {n} stands for the number behind it.
RECOMMENDATIONS = {
    "ranking": (
        "So sánh lượng hàng còn lại của nhóm bán tốt nhất với nhóm bán kém nhất trước lần đặt hàng kế tiếp.",
        "Before the next order, compare what is left in stock of the best and the weakest sellers.",
    ),
    "trend_down": (
        "Tháng cuối thấp hơn tháng đầu {n}%. Xem sản phẩm và khu vực nào giảm mạnh nhất.",
        "The last month is {n}% below the first. See which products and regions fell most.",
    ),
    "trend_up": (
        "Tháng cuối cao hơn tháng đầu {n}%. Kiểm tra xem lượng hàng và nhân lực có theo kịp không.",
        "The last month is {n}% above the first. Check that stock and staff keep up.",
    ),
    "anomaly": (
        "{n} dòng có giá trị lệch xa phần còn lại. Đối chiếu với chứng từ gốc trước khi dùng số tổng.",
        "{n} lines lie far from the rest. Compare them with their receipts before relying on the totals.",
    ),
    "profitability": (
        "Biên lợi nhuận chỉ còn {n}%. Tìm các dòng bán dưới giá vốn trước, rồi mới xem lại giá bán.",
        "The margin is down to {n}%. Look for lines sold below cost first, then review prices.",
    ),
    "forecast": (
        "Mới có {n} tháng dữ liệu. Cần ít nhất một năm để thấy được mùa vụ trong dự báo.",
        "There are {n} months of data so far. A forecast needs a year of them to show seasons.",
    ),
}


def recommendation(key: str, lang: str = "vi", n: Column | None = None) -> Column:
    vi, en = RECOMMENDATIONS[key]
    text = vi if lang == "vi" else en
    if "{n}" in text:
        a, b = text.split("{n}")
        return F.concat(F.lit(a), n.cast("string"), F.lit(b))
    return F.lit(text)


def region_sentence(region: Column, revenue: Column, rank: Column, total: Column, margin: Column, lang: str) -> Column:
    """One sentence stating a region's revenue, its rank among all regions and its margin."""
    rev = display_number(revenue.cast("double"))
    m = F.coalesce(F.format_string("%.2f%%", margin), F.lit("không xác định" if lang == "vi" else "undefined"))
    if lang == "vi":
        return F.concat(
            F.lit("Khu vực "), region, F.lit(" đạt doanh thu "), rev, F.lit(" VND, xếp hạng "), rank.cast("string"),
            F.lit("/"), total.cast("string"), F.lit(", biên lợi nhuận "), m, F.lit("."),
        )
    return F.concat(
        F.lit("Region "), region, F.lit(" earned revenue of "), rev, F.lit(" VND, ranked "), rank.cast("string"),
        F.lit(" of "), total.cast("string"), F.lit(", with a margin of "), m, F.lit("."),
    )
