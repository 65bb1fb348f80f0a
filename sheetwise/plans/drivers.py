"""What changed profit between two periods: regions, categories, products and their combinations."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.operators.ordering import global_order
from sheetwise.operators.stats import scalar_row
from sheetwise.plans.cleaning import CLEAN_SALES_TABLE_SQL, clean_sales_table

# Part of a combination -> the column of the sales lines that it comes from, in naming order.
PARTS = {"region": "khu_vuc", "category": "danh_muc", "product": "san_pham"}
LEVELS = [level for size in (1, 2, 3) for level in combinations(PARTS, size)]

Range = tuple[dt.date, dt.date]
YEAR_2024, YEAR_2025 = (dt.date(2024, 1, 1), dt.date(2024, 12, 31)), (dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def profit_changes(sales: DataFrame, prior: Range, current: Range) -> DataFrame:
    """Profit of both date ranges (ends included) and its change, for every combination of parts.

    The lines are summed per full combination first, so that the levels are built from those
    sums and not from lines. Each level is ranked by the size of the change.
    """
    profit = F.coalesce("doanh_thu", F.lit(0)) - F.coalesce("chi_phi", F.lit(0))
    within = lambda days: F.coalesce(F.sum(F.when(F.col("ngay").between(*days), profit)), F.lit(0))
    used = sales.where(F.col("ngay").between(*prior) | F.col("ngay").between(*current))
    sums = used.groupBy(*[F.col(column).alias(part) for part, column in PARTS.items()]).agg(
        within(prior).alias("prior_profit"), within(current).alias("current_profit")
    )
    change = F.col("current_profit") - F.col("prior_profit")
    total = scalar_row(sums, F.sum(change))[0]

    def combination(level):
        known = F.lit(True)
        for part in level:
            known = known & F.col(part).isNotNull()
        values = [(F.col(part) if part in level else F.lit(None).cast("string")).alias(part) for part in PARTS]
        return F.when(known, F.struct(F.lit("+".join(level)).alias("level"), *values))

    rows = sums.select(F.explode(F.array_compact(F.array(*map(combination, LEVELS)))).alias("_c"), "prior_profit", "current_profit")
    rows = rows.select("_c.*", "prior_profit", "current_profit").groupBy("level", *PARTS)
    rows = rows.agg(*[F.sum(c).alias(c) for c in ("prior_profit", "current_profit")]).withColumn("change", change)
    ordered = global_order(rows, [F.col("level"), F.abs("change").desc(), *map(F.col, PARTS)])
    before = ordered.groupBy("level").agg((F.min("_rank") - 1).alias("_before"))
    share = F.col("change") * 100.0 / F.lit(total) if total else F.lit(None).cast("double")
    return ordered.join(F.broadcast(before), "level").select(
        "level", (F.col("_rank") - F.col("_before")).alias("rank"), *PARTS, "prior_profit", "current_profit", "change", share.alias("share_pct")
    )


def profit_change_drivers(spark: SparkSession, table_dir: str, prior: Range = YEAR_2024, current: Range = YEAR_2025) -> DataFrame:
    """Regions, categories, products and their combinations by how much they changed profit from 2024 to 2025."""
    return profit_changes(clean_sales_table(spark, table_dir), prior, current)


PROFIT_CHANGE_DRIVERS_SQL = "with s as (" + CLEAN_SALES_TABLE_SQL + """),
p as (select khu_vuc as region, danh_muc as category, san_pham as product, year(ngay) as y, coalesce(doanh_thu, 0) - coalesce(chi_phi, 0) as v
      from s where ngay between date '2024-01-01' and date '2025-12-31'),
g as (select concat_ws('+', case when grouping(region) = 0 then 'region' end, case when grouping(category) = 0 then 'category' end,
                       case when grouping(product) = 0 then 'product' end) as level, region, category, product,
             coalesce(sum(v) filter (where y = 2024), 0)::bigint as prior_profit, coalesce(sum(v) filter (where y = 2025), 0)::bigint as current_profit
      from p group by cube (region, category, product)
      having (grouping(region) = 1 or region is not null) and (grouping(category) = 1 or category is not null)
         and (grouping(product) = 1 or product is not null)),
t as (select sum(case when y = 2025 then v else -v end) as total from p)
select level, row_number() over (partition by level order by abs(current_profit - prior_profit) desc, region, category, product) as rank,
       region, category, product, prior_profit, current_profit, current_profit - prior_profit as change,
       100.0 * (current_profit - prior_profit) / nullif(total, 0) as share_pct
from g, t where level != ''
"""
