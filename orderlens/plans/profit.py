"""What delivered sales earn after the cost of goods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.cleaning import CLEAN_TABLES_SQL as _W
from orderlens.plans.shop import Shop

LEVELS = ("category", "sub_category", "brand")
EXACT = "decimal(38,6)"


def gross_profit_rollup(shop: Shop) -> DataFrame:
    """Revenue, cost and profit per brand (level 3), with subtotals per sub category (2),
    category (1) and overall (0). Columns that a level doesn't use are null; ``level``
    tells a subtotal from a missing value.

    Lines are summed per product first, so the levels are built from one row per
    product. Profit rests on lines whose product has a cost price.
    """
    sold = shop.order_lines(shop.delivered_orders.select("order_id")).groupBy("product_id").agg(
        F.sum("total_price").cast(EXACT).alias("revenue"), F.sum(F.col("quantity").cast("decimal(20,6)")).alias("units"))
    costs = F.col("cost_price").isNotNull()
    rows = sold.join(shop.products.select("product_id", "cost_price", *LEVELS), "product_id", "left").select(
        *LEVELS, "revenue", F.when(costs, F.col("revenue")).alias("costed"),
        (F.col("units").cast("decimal(20,4)") * F.col("cost_price").cast("decimal(14,4)")).cast(EXACT).alias("cost"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(EXACT)
    sums = rows.rollup(*LEVELS).agg(F.grouping_id().alias("_unused"), total("revenue").alias("revenue"),
                                    total("costed").alias("costed"), total("cost").alias("cost"), F.count(F.lit(1)).alias("_n"))
    # Each unused column is one more bit: 0, 1, 3 or 7.
    level = F.lit(3) - F.bit_count("_unused")
    profit = F.col("costed") - F.col("cost")
    return sums.where(F.col("_n") > 0).select(
        level.cast("int").alias("level"), *LEVELS, F.col("revenue").cast("double").alias("revenue"),
        F.col("costed").cast("double").alias("costed_revenue"), F.col("cost").cast("double").alias("cost"),
        profit.cast("double").alias("profit"),
        F.when(F.col("costed") != 0, profit.cast("double") * 100 / F.col("costed").cast("double")).alias("margin_pct"))


# -- reference SQL (DuckDB) --------------------------------------------------

GROSS_PROFIT_ROLLUP_SQL = _W + """
, sold AS (
  SELECT p.category, p.sub_category, p.brand, i.total_price AS revenue,
         CASE WHEN p.cost_price IS NOT NULL THEN i.total_price END AS costed,
         i.quantity::DECIMAL(18,4) * p.cost_price::DECIMAL(14,4) AS cost
  FROM items_clean i JOIN orders_clean o ON o.order_id = i.order_id AND o.status = 'Delivered'
       LEFT JOIN products_clean p ON p.product_id = i.product_id)
, sums AS (
  SELECT 3 - bit_count(GROUPING(category, sub_category, brand)) AS level, category, sub_category, brand,
         sum(revenue) AS revenue, coalesce(sum(costed), 0) AS costed, coalesce(sum(cost), 0) AS cost
  FROM sold GROUP BY ROLLUP (category, sub_category, brand) HAVING count(*) > 0)
SELECT level::INTEGER AS level, category, sub_category, brand, revenue::DOUBLE AS revenue, costed::DOUBLE AS costed_revenue,
       cost::DOUBLE AS cost, (costed - cost)::DOUBLE AS profit,
       CASE WHEN costed <> 0 THEN (costed - cost)::DOUBLE * 100 / costed::DOUBLE END AS margin_pct
FROM sums"""
