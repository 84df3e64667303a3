"""Exploratory chart datasets: each chart of the analysis as the table it draws."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import round_half_even, week_ending_sunday
from orderlens.operators import (
    describe_columns,
    fill_calendar,
    share_of_total,
    top_k,
    trailing_mean,
)
from orderlens.plans.cleaning import CLEAN_TABLES_SQL as _W
from orderlens.plans.shop import RETURNED, Shop
from orderlens.plans.sqlparts import float_round as _fr

DEFAULT_YEARS = (2022, 2023)


def _delivered_product_revenue(shop: Shop) -> DataFrame:
    """Delivered revenue per product_id, reduced before the product join."""
    lines = shop.order_lines(shop.delivered_orders.select("order_id"))
    return lines.groupBy("product_id").agg(
        F.sum(F.col("total_price").cast("decimal(38,2)")).alias("_rev"))


def top_product_names(shop: Shop, k: int = 10) -> DataFrame:
    """The k product names with the most delivered revenue; namesakes merge."""
    named = (_delivered_product_revenue(shop)
             .join(shop.products.select("product_id", "product_name"), "product_id")
             .where(F.col("product_name").isNotNull())
             .groupBy("product_name").agg(F.sum("_rev").alias("_rev")))
    return top_k(named, "_rev", "product_name", k).select(
        "product_name", F.col("_rev").cast("double").alias("revenue"))


def revenue_year_over_year(shop: Shop, years=DEFAULT_YEARS) -> DataFrame:
    orders = shop.delivered_orders.where(F.col("order_year").isin(list(years)))
    per_order = shop.order_totals(orders, keep=("order_year", "order_month"))
    return per_order.groupBy("order_year", "order_month").agg(
        F.sum("revenue").cast("double").alias("revenue")).orderBy("order_year", "order_month")


def revenue_by_category(shop: Shop) -> DataFrame:
    per_cat = (_delivered_product_revenue(shop)
               .join(shop.products.select("product_id", "category"), "product_id")
               .where(F.col("category").isNotNull())
               .groupBy("category").agg(F.sum("_rev").alias("_rev")))
    return per_cat.orderBy(F.desc("_rev"), "category").select(
        "category", F.col("_rev").cast("double").alias("revenue"))


def payment_method_share(shop: Shop) -> DataFrame:
    counts = (shop.orders.where(F.col("payment_method").isNotNull())
              .groupBy("payment_method").agg(F.count(F.lit(1)).alias("order_count")))
    return (share_of_total(counts, "order_count", "pct")
            .withColumn("pct", round_half_even("pct", 1))
            .orderBy(F.desc("order_count"), "payment_method"))


def customer_segment_share(shop: Shop) -> DataFrame:
    counts = (shop.customers.where(F.col("customer_segment").isNotNull())
              .groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customer_count")))
    from pyspark.sql import Window
    total = F.sum("customer_count").over(Window.partitionBy())
    return (share_of_total(counts, "customer_count", "pct")
            .withColumn("pct", round_half_even("pct", 1))
            .withColumn("total_customers", total.cast("long"))
            .orderBy(F.desc("customer_count"), "customer_segment"))


def weekly_order_trend(shop: Shop, n: int = 4) -> DataFrame:
    """Orders of every status per Monday-Sunday week (labelled by its
    Sunday), empty weeks as zero, with an n-week trailing mean."""
    weekly = (shop.orders.groupBy(week_ending_sunday("order_date").alias("week_end"))
              .agg(F.count(F.lit(1)).alias("order_count")))
    filled = fill_calendar(weekly, "week_end", 7, {"order_count": F.lit(0).cast("long")})
    return trailing_mean(filled, "week_end", "order_count", n).orderBy("week_end")


def return_rate_by_orders(shop: Shop) -> DataFrame:
    """Distinct returned orders per hundred distinct orders, per category.
    Lines whose order is missing from the cleaned orders still count."""
    lines = (shop.items.select("order_id", "product_id")
             .join(shop.products.select("product_id", "category"), "product_id")
             .where(F.col("category").isNotNull()))
    lines = shop.by_order(lines).join(shop.by_order(shop.orders.select("order_id", "status")), "order_id", "left")
    per_order = lines.groupBy("category", "order_id").agg(
        F.max(F.col("status") == RETURNED).alias("_ret"))
    per_cat = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("_ret")).alias("returned_orders"))
    return per_cat.select(
        "category", "total_orders", "returned_orders",
        (F.col("returned_orders") / F.col("total_orders") * 100.0).alias("return_rate_pct"),
    ).orderBy("return_rate_pct", "category")


def summary_statistics(shop: Shop) -> DataFrame:
    return describe_columns(shop.customers, "tenure_days", "tenure_days").unionByName(
        describe_columns(shop.products, "profit_margin", "profit_margin"))


# -- reference SQL (DuckDB) --------------------------------------------------

_FACT_CTE = """
, fact AS (
  SELECT i.*, o.customer_id, o.order_date, o.status, o.payment_method, o.order_year,
         o.order_month, o.order_quarter, o.order_weekday, o.order_week_number,
         o.shipping_state, p.product_name, p.category, p.sub_category, p.brand,
         p.profit_margin, c.customer_segment, c.gender, c.state, c.tenure_days
  FROM items_clean i LEFT JOIN orders_clean o ON i.order_id = o.order_id
  LEFT JOIN products_clean p ON i.product_id = p.product_id
  LEFT JOIN customers_clean c ON o.customer_id = c.customer_id)
"""
FACT_TABLES_SQL = _W + _FACT_CTE

SALES_FACT_SQL = FACT_TABLES_SQL + "SELECT * FROM fact"

TOP_PRODUCT_NAMES_SQL = FACT_TABLES_SQL + """
SELECT product_name, CAST(sum(total_price) AS DOUBLE) AS revenue FROM fact
WHERE status = 'Delivered' AND product_name IS NOT NULL
GROUP BY product_name ORDER BY sum(total_price) DESC, product_name LIMIT 10"""

REVENUE_YEAR_OVER_YEAR_SQL = FACT_TABLES_SQL + """
SELECT order_year, order_month, CAST(sum(total_price) AS DOUBLE) AS revenue FROM fact
WHERE status = 'Delivered' AND order_year IN (2022, 2023) GROUP BY 1, 2"""

REVENUE_BY_CATEGORY_SQL = FACT_TABLES_SQL + """
SELECT category, CAST(sum(total_price) AS DOUBLE) AS revenue FROM fact
WHERE status = 'Delivered' AND category IS NOT NULL GROUP BY 1"""

PAYMENT_METHOD_SHARE_SQL = _W + f"""
SELECT payment_method, count(*) AS order_count,
       {_fr('count(*) / sum(count(*)) OVER () * 100', 1)} AS pct
FROM orders_clean WHERE payment_method IS NOT NULL GROUP BY 1"""

CUSTOMER_SEGMENT_SHARE_SQL = _W + f"""
SELECT customer_segment, count(*) AS customer_count,
       {_fr('count(*) / sum(count(*)) OVER () * 100', 1)} AS pct,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_customers
FROM customers_clean WHERE customer_segment IS NOT NULL GROUP BY 1"""

WEEKLY_ORDER_TREND_SQL = _W + """
, wk AS (
  SELECT CAST(order_date + (7 - isodow(order_date)) * INTERVAL 1 DAY AS DATE) AS week_end,
         count(*) AS n FROM orders_clean GROUP BY 1)
, spine AS (
  SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE)
         AS week_end FROM wk HAVING count(*) > 0)
SELECT s.week_end, coalesce(n, 0) AS order_count,
       avg(coalesce(n, 0)) OVER (ORDER BY s.week_end ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
         AS rolling_mean
FROM spine s LEFT JOIN wk USING (week_end) ORDER BY 1"""

RETURN_RATE_BY_ORDERS_SQL = FACT_TABLES_SQL + """
SELECT category, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (WHERE status = 'Returned') AS returned_orders,
       count(DISTINCT order_id) FILTER (WHERE status = 'Returned')
         / count(DISTINCT order_id) * 100 AS return_rate_pct
FROM fact WHERE category IS NOT NULL GROUP BY 1"""

SUMMARY_STATISTICS_SQL = _W + """
SELECT 'tenure_days' AS feature, count(tenure_days) AS count, avg(tenure_days) AS mean,
       stddev_samp(tenure_days) AS std, CAST(min(tenure_days) AS DOUBLE) AS min,
       quantile_cont(tenure_days, 0.25) AS q25, quantile_cont(tenure_days, 0.5) AS median,
       quantile_cont(tenure_days, 0.75) AS q75, CAST(max(tenure_days) AS DOUBLE) AS max
FROM customers_clean
UNION ALL
SELECT 'profit_margin', count(profit_margin), avg(profit_margin), stddev_samp(profit_margin),
       min(profit_margin), quantile_cont(profit_margin, 0.25),
       quantile_cont(profit_margin, 0.5), quantile_cont(profit_margin, 0.75), max(profit_margin)
FROM products_clean"""
