"""Lists that other teams act on: campaign audiences and stock cover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.cleaning import AS_OF, CLEAN_TABLES_SQL as _W
from orderlens.plans.rfm import RFM_TABLES_SQL
from orderlens.plans.shop import Shop

AUDIENCES = ("At Risk", "Champions")


def _favourite(df: DataFrame, value: str, weight: F.Column, out: str) -> DataFrame:
    """Per customer, the non-null ``value`` of most ``weight``; ties go to the first
    text. Sums come before the choice, so a customer with many rows is no hot key."""
    known = df.where(F.col(value).isNotNull() & F.col("customer_id").isNotNull())
    sums = known.groupBy("customer_id", value).agg(weight.alias("_w"))
    return sums.groupBy("customer_id").agg(F.min(F.struct(-F.col("_w"), F.col(value).alias("v")))["v"].alias(out))


def campaign_audience(shop: Shop, scores: DataFrame) -> DataFrame:
    """Customers to win back or to reward, with contact data, the payment method they
    use most, and the category they spend most on."""
    chosen = scores.where(F.col("rfm_segment").isin(*AUDIENCES)).select("customer_id", "rfm_segment", "recency", "monetary")
    method = _favourite(shop.orders, "payment_method", F.count(F.lit(1)), "preferred_payment_method")
    lines = shop.order_lines(shop.delivered_orders.select("order_id", "customer_id"))
    spent = lines.groupBy("customer_id", "product_id").agg(F.sum("total_price").alias("spent"))
    category = _favourite(spent.join(shop.products.select("product_id", "category"), "product_id"), "category",
                          F.sum("spent"), "top_category")
    return (shop.customers.select("customer_id", "name", "email", "phone").join(chosen, "customer_id")
            .join(method, "customer_id", "left").join(category, "customer_id", "left")
            .select("customer_id", "name", "email", "phone", "rfm_segment", "recency", "monetary",
                    "preferred_payment_method", "top_category"))


def product_stock_cover(shop: Shop, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    """How many days each product's stock lasts at the rate of its delivered sales in
    the ``days`` days that end with ``as_of``."""
    age = F.datediff(F.lit(as_of), F.col("order_date"))
    lately = shop.delivered_orders.where((age >= 0) & (age < days)).select("order_id")
    sold = shop.order_lines(lately).groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    units = F.coalesce("sold", F.lit(0.0))
    return shop.products.select("product_id", "product_name", "category", "stock_quantity").join(sold, "product_id", "left").select(
        "product_id", "product_name", "category", "stock_quantity", units.alias("units_sold"),
        F.when(units != 0, F.col("stock_quantity") * F.lit(float(days)) / units).alias("days_of_cover"))


# -- reference SQL (DuckDB) --------------------------------------------------

CAMPAIGN_AUDIENCE_SQL = RFM_TABLES_SQL + """
, methods AS (
  SELECT customer_id, payment_method FROM orders_clean WHERE payment_method IS NOT NULL
  GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, payment_method) = 1)
, categories AS (
  SELECT o.customer_id, p.category
  FROM items_clean i JOIN orders_clean o ON o.order_id = i.order_id AND o.status = 'Delivered'
       JOIN products_clean p ON p.product_id = i.product_id
  WHERE p.category IS NOT NULL
  GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY o.customer_id ORDER BY sum(i.total_price) DESC, p.category) = 1)
SELECT c.customer_id, c.name, c.email, c.phone, r.rfm_segment, r.recency, r.monetary,
       m.payment_method AS preferred_payment_method, t.category AS top_category
FROM customers_clean c JOIN rfm r ON r.customer_id = c.customer_id AND r.rfm_segment IN ('At Risk', 'Champions')
     LEFT JOIN methods m ON m.customer_id = c.customer_id LEFT JOIN categories t ON t.customer_id = c.customer_id"""

PRODUCT_STOCK_COVER_SQL = _W + """
, sold AS (
  SELECT i.product_id, sum(i.quantity) AS units
  FROM items_clean i JOIN orders_clean o ON o.order_id = i.order_id AND o.status = 'Delivered'
  WHERE o.order_date BETWEEN DATE '2023-10-04' AND DATE '2024-01-01'
  GROUP BY i.product_id)
SELECT p.product_id, product_name, category, stock_quantity, coalesce(units, 0.0) AS units_sold,
       CASE WHEN units <> 0 THEN stock_quantity * 90.0 / units END AS days_of_cover
FROM products_clean p LEFT JOIN sold s ON s.product_id = p.product_id"""
