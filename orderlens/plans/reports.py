"""The shop's SQL report catalogue, as DataFrame plans.

All joins are inner joins. Money is summed exactly in decimal and returned
as double; averages and shares round half away from zero at two places,
exactly from the cent amounts (``exact_ratio``). Distinct order counts are
computed by first reducing lines to one row per order (or per category and
order), which avoids distinct aggregation and shuffles one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import exact_ratio
from orderlens.operators import top_k
from orderlens.plans.cleaning import CLEAN_TABLES_SQL as _W
from orderlens.plans.shop import CANCELLED, DELIVERED, PENDING, RETURNED, Shop
from orderlens.plans.sqlparts import half_up as _hu

DEFAULT_YEARS = (2022, 2023)


def _money(c: str) -> F.Column:
    return F.col(c).cast("double")


def _all_line_revenue(shop: Shop) -> DataFrame:
    """One row: sum of every cleaned line's total (the share denominator);
    callers broadcast it."""
    return shop.items.agg(
        F.sum(F.col("total_price").cast("decimal(38,2)")).alias("_all_revenue"))


# -- products ----------------------------------------------------------------
def product_sales(shop: Shop) -> DataFrame:
    """Delivered lines summed per product_id (before any product join)."""
    lines = shop.order_lines(shop.delivered_orders.select("order_id"))
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("total_units_sold"),
        F.sum(F.col("total_price").cast("decimal(38,2)")).alias("_revenue"))


def top_products(shop: Shop, k: int = 10) -> DataFrame:
    """The k products with the most delivered revenue, ties by product_id."""
    sales = product_sales(shop).join(
        shop.products.select("product_id", "product_name", "category", "brand"),
        "product_id")
    return top_k(sales, "_revenue", "product_id", k).select(
        "product_id", "product_name", "category", "brand", "total_units_sold",
        _money("_revenue").alias("total_revenue"))


# -- months ------------------------------------------------------------------
def _delivered_order_totals(shop: Shop) -> DataFrame:
    return shop.order_totals(shop.delivered_orders, keep=("order_date",))


def monthly_revenue_trend(shop: Shop, years=DEFAULT_YEARS) -> DataFrame:
    """Per month of the chosen years: delivered orders with lines, revenue
    and the mean line value; year and month as text."""
    orders = shop.delivered_orders.where(F.col("order_year").isin(list(years)))
    per_order = shop.order_totals(orders, keep=("order_date",))
    d = F.col("order_date")
    monthly = per_order.groupBy(
        F.date_format(d, "yyyy").alias("year"), F.date_format(d, "MM").alias("month"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    ).agg(F.count(F.lit(1)).alias("total_orders"),
          F.sum("revenue").alias("_rev"), F.sum("n_lines").alias("_lines"))
    return monthly.select(
        "year", "month", "year_month", "total_orders",
        _money("_rev").alias("monthly_revenue"),
        exact_ratio("_rev", "_lines", 2, "half_up").alias("avg_item_value"),
    ).orderBy("year_month")


def _monthly_order_value(shop: Shop, years=None) -> DataFrame:
    orders = shop.delivered_orders
    if years is not None:
        orders = orders.where(F.col("order_year").isin([int(y) for y in years]))
    per_order = shop.order_totals(orders, keep=("order_date",))
    return per_order.groupBy(
        F.date_format("order_date", "yyyy-MM").alias("year_month")
    ).agg(F.count(F.lit(1)).alias("total_orders"), F.sum("revenue").alias("_rev"))


def monthly_order_value(shop: Shop, years=None) -> DataFrame:
    """Per month (all years, or only ``years``): delivered orders with lines,
    revenue, and revenue per order."""
    return _monthly_order_value(shop, years).select(
        "year_month", "total_orders", _money("_rev").alias("total_revenue"),
        exact_ratio("_rev", "total_orders", 2, "half_up").alias("avg_order_value"),
    ).orderBy("year_month")


def monthly_order_value_in_years(shop: Shop, years=DEFAULT_YEARS) -> DataFrame:
    """The months of ``years`` from ``monthly_order_value``; the year filter
    applies to the orders before any join or aggregation."""
    return (monthly_order_value(shop, years)
            .select("year_month", "total_orders", "avg_order_value"))


# -- categories --------------------------------------------------------------
def _category_order_lines(shop: Shop, orders: DataFrame) -> DataFrame:
    """Lines of ``orders`` that match a product, with the product category."""
    lines = shop.order_lines(orders)
    return lines.join(shop.products.select("product_id", "category"), "product_id")


def _category_revenue(shop: Shop) -> DataFrame:
    lines = _category_order_lines(shop, shop.delivered_orders.select("order_id"))
    per_order = lines.groupBy("category", "order_id").agg(
        F.sum("quantity").alias("_units"),
        F.sum(F.col("total_price").cast("decimal(38,2)")).alias("_rev"),
        F.count(F.lit(1)).alias("_lines"))
    per_cat = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_units").alias("total_units_sold"),
        F.sum("_rev").alias("_rev"), F.sum("_lines").alias("_lines"))
    return per_cat.crossJoin(F.broadcast(_all_line_revenue(shop))).select(
        "category", "total_orders", "total_units_sold",
        _money("_rev").alias("total_revenue"),
        exact_ratio("_rev", "_lines", 2, "half_up").alias("avg_item_revenue"),
        exact_ratio(F.col("_rev") * 100, "_all_revenue", 2, "half_up")
        .alias("revenue_share_pct"),
        F.col("_rev").alias("_sort"))


def category_revenue(shop: Shop) -> DataFrame:
    """Per category: delivered orders, units, revenue, mean line value and
    the share of all line revenue (any status, so shares add below 100)."""
    return _category_revenue(shop).orderBy(
        F.desc_nulls_last("_sort"), F.asc_nulls_last("category")).drop("_sort")


def category_revenue_brief(shop: Shop) -> DataFrame:
    return _category_revenue(shop).orderBy(
        F.desc_nulls_last("_sort"), F.asc_nulls_last("category")).select(
        "category", "total_orders", F.col("total_units_sold").alias("units_sold"),
        "total_revenue", F.col("revenue_share_pct").alias("share_pct"))


def category_item_value(shop: Shop) -> DataFrame:
    return _category_revenue(shop).orderBy(
        F.desc_nulls_last("_sort"), F.asc_nulls_last("category")).select(
        "category", "total_orders", "total_revenue",
        F.col("avg_item_revenue").alias("avg_item_value"))


def category_gross_share(shop: Shop) -> DataFrame:
    """Per category, revenue of lines of any status (order need not exist)
    and its share of all cleaned line revenue."""
    lines = shop.items.join(shop.products.select("product_id", "category"), "product_id")
    per_cat = lines.groupBy("category").agg(
        F.sum(F.col("total_price").cast("decimal(38,2)")).alias("_rev"))
    return per_cat.crossJoin(F.broadcast(_all_line_revenue(shop))).select(
        "category", _money("_rev").alias("total_revenue"),
        exact_ratio(F.col("_rev") * 100, "_all_revenue", 2, "half_up").alias("share_pct"),
        F.col("_rev").alias("_sort"),
    ).orderBy(F.desc_nulls_last("_sort"), F.asc_nulls_last("category")).drop("_sort")


def return_rate_lines_per_order(shop: Shop) -> DataFrame:
    """Returned lines per hundred distinct orders, per category (can pass 100)."""
    lines = _category_order_lines(shop, shop.orders.select("order_id", "status"))
    per_order = lines.groupBy("category", "order_id").agg(
        F.count_if(F.col("status") == RETURNED).alias("_ret"))
    per_cat = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_ret").alias("returned_orders"))
    return per_cat.select(
        "category", "total_orders", "returned_orders",
        exact_ratio(F.col("returned_orders") * 100, "total_orders", 2, "half_up")
        .alias("return_rate_pct"),
    ).orderBy(F.desc_nulls_last("return_rate_pct"), F.asc_nulls_last("category"))


def return_rate_by_lines(shop: Shop) -> DataFrame:
    """Share of lines whose order was returned, per category."""
    lines = _category_order_lines(shop, shop.orders.select("order_id", "status"))
    per_cat = lines.groupBy("category").agg(
        F.count_if(F.col("status") == RETURNED).alias("_ret"),
        F.count(F.lit(1)).alias("_n"))
    return per_cat.select(
        "category",
        exact_ratio(F.col("_ret") * 100, "_n", 2, "half_up").alias("return_rate_pct"),
    ).orderBy(F.desc_nulls_last("return_rate_pct"), F.asc_nulls_last("category"))


# -- customers ---------------------------------------------------------------
def customer_spend(shop: Shop) -> DataFrame:
    """Per buyer: delivered orders with lines, spend and line count."""
    per_order = shop.order_totals(shop.delivered_orders, keep=("customer_id",))
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").alias("_spend"), F.sum("n_lines").alias("_lines"))


def _top_customers(shop: Shop, k: int) -> DataFrame:
    spend = customer_spend(shop).join(
        shop.customers.select("customer_id", "name", "city", "state", "customer_segment"),
        "customer_id")
    return top_k(spend, "_spend", "customer_id", k)


def top_customers(shop: Shop, k: int = 10) -> DataFrame:
    """The k customers with the most delivered spend, ties by customer_id."""
    return _top_customers(shop, k).select(
        "customer_id", "name", "city", "state", "customer_segment", "total_orders",
        _money("_spend").alias("total_spend"),
        exact_ratio("_spend", "_lines", 2, "half_up").alias("avg_order_item_value"))


def top_customers_brief(shop: Shop, k: int = 10) -> DataFrame:
    return _top_customers(shop, k).select(
        "customer_id", "name", "customer_segment", "city",
        F.col("total_orders").alias("orders"), _money("_spend").alias("total_spend"))


def top_customers_compact(shop: Shop, k: int = 10) -> DataFrame:
    return _top_customers(shop, k).select(
        "customer_id", "name", "customer_segment",
        _money("_spend").alias("total_spend"), "total_orders")


def customers_by_segment(shop: Shop) -> DataFrame:
    """Customers per segment (null is a segment) and their share."""
    counts = shop.customers.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"))
    return counts.withColumn("_all", F.sum("customer_count").over(Window.partitionBy())).select(
        "customer_segment", "customer_count",
        exact_ratio(F.col("customer_count") * 100, "_all", 2, "half_up")
        .alias("pct_of_total"),
    ).orderBy(F.desc("customer_count"), F.asc_nulls_last("customer_segment"))


# -- payments ----------------------------------------------------------------
def payment_method_breakdown(shop: Shop) -> DataFrame:
    """Orders per payment method (null is a method), share of all orders,
    and counts per exact status."""
    st = F.col("status")
    per = shop.orders.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(st == DELIVERED).alias("delivered"),
        F.count_if(st == RETURNED).alias("returned"),
        F.count_if(st == CANCELLED).alias("cancelled"),
        F.count_if(st == PENDING).alias("pending"))
    # The total of a few groups, not a second pass over the orders.
    return per.withColumn("_all", F.sum("total_orders").over(Window.partitionBy())).select(
        "payment_method", "total_orders",
        exact_ratio(F.col("total_orders") * 100, "_all", 2, "half_up").alias("pct_of_orders"),
        "delivered", "returned", "cancelled", "pending",
    ).orderBy(F.desc("total_orders"), F.asc_nulls_last("payment_method"))


def payment_method_brief(shop: Shop) -> DataFrame:
    return payment_method_breakdown(shop).select(
        "payment_method", "total_orders", "delivered", "returned", "cancelled",
        F.col("pct_of_orders").alias("pct"))


# -- reference SQL (DuckDB) --------------------------------------------------

_DELIVERED_LINES = """
  items_clean i JOIN orders_clean o ON i.order_id = o.order_id AND o.status = 'Delivered'"""

TOP_PRODUCTS_SQL = _W + f"""
SELECT p.product_id, p.product_name, p.category, p.brand,
       sum(i.quantity) AS total_units_sold, CAST(sum(i.total_price) AS DOUBLE) AS total_revenue
FROM {_DELIVERED_LINES} JOIN products_clean p ON i.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.category, p.brand
ORDER BY sum(i.total_price) DESC, p.product_id LIMIT 10"""

MONTHLY_REVENUE_TREND_SQL = _W + f"""
SELECT strftime(o.order_date, '%Y') AS year, strftime(o.order_date, '%m') AS month,
       strftime(o.order_date, '%Y-%m') AS year_month, count(DISTINCT o.order_id) AS total_orders,
       CAST(sum(i.total_price) AS DOUBLE) AS monthly_revenue,
       {_hu('sum(i.total_price)', 'count(*)')} AS avg_item_value
FROM {_DELIVERED_LINES} WHERE o.order_year IN (2022, 2023)
GROUP BY 1, 2, 3 ORDER BY 3"""

_CATEGORY_REVENUE_CTE = f"""
, cat AS (
  SELECT p.category, count(DISTINCT o.order_id) AS total_orders,
         sum(i.quantity) AS total_units_sold, sum(i.total_price) AS rev, count(*) AS n_lines
  FROM {_DELIVERED_LINES} JOIN products_clean p ON i.product_id = p.product_id
  GROUP BY p.category)
, cat_out AS (
  SELECT category, total_orders, total_units_sold, CAST(rev AS DOUBLE) AS total_revenue,
         {_hu('rev', 'n_lines')} AS avg_item_revenue,
         {_hu('rev * 100', '(SELECT sum(total_price) FROM items_clean)')} AS revenue_share_pct,
         rev
  FROM cat)
"""

CATEGORY_REVENUE_SQL = _W + _CATEGORY_REVENUE_CTE + """
SELECT category, total_orders, total_units_sold, total_revenue, avg_item_revenue,
       revenue_share_pct FROM cat_out ORDER BY rev DESC"""

CATEGORY_REVENUE_BRIEF_SQL = _W + _CATEGORY_REVENUE_CTE + """
SELECT category, total_orders, total_units_sold AS units_sold, total_revenue,
       revenue_share_pct AS share_pct FROM cat_out ORDER BY rev DESC"""

CATEGORY_ITEM_VALUE_SQL = _W + _CATEGORY_REVENUE_CTE + """
SELECT category, total_orders, total_revenue, avg_item_revenue AS avg_item_value
FROM cat_out ORDER BY rev DESC"""

CUSTOMERS_BY_SEGMENT_SQL = _W + f"""
SELECT customer_segment, count(*) AS customer_count,
       {_hu('count(*) * 100', '(SELECT count(*) FROM customers_clean)')} AS pct_of_total
FROM customers_clean GROUP BY customer_segment ORDER BY customer_count DESC"""

_TOP_CUSTOMERS_CTE = f"""
, spend AS (
  SELECT c.customer_id, c.name, c.city, c.state, c.customer_segment,
         count(DISTINCT o.order_id) AS total_orders, sum(i.total_price) AS spend,
         count(*) AS n_lines
  FROM customers_clean c JOIN orders_clean o ON o.customer_id = c.customer_id
       AND o.status = 'Delivered' JOIN items_clean i ON i.order_id = o.order_id
  GROUP BY c.customer_id, c.name, c.city, c.state, c.customer_segment
  ORDER BY spend DESC, c.customer_id LIMIT 10)
"""

TOP_CUSTOMERS_SQL = _W + _TOP_CUSTOMERS_CTE + f"""
SELECT customer_id, name, city, state, customer_segment, total_orders,
       CAST(spend AS DOUBLE) AS total_spend, {_hu('spend', 'n_lines')} AS avg_order_item_value
FROM spend ORDER BY spend DESC, customer_id"""

TOP_CUSTOMERS_BRIEF_SQL = _W + _TOP_CUSTOMERS_CTE + """
SELECT customer_id, name, customer_segment, city, total_orders AS orders,
       CAST(spend AS DOUBLE) AS total_spend FROM spend ORDER BY spend DESC, customer_id"""

TOP_CUSTOMERS_COMPACT_SQL = _W + _TOP_CUSTOMERS_CTE + """
SELECT customer_id, name, customer_segment, CAST(spend AS DOUBLE) AS total_spend,
       total_orders FROM spend ORDER BY spend DESC, customer_id"""

_PAYMENT_CTE = f"""
, pay AS (
  SELECT payment_method, count(*) AS total_orders,
         {_hu('count(*) * 100', '(SELECT count(*) FROM orders_clean)')} AS pct_of_orders,
         count(*) FILTER (WHERE status = 'Delivered') AS delivered,
         count(*) FILTER (WHERE status = 'Returned') AS returned,
         count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
         count(*) FILTER (WHERE status = 'Pending') AS pending
  FROM orders_clean GROUP BY payment_method)
"""

PAYMENT_METHOD_BREAKDOWN_SQL = _W + _PAYMENT_CTE + """
SELECT * FROM pay ORDER BY total_orders DESC"""

PAYMENT_METHOD_BRIEF_SQL = _W + _PAYMENT_CTE + """
SELECT payment_method, total_orders, delivered, returned, cancelled, pct_of_orders AS pct
FROM pay ORDER BY total_orders DESC"""

RETURN_RATE_LINES_PER_ORDER_SQL = _W + f"""
SELECT p.category, count(DISTINCT o.order_id) AS total_orders,
       count(*) FILTER (WHERE o.status = 'Returned') AS returned_orders,
       {_hu("count(*) FILTER (WHERE o.status = 'Returned') * 100", 'count(DISTINCT o.order_id)')}
         AS return_rate_pct
FROM items_clean i JOIN orders_clean o ON i.order_id = o.order_id
     JOIN products_clean p ON i.product_id = p.product_id
GROUP BY p.category ORDER BY return_rate_pct DESC"""

_MONTHLY_ORDER_VALUE_CTE = f"""
, mov AS (
  SELECT strftime(o.order_date, '%Y-%m') AS year_month, count(DISTINCT o.order_id) AS total_orders,
         CAST(sum(i.total_price) AS DOUBLE) AS total_revenue,
         {_hu('sum(i.total_price)', 'count(DISTINCT o.order_id)')} AS avg_order_value
  FROM {_DELIVERED_LINES} GROUP BY 1)
"""

MONTHLY_ORDER_VALUE_SQL = _W + _MONTHLY_ORDER_VALUE_CTE + """
SELECT * FROM mov ORDER BY year_month"""

MONTHLY_ORDER_VALUE_IN_YEARS_SQL = _W + _MONTHLY_ORDER_VALUE_CTE + """
SELECT year_month, total_orders, avg_order_value FROM mov
WHERE substr(year_month, 1, 4) IN ('2022', '2023') ORDER BY year_month"""

CATEGORY_GROSS_SHARE_SQL = _W + f"""
SELECT p.category, CAST(sum(i.total_price) AS DOUBLE) AS total_revenue,
       {_hu('sum(i.total_price) * 100', '(SELECT sum(total_price) FROM items_clean)')} AS share_pct
FROM items_clean i JOIN products_clean p ON i.product_id = p.product_id
GROUP BY p.category ORDER BY sum(i.total_price) DESC"""

RETURN_RATE_BY_LINES_SQL = _W + f"""
SELECT p.category,
       {_hu("count(*) FILTER (WHERE o.status = 'Returned') * 100", 'count(*)')} AS return_rate_pct
FROM items_clean i JOIN orders_clean o ON i.order_id = o.order_id
     JOIN products_clean p ON i.product_id = p.product_id
GROUP BY p.category ORDER BY return_rate_pct DESC"""
