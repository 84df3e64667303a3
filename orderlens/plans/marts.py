"""The six dashboard marts.

Money is summed exactly in decimal; averages and ratios round half to even
at two places after computing in floating point, as the dashboards show
them. Each mart reduces lines to one row per order (or per order and
category / product) before its final grouping, so distinct order counts
never need a distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_short_name, round_half_even
from orderlens.operators import fill_calendar, top_k
from orderlens.plans.rfm import RFM_TABLES_SQL as _R
from orderlens.plans.shop import CANCELLED, DELIVERED, RETURNED, Shop
from orderlens.plans.sqlparts import float_round as _fr

_DEC = "decimal(38,2)"
_EXACT = "decimal(38,8)"


def _dec_sum(c: str) -> F.Column:
    return F.sum(F.col(c).cast(_DEC))


def _delivered_summary(shop: Shop) -> DataFrame:
    """One row from one pass over the delivered lines: revenue, mean units per
    order with lines, and the category with the most revenue.

    Lines are reduced to one row per (order, product) in the order_id
    partitioning of the join; a window on that partitioning marks each
    order's first row, so orders are counted without a distinct aggregate.
    ``rollup`` then computes the per-category and grand totals in the same
    aggregation, and a final one-row aggregate picks them out.
    """
    from pyspark.sql import Window
    lines = shop.order_lines(shop.delivered_orders.select("order_id"))
    per_pair = lines.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("_u"), _dec_sum("total_price").alias("_r"))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("product_id")) == 1
    tagged = (per_pair.withColumn("_first", first)
              .join(shop.products.select("product_id", "category"), "product_id", "left"))
    rolled = tagged.rollup("category").agg(
        F.sum("_r").alias("_r"), F.sum("_u").alias("_u"),
        F.count_if("_first").alias("_orders"), F.grouping_id().alias("_g"))
    grand = F.col("_g") == 1
    is_cat = (F.col("_g") == 0) & F.col("category").isNotNull()
    summary = rolled.agg(
        F.coalesce(F.max(F.when(grand, F.col("_r"))), F.lit(0).cast(_DEC)).cast("double")
        .alias("_rev"),
        F.max(F.when(grand, F.col("_u") / F.col("_orders"))).alias("_units_per_order"),
        F.min_by(F.when(is_cat, F.col("category")),
                 F.when(is_cat, F.struct(-F.col("_r"), F.col("category")))).alias("_top_cat"))
    return summary


def kpi_summary(shop: Shop) -> DataFrame:
    """One row of headline figures."""
    # One pass over the orders gives every count and the payment ranking:
    # the (status, method) table is tiny.
    st = F.col("status")
    by_status_method = shop.orders.groupBy("status", "payment_method").agg(
        F.count(F.lit(1)).alias("_n"))
    order_counts = by_status_method.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum(F.when(st == DELIVERED, F.col("_n"))), F.lit(0)).cast("long")
        .alias("delivered_orders"),
        F.coalesce(F.sum(F.when(st == CANCELLED, F.col("_n"))), F.lit(0)).cast("long")
        .alias("cancelled_orders"),
        F.coalesce(F.sum(F.when(st == RETURNED, F.col("_n"))), F.lit(0)).cast("long")
        .alias("returned_orders"))
    pay = (by_status_method.where(F.col("payment_method").isNotNull())
           .groupBy("payment_method").agg(F.sum("_n").alias("_n")))
    revenue = _delivered_summary(shop)
    customers = shop.customers.agg(F.count(F.lit(1)).alias("total_customers"))
    top_pay = top_k(pay, "_n", "payment_method", 1).select(
        F.col("payment_method").alias("top_payment_method"))
    # Every side is a one-row aggregate.
    row = (order_counts.crossJoin(F.broadcast(revenue)).crossJoin(F.broadcast(customers))
           .join(F.broadcast(top_pay), F.lit(True), "left"))
    return row.select(
        round_half_even("_rev", 2).alias("total_revenue"),
        "total_orders", "delivered_orders", "cancelled_orders", "returned_orders",
        "total_customers",
        F.when(F.col("delivered_orders") > 0,
               round_half_even(F.col("_rev") / F.col("delivered_orders"), 2))
        .otherwise(F.lit(0.0)).alias("avg_order_value"),
        round_half_even("_units_per_order", 2).alias("avg_items_per_order"),
        F.coalesce(F.col("_top_cat"), F.lit("N/A")).alias("top_category"),
        "top_payment_method")


def monthly_revenue(shop: Shop) -> DataFrame:
    """Delivered orders with lines, revenue and order value per year and month."""
    per_order = shop.order_totals(shop.delivered_orders, keep=("order_date",))
    d = F.col("order_date")
    monthly = per_order.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.min(d).alias("_d"), F.count(F.lit(1)).alias("order_count"),
        F.sum("revenue").alias("_rev"))
    return monthly.select(
        "year", "month", month_short_name("_d").alias("month_name"), "order_count",
        F.col("_rev").cast("double").alias("total_revenue"),
        round_half_even(F.col("_rev").cast("double") / F.col("order_count"), 2)
        .alias("avg_order_value"),
    ).orderBy("year", "month")


def category_performance(shop: Shop) -> DataFrame:
    """Per category: orders, deliveries, returns and their rate, delivered
    revenue, mean line price and units of every status."""
    lines = (shop.items
             .join(shop.products.select("product_id", "category"), "product_id")
             .where(F.col("category").isNotNull()))
    lines = shop.by_order(lines).join(shop.by_order(shop.orders.select("order_id", "status")), "order_id", "left")
    # status depends on order_id alone, so grouping on it adds no groups and
    # keeps a hash aggregation (a string aggregate would force a sort).
    per_order = lines.groupBy("category", "order_id", "status").agg(
        F.sum("quantity").alias("_units"),
        F.sum(F.col("unit_price").cast(_EXACT)).alias("_price_sum"),
        F.count(F.lit(1)).alias("_lines"),
        _dec_sum("total_price").alias("_rev"))
    st = F.col("status")
    per_cat = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(st == DELIVERED).alias("_delivered"),
        F.count_if(st == RETURNED).alias("returned_orders"),
        F.sum(F.when(st == DELIVERED, F.col("_rev"))).alias("_drev"),
        F.sum("_price_sum").alias("_price_sum"), F.sum("_lines").alias("_lines"),
        F.sum("_units").alias("total_units_sold"))
    return per_cat.select(
        "category", "total_orders",
        F.when(F.col("_delivered") > 0, F.col("_delivered")).alias("delivered_orders"),
        "returned_orders",
        round_half_even(F.col("returned_orders") / F.col("total_orders") * 100.0, 2)
        .alias("return_rate_pct"),
        F.col("_drev").cast("double").alias("total_revenue"),
        round_half_even((F.col("_price_sum") / F.col("_lines")).cast("double"), 2)
        .alias("avg_price"),
        "total_units_sold",
        F.col("_drev").alias("_sort"),
    ).orderBy(F.desc_nulls_last("_sort"), "category").drop("_sort")


def customer_segments(customers: DataFrame, scores: DataFrame) -> DataFrame:
    """Every cleaned customer with its RFM segment and scores (null if unscored).

    One row per customer, so the result is left unsorted: a global sort of a
    customer-grain table costs a full range shuffle and dashboards sort on
    their own.
    """
    rfm = scores.select("customer_id", "rfm_segment", F.col("recency").alias("recency_days"),
                        "frequency", "monetary")
    return (customers.join(rfm, "customer_id", "left")
            .select("customer_id", "name", "city", "state", "customer_segment", "rfm_segment",
                    "recency_days", "frequency", "monetary", "tenure_days"))


def product_performance(shop: Shop) -> DataFrame:
    """Per product with a delivered line: catalogue attributes (null when the
    product is missing), units, revenue, orders and mean discount. Product
    grain, so left unsorted."""
    lines = shop.order_lines(shop.delivered_orders.select("order_id"))
    per_order = lines.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("_units"), _dec_sum("total_price").alias("_rev"),
        F.sum(F.col("discount_percent").cast(_EXACT)).alias("_disc"),
        F.count("discount_percent").alias("_ndisc"))
    per_product = per_order.groupBy("product_id").agg(
        F.sum("_units").alias("total_units_sold"), F.sum("_rev").alias("_rev"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_disc").alias("_disc"), F.sum("_ndisc").alias("_ndisc"))
    cat = shop.products.select("product_id", "product_name", "category", "brand", "price",
                               "profit_margin")
    return per_product.join(cat, "product_id", "left").select(
        "product_id", "product_name", "category", "brand", "price", "profit_margin",
        "total_units_sold", F.col("_rev").cast("double").alias("total_revenue"),
        "order_count",
        round_half_even(F.when(F.col("_ndisc") > 0, F.col("_disc") / F.col("_ndisc"))
                        .cast("double"), 2).alias("avg_discount_pct"))


def daily_orders(shop: Shop) -> DataFrame:
    """Delivered orders, revenue and order value for every day between the
    first and last delivered sale; days without sales are zero."""
    per_order = shop.order_totals(shop.delivered_orders, keep=("order_date",))
    daily = per_order.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("revenue").alias("_rev"))
    return daily_series(daily)


def daily_series(daily: DataFrame) -> DataFrame:
    """The daily orders mart from one row (order_date, order_count, _rev) per
    day with sales."""
    filled = fill_calendar(daily, "order_date", 1, {
        "order_count": F.lit(0).cast("long"), "_rev": F.lit(0).cast(_DEC)})
    return filled.select(
        F.date_format("order_date", "yyyy-MM-dd").alias("order_date"), "order_count",
        F.col("_rev").cast("double").alias("total_revenue"),
        F.when(F.col("order_count") > 0,
               round_half_even(F.col("_rev").cast("double") / F.col("order_count"), 2))
        .otherwise(F.lit(0.0)).alias("avg_order_value"),
    ).orderBy("order_date")


# -- reference SQL (DuckDB) --------------------------------------------------

_MART_CTE = """
, d_lines AS (
  SELECT i.*, o.order_date, o.customer_id FROM items_clean i
  JOIN orders_clean o ON i.order_id = o.order_id AND o.status = 'Delivered')
, per_order AS (
  SELECT order_id, order_date, sum(total_price) AS rev, sum(quantity) AS units
  FROM d_lines GROUP BY order_id, order_date)
"""
MARTS_TABLES_SQL = _R + _MART_CTE

KPI_SUMMARY_SQL = MARTS_TABLES_SQL + f"""
, k AS (
  SELECT CAST(coalesce((SELECT sum(rev) FROM per_order), 0) AS DOUBLE) AS rev,
         (SELECT count(*) FROM orders_clean) AS total_orders,
         (SELECT count(*) FROM orders_clean WHERE status = 'Delivered') AS delivered_orders,
         (SELECT count(*) FROM orders_clean WHERE status = 'Cancelled') AS cancelled_orders,
         (SELECT count(*) FROM orders_clean WHERE status = 'Returned') AS returned_orders,
         (SELECT count(*) FROM customers_clean) AS total_customers,
         (SELECT avg(units) FROM per_order) AS units,
         (SELECT p.category FROM d_lines l JOIN products_clean p ON l.product_id = p.product_id
          WHERE p.category IS NOT NULL GROUP BY p.category
          ORDER BY sum(l.total_price) DESC, p.category LIMIT 1) AS top_category,
         (SELECT payment_method FROM orders_clean WHERE payment_method IS NOT NULL
          GROUP BY payment_method ORDER BY count(*) DESC, payment_method LIMIT 1) AS top_pay)
SELECT {_fr('rev')} AS total_revenue, total_orders, delivered_orders, cancelled_orders,
       returned_orders, total_customers,
       CASE WHEN delivered_orders > 0 THEN {_fr('rev / delivered_orders')} ELSE 0.0 END
         AS avg_order_value,
       {_fr('units')} AS avg_items_per_order, coalesce(top_category, 'N/A') AS top_category,
       top_pay AS top_payment_method
FROM k"""

MONTHLY_REVENUE_SQL = MARTS_TABLES_SQL + f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       strftime(min(order_date), '%b') AS month_name, count(*) AS order_count,
       CAST(sum(rev) AS DOUBLE) AS total_revenue,
       {_fr('CAST(sum(rev) AS DOUBLE) / count(*)')} AS avg_order_value
FROM per_order GROUP BY 1, 2 ORDER BY 1, 2"""

CATEGORY_PERFORMANCE_SQL = MARTS_TABLES_SQL + f"""
, cl AS (
  SELECT p.category, i.order_id, o.status, i.quantity, i.unit_price, i.total_price
  FROM items_clean i JOIN products_clean p ON i.product_id = p.product_id
  LEFT JOIN orders_clean o ON i.order_id = o.order_id WHERE p.category IS NOT NULL)
SELECT category, count(DISTINCT order_id) AS total_orders,
       nullif(count(DISTINCT order_id) FILTER (WHERE status = 'Delivered'), 0) AS delivered_orders,
       count(DISTINCT order_id) FILTER (WHERE status = 'Returned') AS returned_orders,
       {_fr("count(DISTINCT order_id) FILTER (WHERE status = 'Returned') / count(DISTINCT order_id) * 100")}
         AS return_rate_pct,
       CAST(sum(total_price) FILTER (WHERE status = 'Delivered') AS DOUBLE) AS total_revenue,
       {_fr('avg(unit_price)')} AS avg_price, sum(quantity) AS total_units_sold
FROM cl GROUP BY category"""

CUSTOMER_SEGMENTS_SQL = MARTS_TABLES_SQL + """
SELECT c.customer_id, c.name, c.city, c.state, c.customer_segment, r.rfm_segment,
       r.recency AS recency_days, r.frequency, r.monetary, c.tenure_days
FROM customers_clean c LEFT JOIN rfm r ON r.customer_id = c.customer_id"""

PRODUCT_PERFORMANCE_SQL = MARTS_TABLES_SQL + f"""
SELECT l.product_id, p.product_name, p.category, p.brand, p.price, p.profit_margin,
       sum(l.quantity) AS total_units_sold, CAST(sum(l.total_price) AS DOUBLE) AS total_revenue,
       count(DISTINCT l.order_id) AS order_count, {_fr('avg(l.discount_percent)')} AS avg_discount_pct
FROM d_lines l LEFT JOIN products_clean p ON l.product_id = p.product_id
GROUP BY l.product_id, p.product_name, p.category, p.brand, p.price, p.profit_margin"""

DAILY_ORDERS_SQL = MARTS_TABLES_SQL + f"""
, daily AS (SELECT order_date, count(*) AS n, sum(rev) AS rev FROM per_order GROUP BY 1)
, days AS (
  SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE)
         AS order_date FROM daily HAVING count(*) > 0)
SELECT strftime(d.order_date, '%Y-%m-%d') AS order_date, coalesce(n, 0) AS order_count,
       CAST(coalesce(rev, 0) AS DOUBLE) AS total_revenue,
       CASE WHEN coalesce(n, 0) > 0 THEN {_fr('CAST(rev AS DOUBLE) / n')} ELSE 0.0 END
         AS avg_order_value
FROM days d LEFT JOIN daily USING (order_date) ORDER BY 1"""
