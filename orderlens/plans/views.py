"""Dashboard sheets and tiles, each as the query it runs over a mart.

The marts are small (one row per category, month, product or customer), so
these are light aggregations; ``sliced_monthly_revenue`` and ``sliced_product_page``
are the exceptions and filter orders and lines before grouping.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import exact_ratio
from orderlens.operators import keep_top_groups, share_of_total, top_k
from orderlens.plans.marts import (
    CATEGORY_PERFORMANCE_SQL as _CP,
    CUSTOMER_SEGMENTS_SQL as _CS,
    MARTS_TABLES_SQL as _M,
    MONTHLY_REVENUE_SQL as _MR,
    PRODUCT_PERFORMANCE_SQL as _PP,
)
from orderlens.plans.rfm import SEGMENTS
from orderlens.plans.shop import DELIVERED, RETURNED, Shop
from orderlens.plans.sqlparts import half_even as _half_even


def view_category_revenue(category_perf: DataFrame) -> DataFrame:
    return (category_perf.groupBy("category")
            .agg(F.sum("total_revenue").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), "category"))


def view_monthly_trend(monthly: DataFrame, lo: int = 2022, hi: int = 2023) -> DataFrame:
    return (monthly.where(F.col("year").between(lo, hi))
            .groupBy("year", "month_name")
            .agg(F.min("month").alias("month_order"),
                 F.sum("total_revenue").alias("total_revenue"))
            .select("year", "month_name", "month_order", "total_revenue")
            .orderBy("year", "month_order"))


def view_payment_share(orders: DataFrame) -> DataFrame:
    counts = orders.groupBy("payment_method").agg(F.count(F.lit(1)).alias("order_count"))
    return share_of_total(counts, "order_count", "pct_of_total", scale_first=True).orderBy(
        F.desc("order_count"), "payment_method")


def view_price_revenue(product_perf: DataFrame) -> DataFrame:
    return (product_perf.groupBy("category", "product_name")
            .agg(F.sum("price").alias("price_sum"),
                 F.sum(F.col("total_revenue").cast("decimal(38,2)")).cast("double")
                 .alias("total_revenue"),
                 F.sum("total_units_sold").alias("total_units_sold"))
            .orderBy("category", "product_name"))


def view_rfm_scatter(segments: DataFrame) -> DataFrame:
    return (segments.where(F.col("rfm_segment").isin(list(SEGMENTS)))
            .groupBy("name", "rfm_segment")
            .agg(F.sum("recency_days").cast("long").alias("recency_days"),
                 F.sum(F.col("monetary").cast("decimal(38,2)")).cast("double").alias("monetary"),
                 F.sum("frequency").cast("long").alias("frequency")))


def view_rfm_share(segments: DataFrame) -> DataFrame:
    counts = (segments.where(F.col("rfm_segment").isNotNull())
              .groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("customer_count")))
    return share_of_total(counts, "customer_count", "pct_of_total", scale_first=True).orderBy(
        F.desc("customer_count"), "rfm_segment")


def view_return_rate(category_perf: DataFrame) -> DataFrame:
    return (category_perf.select("category", "return_rate_pct")
            .orderBy(F.desc_nulls_last("return_rate_pct"), "category"))


def view_top_products(product_perf: DataFrame, k: int = 10) -> DataFrame:
    named = (product_perf.where(F.col("product_name").isNotNull())
             .groupBy("product_name")
             .agg(F.sum(F.col("total_revenue").cast("decimal(38,2)")).alias("_rev")))
    return top_k(named, "_rev", "product_name", k).select(
        "product_name", F.col("_rev").cast("double").alias("total_revenue"))


def view_top_customers(segments: DataFrame, k: int = 10) -> DataFrame:
    """Rows of the k names with the most scored spend, by (name, segment)."""
    # Unscored rows carry a null monetary, so a name's total is its scored spend.
    spend = segments.withColumn("_m", F.col("monetary").cast("decimal(38,2)"))
    kept = keep_top_groups(spend, "name", "_m", k)
    return (kept.groupBy("name", "rfm_segment")
            .agg(F.sum(F.col("monetary").cast("decimal(38,2)")).cast("double").alias("monetary"),
                 F.sum("frequency").cast("long").alias("frequency"))
            .orderBy("name", "rfm_segment"))


def view_total_revenue(monthly: DataFrame) -> DataFrame:
    return monthly.agg(
        F.sum(F.col("total_revenue").cast("decimal(38,2)")).cast("double").alias("total_revenue"))


def customers_by_state(segments: DataFrame) -> DataFrame:
    return (segments.groupBy("state")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias("delivered_orders"))
            .orderBy(F.desc("customer_count"), "state"))


def units_by_category(product_perf: DataFrame) -> DataFrame:
    return (product_perf.groupBy("category")
            .agg(F.sum("total_units_sold").alias("total_units_sold"))
            .orderBy(F.desc_nulls_last("total_units_sold"), "category"))


def price_margin_points(product_perf: DataFrame) -> DataFrame:
    return product_perf.select("product_id", "category", "price", "profit_margin")


def customer_leaderboard(segments: DataFrame, k: int = 10) -> DataFrame:
    rows = segments.where(F.col("monetary").isNotNull())
    return top_k(rows, "monetary", "customer_id", k).select(
        "customer_id", "name", "monetary", "frequency")


SLICE_ATTRIBUTES = ("order_year", "order_quarter", "payment_method", "customer_segment",
                    "state", "category", "brand", "rfm_segment")


def _keep(df: DataFrame, filters: dict[str, Iterable | None], *attributes: str) -> DataFrame:
    """Rows whose attributes are among the values given for them; null is not."""
    for attr in attributes:
        if filters.get(attr) is not None:
            df = df.where(F.col(attr).isin(list(filters[attr])))
    return df


def _check(filters: dict, known: tuple[str, ...]) -> None:
    unknown = set(filters) - set(known)
    if unknown:
        raise ValueError(f"unknown filters: {sorted(unknown)}")


def _priced(products: DataFrame, price_range: tuple[float, float] | None) -> DataFrame:
    return products if price_range is None else products.where(F.col("price").between(*price_range))


def sliced_monthly_revenue(shop: Shop, price_range: tuple[float, float] | None = None,
                           **filters: Iterable | None) -> DataFrame:
    """Monthly delivered orders and revenue after the dashboard filters.

    ``filters`` maps an attribute of ``SLICE_ATTRIBUTES`` to the values to
    keep; ``price_range`` is an inclusive (lo, hi) on the product's price. An
    absent filter keeps every row; a given one drops rows where the
    attribute is null. Customers, their RFM scores and products are read only
    when one of their filters is given, and orders and lines are filtered
    before they meet.
    """
    _check(filters, SLICE_ATTRIBUTES)
    given = {name for name, values in filters.items() if values is not None}
    orders = _keep(shop.delivered_orders, filters, "order_year", "order_quarter", "payment_method")
    if given & {"customer_segment", "state"}:
        customers = _keep(shop.customers, filters, "customer_segment", "state")
        orders = orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    if "rfm_segment" in given:
        scored = _keep(shop.rfm_scores, filters, "rfm_segment")
        orders = orders.join(scored.select("customer_id"), "customer_id", "left_semi")
    lines = shop.items
    if price_range is not None or given & {"category", "brand"}:
        products = _keep(_priced(shop.products, price_range), filters, "category", "brand")
        lines = lines.join(products.select("product_id"), "product_id", "left_semi")
    month = ["order_year", "order_month"]
    per_order = lines.join(orders.select("order_id", *month), "order_id").groupBy("order_id", *month).agg(
        F.sum(F.col("total_price").cast("decimal(38,2)")).alias("_rev"))
    return (per_order.groupBy(*month)
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("_rev").cast("double").alias("total_revenue"))
            .orderBy(*month))


def sliced_customer_page(segments: DataFrame, **filters: Iterable | None) -> DataFrame:
    """Customers, delivered orders and spend per RFM segment, customer segment
    and state, of the customers that pass the page's filters on these three.
    Customers without scores count with no orders and no spend."""
    keys = ("rfm_segment", "customer_segment", "state")
    _check(filters, keys)
    return _keep(segments, filters, *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias("delivered_orders"),
        F.coalesce(F.sum(F.col("monetary").cast("decimal(38,2)")).cast("double"), F.lit(0.0))
        .alias("total_spend")).orderBy(*keys)


def sliced_product_page(shop: Shop, price_range: tuple[float, float] | None = None,
                        **filters: Iterable | None) -> DataFrame:
    """Products with lines, delivered units and revenue, and the percentage of
    orders that were returned, per category and brand, of the products that pass
    the page's filters.

    Lines become one row per order and (category, brand), so orders need no
    distinct count; products are counted from their distinct ids alone.
    """
    keys = ("category", "brand")
    _check(filters, keys)
    products = _keep(_priced(shop.products, price_range), filters, *keys).select("product_id", *keys)
    sold = (shop.items.select("product_id").distinct().join(products, "product_id")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("product_count")))
    per_order = shop.items.join(products, "product_id").groupBy("order_id", *keys).agg(
        F.sum("quantity").alias("_units"), F.sum(F.col("total_price").cast("decimal(38,2)")).alias("_rev"))
    delivered = F.col("status") == DELIVERED
    totals = (per_order.join(shop.orders.select("order_id", "status"), "order_id", "left").groupBy(*keys).agg(
        F.sum(F.when(delivered, F.col("_units"))).alias("_units"),
        F.sum(F.when(delivered, F.col("_rev"))).alias("_rev"),
        F.count_if(F.col("status") == RETURNED).alias("_returned"), F.count(F.lit(1)).alias("_orders"))
        .withColumnsRenamed({"category": "_category", "brand": "_brand"}))
    same = F.col("category").eqNullSafe(F.col("_category")) & F.col("brand").eqNullSafe(F.col("_brand"))
    return sold.join(totals, same).select(
        *keys, "product_count",
        F.coalesce(F.col("_units").cast("double"), F.lit(0.0)).alias("units_sold"),
        F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)).alias("total_revenue"),
        exact_ratio(F.col("_returned") * 100, "_orders", 2, "half_even").alias("return_rate_pct")).orderBy(*keys)


# -- reference SQL (DuckDB) --------------------------------------------------

def _over(mart_sql: str, name: str, body: str) -> str:
    """Wrap a mart's reference query as a CTE named ``name`` and query it."""
    head, _, tail = mart_sql.rpartition("\nSELECT ")
    return f"{head}\n, {name} AS (SELECT {tail})\n{body}"


VIEW_CATEGORY_REVENUE_SQL = _over(_CP, "cp", """
SELECT category, sum(total_revenue) AS total_revenue FROM cp GROUP BY 1""")
VIEW_MONTHLY_TREND_SQL = _over(_MR.replace(" ORDER BY 1, 2", ""), "mr", """
SELECT year, month_name, min(month) AS month_order, sum(total_revenue) AS total_revenue
FROM mr WHERE year BETWEEN 2022 AND 2023 GROUP BY 1, 2""")
VIEW_PAYMENT_SHARE_SQL = _M + """
SELECT payment_method, count(*) AS order_count,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct_of_total
FROM orders_clean GROUP BY 1"""
VIEW_PRICE_REVENUE_SQL = _over(_PP, "pp", """
SELECT category, product_name, sum(price) AS price_sum,
       CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue,
       sum(total_units_sold) AS total_units_sold FROM pp GROUP BY 1, 2""")
VIEW_RFM_SCATTER_SQL = _over(_CS, "cs", """
SELECT name, rfm_segment, CAST(sum(recency_days) AS BIGINT) AS recency_days,
       CAST(sum(CAST(monetary AS DECIMAL(38,2))) AS DOUBLE) AS monetary,
       CAST(sum(frequency) AS BIGINT) AS frequency
FROM cs WHERE rfm_segment IN ('Champions', 'Loyal Customers', 'At Risk', 'Lost', 'Others')
GROUP BY 1, 2""")
VIEW_RFM_SHARE_SQL = _over(_CS, "cs", """
SELECT rfm_segment, count(*) AS customer_count,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct_of_total
FROM cs WHERE rfm_segment IS NOT NULL GROUP BY 1""")
VIEW_RETURN_RATE_SQL = _over(_CP, "cp", "SELECT category, return_rate_pct FROM cp")
VIEW_TOP_PRODUCTS_SQL = _over(_PP, "pp", """
SELECT product_name, CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue
FROM pp WHERE product_name IS NOT NULL GROUP BY 1
ORDER BY sum(CAST(total_revenue AS DECIMAL(38,2))) DESC, product_name LIMIT 10""")
VIEW_TOP_CUSTOMERS_SQL = _over(_CS, "cs", """
, top_names AS (
  SELECT name FROM cs WHERE name IS NOT NULL AND rfm_segment IS NOT NULL GROUP BY name
  ORDER BY sum(CAST(monetary AS DECIMAL(38,2))) DESC, name LIMIT 10)
SELECT name, rfm_segment, CAST(sum(CAST(monetary AS DECIMAL(38,2))) AS DOUBLE) AS monetary,
       CAST(sum(frequency) AS BIGINT) AS frequency
FROM cs WHERE name IN (SELECT name FROM top_names) GROUP BY 1, 2""")
VIEW_TOTAL_REVENUE_SQL = _over(_MR.replace(" ORDER BY 1, 2", ""), "mr", """
SELECT CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue FROM mr""")
CUSTOMERS_BY_STATE_SQL = _over(_CS, "cs", """
SELECT state, count(*) AS customer_count,
       CAST(coalesce(sum(frequency), 0) AS BIGINT) AS delivered_orders FROM cs GROUP BY 1""")
UNITS_BY_CATEGORY_SQL = _over(_PP, "pp", """
SELECT category, sum(total_units_sold) AS total_units_sold FROM pp GROUP BY 1""")
PRICE_MARGIN_POINTS_SQL = _over(_PP, "pp", """
SELECT product_id, category, price, profit_margin FROM pp""")
CUSTOMER_LEADERBOARD_SQL = _over(_CS, "cs", """
SELECT customer_id, name, monetary, frequency FROM cs WHERE monetary IS NOT NULL
ORDER BY monetary DESC, customer_id LIMIT 10""")
SLICED_MONTHLY_REVENUE_SQL = _M + """
SELECT o.order_year, o.order_month, count(DISTINCT o.order_id) AS order_count,
       CAST(sum(i.total_price) AS DOUBLE) AS total_revenue
FROM items_clean i JOIN orders_clean o ON i.order_id = o.order_id AND o.status = 'Delivered'
GROUP BY 1, 2"""
SLICED_CUSTOMER_PAGE_SQL = _over(_CS, "cs", """
SELECT rfm_segment, customer_segment, state, count(*) AS customer_count,
       CAST(coalesce(sum(frequency), 0) AS BIGINT) AS delivered_orders,
       CAST(coalesce(sum(CAST(monetary AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_spend
FROM cs GROUP BY 1, 2, 3""")
SLICED_PRODUCT_PAGE_SQL = _M + f"""
SELECT p.category, p.brand, count(DISTINCT i.product_id) AS product_count,
       CAST(coalesce(sum(i.quantity) FILTER (WHERE o.status = 'Delivered'), 0) AS DOUBLE) AS units_sold,
       CAST(coalesce(sum(i.total_price) FILTER (WHERE o.status = 'Delivered'), 0) AS DOUBLE)
         AS total_revenue,
       {_half_even("count(DISTINCT i.order_id) FILTER (WHERE o.status = 'Returned') * 100",
                   "count(DISTINCT i.order_id)")} AS return_rate_pct
FROM items_clean i JOIN products_clean p ON i.product_id = p.product_id
     LEFT JOIN orders_clean o ON i.order_id = o.order_id
GROUP BY 1, 2"""
