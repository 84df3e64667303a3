"""RFM (recency, frequency, monetary) scoring of customers.

Recency is scored by value quartiles: the 25th, 50th and 75th percentiles are
exact interpolated percentiles (the aggregate buffer holds one entry per
distinct day count, so it stays small at any scale). Frequency and spend are
scored by rank quartiles over an exact global rank with ties broken by
customer_id, computed without a single-task sort (``global_rank``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import exact_ratio, round_half_even
from orderlens.operators import global_rank, rank_quartile, share_of_total, value_quartile
from orderlens.plans.cleaning import AS_OF, CLEAN_TABLES_SQL as _W
from orderlens.plans.shop import Shop
from orderlens.plans.sqlparts import float_round as _fr
from orderlens.session import checkpoint_dir

SEGMENTS = ("Champions", "Loyal Customers", "At Risk", "Lost", "Others")
RFM_COLUMNS = ["customer_id", "last_order_date", "recency", "frequency", "monetary",
               "r_score", "f_score", "m_score", "rfm_score", "rfm_segment"]


def rfm_metrics(shop: Shop, as_of: dt.date = AS_OF) -> DataFrame:
    """Per buyer with a delivered order: last delivered date, recency in days,
    delivered orders (with or without lines) and their exact spend.

    Lines are summed per order first and joined to the orders in the order
    partitioning; the per-customer step then shuffles one row per order, with
    partial aggregation absorbing buyers that hold a large share of orders.
    """
    per_order_rev = shop.items.groupBy("order_id").agg(
        F.sum(F.col("total_price").cast("decimal(38,2)")).alias("_rev"))
    orders = (shop.delivered_orders.where(F.col("customer_id").isNotNull())
              .select("order_id", "customer_id", "order_date"))
    per_customer = orders.join(per_order_rev, "order_id", "left").groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("_rev"), F.lit(0).cast("decimal(38,2)")).alias("_monetary"))
    return per_customer.select(
        "customer_id", "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("recency"),
        "frequency", F.col("_monetary").cast("double").alias("monetary"))


def _segment(r: F.Column, f: F.Column, m: F.Column) -> F.Column:
    return (F.when((r == 4) & (f == 4) & (m == 4), "Champions")
             .when(f >= 3, "Loyal Customers")
             .when((r <= 2) & (f >= 2), "At Risk")
             .when((r == 1) & (f == 1), "Lost")
             .otherwise("Others"))


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Score recency, frequency and spend 1..4 and name the segment."""
    checkpoint_dir(metrics.sparkSession)
    metrics = metrics.checkpoint()  # else each rank and the quartiles would join the orders anew
    stats = metrics.agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile("recency", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_edges"))
    ranked = global_rank(metrics, "frequency", "customer_id", "_f_rank")
    ranked = global_rank(ranked, "monetary", "customer_id", "_m_rank")
    # ``stats`` is one row, so the cross join is a broadcast of one row.
    scored = ranked.crossJoin(F.broadcast(stats))
    # Recency scores the other way round: the most recent quarter scores 4.
    r = (F.lit(5) - value_quartile("recency", "_edges")).cast("int")
    scored = scored.withColumns({
        "r_score": r,
        "f_score": rank_quartile("_f_rank", "_n"),
        "m_score": rank_quartile("_m_rank", "_n"),
    })
    return scored.withColumns({
        "rfm_score": F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                              F.col("m_score").cast("string")),
        "rfm_segment": _segment(F.col("r_score"), F.col("f_score"), F.col("m_score")),
    }).select(*RFM_COLUMNS)


def scores_at(shop: Shop, date: dt.date) -> DataFrame:
    """Scores as they stood on ``date``: only orders up to it count."""
    orders = shop.orders.where(F.col("order_date") <= F.lit(date))
    then = Shop.from_clean(shop.spark, shop.base, shop.customers, shop.products, orders, shop.items, date)
    return rfm_scores(rfm_metrics(then, date))


def rfm_segment_migration(shop: Shop, from_date: dt.date = dt.date(2023, 1, 1),
                          to_date: dt.date = AS_OF) -> DataFrame:
    """Customers who were in one segment on ``from_date`` and are in another (or the
    same) on ``to_date``, and their share of the former segment. Customers who
    were not scored yet come from null."""
    before = scores_at(shop, from_date).select("customer_id", F.col("rfm_segment").alias("segment_before"))
    after = scores_at(shop, to_date).select("customer_id", F.col("rfm_segment").alias("segment_after"))
    moves = (after.join(before, "customer_id", "left").groupBy("segment_before", "segment_after")
             .agg(F.count(F.lit(1)).alias("customer_count")))
    # At most one row for each pair of segments.
    leaving = F.sum("customer_count").over(Window.partitionBy("segment_before"))
    return moves.withColumn("_all", leaving).select(
        "segment_before", "segment_after", "customer_count",
        exact_ratio(F.col("customer_count") * 100, "_all", 1, "half_even").alias("pct_of_before"),
    ).orderBy(F.asc_nulls_first("segment_before"), "segment_after")


def customer_spend_rank(metrics: DataFrame) -> DataFrame:
    """Exact 1..n ranks by spend and by frequency, ties by customer_id."""
    ranked = global_rank(metrics, "monetary", "customer_id", "spend_rank")
    ranked = global_rank(ranked, "frequency", "customer_id", "frequency_rank")
    return ranked.select("customer_id", "monetary", "spend_rank", "frequency",
                         "frequency_rank")


def rfm_segment_distribution(scores: DataFrame) -> DataFrame:
    counts = scores.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("customer_count"))
    return (share_of_total(counts, "customer_count", "pct")
            .withColumn("pct", round_half_even("pct", 1))
            .orderBy(F.desc("customer_count"), "rfm_segment"))


def rfm_segment_profile(scores: DataFrame) -> DataFrame:
    return scores.groupBy("rfm_segment").agg(
        round_half_even(F.avg("recency"), 1).alias("avg_recency"),
        round_half_even(F.avg("frequency"), 1).alias("avg_frequency"),
        round_half_even(F.sum(F.col("monetary").cast("decimal(38,2)")).cast("double")
                        / F.count(F.lit(1)), 1).alias("avg_monetary"),
    ).orderBy("rfm_segment")


def rfm_points(scores: DataFrame) -> DataFrame:
    return scores.select("customer_id", "rfm_segment", "recency", "monetary")


def segment_category_revenue(shop: Shop, scores: DataFrame) -> DataFrame:
    """Delivered revenue and orders per (RFM segment, category).

    An order belongs to one customer, so distinct orders per (segment,
    category) are the sum over customers of their orders in the category.
    Lines are therefore reduced to one row per (customer, category) before
    meeting the customer-grain scores: a buyer with a large share of all
    orders becomes a handful of rows, and the join is not skewed.
    """
    lines = (shop.order_lines(shop.delivered_orders.select("order_id", "customer_id"))
             .join(shop.products.select("product_id", "category"), "product_id")
             .where(F.col("category").isNotNull()))
    per_order = lines.groupBy("order_id", "customer_id", "category").agg(
        F.sum(F.col("total_price").cast("decimal(38,2)")).alias("_rev"))
    per_customer = per_order.groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("_rev").alias("_rev"))
    joined = per_customer.join(scores.select("customer_id", "rfm_segment"), "customer_id")
    return joined.where(F.col("rfm_segment").isNotNull()).groupBy("rfm_segment", "category").agg(
        F.sum("_orders").cast("long").alias("order_count"),
        F.sum("_rev").cast("double").alias("revenue"),
    ).orderBy("rfm_segment", "category")


# -- reference SQL (DuckDB) --------------------------------------------------

_RFM_CTE = """
, metrics AS (
  SELECT o.customer_id, max(o.order_date) AS last_order_date,
         CAST(DATE '2024-01-01' - max(o.order_date) AS INTEGER) AS recency,
         count(*) AS frequency, CAST(coalesce(sum(r.rev), 0) AS DOUBLE) AS monetary
  FROM orders_clean o
  LEFT JOIN (SELECT order_id, sum(total_price) AS rev FROM items_clean GROUP BY order_id) r
    ON r.order_id = o.order_id
  WHERE o.status = 'Delivered' AND o.customer_id IS NOT NULL
  GROUP BY o.customer_id)
, edges AS (SELECT count(*) AS n, quantile_cont(recency, [0.25, 0.5, 0.75]) AS e FROM metrics)
, ranked AS (
  SELECT m.*, n, e,
         row_number() OVER (ORDER BY frequency, customer_id) AS fr,
         row_number() OVER (ORDER BY monetary, customer_id) AS mr
  FROM metrics m, edges)
, scores0 AS (
  SELECT customer_id, last_order_date, recency, frequency, monetary,
         CAST(4 - (CAST(e[1] < recency AS INTEGER) + CAST(e[2] < recency AS INTEGER)
                   + CAST(e[3] < recency AS INTEGER)) AS INTEGER) AS r_score,
         CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(4.0 * (fr - 1) / (n - 1))) END
              AS INTEGER) AS f_score,
         CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(4.0 * (mr - 1) / (n - 1))) END
              AS INTEGER) AS m_score
  FROM ranked)
, rfm AS (
  SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR)
              AS rfm_score,
         CASE WHEN r_score = 4 AND f_score = 4 AND m_score = 4 THEN 'Champions'
              WHEN f_score >= 3 THEN 'Loyal Customers'
              WHEN r_score <= 2 AND f_score >= 2 THEN 'At Risk'
              WHEN r_score = 1 AND f_score = 1 THEN 'Lost'
              ELSE 'Others' END AS rfm_segment
  FROM scores0)
"""

# Clean tables plus ``metrics`` and ``rfm`` CTEs, for queries built on scores.
RFM_TABLES_SQL = _W + _RFM_CTE

RFM_METRICS_SQL = RFM_TABLES_SQL + "SELECT * FROM metrics"
RFM_SCORES_SQL = RFM_TABLES_SQL + "SELECT * FROM rfm"
RFM_POINTS_SQL = RFM_TABLES_SQL + (
    "SELECT customer_id, rfm_segment, recency, monetary FROM rfm")
RFM_SEGMENT_DISTRIBUTION_SQL = RFM_TABLES_SQL + f"""
SELECT rfm_segment, count(*) AS customer_count,
       {_fr('count(*) / sum(count(*)) OVER () * 100', 1)} AS pct
FROM rfm GROUP BY rfm_segment"""
RFM_SEGMENT_PROFILE_SQL = RFM_TABLES_SQL + f"""
SELECT rfm_segment, {_fr('avg(recency)', 1)} AS avg_recency,
       {_fr('avg(frequency)', 1)} AS avg_frequency, {_fr('avg(monetary)', 1)} AS avg_monetary
FROM rfm GROUP BY rfm_segment"""
CUSTOMER_SPEND_RANK_SQL = RFM_TABLES_SQL + """
SELECT customer_id, monetary, row_number() OVER (ORDER BY monetary, customer_id) AS spend_rank,
       frequency, row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank
FROM metrics"""
SEGMENT_CATEGORY_REVENUE_SQL = RFM_TABLES_SQL + """
SELECT r.rfm_segment, p.category, count(DISTINCT o.order_id) AS order_count,
       CAST(sum(i.total_price) AS DOUBLE) AS revenue
FROM items_clean i JOIN orders_clean o ON i.order_id = o.order_id AND o.status = 'Delivered'
     JOIN products_clean p ON i.product_id = p.product_id
     JOIN rfm r ON r.customer_id = o.customer_id
WHERE p.category IS NOT NULL AND r.rfm_segment IS NOT NULL
GROUP BY r.rfm_segment, p.category"""
