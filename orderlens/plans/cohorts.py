"""Buyer retention: monthly cohorts and the interval between repeat purchases.

Monthly cohort retention of buyers.

A buyer's cohort is the month of their first delivered order. For every
cohort and every later month (0 = the cohort month), the query counts the
cohort's buyers with a delivered order in that month and their share of the
cohort. Orders are first reduced to one row per (buyer, month) with partial
aggregation, so a buyer with a large share of all orders becomes a few dozen
rows; the cohort month is a per-buyer minimum over those rows in the same
buyer partitioning, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators import global_rank
from orderlens.plans.cleaning import CLEAN_TABLES_SQL as _W
from orderlens.plans.shop import Shop


def cohort_retention(shop: Shop) -> DataFrame:
    active = (shop.delivered_orders.where(F.col("customer_id").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("month"))
              .groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("_orders")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = active.withColumn("cohort", first).withColumn(
        "months_since", F.months_between("month", "cohort").cast("int"))
    counts = tagged.groupBy("cohort", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort", F.col("active_customers").alias("cohort_size"))
    # One row per cohort month: bounded by the calendar, broadcast to the join.
    return (counts.join(F.broadcast(sizes), "cohort")
            .select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since",
                    "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size") * 100.0)
                    .alias("retention_pct"))
            .orderBy("cohort_month", "months_since"))


# -- reference SQL (DuckDB) --------------------------------------------------

COHORT_RETENTION_SQL = _W + """
, act AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM orders_clean
  WHERE status = 'Delivered' AND customer_id IS NOT NULL)
, tagged AS (
  SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM act)
, counts AS (
  SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since,
         count(*) AS active_customers FROM tagged GROUP BY 1, 2)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, c.months_since, s.active_customers AS cohort_size,
       c.active_customers, c.active_customers / s.active_customers * 100.0 AS retention_pct
FROM counts c JOIN counts s ON s.cohort = c.cohort AND s.months_since = 0
ORDER BY 1, 2"""


def repeat_purchase_interval(shop: Shop) -> DataFrame:
    """Per customer segment: gaps in days between a buyer's consecutive
    delivered orders (count, mean, median, 90th percentile).

    Orders get one exact global sequence number ordered by (buyer, date,
    order id), built without a single-task sort; each order meets its
    predecessor by an equi-join on sequence number minus one, so no pairs
    are formed and a buyer with a huge share of orders makes no hot key.
    Gaps are then counted per (buyer, gap) before joining customers, and
    percentiles are weighted by those counts.
    """
    orders = (shop.delivered_orders.where(F.col("customer_id").isNotNull())
              .select("customer_id", "order_date",
                      F.concat_ws("|", F.date_format("order_date", "yyyy-MM-dd"),
                                  F.col("order_id")).alias("_seq_key")))
    ranked = global_rank(orders, "customer_id", "_seq_key", "_r")
    prev = ranked.select(F.col("customer_id").alias("_prev_customer"),
                         F.col("order_date").alias("_prev_date"),
                         (F.col("_r") + 1).alias("_r"))
    gaps = (ranked.join(prev, "_r")
            .where(F.col("_prev_customer") == F.col("customer_id"))
            .select("customer_id",
                    F.datediff("order_date", "_prev_date").alias("gap_days")))
    per_buyer = gaps.groupBy("customer_id", "gap_days").agg(F.count(F.lit(1)).alias("_n"))
    segments = per_buyer.join(shop.customers.select("customer_id", "customer_segment"),
                              "customer_id", "left")
    return (segments.groupBy("customer_segment").agg(
        F.sum("_n").alias("gaps"),
        (F.sum(F.col("gap_days") * F.col("_n")) / F.sum("_n")).alias("mean_days"),
        F.percentile("gap_days", F.array(F.lit(0.5), F.lit(0.9)), F.col("_n")).alias("_p"))
        .select("customer_segment", "gaps", "mean_days", F.col("_p")[0].alias("median_days"),
                F.col("_p")[1].alias("p90_days"))
        .orderBy("customer_segment"))


REPEAT_PURCHASE_INTERVAL_SQL = _W + """
, d AS (
  SELECT customer_id, order_date,
         lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev
  FROM orders_clean WHERE status = 'Delivered' AND customer_id IS NOT NULL)
, g AS (SELECT d.customer_id, CAST(order_date - prev AS INTEGER) AS gap FROM d WHERE prev IS NOT NULL)
SELECT c.customer_segment, count(*) AS gaps, avg(gap) AS mean_days,
       quantile_cont(gap, 0.5) AS median_days, quantile_cont(gap, 0.9) AS p90_days
FROM g LEFT JOIN customers_clean c ON c.customer_id = g.customer_id
GROUP BY 1 ORDER BY 1 NULLS FIRST"""
