"""Current order status from the status change feed.

The current-orders table keeps, per cleaned order, the winning change (latest
``changed_at``, ties to the larger ``change_id``) and the number of distinct
changes applied. A second table holds the applied (order_id, change_id)
pairs. Merging a batch anti-joins its changes against the applied pairs, so
repeated events count once, and keeps the greater winner; applying the feed
at once, in batches in any order, or a batch twice gives the same rows.
Changes for orders not in the table are ignored. No per-order collection is
built, so an order with a huge number of events is still spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import utc_date
from orderlens.plans.cleaning import CLEAN_TABLES_SQL as _W
from orderlens.plans.shop import DELIVERED

CURRENT_COLUMNS = ["order_id", "customer_id", "order_date", "status", "status_changed_at",
                   "change_count"]
APPLIED_SCHEMA = "order_id string, change_id bigint"


def initial_current(orders: DataFrame) -> DataFrame:
    """The current-orders table before any change: cleaned status, no changes."""
    return orders.select(
        "order_id", "customer_id", "order_date", "status",
        F.lit(None).cast("timestamp").alias("status_changed_at"),
        F.lit(None).cast("long").alias("win_change_id"),
        F.lit(0).cast("long").alias("change_count"))


def resumed_current(orders: DataFrame, stored: DataFrame) -> DataFrame:
    """The current-orders table as stored, for the orders of today's export: new
    orders join it, and orders without a change follow the export."""
    won = stored.select("order_id", F.col("status").alias("_status"), "status_changed_at", "win_change_id", "change_count")
    status = F.when(F.col("win_change_id").isNotNull(), F.col("_status")).otherwise(F.col("status"))
    return orders.join(won, "order_id", "left").select(
        "order_id", "customer_id", "order_date", status.alias("status"), "status_changed_at", "win_change_id",
        F.coalesce("change_count", F.lit(0)).cast("long").alias("change_count"))


def same_orders(a: DataFrame, b: DataFrame) -> bool:
    """Whether two current-orders tables hold the same rows; order_id is a key,
    so the sum of row hashes tells."""
    digest = lambda df: df.select(F.xxhash64(*CURRENT_COLUMNS, "win_change_id").cast("decimal(38,0)").alias("h")).agg(
        F.count("h"), F.sum("h")).first()
    return digest(a) == digest(b)


def no_applied(spark) -> DataFrame:
    return spark.createDataFrame([], APPLIED_SCHEMA)


def merge_changes(current: DataFrame, applied: DataFrame, changes: DataFrame
                  ) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of changes by order_id; return the new current table
    and the (order_id, change_id) pairs newly applied.

    The batch is reduced to one winner and one new-change count per order
    before it meets the large current table; all steps are keyed by order_id.
    """
    known = changes.join(current.select("order_id"), "order_id", "left_semi")
    fresh = (known.select("order_id", "change_id").distinct()
             .join(applied, ["order_id", "change_id"], "left_anti"))
    winners = known.groupBy("order_id").agg(
        F.max(F.struct("changed_at", "change_id", "status")).alias("_win"))
    counts = fresh.groupBy("order_id").agg(F.count(F.lit(1)).alias("_new"))
    joined = current.join(winners, "order_id", "left").join(counts, "order_id", "left")
    win = F.col("_win")
    newer = win.isNotNull() & (
        F.col("win_change_id").isNull()
        | (F.struct(win["changed_at"], win["change_id"])
           > F.struct(F.col("status_changed_at"), F.col("win_change_id"))))
    merged = joined.select(
        "order_id", "customer_id", "order_date",
        F.when(newer, win["status"]).otherwise(F.col("status")).alias("status"),
        F.when(newer, win["changed_at"]).otherwise(F.col("status_changed_at"))
        .alias("status_changed_at"),
        F.when(newer, win["change_id"]).otherwise(F.col("win_change_id")).alias("win_change_id"),
        (F.col("change_count") + F.coalesce(F.col("_new"), F.lit(0))).alias("change_count"))
    return merged, fresh


def current_view(current: DataFrame) -> DataFrame:
    return current.select(*CURRENT_COLUMNS)


def apply_order_status_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Every cleaned order with its latest status from the change feed."""
    merged, _ = merge_changes(initial_current(orders), no_applied(orders.sparkSession), changes)
    return current_view(merged)


def restate_monthly_revenue(orders: DataFrame, changes: DataFrame, items: DataFrame) -> DataFrame:
    """Per month of order: delivered revenue by the exported and by the current
    status, and the orders and revenue that the changes added and took away."""
    now = apply_order_status_changes(orders, changes).select("order_id", F.col("status").alias("_now"))
    was, now_is = F.col("status") == DELIVERED, F.col("_now") == DELIVERED
    revenue = items.groupBy("order_id").agg(F.sum(F.col("total_price").cast("decimal(38,2)")).alias("_revenue"))
    states = (orders.select("order_id", "order_year", "order_month", "status").join(now, "order_id")
              .withColumns({"_was": F.coalesce(was, F.lit(False)), "_is": F.coalesce(now_is, F.lit(False))})
              .where(F.col("_was") | F.col("_is")).join(revenue, "order_id", "left"))
    exported, current = F.col("_was"), F.col("_is")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("_revenue"))), F.lit(0)).cast("double")
    return states.groupBy("order_year", "order_month").agg(
        total(exported).alias("exported_revenue"), total(current).alias("current_revenue"),
        F.count_if(current & ~exported).alias("gained_orders"), total(current & ~exported).alias("gained_revenue"),
        F.count_if(exported & ~current).alias("lost_orders"), total(exported & ~current).alias("lost_revenue"),
    ).orderBy("order_year", "order_month")


# -- reference SQL (DuckDB) --------------------------------------------------

APPLY_ORDER_STATUS_CHANGES_SQL = _W + """
, ch AS (SELECT DISTINCT change_id, order_id, status, changed_at FROM order_status_changes)
, win AS (
  SELECT order_id, arg_max(status, (changed_at, change_id)) AS status,
         max(changed_at) AS changed_at, count(DISTINCT change_id) AS n
  FROM ch GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, coalesce(w.status, o.status) AS status,
       w.changed_at AS status_changed_at, coalesce(w.n, 0) AS change_count
FROM orders_clean o LEFT JOIN win w ON w.order_id = o.order_id"""


def status_change_latency(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Days from order date to each recorded status change, per source and
    new status: count, mean, median and 90th percentile.

    Repeated events count once. Latency is a day count with a bounded number
    of distinct values, so exact percentiles keep small buffers and merge
    across tasks.
    """
    events = (changes.select("change_id", "order_id", "status", "source", "changed_at")
              .distinct()
              .join(orders.select("order_id", "order_date"), "order_id"))
    days = F.datediff(utc_date("changed_at"), F.col("order_date"))
    return (events.withColumn("_d", days).groupBy("source", "status").agg(
        F.count(F.lit(1)).alias("changes"),
        F.avg("_d").alias("mean_days"),
        F.percentile("_d", F.array(F.lit(0.5), F.lit(0.9))).alias("_p"))
        .select("source", "status", "changes", "mean_days",
                F.col("_p")[0].alias("median_days"), F.col("_p")[1].alias("p90_days"))
        .orderBy("source", "status"))


STATUS_CHANGE_LATENCY_SQL = _W + """
, ev AS (SELECT DISTINCT change_id, order_id, status, source, changed_at FROM order_status_changes)
, lat AS (
  SELECT ev.source, ev.status,
         CAST(CAST(timezone('UTC', ev.changed_at) AS DATE) - o.order_date AS INTEGER) AS d
  FROM ev JOIN orders_clean o ON o.order_id = ev.order_id)
SELECT source, status, count(*) AS changes, avg(d) AS mean_days,
       quantile_cont(d, 0.5) AS median_days, quantile_cont(d, 0.9) AS p90_days
FROM lat GROUP BY 1, 2 ORDER BY 1, 2"""


RESTATE_MONTHLY_REVENUE_SQL = _W + """
, win AS (SELECT order_id, arg_max(status, (changed_at, change_id)) AS status FROM order_status_changes GROUP BY order_id)
, revenue AS (SELECT order_id, sum(total_price) AS rev FROM items_clean GROUP BY order_id)
, states AS (
  SELECT o.order_year, o.order_month, o.status = 'Delivered' AS was,
         coalesce(w.status, o.status) = 'Delivered' AS now, coalesce(r.rev, 0) AS rev
  FROM orders_clean o LEFT JOIN win w ON w.order_id = o.order_id LEFT JOIN revenue r ON r.order_id = o.order_id)
SELECT order_year, order_month,
       coalesce(sum(rev) FILTER (was), 0)::DOUBLE AS exported_revenue,
       coalesce(sum(rev) FILTER (now), 0)::DOUBLE AS current_revenue,
       count(*) FILTER (now AND NOT was) AS gained_orders,
       coalesce(sum(rev) FILTER (now AND NOT was), 0)::DOUBLE AS gained_revenue,
       count(*) FILTER (was AND NOT now) AS lost_orders,
       coalesce(sum(rev) FILTER (was AND NOT now), 0)::DOUBLE AS lost_revenue
FROM states WHERE was OR now GROUP BY order_year, order_month"""
