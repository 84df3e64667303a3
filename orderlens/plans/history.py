"""Validity periods of order statuses.

A period is (order, status, valid_from, valid_to). The table is kept with a log of the
events that it rests on. A batch of events revises only the orders that it names:
their periods are derived anew from the log, so late and repeated events, in whatever
batches they come, lead to the same periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.cleaning import CLEAN_TABLES_SQL as _W

PERIOD_COLUMNS = ["order_id", "status", "valid_from", "valid_to", "is_current"]
EVENT_COLUMNS = ["change_id", "order_id", "status", "changed_at"]


def status_periods(orders: DataFrame, events: DataFrame) -> DataFrame:
    """The periods of all ``orders`` (order_id, status), each beginning with its
    own status. Events of other orders are ignored; of events at one moment the
    one with the largest change_id counts."""
    at_once = (events.join(orders.select("order_id"), "order_id", "left_semi").groupBy("order_id", "changed_at")
               .agg(F.max(F.struct("change_id", "status")).alias("_last")))
    steps = at_once.select("order_id", F.col("changed_at").alias("valid_from"), F.col("_last.status").alias("status")).unionByName(
        orders.select("order_id", F.lit(None).cast("timestamp").alias("valid_from"), "status"))
    in_time = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("valid_from"))
    opens = F.col("valid_from").isNull() | ~F.col("status").eqNullSafe(F.col("_before"))
    return (steps.withColumn("_before", F.lag("status").over(in_time)).where(opens)
            .withColumn("valid_to", F.lead("valid_from").over(in_time))
            .withColumn("is_current", F.col("valid_to").isNull()).select(*PERIOD_COLUMNS))


def revise_history(orders: DataFrame, changes: DataFrame, periods: DataFrame | None = None,
                   log: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply a batch of ``changes`` to the stored ``periods`` and event ``log``.

    Returns the new periods, the new log, and the ids of the orders that were
    derived anew: those with new events, new orders, and orders exported with
    another status than before. Without stored tables these are all orders.
    """
    batch = changes.select(*EVENT_COLUMNS).dropDuplicates(["change_id"])
    if periods is None or log is None:
        return status_periods(orders, batch), batch, orders.select("order_id")
    fresh = batch.join(log.select("change_id"), "change_id", "left_anti").select(*EVENT_COLUMNS)
    log = log.select(*EVENT_COLUMNS).unionByName(fresh)
    known = periods.where(F.col("valid_from").isNull()).select("order_id", "status")
    touched = (orders.select("order_id", "status").join(known, ["order_id", "status"], "left_anti").select("order_id")
               .unionByName(fresh.join(orders, "order_id", "left_semi").select("order_id")).distinct())
    anew = status_periods(orders.join(touched, "order_id", "left_semi"), log.join(touched, "order_id", "left_semi"))
    kept = (periods.select(*PERIOD_COLUMNS).join(touched, "order_id", "left_anti")
            .join(orders.select("order_id"), "order_id", "left_semi"))
    return kept.unionByName(anew), log, touched


# -- reference SQL (DuckDB) --------------------------------------------------

ORDER_STATUS_HISTORY_SQL = _W + """
, steps AS (
  SELECT order_id, changed_at AS valid_from, arg_max(status, change_id) AS status
  FROM order_status_changes WHERE order_id IN (SELECT order_id FROM orders_clean)
  GROUP BY order_id, changed_at
  UNION ALL
  SELECT order_id, NULL, status FROM orders_clean)
, periods AS (
  SELECT order_id, status, valid_from FROM steps
  QUALIFY valid_from IS NULL OR status IS DISTINCT FROM
          lag(status) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST))
SELECT order_id, status, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST) AS valid_to,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST) IS NULL AS is_current
FROM periods"""
