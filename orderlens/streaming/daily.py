"""Incremental daily delivered-orders mart over the order and line feeds.

Both feeds are cleaned row by row and unioned into one stream keyed by
order_id. A streaming aggregation keeps, per order, the surviving order row
(smallest ``load_seq`` with a valid date) and the cent total and count of its
lines, whichever arrives first. Each micro-batch logs the new state of the
orders it touched, and the mart sums the newest state of every order, so a
replayed batch changes nothing and a late order or line revises its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions import parse_date
from orderlens.plans.cleaning import clean_order_items
from orderlens.plans.marts import daily_series
from orderlens.plans.shop import DELIVERED
from orderlens.sources import stream_raw_table
from orderlens.streaming.sinks import OrderStates

# Version of this stream's plan in its state folder name (see jobs.py).
DAILY_ORDERS_STATE = "daily_orders-v3"

STATE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("cents", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("batch", T.LongType()),
])


def order_events(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Valid-date order rows and cleaned lines as one stream of events; a line
    has no ``row``."""
    rows = (orders.withColumn("order_date", parse_date("order_date"))
            .where(F.col("order_date").isNotNull())
            .select("order_id", F.struct("load_seq", "order_date", "status").alias("row"),
                    F.lit(None).cast("long").alias("cents")))
    lines = clean_order_items(items).select(
        "order_id", F.lit(None).cast(rows.schema["row"].dataType).alias("row"),
        (F.col("total_price") * 100).cast("long").alias("cents"))
    return rows.unionByName(lines)


def start_daily_orders_stream(spark: SparkSession, base: str, state_root: str,
                              available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    log = OrderStates(spark, state_root, STATE_SCHEMA).log
    events = order_events(stream_raw_table(spark, base, "shop_orders", max_files_per_trigger),
                          stream_raw_table(spark, base, "shop_order_items",
                                           max_files_per_trigger))
    per_order = events.groupBy("order_id").agg(
        F.min("row").alias("row"), F.sum("cents").alias("cents"),
        F.count_if(F.col("row").isNull()).alias("lines"))

    def append(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.select("order_id", "row.order_date", "row.status", "cents", "lines",
                                F.lit(batch_id).cast("long").alias("batch")), batch_id)

    writer = (per_order.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", f"{state_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def compact_daily_orders(spark: SparkSession, state_root: str) -> None:
    """Fold the log of order states into a snapshot, so later reads start from it."""
    OrderStates(spark, state_root, STATE_SCHEMA).compact()


def daily_orders_mart(spark: SparkSession, state_root: str) -> DataFrame:
    """The daily orders mart from the newest state of every order: every day from
    the first to the last delivered sale, empty days zero."""
    orders = OrderStates(spark, state_root, STATE_SCHEMA).latest()
    sold = orders.where((F.col("status") == DELIVERED) & (F.col("lines") > 0))
    return daily_series(sold.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        (F.sum(F.col("cents").cast("decimal(20,0)")) / 100).cast("decimal(38,2)").alias("_rev")))
