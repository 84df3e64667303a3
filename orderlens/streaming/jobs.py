"""Streaming jobs: current order status and daily change counts.

Each job reads a raw export as a file stream, keeps its progress in a
checkpoint under the session's shared checkpoint folder, and writes through
an exactly-once sink, so stopping and restarting it at any point gives the
same final rows. ``drain`` runs a job until the available input is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions import utc_date
from orderlens.sources import stream_raw_table
from orderlens.streaming.sinks import OrderStates, VersionedTable


# State folder names carry the version of each stream's plan: a checkpoint
# can only resume the plan that wrote it, so a changed plan starts a new folder.
STATUS_CURRENT_STATE = "order_status_current-v4"
CHANGE_COUNTS_STATE = "status_change_counts-v2"


def drain(query: StreamingQuery) -> None:
    """Wait until the query has consumed the input available at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- current order status ----------------------------------------------------
# Per-order running state emitted by the stream for the orders a batch touched.
UPDATE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("win_changed_at", T.TimestampType()),
    T.StructField("win_change_id", T.LongType()),
    T.StructField("win_status", T.StringType()),
    T.StructField("change_count", T.LongType()),
    T.StructField("batch", T.LongType()),
])


def start_order_status_current(spark: SparkSession, base: str, state_root: str,
                               orders: DataFrame, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each order's winning change and change count in streaming state.

    Changes are kept for orders that aren't known yet, since an order may arrive
    after its change; readers start from the orders, so changes of unknown ones
    don't show. Repeated events are dropped by change_id; a streaming
    aggregation per order keeps the greatest (changed_at, change_id) and the
    count, so a late event never overrides a newer one. Each micro-batch
    appends only the orders it touched to an exactly-once log, so the work
    per batch follows the batch, not the table.
    """
    log = OrderStates(spark, state_root, UPDATE_SCHEMA).log
    stream = stream_raw_table(spark, base, "order_status_changes", max_files_per_trigger)
    per_order = (stream.dropDuplicates(["change_id"])
                 .groupBy("order_id")
                 .agg(F.max(F.struct("changed_at", "change_id", "status")).alias("_win"),
                      F.count(F.lit(1)).alias("change_count")))

    def append(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.select(
            "order_id", F.col("_win.changed_at").alias("win_changed_at"),
            F.col("_win.change_id").alias("win_change_id"),
            F.col("_win.status").alias("win_status"), "change_count",
            F.lit(batch_id).cast("long").alias("batch")), batch_id)

    writer = (per_order.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", f"{state_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def compact_order_status(spark: SparkSession, state_root: str) -> None:
    """Fold the update log into a snapshot, so later reads start from it."""
    OrderStates(spark, state_root, UPDATE_SCHEMA).compact()


def order_status_current(spark: SparkSession, state_root: str, orders: DataFrame) -> DataFrame:
    """The current-orders table: each cleaned order with the newest logged
    state of its changes (merge on read), or its cleaned status."""
    latest = OrderStates(spark, state_root, UPDATE_SCHEMA).latest()
    return (orders.select("order_id", "customer_id", "order_date", "status")
            .join(latest, "order_id", "left")
            .select("order_id", "customer_id", "order_date",
                    F.coalesce(F.col("win_status"), F.col("status")).alias("status"),
                    F.col("win_changed_at").alias("status_changed_at"),
                    F.coalesce(F.col("change_count"), F.lit(0)).cast("long")
                    .alias("change_count")))


# -- status change counts ----------------------------------------------------
def start_status_change_counts(spark: SparkSession, base: str, state_root: str,
                               available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Distinct change events per UTC day and new status.

    Repeated events are dropped by change_id in the stream's state; no
    watermark is set, because an event counts in its own day however late
    it arrives. The count table is small (days x statuses) and each batch
    writes it whole (complete mode) as a new version.
    """
    table = VersionedTable(spark, f"{state_root}/counts", "status_change_counts")
    stream = stream_raw_table(spark, base, "order_status_changes", max_files_per_trigger)
    counts = (stream.dropDuplicates(["change_id"])
              .groupBy(utc_date("changed_at").alias("change_date"), "status")
              .agg(F.count(F.lit(1)).alias("change_count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch, batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{state_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def status_change_counts(spark: SparkSession, state_root: str) -> DataFrame:
    table = VersionedTable(spark, f"{state_root}/counts", "status_change_counts")
    current = table.current()
    if current is None:
        return spark.createDataFrame([], "change_date date, status string, change_count bigint")
    return current.select("change_date", "status", "change_count").orderBy(
        "change_date", "status")


# -- reference SQL (DuckDB) --------------------------------------------------
STATUS_CHANGE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS change_date, status,
       count(DISTINCT change_id) AS change_count
FROM order_status_changes GROUP BY 1, 2"""
