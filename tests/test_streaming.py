import os
import tempfile

from pyspark.sql import functions as F

from orderlens import queries
from orderlens.functions import utc_date
from orderlens.plans import marts, status
from orderlens.streaming import jobs
from tests.conftest import data_dir


def _split_export(spark, source, name, target, parts):
    """Write an export as ``parts`` files, newest rows first, so later files
    carry earlier events (late arrivals)."""
    df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
    order_col = df.columns[-1] if name != "order_status_changes" else "change_id"
    slices = df.withColumn("_part", F.pmod(F.xxhash64(order_col), F.lit(parts)))
    for p in reversed(range(parts)):
        (slices.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("append").parquet(os.path.join(target, f"{name}.parquet")))


def test_status_stream_survives_restart_and_matches_batch(spark):
    src = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-status-")
    inp, root = os.path.join(work, "in"), os.path.join(work, "state")
    orders = queries.shop(spark, src).orders
    full = spark.read.parquet(os.path.join(src, "order_status_changes.parquet"))
    first, rest = full.where(F.col("change_id") % 2 == 1), full.where(F.col("change_id") % 2 == 0)
    # Late half first, then a restart that picks up the rest plus repeats.
    first.write.parquet(os.path.join(inp, "order_status_changes.parquet"))
    jobs.drain(jobs.start_order_status_current(spark, inp, root, orders, max_files_per_trigger=1))
    jobs.compact_order_status(spark, root)
    rest.write.mode("append").parquet(os.path.join(inp, "order_status_changes.parquet"))
    first.limit(50).write.mode("append").parquet(os.path.join(inp, "order_status_changes.parquet"))
    jobs.drain(jobs.start_order_status_current(spark, inp, root, orders, max_files_per_trigger=1))
    got = jobs.order_status_current(spark, root, orders)
    want = status.apply_order_status_changes(orders, full)
    assert sorted(got.collect()) == sorted(want.collect())


def test_change_counts_stream_equals_batch_count(spark):
    src = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-counts-")
    inp, root = os.path.join(work, "in"), os.path.join(work, "state")
    _split_export(spark, src, "order_status_changes", inp, 3)
    jobs.drain(jobs.start_status_change_counts(spark, inp, root, max_files_per_trigger=1))
    got = jobs.status_change_counts(spark, root)
    full = spark.read.parquet(os.path.join(src, "order_status_changes.parquet"))
    want = (full.groupBy(utc_date("changed_at").alias("change_date"), "status")
            .agg(F.count_distinct("change_id").alias("change_count")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_change_counts_match_reference_sql(spark):
    from tests.compare import assert_same
    from tests.conftest import duck_for
    base = data_dir("sf0.01")
    got = queries.stream_status_change_counts(spark, base)
    assert_same(got, duck_for(base).sql(jobs.STATUS_CHANGE_COUNTS_SQL))


def test_incremental_daily_stream_with_late_rows_and_restart(spark):
    from orderlens.streaming import daily
    src = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-daily-inc-")
    inp, root = os.path.join(work, "in"), os.path.join(work, "state")
    orders = spark.read.parquet(os.path.join(src, "shop_orders.parquet"))
    items = spark.read.parquet(os.path.join(src, "shop_order_items.parquet"))
    # Lines first and later copies of orders first; the earliest copies and the
    # rest of the lines arrive after a restart.
    late_half = orders.where(F.col("load_seq") % 2 == 0)
    items.where(F.col("item_id") % 2 == 0).write.parquet(
        os.path.join(inp, "shop_order_items.parquet"))
    orders.where(F.col("load_seq") % 2 == 1).write.parquet(os.path.join(inp, "shop_orders.parquet"))
    jobs.drain(daily.start_daily_orders_stream(spark, inp, root))
    daily.compact_daily_orders(spark, root)
    late_half.write.mode("append").parquet(os.path.join(inp, "shop_orders.parquet"))
    items.where(F.col("item_id") % 2 == 1).write.mode("append").parquet(
        os.path.join(inp, "shop_order_items.parquet"))
    jobs.drain(daily.start_daily_orders_stream(spark, inp, root, max_files_per_trigger=1))
    got = daily.daily_orders_mart(spark, root)
    want = marts.daily_orders(queries.shop(spark, src))
    assert got.collect() == want.collect()


def test_stream_queries_resume_to_the_same_rows(spark):
    base = data_dir("sf0.001")
    for name in ("stream_order_status_current", "stream_status_change_counts",
                 "stream_daily_orders"):
        first = sorted(map(tuple, getattr(queries, name)(spark, base).collect()), key=str)
        again = sorted(map(tuple, getattr(queries, name)(spark, base).collect()), key=str)
        assert first == again, name
