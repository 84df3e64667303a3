"""Plan-level checks: no Python in batch plans, pruning at the scan, and
results that do not depend on the number of partitions."""

import pytest
from pyspark.sql import functions as F

from orderlens import queries
from orderlens.plans.shop import TASK_ROWS, Shop
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def test_scan_reads_only_needed_columns(spark):
    df = queries.payment_method_breakdown(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:string,order_date:string,status:string," \
           "payment_method:string,load_seq:bigint>" in plan
    assert "shipping_city" not in plan


@pytest.mark.parametrize("name", ["top_customers", "rfm_scores", "customer_spend_rank",
                                  "category_performance", "daily_orders", "quality_report"])
def test_results_do_not_depend_on_partition_count(spark, name):
    base = data_dir("sf0.01")
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            queries.clear_cache()
            results.append(sorted(map(tuple, getattr(queries, name)(spark, base).collect()),
                                  key=str))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_lines_of_orders_are_dealt_to_tasks_by_number(spark):
    """Narrow lines compress well, which must not bring too many of them into one task."""
    orders = spark.range(1_200_000).select(F.col("id").alias("order_id"), F.lit("Delivered").alias("status"))
    shop = Shop.from_clean(spark, "", None, None, orders, orders.select("order_id", F.lit("P1").alias("product_id")))
    sizes = [r[1] for r in shop.order_lines(shop.delivered_orders).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1_200_000 and max(sizes) < 1.1 * TASK_ROWS, sizes


def test_kept_delivered_orders_meet_their_lines_without_an_exchange(spark):
    """Several datasets join the same lines, which are dealt and sorted once for all."""
    orders = spark.range(60_000).select(
        F.col("id").alias("order_id"), F.when(F.col("id") % 3 > 0, "Delivered").otherwise("Returned").alias("status"),
        (F.col("id") % 7).alias("customer_id"), F.lit("2023-01-01").cast("date").alias("order_date"),
        F.lit(2023).alias("order_year"), F.lit(1).alias("order_month"))
    items = orders.select("order_id", F.lit("P1").alias("product_id"), F.lit(2.0).alias("quantity"),
                          F.col("order_id").cast("decimal(18,2)").alias("total_price"))
    shop = Shop.from_clean(spark, "", None, None, orders, items.unionAll(items))
    totals = lambda shop: shop.order_totals(shop.delivered_orders, keep=("customer_id",))
    expected = sorted(map(tuple, totals(shop).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with shop.delivered_kept() as kept:
            df = totals(kept)
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert sorted(map(tuple, df.collect())) == expected and len(expected) == 40_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "InMemoryTableScan" in plan and "ENSURE_REQUIREMENTS" not in plan, plan
