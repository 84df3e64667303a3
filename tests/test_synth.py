import datetime as dt

from pyspark.sql import functions as F

from orderlens import queries
from orderlens.plans import synth
from tests.conftest import data_dir


def _shares(df, col):
    total = df.count()
    return {r[col]: r["count"] / total for r in df.groupBy(col).count().collect()}


def test_orders_follow_the_shop_distributions(spark):
    n = 100_000
    orders = queries.synthesize_orders(spark, data_dir("sf0.001"), n=n, seed=7).cache()
    assert orders.count() == n
    assert orders.select("order_id").distinct().count() == n
    ids = {r[0] for r in orders.select("order_id").where(F.col("order_id").isin(
        "ORD00001", "ORD100000")).collect()}
    assert ids == {"ORD00001", "ORD100000"}
    for col, shares in (("status", synth.STATUS_SHARES), ("payment_method", synth.PAYMENT_SHARES)):
        got = _shares(orders, col)
        for value, share in shares:
            assert abs(got.get(value, 0.0) - share) < 0.01, (col, value, got)
    years = _shares(orders.select(F.year("order_date").alias("y")), "y")
    span = (synth.ORDER_DATE_LAST - synth.ORDER_DATE_FIRST).days + 1
    for year in (2022, 2023, 2024):
        first = max(dt.date(year, 1, 1), synth.ORDER_DATE_FIRST)
        last = min(dt.date(year, 12, 31), synth.ORDER_DATE_LAST)
        expected = ((last - first).days + 1) / span
        assert abs(years.get(year, 0.0) - expected) < 0.01
    customers = queries.shop(spark, data_dir("sf0.001")).customers
    assert orders.join(customers, "customer_id", "left_anti").count() == 0
    orders.unpersist()


def test_same_seed_same_rows_on_any_partitioning(spark):
    base = data_dir("sf0.001")
    a = queries.synthesize_order_items(spark, base, n=2000, seed=3)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = queries.synthesize_order_items(spark, base, n=2000, seed=3)
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_lines_follow_the_shop_distributions(spark):
    n = 100_000
    items = queries.synthesize_order_items(spark, data_dir("sf0.001"), n=n, seed=11).cache()
    assert items.count() == n
    assert items.agg(F.min("item_id"), F.max("item_id")).first() == (1, n)
    q = _shares(items, "quantity")
    for v in (1.0, 2.0, 3.0, 4.0, 5.0):
        assert abs(q.get(v, 0.0) - 0.2) < 0.01
    d = _shares(items, "discount_percent")
    for v, share in synth.DISCOUNT_SHARES:
        assert abs(d.get(v, 0.0) - share) < 0.01
    assert items.schema["total_price"].dataType.simpleString() == "decimal(18,2)"
    hundredths = lambda c: F.round(F.col(c) * 100).cast("long")  # exact whole numbers
    exact = hundredths("unit_price") * F.col("quantity").cast("long") * (100 - F.col("discount_percent").cast("long"))
    half, cents = exact % 100 == 50, F.floor(exact / 100)
    want = cents + F.when(exact % 100 > 50, 1).when(half & (cents % 2 == 1), 1).otherwise(0)
    assert items.where((F.col("total_price") * 100).cast("long") != want).count() == 0
    assert items.where(F.col("unit_price").isNull() | F.col("order_id").isNull()).count() == 0
    items.unpersist()
