import random
from collections import Counter
from itertools import combinations

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens import queries
from orderlens.plans import baskets
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for


def test_pairs_match_reference_sql(spark):
    for folder in ("sf0.01", "odd"):
        base = data_dir(folder)
        assert_same(queries.products_bought_together(spark, base), duck_for(base).sql(baskets.PRODUCTS_BOUGHT_TOGETHER_SQL))


def test_large_baskets_are_counted_whole_in_blocks(spark):
    draw = random.Random(5)
    sizes = [1, 2, 3, 17, 60, 90]
    held = {n: draw.sample([f"P{i:03d}" for i in range(100)], size) for n, size in enumerate(sizes)}
    want = Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))
    lines = spark.createDataFrame([(f"O{n}", p) for n, products in held.items() for p in products], "order_id string, product_id string")
    for block in (1, 7, 256):
        got = {(r.product_a, r.product_b): r.orders_together for r in baskets.count_pairs(lines, block=block).collect()}
        assert got == want
    got = {(r.product_a, r.product_b): r.orders_together for r in baskets.count_pairs(lines, min_orders=3, block=7).collect()}
    assert got == {pair: n for pair, n in want.items() if n >= 3}


def _hits(spark, lines, products):
    """Of each customer with several products in one order, one is held back. Returns how
    many the recommendations find, and how many the most popular products do."""
    once = F.count(F.lit(1)).over(Window.partitionBy("customer_id", "product_id")) == 1
    in_order = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.xxhash64("order_id", "product_id")))
    rows = lines.withColumns({"once": once, "n": in_order}).withColumn("free", F.col("once") & (F.col("n") > 1))
    held = (rows.where("free").withColumn("place", place).where("place = 1")
            .select("customer_id", "order_id", "product_id").checkpoint())
    seen = lines.join(held, ["customer_id", "order_id", "product_id"], "left_anti").checkpoint()
    found = baskets.recommend_products(seen, products, k=10).checkpoint()
    assert found.join(seen, ["customer_id", "product_id"], "left_semi").count() == 0
    assert found.groupBy("customer_id", "product_id").count().where("count > 1").count() == 0
    hits = found.join(held, ["customer_id", "product_id"], "left_semi").count()

    popular = seen.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(60)
    owned = seen.select("customer_id", "product_id").distinct()
    best = Window.partitionBy("customer_id").orderBy(F.desc("count"), "product_id")
    plain = (held.select("customer_id").join(F.broadcast(popular), how="cross").join(owned, ["customer_id", "product_id"], "left_anti")
             .withColumn("rank", F.row_number().over(best)).where("rank <= 10"))
    return hits, plain.join(held, ["customer_id", "product_id"], "left_semi").count()


def test_recommendations_find_what_goes_together(spark):
    """Orders made up for the test: half of them hold two products of one of 40 pairs."""
    draw, rows = random.Random(1), []
    for n in range(1500):
        first = draw.randrange(80)
        products = {first, first ^ 1 if n % 2 else draw.randrange(80)}
        rows += [(f"O{n}", f"C{n % 500}", f"P{p:02d}") for p in products]
    lines = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string")
    hits, popular = _hits(spark, lines, lines.select("product_id").distinct())
    assert hits > 2 * popular, (hits, popular)


def test_recommendations_of_independent_purchases_are_the_popular_ones(spark):
    s = queries.shop(spark, data_dir("sf0.01"))
    hits, popular = _hits(spark, baskets.baskets(s).where(F.col("customer_id").isNotNull()), s.products)
    assert hits >= 0.97 * popular, (hits, popular)


def test_recommendations_deal_customers_to_tasks_by_number(spark):
    """Few popular products repeat in all lists and compress well, which must not bring too many customers into one task."""
    lines = spark.range(400_000).select(F.concat(F.lit("O"), "id").alias("order_id"), F.concat(F.lit("C"), "id").alias("customer_id"),
                                        F.concat(F.lit("P"), F.col("id") % 5).alias("product_id"))
    found = baskets.recommend_products(lines, lines.select("product_id").distinct(), k=2)
    sizes = [r[1] for r in found.groupBy(F.spark_partition_id()).agg(F.count_distinct("customer_id")).collect()]
    assert sum(sizes) == 400_000 and max(sizes) < 1.1 * baskets.LINES, sizes
