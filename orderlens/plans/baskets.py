"""What customers buy together: pairs of products, and recommendations.

A basket is the set of products on the lines of one delivered order. Pairs are
counted by joining baskets with themselves. A basket of n products has n * (n - 1) / 2
pairs, so a large one is cut into blocks first, and each pair of blocks is joined
on its own; one huge order then loads many tasks a little instead of one task a lot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.cleaning import CLEAN_TABLES_SQL as _W
from orderlens.plans.shop import Shop, tasks_for
from orderlens.session import checkpoint_dir

BLOCK = 256  # products of a basket that are paired in one place
LINES = 100_000  # lines of a task that recommends; each brings many products


def baskets(shop: Shop) -> DataFrame:
    """(order_id, customer_id, product_id), once per product of a delivered order."""
    orders = shop.delivered_orders.select("order_id", "customer_id")
    return shop.order_lines(orders).select("order_id", "customer_id", "product_id").distinct()


def count_pairs(lines: DataFrame, min_orders: int = 1, block: int = BLOCK, tasks: int | None = None) -> DataFrame:
    """(product_a, product_b, orders_together) for products that share at least
    ``min_orders`` orders, product_a being the smaller id.

    ``lines`` has order_id and product_id, no row twice. A product with fewer orders
    than ``min_orders`` can't be part of such a pair and is left out before pairing.
    ``tasks`` sets how many tasks pair products; without it Spark decides by size.
    """
    often = lines.groupBy("product_id").count().where(F.col("count") >= min_orders).select("product_id")
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    blocks = F.ceil(size / block).cast("int")
    placed = (lines.join(often, "product_id", "left_semi").select("order_id", "product_id", blocks.alias("_blocks"))
              .withColumn("_own", F.pmod(F.xxhash64("product_id"), "_blocks").cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    # Both products of a pair meet in the cell of their two blocks and nowhere else.
    cell = placed.select("order_id", "product_id", "_own", F.least("_own", "_other").alias("_x"),
                         F.greatest("_own", "_other").alias("_y"))
    if tasks:
        cell = cell.repartition(tasks, "order_id", "_x", "_y")
    a = cell.select("order_id", "_x", "_y", F.col("_own").alias("_own_a"), F.col("product_id").alias("product_a"))
    b = cell.select("order_id", "_x", "_y", F.col("_own").alias("_own_b"), F.col("product_id").alias("product_b"))
    met = (F.col("product_a") < F.col("product_b")) & (
        (F.col("_own_a") != F.col("_own_b")) | (F.col("_x") == F.col("_y")))
    return (a.join(b, ["order_id", "_x", "_y"]).where(met).groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("orders_together")).where(F.col("orders_together") >= min_orders))


def products_bought_together(shop: Shop, min_orders: int = 2) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` baskets, and how much
    more often they do than if customers chose products independently (lift)."""
    lines = baskets(shop).select("order_id", "product_id")
    pairs = count_pairs(lines, min_orders)
    each = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = lines.agg(F.count_distinct("order_id").alias("_all"))
    a = each.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    b = each.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    # ``total`` is one row.
    return (pairs.join(a, "product_a").join(b, "product_b").crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.col("_all")
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def recommend_products(lines: DataFrame, products: DataFrame, k: int = 10, neighbours: int = 50,
                       doubt: float = 2.0) -> DataFrame:
    """Up to ``k`` products for each customer that they have not bought yet.

    A product's score is the share of all orders that hold it, plus, for each product that
    the customer has bought, how much more often than by chance the two share an order.
    ``doubt`` standard deviations are taken off that surplus, so what may be mere chance
    counts for nothing; where products are bought independently, the ranking is that of popularity.
    Each product speaks for its ``neighbours`` closest ones. Only products of the
    catalogue are recommended. ``lines`` has order_id, customer_id and product_id.
    """
    checkpoint_dir(lines.sparkSession)
    lines = lines.where(F.col("customer_id").isNotNull()).checkpoint()
    tasks = tasks_for(lines.sparkSession, lines.count(), LINES)
    one = lines.select("order_id", "product_id").distinct()
    each = one.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    orders = one.agg(F.count_distinct("order_id").alias("_all"))  # one row
    share = each.crossJoin(F.broadcast(orders)).select("product_id", "n", (F.col("n") / F.col("_all")).alias("share"))
    pairs = count_pairs(one, min_orders=2, tasks=tasks)
    both = pairs.select(F.col("product_a").alias("had"), F.col("product_b").alias("product_id"), "orders_together").unionByName(
        pairs.select(F.col("product_b").alias("had"), F.col("product_a").alias("product_id"), "orders_together"))
    catalogue = products.select("product_id")
    expected = F.col("n_had") * F.col("share")
    surplus = F.col("orders_together") - expected - F.lit(doubt) * F.sqrt(F.greatest(expected, F.lit(1.0)))
    closest = Window.partitionBy("had").orderBy(F.desc("chance"), "product_id")
    offered = share.join(catalogue, "product_id", "left_semi").select("product_id", "share")
    near = (both.join(offered, "product_id").repartition(tasks, "had")
            .join(each.select(F.col("product_id").alias("had"), F.col("n").alias("n_had")).repartition(tasks, "had"), "had")
            .withColumn("chance", surplus / F.col("n_had")).where(F.col("chance") > 0)
            .withColumn("place", F.row_number().over(closest)).where(F.col("place") <= neighbours)
            .select("had", "product_id", "chance", "share"))

    owned = lines.select("customer_id", "product_id").distinct()
    liked = (owned.withColumnRenamed("product_id", "had").join(near, "had")
             .select("customer_id", "product_id", "chance", "share", F.lit(False).alias("has")))
    # The most popular products complete short lists; there are ``2 * k`` of them.
    popular = (offered.orderBy(F.desc("share"), "product_id").limit(2 * k)
               .agg(F.collect_list(F.struct("product_id", "share")).alias("popular")))
    wide = (owned.select("customer_id").distinct().crossJoin(F.broadcast(popular))
            .select("customer_id", F.explode("popular").alias("_p"))
            .select("customer_id", "_p.product_id", F.lit(0.0).alias("chance"), "_p.share", F.lit(False).alias("has")))
    has = owned.select("customer_id", "product_id", F.lit(0.0).alias("chance"), F.lit(0.0).alias("share"), F.lit(True).alias("has"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    # A customer's rows meet in one task, which needs no further exchange to rank them.
    return (liked.unionByName(wide).unionByName(has).repartition(tasks, "customer_id").groupBy("customer_id", "product_id")
            .agg(F.sum("chance").alias("chance"), F.max("share").alias("share"), F.max("has").alias("has")).where("NOT has")
            .withColumn("score", F.col("chance") + F.col("share"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("customer_id", "rank", "product_id", "score"))


# -- reference SQL (DuckDB) --------------------------------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = _W + """
, baskets AS (
  SELECT DISTINCT i.order_id, i.product_id
  FROM items_clean i JOIN orders_clean o ON o.order_id = i.order_id AND o.status = 'Delivered')
, each_product AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
, pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN each_product x ON x.product_id = product_a JOIN each_product y ON y.product_id = product_b"""
