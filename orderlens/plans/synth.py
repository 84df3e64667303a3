"""Stand-in orders and order lines with the shop's distributions.

Every draw is a pure function of (seed, column, row number): a 64-bit hash
turned into a uniform number in [0, 1). Rows come from ``spark.range``, so
generation is spread over all tasks and the same n and seed give the same
rows on any cluster and any partitioning. Picking a customer, order or
product by position uses a dense index over the candidates, built with a
distributed exact rank, and an equi-join on the drawn position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numeric import MONEY
from orderlens.operators import global_rank

# Order status and payment method shares of the shop (cumulative order).
STATUS_SHARES = (("Delivered", 0.70), ("Returned", 0.10), ("Cancelled", 0.10),
                 ("Pending", 0.10))
PAYMENT_SHARES = (("UPI", 0.35), ("Credit Card", 0.25), ("Debit Card", 0.20),
                  ("Net Banking", 0.10), ("COD", 0.10))
# Discount percent shares of order lines.
DISCOUNT_SHARES = ((0.0, 0.45), (5.0, 0.25), (10.0, 0.15), (15.0, 0.10), (20.0, 0.05))
ORDER_DATE_FIRST = dt.date(2022, 1, 1)
ORDER_DATE_LAST = dt.date(2024, 1, 1)

_TWO_POW_53 = float(2 ** 53)


def uniform(seed: int, tag: str, row: Column) -> Column:
    """Deterministic uniform draw in [0, 1) per (seed, tag, row)."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), row)
    return F.shiftrightunsigned(h, 11).cast("double") / _TWO_POW_53


def pick_index(u: Column, n: Column) -> Column:
    """Uniform index 1..n from a uniform draw."""
    return (F.floor(u * n) + 1).cast("long")


def weighted(u: Column, shares) -> Column:
    """The value whose cumulative share interval contains the draw."""
    expr, upper = None, 0.0
    for i, (value, share) in enumerate(shares):
        upper += share
        if i == len(shares) - 1:
            expr = expr.otherwise(F.lit(value)) if expr is not None else F.lit(value)
        else:
            cond = u < F.lit(upper)
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def _indexed(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows numbered 1..n by a unique key (exact, distributed) and a
    one-row count, which is broadcast to every generating task."""
    idx = global_rank(df, key, key, "_idx")
    return idx, df.agg(F.count(F.lit(1)).alias("_n"))


def synthesize_orders(spark: SparkSession, customers: DataFrame, n: int = 5000,
                      seed: int = 42) -> DataFrame:
    """n orders for the cleaned customers with the shop's distributions."""
    buyers, nb = _indexed(customers.select("customer_id", "state", "city"), "customer_id")
    span = (ORDER_DATE_LAST - ORDER_DATE_FIRST).days + 1
    i = F.col("id")
    rows = spark.range(1, n + 1).crossJoin(F.broadcast(nb)).select(
        F.format_string("ORD%05d", i).alias("order_id"),
        pick_index(uniform(seed, "customer", i), F.col("_n")).alias("_buyer"),
        F.date_add(F.lit(ORDER_DATE_FIRST),
                   F.floor(uniform(seed, "date", i) * span).cast("int")).alias("order_date"),
        weighted(uniform(seed, "status", i), STATUS_SHARES).alias("status"),
        weighted(uniform(seed, "payment", i), PAYMENT_SHARES).alias("payment_method"),
        # The shipping place is another customer's (state, city), drawn
        # independently of the buyer.
        pick_index(uniform(seed, "place", i), F.col("_n")).alias("_place"))
    who = buyers.select(F.col("_idx").alias("_buyer"), "customer_id")
    where = buyers.select(F.col("_idx").alias("_place"), F.col("state").alias("shipping_state"),
                          F.col("city").alias("shipping_city"))
    out = rows.join(who, "_buyer", "left").join(where, "_place", "left")
    return out.select("order_id", "customer_id", "order_date", "status", "payment_method",
                      "shipping_city", "shipping_state")


def synthesize_order_items(spark: SparkSession, orders: DataFrame, products: DataFrame,
                           n: int = 8000, seed: int = 42) -> DataFrame:
    """n order lines over the given orders and priced products."""
    order_ids, no = _indexed(orders.select("order_id").distinct(), "order_id")
    priced = products.where(F.col("price").isNotNull()).select("product_id", "price")
    priced, npr = _indexed(priced, "product_id")
    i = F.col("id")
    base = spark.range(1, n + 1).crossJoin(F.broadcast(no)).crossJoin(
        F.broadcast(npr.withColumnRenamed("_n", "_np")))
    rows = base.select(
        i.alias("item_id"),
        pick_index(uniform(seed, "order", i), F.col("_n")).alias("_order"),
        pick_index(uniform(seed, "product", i), F.col("_np")).alias("_product"),
        (F.floor(uniform(seed, "quantity", i) * 5) + 1).cast("double").alias("quantity"),
        weighted(uniform(seed, "discount", i), DISCOUNT_SHARES).cast("double")
        .alias("discount_percent"))
    out = (rows.join(order_ids.withColumnRenamed("_idx", "_order"), "_order", "left")
               .join(priced.withColumnRenamed("_idx", "_product"), "_product", "left"))
    exact = lambda c: F.col(c).cast("decimal(12,2)")
    line = F.bround(exact("quantity") * exact("price") * (100 - exact("discount_percent")) / 100, 2)
    return out.select(
        "item_id", "order_id", "product_id", "quantity", F.col("price").alias("unit_price"),
        "discount_percent", line.cast(MONEY).alias("total_price"))
