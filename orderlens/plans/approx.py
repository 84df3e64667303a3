"""Approximate aggregates for when exact ones are too costly at scale.

``percentile_approx`` keeps a bounded-size quantile sketch per task and
merges them, and distinct buyers are counted with theta sketches, so both
run with partial aggregation and constant memory per group however large the
input grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.shop import DELIVERED, Shop

# percentile_approx accuracy: relative rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _quartiles(df: DataFrame, col: str, feature: str) -> DataFrame:
    x = F.col(col).cast("double")
    return df.where(x.isNotNull()).agg(
        F.lit(feature).alias("feature"), F.count(x).alias("count"), F.min(x).alias("min"),
        F.percentile_approx(x, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"),
        F.max(x).alias("max"),
    ).select("feature", "count", "min", F.col("_q")[0].alias("q25"),
             F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max")


def approx_feature_quartiles(shop: Shop) -> DataFrame:
    """Approximate quartiles of tenure, margin and line total; exact count,
    min and max."""
    return (_quartiles(shop.customers, "tenure_days", "tenure_days")
            .unionByName(_quartiles(shop.products, "profit_margin", "profit_margin"))
            .unionByName(_quartiles(shop.items, "total_price", "total_price")))


def approx_monthly_buyers(shop: Shop) -> DataFrame:
    """Approximate distinct buyers and orders with a delivered order per month.

    One theta sketch per month and measure: exact while a sketch holds all
    values it has seen (a few thousand), and within about 2 % beyond.
    """
    orders = (shop.orders.where((F.col("status") == DELIVERED) & F.col("customer_id").isNotNull())
              .select(F.date_format("order_date", "yyyy-MM").alias("year_month"),
                      "customer_id", "order_id"))
    distinct = lambda c: F.theta_sketch_estimate(F.theta_sketch_agg(c)).cast("long")
    return orders.groupBy("year_month").agg(
        distinct("customer_id").alias("buyers"), distinct("order_id").alias("orders")).orderBy("year_month")
