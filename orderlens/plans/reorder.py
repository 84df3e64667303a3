"""How likely each customer is to order again soon.

A logistic regression learns from the past: for some earlier dates it sees what was
known of each customer then, and whether they ordered within the horizon after it.
Every such horizon ends by the cutoff, so nothing later can influence the model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.shop import Shop

CUTOFF, HORIZON = dt.date(2023, 10, 3), 90
FEATURES = ["orders", "recent", "half_year", "recency", "tenure", "rate", "spend"]


def _known_at(orders: DataFrame, dates: list[dt.date], horizon: int) -> DataFrame:
    """What is known of each customer at each date: (customer_id, at, features), and
    whether they reordered within ``horizon`` days after it."""
    age = F.datediff("at", "order_date")
    past = age >= 0
    seen = orders.withColumn("at", F.explode(F.array(*[F.lit(d) for d in dates]))).where(age >= -horizon)
    each = seen.groupBy("customer_id", "at").agg(
        F.count_if(past).alias("n"), F.count_if(past & (age < horizon)).alias("n_recent"),
        F.count_if(past & (age < 180)).alias("n_half_year"), F.min(F.when(past, age)).alias("last"),
        F.max(F.when(past, age)).alias("first"), F.sum(F.when(past, F.col("revenue"))).alias("spent"),
        F.max(~past).alias("reordered"))
    return each.where(F.col("n") > 0).select(
        "customer_id", "at", "reordered", F.log1p("n").alias("orders"), F.log1p("n_recent").alias("recent"),
        F.log1p("n_half_year").alias("half_year"), F.log1p("last").alias("recency"), F.log1p("first").alias("tenure"),
        F.log((F.col("n") + 1) / (F.col("first") + 180)).alias("rate"),
        F.log1p(F.greatest(F.coalesce(F.col("spent").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("spend"))


def reorder_probability(shop: Shop, cutoff: dt.date = CUTOFF, horizon: int = HORIZON, looks: int = 3) -> DataFrame:
    """Per customer with a delivered order by ``cutoff``: the probability of another one
    within ``horizon`` days, and whether there was one.

    The model learns at ``looks`` earlier dates, ``horizon`` days apart. Where the
    past shows no customers, or all of them alike, everyone gets the smoothed
    share who reordered.
    """
    revenue = shop.items.groupBy("order_id").agg(F.sum("total_price").alias("revenue"))
    orders = (shop.delivered_orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
              .join(revenue, "order_id", "left").select("customer_id", "order_date", "revenue"))
    earlier = [cutoff - dt.timedelta(days=horizon * i) for i in range(1, looks + 1)]
    past = _known_at(orders.where(F.col("order_date") <= F.lit(cutoff)), earlier, horizon).withColumn(
        "label", F.col("reordered").cast("double"))
    now = _known_at(orders, [cutoff], horizon)
    n, again = past.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if again in (0, n):
        chance = F.lit((again + 1) / (n + 2))
        return now.select("customer_id", chance.alias("reorder_probability"), "reordered")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=1e-3)]).fit(past)
    return model.transform(now).select(
        "customer_id", vector_to_array("probability")[1].alias("reorder_probability"), "reordered")
