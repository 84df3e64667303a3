"""The shop's tables for one input folder, cleaned lazily and shared.

``Shop`` reads the raw exports once per session and exposes the cleaned
tables and the common derived inputs (delivered orders, order-level totals)
as DataFrames. Nothing runs until an action; one query plan may use several
of them and Spark reuses identical exchanges within it.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from orderlens.plans import cleaning
from orderlens.sources import read_raw, read_raw_table

#: Rows that one task joins or ranks. They are narrow and compress well, so tasks
#: sized by bytes would hold many millions of them.
TASK_ROWS = 250_000

DELIVERED, RETURNED, CANCELLED, PENDING = "Delivered", "Returned", "Cancelled", "Pending"


def tasks_for(spark: SparkSession, rows: int, most: int = TASK_ROWS) -> int:
    """Tasks that share ``rows`` rows: all cores if there are enough rows, and more
    where each would get over ``most``."""
    return max(1, min(spark.sparkContext.defaultParallelism, rows // 20_000), math.ceil(rows / most))


class Shop:
    def __init__(self, spark: SparkSession, base: str, as_of: dt.date = cleaning.AS_OF,
                 fmt: str = "parquet"):
        self.spark = spark
        self.base = base
        self.as_of = as_of
        self.fmt = fmt

    @classmethod
    def from_clean(cls, spark: SparkSession, base: str, customers: DataFrame,
                   products: DataFrame, orders: DataFrame, items: DataFrame,
                   as_of: dt.date = cleaning.AS_OF) -> "Shop":
        """A shop over already cleaned (for example, written) tables."""
        shop = cls(spark, base, as_of)
        shop.__dict__.update(customers=customers, products=products, orders=orders,
                             items=items, _counted=items)
        return shop

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        return read_raw(self.spark, self.base, fmt=self.fmt)

    @cached_property
    def status_changes(self) -> DataFrame:
        return read_raw_table(self.spark, self.base, "order_status_changes", self.fmt)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw["shop_customers"], self.as_of)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw["shop_products"])

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.by_order(self.raw["shop_orders"]))

    @cached_property
    def items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw["shop_order_items"])

    @cached_property
    def rfm_metrics(self) -> DataFrame:
        from orderlens.plans import rfm
        return rfm.rfm_metrics(self, self.as_of)

    @cached_property
    def rfm_scores(self) -> DataFrame:
        from orderlens.plans import rfm
        return rfm.rfm_scores(self.rfm_metrics)

    @cached_property
    def customer_segments(self) -> DataFrame:
        from orderlens.plans import marts
        return marts.customer_segments(self.customers, self.rfm_scores)

    @cached_property
    def product_performance(self) -> DataFrame:
        from orderlens.plans import marts
        return marts.product_performance(self)

    @cached_property
    def category_performance(self) -> DataFrame:
        from orderlens.plans import marts
        return marts.category_performance(self)

    @cached_property
    def monthly_revenue(self) -> DataFrame:
        from orderlens.plans import marts
        return marts.monthly_revenue(self)

    @cached_property
    def sales_fact(self) -> DataFrame:
        from orderlens.plans.fact import build_sales_fact
        return build_sales_fact(self.items, self.orders, self.products, self.customers)

    # -- common derived inputs ---------------------------------------------
    @cached_property
    def _counted(self) -> DataFrame:
        return self.raw["shop_order_items"]

    @cached_property
    def _order_tasks(self) -> int:
        return tasks_for(self.spark, self._counted.count())

    def by_order(self, df: DataFrame) -> DataFrame:
        """``df`` dealt by order_id to tasks whose number follows that of the order lines."""
        return df.repartition(self._order_tasks, "order_id")

    @cached_property
    def delivered_orders(self) -> DataFrame:
        return self.orders.where(F.col("status") == DELIVERED)

    @contextmanager
    def delivered_kept(self) -> Iterator[Shop]:
        """A shop over the same tables that joins lines only to delivered orders. Both lie on the
        executors' disks meanwhile, dealt and sorted by order_id, so that no join exchanges or sorts them again."""
        kept = [self.by_order(df).sortWithinPartitions("order_id").persist(StorageLevel.DISK_ONLY) for df in (
            self.items.select("order_id", "product_id", "quantity", "total_price"),
            self.delivered_orders.select("order_id", "customer_id", "order_date", "order_year", "order_month"))]
        shop = Shop(self.spark, self.base, self.as_of, self.fmt)
        shop.__dict__.update(self.__dict__, _dealt_lines=kept[0], delivered_orders=kept[1])
        try:
            for df in kept:
                df.count()  # Spark knows how rows are dealt only once they are there
            yield shop
        finally:
            for df in kept:
                df.unpersist()

    _dealt_lines: DataFrame | None = None

    def order_lines(self, orders: DataFrame) -> DataFrame:
        """Lines of the given orders (inner join on order_id)."""
        if self._dealt_lines is not None:
            return self._dealt_lines.join(orders, "order_id")
        return self.by_order(self.items).join(self.by_order(orders), "order_id")

    def order_totals(self, orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """One row per order with lines: revenue, line count and units.

        Lines are joined to orders on order_id and summed per order in the
        same partitioning, so later per-month or per-customer figures need
        no distinct counts and shuffle only one row per order.
        """
        lines = self.order_lines(orders.select("order_id", *keep))
        return lines.groupBy("order_id", *keep).agg(
            F.sum(F.col("total_price").cast("decimal(38,2)")).alias("revenue"),
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("quantity").alias("units"))
