"""Keep the first row per key in export order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: str = "load_seq",
                  drop_order: bool = True) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` value.

    One shuffle on the key; every key's rows meet in one task, which is
    cheap because a key repeats only a few times. Rows tied on ``order`` are
    copies of each other, so the survivor does not depend on partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last())
    out = (df.withColumn("_rn", F.row_number().over(w))
             .where(F.col("_rn") == 1).drop("_rn"))
    return out.drop(order) if drop_order else out
