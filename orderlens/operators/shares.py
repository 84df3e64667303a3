"""Shares of a grand total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(df: DataFrame, count_col: str, out: str = "pct",
                   scale_first: bool = False) -> DataFrame:
    """Add ``out`` = count / sum of counts over all rows x 100 (unrounded);
    with ``scale_first`` the count is multiplied by 100 before dividing.

    Applied to an aggregate with one row per group, so the total is a window
    over a small table.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    c = F.col(count_col).cast("double")
    value = c * 100.0 / total if scale_first else c / total * 100.0
    return df.withColumn(out, value)
