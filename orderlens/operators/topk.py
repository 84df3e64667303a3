"""Top-k selection with deterministic tie-breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, key: str | list[str], k: int) -> DataFrame:
    """The k rows with the largest measure, ties by ascending key.

    Planned as TakeOrderedAndProject: each task keeps its own k best rows and
    only those meet in the final step.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last()
                                                  for c in keys]
    return df.orderBy(*order).limit(k)


def keep_top_groups(df: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """All rows of the k keys with the largest summed measure.

    The chosen keys are at most k rows, so they are broadcast to a semi join.
    """
    totals = (df.where(F.col(key).isNotNull())
                .groupBy(key).agg(F.sum(measure).alias("_total"))
                .where(F.col("_total").isNotNull()))
    keys = top_k(totals, "_total", key, k).select(key)
    return df.join(F.broadcast(keys), key, "left_semi")
