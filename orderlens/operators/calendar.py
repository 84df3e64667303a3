"""Gap-filled calendar series and trailing means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_calendar(df: DataFrame, date_col: str, step_days: int = 1,
                  zero_cols: dict[str, Column] | None = None) -> DataFrame:
    """One row per period from the first to the last date of ``df``.

    ``df`` holds one row per period that has data (a few thousand rows for a
    daily series over years), so a single ordered window is appropriate. Each
    row is followed by the empty periods up to the next one; their measures take
    the value given in ``zero_cols``, or null. ``df`` is computed once.
    """
    following = F.lead(date_col).over(Window.orderBy(date_col))
    last = F.coalesce(F.date_sub(following, step_days), F.col(date_col))
    out = df.where(F.col(date_col).isNotNull()).withColumn("_last", last).withColumn(
        "_day", F.explode(F.sequence(date_col, "_last", F.expr(f"INTERVAL {step_days} DAYS"))))
    has_data = F.col("_day") == F.col(date_col)
    zeros = zero_cols or {}
    measures = [F.coalesce(F.when(has_data, F.col(c)), zeros.get(c, F.lit(None))).alias(c)
                for c in df.columns if c != date_col]
    return out.select(F.col("_day").alias(date_col), *measures)


def trailing_mean(df: DataFrame, order_col: str, value_col: str, n: int,
                  out: str = "rolling_mean") -> DataFrame:
    """Mean of the value over this row and up to n-1 rows before it.

    The input is a short calendar series (one row per week), so a single
    ordered window is appropriate.
    """
    w = Window.orderBy(order_col).rowsBetween(-(n - 1), 0)
    return df.withColumn(out, F.avg(F.col(value_col).cast("double")).over(w))
