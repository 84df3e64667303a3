"""Profiles and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import round_half_even


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: declared type, row count, nulls and their share.

    All counts come from one aggregation pass over the table.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}")
             for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    stack = ", ".join(
        f"{i}, '{f.name}', '{f.dataType.simpleString()}', _n{i}"
        for i, f in enumerate(df.schema.fields))
    long = counts.selectExpr(
        "_rows",
        f"stack({len(df.columns)}, {stack}) as (_ord, column_name, data_type, null_count)")
    return long.select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type",
        F.col("_rows").alias("row_count"), "null_count",
        round_half_even(F.try_divide(F.col("null_count") * 100.0, F.col("_rows")), 2)
        .alias("null_pct"), "_ord")


def surplus_copies(df: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """One row: rows that repeat an earlier row in every column but ``ignore``.

    Grouping keeps nulls equal to each other, as row equality requires.
    """
    cols = [c for c in df.columns if c not in ignore]
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
              .agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0))
                   .cast("long").alias("duplicate_rows")))


def describe_columns(df: DataFrame, col: str, feature: str) -> DataFrame:
    """Count, mean, sample std, min, linearly interpolated quartiles, max.

    ``percentile`` is exact and merges partial results from every task; its
    buffer holds one entry per distinct value, which suits columns with a
    bounded number of distinct values (day counts, two-place margins).
    """
    x = F.col(col).cast("double")
    return df.agg(
        F.lit(feature).alias("feature"),
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max(x).alias("max"),
    ).select("feature", "count", "mean", "std", "min",
             F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q75"), "max")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its row count and column count."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"))
        out = row if out is None else out.unionByName(row)
    return out


def column_profile(df: DataFrame, table_name: str, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Per column: declared type, row count, nulls, null share, and the
    table's surplus copies of whole rows (columns in ``ignore`` left out of
    the comparison).

    One scan and one shuffle: rows are grouped on every compared column
    (nulls equal each other), and null counts, row count and copies are all
    summed from the groups.
    """
    compared = [c for c in df.columns if c not in ignore]
    ignored = [c for c in df.columns if c in ignore]
    groups = df.groupBy(*compared).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in ignored])
    null_counts = [
        (F.sum(F.col(f"_null_{c}")) if c in ignore
         else F.sum(F.when(F.col(c).isNull(), F.col("_copies")).otherwise(0))).alias(f"_n{i}")
        for i, c in enumerate(df.columns)]
    totals = groups.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("_rows"),
                        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("duplicate_rows"),
                        *null_counts)
    stack = ", ".join(
        f"{i}, '{f.name}', '{f.dataType.simpleString()}', coalesce(_n{i}, 0)"
        for i, f in enumerate(df.schema.fields))
    long = totals.selectExpr(
        "_rows", "duplicate_rows",
        f"stack({len(df.columns)}, {stack}) as (_ord, column_name, data_type, null_count)")
    return long.select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type",
        F.col("_rows").cast("long").alias("row_count"),
        F.col("null_count").cast("long").alias("null_count"),
        round_half_even(F.try_divide(F.col("null_count") * 100.0, F.col("_rows")), 2).alias("null_pct"),
        F.col("duplicate_rows").cast("long").alias("duplicate_rows"), "_ord")
