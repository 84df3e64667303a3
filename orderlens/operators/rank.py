"""Exact global ranks and quartile scores without a single-task sort.

A window ordered over the whole table runs in one task. ``global_rank``
instead range-partitions on the composite key (value, tie-breaker), so even
a value shared by a third of the rows is spread over many tasks, numbers rows
inside each partition, and adds the running total of the partition sizes.
The range-partitioned rows are checkpointed so that the counting pass and the
numbering pass see identical partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir


def global_rank(df: DataFrame, value: str, tiebreak: str, out: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1..n by ascending (value, tiebreak), no gaps, no repeats.

    ``tiebreak`` must be unique per row. Nulls sort first. ``num_partitions``
    fixes the number of ranges; by default adaptive execution sizes them.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(value).asc_nulls_first(), F.col(tiebreak).asc_nulls_first()]
    # Without an explicit count, adaptive execution sizes the range exchange
    # from the data and merges only adjacent ranges, which keeps the order.
    ranged = (df.repartitionByRange(num_partitions, *keys) if num_partitions
              else df.repartitionByRange(*keys))
    ranged = ranged.sortWithinPartitions(*keys).checkpoint(eager=True)
    # monotonically_increasing_id is (partition << 33) + row position, and
    # rows were sorted within each partition before the checkpoint.
    local = (ranged
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_pos", F.monotonically_increasing_id()
                         - F.shiftleft(F.col("_pid").cast("long"), 33)))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to order in one task and
    # to broadcast.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
                 .withColumn(out, F.col("_off") + F.col("_pos") + 1)
                 .drop("_pid", "_pos", "_off"))


def rank_quartile(rank_col: str, n_col: str, q: int = 4):
    """Score 1..q from a 1-based rank among n rows: near-equal bins that split
    ties, max(1, ceil(q*(rank-1)/(n-1))), and 1 when n = 1."""
    r, n = F.col(rank_col), F.col(n_col)
    score = F.greatest(F.lit(1), F.ceil(q * (r - 1) / (n - 1)))
    return F.when(n <= 1, F.lit(1)).otherwise(score).cast("int")


def value_quartile(value_col: str, edges_col: str):
    """1 + the number of inner edges strictly below the value."""
    v = F.col(value_col)
    below = F.aggregate(F.col(edges_col), F.lit(0),
                        lambda acc, e: acc + F.when(e < v, 1).otherwise(0))
    return (F.lit(1) + below).cast("int")
