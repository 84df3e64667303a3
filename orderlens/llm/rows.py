"""Row identity and materialised intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderlens.session import checkpoint_dir


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so that
    later jobs neither repeat its work nor depend on any one executor."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_row_id(df: DataFrame, id_col: str, out: str = "_row") -> DataFrame:
    """Add a long that is unique per row and ordered like ``id_col``.

    Where ids are whole numbers, unique and not null it is the id itself. Otherwise rows are
    numbered in the order (id, content), null ids last; rows equal in every
    column are interchangeable, so the numbering is well defined.
    """
    ids = df.groupBy(F.col(id_col).alias("_id")).count()
    whole = isinstance(df.schema[id_col].dataType, IntegralType)
    if whole and ids.where("`count` > 1 OR _id IS NULL").isEmpty():
        return df.withColumn(out, F.col(id_col).cast("long"))
    order = [F.col(id_col).asc_nulls_last(), F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])]
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialise(ranged.withColumn(out, F.monotonically_increasing_id()))


def small(df: DataFrame, most: int = 100_000) -> DataFrame:
    """``df``, marked to be sent to every task if it has at most ``most`` rows. A larger
    one stays as it is, and Spark shuffles both sides and splits those that are skewed."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def parallelism(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
