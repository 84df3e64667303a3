"""Exactly-once sinks for ``foreachBatch``.

A micro-batch that fails after writing is replayed by Spark with the same id
and the same input. Each write is therefore a committed run labelled with
the batch id; readers take one committed run per label, so a replayed batch
is never counted twice, and nothing written earlier is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources import TableStore


def batch_label(batch_id: int) -> str:
    return f"b{batch_id:012d}"


class BatchLog:
    """Append-only rows, one committed run per micro-batch id."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.schema = schema

    def append(self, rows: DataFrame, batch_id: int) -> None:
        run = self.store.begin(batch_label(batch_id))
        run.write("rows", rows)
        run.commit(register=False)

    def read(self, before_batch: int | None = None, after_batch: int | None = None
             ) -> DataFrame:
        """All rows, or those of batches before ``before_batch`` and after
        ``after_batch``."""
        before = None if before_batch is None else batch_label(before_batch)
        runs = self.store.latest_per_label(before)
        if after_batch is not None:
            runs = [r for r in runs if r.split("@", 1)[0] > batch_label(after_batch)]
        paths = [self.store.path(r, "rows") for r in runs]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class VersionedTable:
    """A table replaced as a whole by each micro-batch (copy on write)."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.store = TableStore(spark, root)
        self.name = name

    def current(self, before_batch: int | None = None) -> DataFrame | None:
        """The newest version, or the newest written before ``before_batch``."""
        before = None if before_batch is None else batch_label(before_batch)
        run = self.store.latest_run(before)
        return None if run is None else self.store.read(self.name, run)

    def current_batch(self) -> int | None:
        """The micro-batch id the newest version was written for."""
        run = self.store.latest_run()
        return None if run is None else int(run.split("@", 1)[0][1:])

    def replace(self, df: DataFrame, batch_id: int) -> None:
        run = self.store.begin(batch_label(batch_id))
        run.write(self.name, df)
        run.commit(register=False)


class OrderStates:
    """The newest state of every order, from a stream that logs the orders each
    micro-batch touched. ``schema`` begins with order_id and ends with batch.

    Readers merge the log with the last snapshot; ``compact`` makes a new one.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.schema = schema
        self.log = BatchLog(spark, f"{root}/updates", schema)
        self.snapshot = VersionedTable(spark, f"{root}/snapshot", "order_updates")

    def latest(self) -> DataFrame:
        upto = self.snapshot.current_batch()
        rows = self.log.read(after_batch=upto)
        if upto is not None:
            rows = self.snapshot.current().unionByName(rows)
        state = F.struct(*self.schema.fieldNames()[1:])
        return rows.groupBy("order_id").agg(F.max_by(state, "batch").alias("_s")).select("order_id", "_s.*")

    def compact(self) -> None:
        """Fold the log into a snapshot labelled with the newest batch it
        includes; later batches are read on top of it. Nothing is deleted."""
        runs = self.log.store.latest_per_label()
        newest = int(runs[-1].split("@", 1)[0][1:]) if runs else None
        if newest != self.snapshot.current_batch():
            self.snapshot.replace(self.latest(), newest)
