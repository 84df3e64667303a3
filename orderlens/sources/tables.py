"""Publishing tables so that a rerun replaces them and readers stay consistent.

Every run writes its tables into a fresh run folder and never rewrites a
folder in place. When all tables of a run are written, a commit marker is
added and the catalog names are pointed at the new folders. Readers resolve
the newest committed run, so a stopped run is simply ignored and a rerun
yields the same tables; nothing an earlier run wrote is deleted.

Catalog names change together: all old ones go before the first new one comes.
A stop in between leaves names missing until the next run, but never some old
tables beside new ones.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _new_run_id(label: str | None = None) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    run = f"{stamp}-{uuid.uuid4().hex[:8]}"
    return f"{label}@{run}" if label else run


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def _safe_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a table name: {name!r}")
    return name


class TableStore:
    """A folder of published tables with run-level commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- writing -----------------------------------------------------------
    def begin(self, label: str | None = None) -> "TableRun":
        """Start a run; ``label`` names what it holds (such as a micro-batch
        id), and runs sort by label first."""
        if label is not None and not re.fullmatch(r"[A-Za-z0-9_]+", label):
            raise ValueError(f"not a run label: {label!r}")
        return TableRun(self, _new_run_id(label))

    # -- reading -----------------------------------------------------------
    def committed_runs(self) -> list[str]:
        fs, path = _fs(self.spark, f"{self.root}/_commits")
        if not fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(path))

    def latest_run(self, before: str | None = None) -> str | None:
        """The newest committed run, or the newest whose label sorts before
        ``before``."""
        runs = self.committed_runs()
        if before is not None:
            runs = [r for r in runs if r.split("@", 1)[0] < before]
        return runs[-1] if runs else None

    def latest_per_label(self, before: str | None = None) -> list[str]:
        """The newest committed run of every label (optionally only labels
        sorting before ``before``), in label order. A label committed twice
        (a replayed micro-batch) counts once."""
        latest: dict[str, str] = {}
        for run in self.committed_runs():
            label = run.split("@", 1)[0] if "@" in run else run
            if before is not None and label >= before:
                continue
            latest[label] = run
        return [latest[k] for k in sorted(latest)]

    def path(self, run_id: str, name: str) -> str:
        return f"{self.root}/runs/{run_id}/{_safe_name(name)}"

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        """A table of one run, or of the newest committed run that wrote it."""
        run_id = run_id or self.newest_with(name)
        if run_id is None:
            raise FileNotFoundError(f"no committed table {name} under {self.root}")
        return self.spark.read.parquet(self.path(run_id, name))

    def newest_with(self, name: str) -> str | None:
        """The newest committed run that wrote a table."""
        fs, _ = _fs(self.spark, self.root)
        held = (r for r in reversed(self.committed_runs())
                if fs.exists(_fs(self.spark, self.path(r, name))[1]))
        return next(held, None)

    # -- names in the catalog ----------------------------------------------
    def _named(self, name: str) -> str:
        """The full name of a table, which no temporary view can hide."""
        return f"spark_catalog.{self.spark.catalog.currentDatabase()}.{_safe_name(name)}"

    def check_names(self, names: list[str]) -> None:
        """Fail if a name belongs to a view, or to a table that holds its own
        data; such objects are never replaced."""
        catalog = self.spark.catalog
        for name in names:
            full = self._named(name)
            if catalog.tableExists(full) and catalog.getTable(full).tableType != "EXTERNAL":
                raise ValueError(f"the name {name} is taken by another table or view")

    def publish_names(self, paths: dict[str, str]) -> None:
        """Point catalog names at the folders of one run. The tables are
        external, so dropping a name never deletes data."""
        for name in paths:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._named(name)}")
        for name, path in paths.items():
            self.spark.catalog.createTable(self._named(name), path=path, source="parquet")


class TableRun:
    """The tables written by one run; ``commit`` makes them current."""

    def __init__(self, store: TableStore, run_id: str):
        self.store = store
        self.run_id = run_id
        self.written: dict[str, str] = {}

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None
              ) -> str:
        path = self.store.path(self.run_id, name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.written[name] = path
        return path

    def commit(self, register: bool = True) -> None:
        if register:
            self.store.check_names(list(self.written))
        fs, marker = _fs(self.store.spark, f"{self.store.root}/_commits/{self.run_id}")
        fs.mkdirs(marker)
        if register:
            self.store.publish_names(self.written)


def replace_folders(spark: SparkSession, new: dict[str, str], aside: str) -> None:
    """Put new folders (target -> folder just written) in the place of earlier
    ones, which move below ``aside``; nothing is deleted."""
    for target in new:
        fs, path = _fs(spark, target)
        if fs.exists(path):
            fs.mkdirs(_fs(spark, aside)[1])
            fs.rename(path, _fs(spark, f"{aside}/{path.getName()}")[1])
    for target, written in new.items():
        fs, path = _fs(spark, target)
        fs.mkdirs(path.getParent())
        if not fs.rename(_fs(spark, written)[1], path):
            raise OSError(f"could not move {written} to {target}")


def write_csv_folder(df: DataFrame, path: str) -> None:
    """CSV folder with a header line; null is an empty field, and text keeps
    its leading and trailing spaces."""
    (df.write.mode("overwrite").option("header", True)
       .option("nullValue", "").option("emptyValue", '""').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_csv_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by ``write_csv_folder``: an empty field is null,
    a quoted empty field is empty text."""
    return (spark.read.option("header", True).schema(schema).option("nullValue", "\u0000").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def export_manifest(spark: SparkSession, exports: dict[str, str]) -> DataFrame:
    """Read back each written export (name -> Parquet folder): rows, columns,
    bytes on storage, and whether it could be read at all."""
    rows = []
    for name, path in exports.items():
        try:
            back = spark.read.parquet(path)
            fs, jpath = _fs(spark, path)
            size = fs.getContentSummary(jpath).getLength()
            rows.append((name, back.count(), len(back.columns), int(size), True))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows.append((name, 0, 0, 0, False))
    return spark.createDataFrame(
        rows, "name string, row_count bigint, column_count int, size_bytes bigint, "
              "present boolean")
