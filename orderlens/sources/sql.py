"""Running SQL text over the shop's tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame] | None = None,
            **args) -> DataFrame:
    """Run a SQL report over named tables; ``args`` bind named parameters
    (``:name`` in the text). The plan is optimised like any DataFrame.

    The names of ``tables`` hold within the text alone: they hide tables and
    views of the session that are called the same, and are gone when the call
    returns.
    """
    if not tables:
        return spark.sql(text, args or None)
    views = {name: f"_{uuid.uuid4().hex}" for name in tables}
    try:
        for name, df in tables.items():
            df.createTempView(views[name])
        named = ", ".join(f"`{name}` AS (SELECT * FROM {view})" for name, view in views.items())
        body = text.strip().rstrip(";")
        return spark.sql(f"WITH {named}\nSELECT * FROM (\n{body}\n)", args or None)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
