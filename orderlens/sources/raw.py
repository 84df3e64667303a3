"""Declared schemas of the shop's raw exports and checked readers.

Numbers and dates arrive as text, as a CSV export writes them; only the
export bookkeeping columns (``load_seq``, ``item_id``, ``change_id``,
``stock_quantity``, ``changed_at``) are typed. Readers check the stored
schema against the declaration before any job uses the data, so a missing or
retyped column fails early instead of turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": _schema(
        ("customer_id", S), ("name", S), ("email", S), ("phone", S),
        ("gender", S), ("city", S), ("state", S), ("country", S),
        ("registration_date", S), ("customer_segment", S), ("load_seq", L)),
    "shop_products": _schema(
        ("product_id", S), ("product_name", S), ("category", S),
        ("sub_category", S), ("brand", S), ("price", S), ("cost_price", S),
        ("stock_quantity", I), ("load_seq", L)),
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_date", S), ("status", S),
        ("payment_method", S), ("shipping_city", S), ("shipping_state", S),
        ("load_seq", L)),
    "shop_order_items": _schema(
        ("item_id", L), ("order_id", S), ("product_id", S), ("quantity", S),
        ("unit_price", S), ("discount_percent", S), ("total_price", S)),
    "order_status_changes": _schema(
        ("change_id", L), ("order_id", S), ("status", S), ("changed_at", TS),
        ("source", S), ("note", S)),
}


class SchemaMismatch(ValueError):
    """A raw export lacks a declared column or stores it with another type."""


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def check_schema(name: str, actual: T.StructType) -> None:
    declared = RAW_SCHEMAS[name]
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


# With a null token that never occurs in text, Spark's CSV reader returns
# null for an unquoted empty field and empty text for a quoted one ("").
CSV_NULL = "\u0000"


def read_raw_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet"
                   ) -> DataFrame:
    """Read one raw export, check it, and return the declared columns.

    ``fmt`` is ``parquet`` (schema stored in the files and checked) or
    ``csv`` (a header CSV read with the declared schema; an empty field is
    null, quoted empty text stays empty, and a header that lacks or renames a
    declared column is rejected).
    """
    path = table_path(base, name, fmt)
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        missing = [c for c in RAW_SCHEMAS[name].fieldNames() if c not in header]
        if missing or header != RAW_SCHEMAS[name].fieldNames():
            raise SchemaMismatch(f"{name}: header {header} does not match the declared columns")
        df = (spark.read.schema(RAW_SCHEMAS[name]).option("header", True)
              .option("escape", '"').option("nullValue", CSV_NULL).option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST").csv(path))
        return df
    df = spark.read.parquet(path)
    check_schema(name, df.schema)
    return df.select(*RAW_SCHEMAS[name].fieldNames())


def read_raw(spark: SparkSession, base: str,
             names: tuple[str, ...] = ("shop_customers", "shop_products",
                                       "shop_orders", "shop_order_items"),
             fmt: str = "parquet") -> dict[str, DataFrame]:
    return {n: read_raw_table(spark, base, n, fmt) for n in names}


def stream_raw_table(spark: SparkSession, base: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw export as a file stream with its declared schema.

    The export is matched by a glob, so the source accepts both a folder of
    part files and a single file, and picks up files added later.
    """
    pattern = f"{base.rstrip('/')}/{name}.parque[t]"
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)
