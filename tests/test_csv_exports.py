import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.plans import marts
from orderlens.plans.shop import Shop
from orderlens.sources import RAW_SCHEMAS, SchemaMismatch, read_raw_table
from tests.conftest import data_dir


def _as_csv(spark, src, names):
    out = tempfile.mkdtemp(prefix="csv-export-")
    for name in names:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        (df.write.option("header", True).option("escape", '"').option("nullValue", "")
         .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(out, f"{name}.csv")))
    return out


def test_csv_exports_give_the_same_marts(spark):
    src = data_dir("odd")
    names = ("shop_customers", "shop_products", "shop_orders", "shop_order_items")
    csv_dir = _as_csv(spark, src, names)
    for name in names:
        a = spark.read.parquet(os.path.join(src, f"{name}.parquet")).select(
            *RAW_SCHEMAS[name].fieldNames())
        b = read_raw_table(spark, csv_dir, name, "csv")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    from_csv = marts.category_performance(Shop(spark, csv_dir, fmt="csv")).collect()
    from_parquet = marts.category_performance(Shop(spark, src)).collect()
    assert from_csv == from_parquet


def test_csv_header_must_match(spark):
    out = tempfile.mkdtemp(prefix="csv-bad-")
    spark.range(3).withColumnRenamed("id", "product_id").withColumn("x", F.lit("a")).write \
        .option("header", True).csv(os.path.join(out, "shop_products.csv"))
    with pytest.raises(SchemaMismatch):
        read_raw_table(spark, out, "shop_products", "csv")


def test_mart_csv_round_trip_keeps_nulls_and_spaces(spark):
    from orderlens.sources import read_csv_folder, write_csv_folder
    df = spark.createDataFrame([("a", None, 1.5), ("", " padded ", None)],
                               "x string, y string, z double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-mart-"), "t")
    write_csv_folder(df, path)
    back = read_csv_folder(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
