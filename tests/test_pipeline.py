import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens import queries
from orderlens.plans import pipeline
from orderlens.sources import SchemaMismatch, TableStore
from tests.conftest import data_dir


def _store():
    return tempfile.mkdtemp(prefix="store-")


def test_publish_checks_every_schema_before_writing(spark):
    src = data_dir("sf0.001")
    bad = tempfile.mkdtemp(prefix="bad-export-")
    for name in pipeline.RAW_EXPORTS:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(bad, f"{name}.parquet"))
    # A retyped column in the last export must stop the job before any table is published.
    os.remove(os.path.join(bad, "order_status_changes.parquet"))
    changes = spark.read.parquet(os.path.join(src, "order_status_changes.parquet"))
    changes.withColumn("change_id", F.col("change_id").cast("string")).write.parquet(
        os.path.join(bad, "order_status_changes.parquet"))
    store = TableStore(spark, _store())
    with pytest.raises(SchemaMismatch):
        pipeline.publish_raw_tables(spark, bad, store)
    assert store.committed_runs() == []


def test_clean_layer_rerun_gives_same_tables(spark):
    base = data_dir("sf0.001")
    store = TableStore(spark, _store())
    audit1, run1 = pipeline.build_clean_layer(spark, base, store)
    audit2, run2 = pipeline.build_clean_layer(spark, base, store)
    assert run1 != run2 and store.latest_run() == run2
    assert sorted(audit1.collect()) == sorted(audit2.collect())
    for table in list(pipeline.CLEAN_TABLES.values()) + ["rfm_scores", "quality_report"]:
        a = store.read(table, run1).collect()
        b = store.read(table, run2).collect()
        assert sorted(map(tuple, a)) == sorted(map(tuple, b)), table


def test_uncommitted_run_is_ignored(spark):
    store = TableStore(spark, _store())
    good = store.begin()
    good.write("t", spark.range(3))
    good.commit(register=False)
    stopped = store.begin()
    stopped.write("t", spark.range(7))
    assert store.latest_run() == good.run_id
    assert store.read("t").count() == 3


def test_marts_manifest_csv_and_revenue_invariants(spark):
    base = data_dir("sf0.01")
    store = TableStore(spark, _store())
    _, clean_run = pipeline.build_clean_layer(spark, base, store)
    csv_root = os.path.join(store.root, "csv")
    manifest = {r.mart: r for r in
                pipeline.build_marts(spark, base, store, clean_run, csv_root).collect()}
    assert set(manifest) == set(pipeline.MARTS)
    assert all(r.present and r.row_count > 0 for r in manifest.values())
    run = store.latest_run()
    header = glob.glob(os.path.join(csv_root, "daily_orders", "part-*.csv"))
    with open(sorted(header)[0]) as f:
        assert f.readline().strip() == "order_date,order_count,total_revenue,avg_order_value"
    kpi = store.read("kpi_summary", run).first()
    total = kpi.total_revenue

    def revenue(name):
        return store.read(name, run).agg(
            F.sum(F.col("total_revenue").cast("decimal(38,2)"))).first()[0]

    assert float(revenue("monthly_revenue")) == pytest.approx(total, abs=0.005)
    assert float(revenue("daily_orders")) == pytest.approx(total, abs=0.005)
    assert float(revenue("product_performance")) == pytest.approx(total, abs=0.005)
    assert float(revenue("category_performance")) <= total + 0.005
    monthly_orders = store.read("monthly_revenue", run).agg(F.sum("order_count")).first()[0]
    daily_orders = store.read("daily_orders", run).agg(F.sum("order_count")).first()[0]
    assert monthly_orders == daily_orders <= kpi.delivered_orders
    scored = store.read("rfm_scores", clean_run)
    n = scored.count()
    top = scored.where(F.col("rfm_segment").isin("Champions", "Loyal Customers")).count()
    assert top == n // 2


def test_exploratory_datasets_listed(spark):
    base = data_dir("sf0.001")
    got = {r.dataset: r.row_count for r in queries.build_exploratory_datasets(spark, base).collect()}
    assert set(got) == set(pipeline.EXPLORATORY)
    assert got["top_product_names"] == queries.top_product_names(spark, base).count()


def test_export_manifest_reports_sizes_and_missing(spark):
    from orderlens.sources import export_manifest
    root = _store()
    spark.range(10).write.parquet(os.path.join(root, "a"))
    got = {r.name: r for r in export_manifest(
        spark, {"a": os.path.join(root, "a"), "gone": os.path.join(root, "missing")}).collect()}
    assert got["a"].present and got["a"].row_count == 10 and got["a"].size_bytes > 0
    assert not got["gone"].present and got["gone"].row_count == 0


def test_publishing_leaves_other_tables_and_views_alone(spark):
    store = TableStore(spark, _store())
    spark.range(2).createOrReplaceTempView("published_a")

    def publish(n):
        run = store.begin()
        for name in ("published_a", "published_b"):
            run.write(name, spark.range(n))
        run.commit()

    publish(5)
    publish(6)
    counts = {name: spark.table(f"spark_catalog.default.{name}").count() for name in ("published_a", "published_b")}
    assert counts == {"published_a": 6, "published_b": 6} and spark.table("published_a").count() == 2
    spark.catalog.dropTempView("published_a")
    spark.range(3).write.saveAsTable("someones_own")
    run = store.begin()
    run.write("someones_own", spark.range(4))
    with pytest.raises(ValueError):
        run.commit()
    assert spark.table("someones_own").count() == 3
    spark.sql("DROP TABLE someones_own")


def test_a_stop_while_publishing_leaves_no_mix(spark, monkeypatch):
    store = TableStore(spark, _store())
    names = ("stopped_a", "stopped_b")

    def publish(n):
        run = store.begin()
        for name in names:
            run.write(name, spark.range(n))
        run.commit()

    def readable():
        return {spark.table(name).count() for name in names if spark.catalog.tableExists(name)}

    publish(5)
    create, calls = spark.catalog.createTable, []

    def stops(*args, **options):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return create(*args, **options)

    monkeypatch.setattr(type(spark.catalog), "createTable", lambda self, *a, **o: stops(*a, **o))
    with pytest.raises(RuntimeError):
        publish(6)
    assert readable() == {6}
    monkeypatch.undo()
    publish(7)
    assert readable() == {7}


def test_a_rerun_replaces_the_csv_folders(spark):
    store, base = TableStore(spark, _store()), data_dir("sf0.001")
    csv_root = os.path.join(store.root, "csv")
    _, clean_run = pipeline.build_clean_layer(spark, base, store)
    for _ in range(2):
        pipeline.build_marts(spark, base, store, clean_run, csv_root)
    for mart in pipeline.MARTS:
        assert spark.read.option("header", True).csv(os.path.join(csv_root, mart)).count() == store.read(mart).count()
