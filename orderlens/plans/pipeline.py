"""End-to-end jobs: publish the raw exports, build the clean layer, the
dashboard marts and the exploratory datasets.

Each job writes all its tables into a fresh run folder of a ``TableStore``
and commits the run only when every table is written, so a stopped job
leaves the previous tables current and a rerun yields the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import table_counts
from orderlens.plans import cleaning, explore, marts, reports, rfm
from orderlens.plans.shop import Shop
from orderlens.sources import (
    TableStore, export_manifest, read_raw_table, replace_folders, write_csv_folder,
)

RAW_EXPORTS = ("shop_customers", "shop_products", "shop_orders", "shop_order_items",
               "order_status_changes")
CLEAN_TABLES = {"customers": "customers_clean", "products": "products_clean",
                "orders": "orders_clean", "order_items": "order_items_clean"}
MARTS = ("kpi_summary", "monthly_revenue", "category_performance", "customer_segments",
         "product_performance", "daily_orders")


def publish_raw_tables(spark: SparkSession, base: str, store: TableStore) -> DataFrame:
    """Check every export against its declared schema, then publish all five.

    All schemas are checked before anything is written; the run is committed
    and the catalog names repointed only after every table is written.
    """
    frames = {name: read_raw_table(spark, base, name) for name in RAW_EXPORTS}
    run = store.begin()
    for name, df in frames.items():
        run.write(name, df)
    run.commit(register=True)
    return table_counts({name: store.read(name, run.run_id) for name in RAW_EXPORTS})


def build_clean_layer(spark: SparkSession, base: str, store: TableStore,
                      as_of=cleaning.AS_OF) -> tuple[DataFrame, str]:
    """Profile, clean, score and write the clean layer; return the audit and
    the run id of the written tables."""
    shop = Shop(spark, base, as_of)
    run = store.begin()
    run.write("quality_report", cleaning.quality_report(shop.raw))
    cleaned = {"customers": shop.customers, "products": shop.products,
               "orders": shop.orders, "order_items": shop.items}
    for key, df in cleaned.items():
        run.write(CLEAN_TABLES[key], df)
    written = {k: store.read(CLEAN_TABLES[k], run.run_id) for k in cleaned}
    clean_shop = Shop.from_clean(spark, base, written["customers"], written["products"],
                                 written["orders"], written["order_items"], as_of)
    run.write("rfm_scores", rfm.rfm_scores(rfm.rfm_metrics(clean_shop, as_of)))
    run.commit()
    audit = cleaning.cleaning_audit(shop.raw, as_of, clean=written)
    return audit, run.run_id


def clean_shop_from(spark: SparkSession, base: str, store: TableStore, run_id: str,
                    as_of=cleaning.AS_OF) -> Shop:
    t = {k: store.read(v, run_id) for k, v in CLEAN_TABLES.items()}
    shop = Shop.from_clean(spark, base, t["customers"], t["products"], t["orders"],
                           t["order_items"], as_of)
    shop.__dict__["rfm_scores"] = store.read("rfm_scores", run_id)
    return shop


def build_marts(spark: SparkSession, base: str, store: TableStore, clean_run: str,
                csv_root: str) -> DataFrame:
    """Write the six marts as tables and CSV folders, read each back, and
    return the manifest (rows, columns, present). The folders lie in
    ``csv_root`` under the marts' names; those of the run before move to
    ``csv_root``/earlier."""
    shop = clean_shop_from(spark, base, store, clean_run)
    built = {
        "kpi_summary": marts.kpi_summary(shop),
        "monthly_revenue": marts.monthly_revenue(shop),
        "category_performance": marts.category_performance(shop),
        "customer_segments": marts.customer_segments(shop.customers, shop.rfm_scores),
        "product_performance": marts.product_performance(shop),
        "daily_orders": marts.daily_orders(shop),
    }
    run = store.begin()
    for name, df in built.items():
        run.write(name, df)
        write_csv_folder(store.read(name, run.run_id), f"{csv_root}/new/{run.run_id}/{name}")
    run.commit()
    replace_folders(spark, {f"{csv_root}/{m}": f"{csv_root}/new/{run.run_id}/{m}" for m in built},
                    aside=f"{csv_root}/earlier/before-{run.run_id}")
    manifest = export_manifest(spark, {m: store.path(run.run_id, m) for m in MARTS})
    return manifest.select(F.col("name").alias("mart"), "row_count", "column_count", "present")


EXPLORATORY = ("top_product_names", "revenue_year_over_year", "revenue_by_category",
               "payment_method_share", "customer_segment_share", "weekly_order_trend",
               "return_rate_by_orders", "rfm_segment_distribution", "top_customers_brief",
               "category_revenue_brief", "monthly_order_value_in_years",
               "payment_method_brief")


def build_exploratory_datasets(spark: SparkSession, base: str, store: TableStore,
                               clean_run: str) -> DataFrame:
    """Write every chart dataset and the four exploratory reports as tables."""
    shop = clean_shop_from(spark, base, store, clean_run)
    run = store.begin()
    with shop.delivered_kept() as shop:
        datasets = {
            "top_product_names": explore.top_product_names(shop),
            "revenue_year_over_year": explore.revenue_year_over_year(shop),
            "revenue_by_category": explore.revenue_by_category(shop),
            "payment_method_share": explore.payment_method_share(shop),
            "customer_segment_share": explore.customer_segment_share(shop),
            "weekly_order_trend": explore.weekly_order_trend(shop),
            "return_rate_by_orders": explore.return_rate_by_orders(shop),
            "rfm_segment_distribution": rfm.rfm_segment_distribution(shop.rfm_scores),
            "top_customers_brief": reports.top_customers_brief(shop),
            "category_revenue_brief": reports.category_revenue_brief(shop),
            "monthly_order_value_in_years": reports.monthly_order_value_in_years(shop),
            "payment_method_brief": reports.payment_method_brief(shop),
        }
        for name, df in datasets.items():
            run.write(name, df)
    run.commit()
    manifest = export_manifest(spark, {d: store.path(run.run_id, d) for d in EXPLORATORY})
    return manifest.select(F.col("name").alias("dataset"), "row_count")

