"""Entry points: each named query as a function of (spark, input folder).

Every function reads the shop's raw exports from ``base`` (a folder holding
``shop_customers.parquet`` and the other exports), cleans them, and returns
the query's result as a lazy DataFrame. Parameters keep the shop's defaults.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import (
    approx, audit, baskets, cleaning, cohorts, explore, history, marts, pipeline, planning,
    profit, reorder, reports, rfm, sql_reports, status, synth, views,
)
from orderlens.plans.shop import Shop
from orderlens.session import work_path
from orderlens.sources import TableStore

_SHOPS: dict[tuple[str, int, str], Shop] = {}


def shop(spark: SparkSession, base: str) -> Shop:
    """The shared, lazily cleaned tables of one input folder.

    Queries over the same folder in the same application share one ``Shop``,
    so derived inputs such as the RFM scores are built once. Call
    ``clear_cache`` after the folder's files change.
    """
    key = (spark.sparkContext.applicationId, id(spark), base)
    if key not in _SHOPS:
        _SHOPS[key] = Shop(spark, base)
    return _SHOPS[key]


def clear_cache() -> None:
    """Forget the shared tables, so the next query re-reads its folder."""
    _SHOPS.clear()


# -- cleaning ----------------------------------------------------------------
def clean_customers(spark: SparkSession, base: str) -> DataFrame:
    return shop(spark, base).customers


def clean_products(spark: SparkSession, base: str) -> DataFrame:
    return shop(spark, base).products


def clean_orders(spark: SparkSession, base: str) -> DataFrame:
    return shop(spark, base).orders


def clean_order_items(spark: SparkSession, base: str) -> DataFrame:
    return shop(spark, base).items


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.quality_report(shop(spark, base).raw)


def cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    s = shop(spark, base)
    return cleaning.cleaning_audit(s.raw, s.as_of)


def feature_stats(spark: SparkSession, base: str) -> DataFrame:
    s = shop(spark, base)
    return cleaning.feature_stats(s.customers, s.products, s.items)


def order_status_distribution(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.order_status_distribution(shop(spark, base).orders)


def orders_by_year(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.orders_by_year(shop(spark, base).orders)


def _input_tag(base: str) -> str:
    tag = re.sub(r"[^A-Za-z0-9]+", "_", base.rstrip("/").split("/")[-1])
    return f"{tag}-{hashlib.sha1(base.encode()).hexdigest()[:10]}"


def output_store(spark: SparkSession, base: str) -> TableStore:
    """Where jobs over ``base`` publish tables: a folder under the session's
    shared checkpoint folder, named after the input folder."""
    return TableStore(spark, work_path(spark, "tables", _input_tag(base)))


def stream_state_root(spark: SparkSession, base: str, job: str) -> str:
    """Checkpoint and sink folder of a streaming job over ``base``; a rerun
    resumes from it."""
    return work_path(spark, "streams", _input_tag(base), job)


def _publish(spark: SparkSession, base: str, name: str, df: DataFrame) -> DataFrame:
    store = output_store(spark, base)
    run = store.begin()
    run.write(name, df)
    run.commit()
    return store.read(name, run.run_id)


def build_sales_fact(spark: SparkSession, base: str) -> DataFrame:
    """Write the line-grain fact table (a new version replaces the last) and
    return it as written."""
    return _publish(spark, base, "sales_fact", shop(spark, base).sales_fact)


# -- reports -----------------------------------------------------------------
def top_products(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return reports.top_products(shop(spark, base), k)


def monthly_revenue_trend(spark: SparkSession, base: str,
                          years=reports.DEFAULT_YEARS) -> DataFrame:
    return reports.monthly_revenue_trend(shop(spark, base), years)


def category_revenue(spark: SparkSession, base: str) -> DataFrame:
    return reports.category_revenue(shop(spark, base))


def customers_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return reports.customers_by_segment(shop(spark, base))


def top_customers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return reports.top_customers(shop(spark, base), k)


def payment_method_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return reports.payment_method_breakdown(shop(spark, base))


def return_rate_lines_per_order(spark: SparkSession, base: str) -> DataFrame:
    return reports.return_rate_lines_per_order(shop(spark, base))


def monthly_order_value(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_order_value(shop(spark, base))


def top_customers_brief(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return reports.top_customers_brief(shop(spark, base), k)


def category_revenue_brief(spark: SparkSession, base: str) -> DataFrame:
    return reports.category_revenue_brief(shop(spark, base))


def monthly_order_value_in_years(spark: SparkSession, base: str,
                                 years=reports.DEFAULT_YEARS) -> DataFrame:
    return reports.monthly_order_value_in_years(shop(spark, base), years)


def payment_method_brief(spark: SparkSession, base: str) -> DataFrame:
    return reports.payment_method_brief(shop(spark, base))


def category_item_value(spark: SparkSession, base: str) -> DataFrame:
    return reports.category_item_value(shop(spark, base))


def category_gross_share(spark: SparkSession, base: str) -> DataFrame:
    return reports.category_gross_share(shop(spark, base))


def return_rate_by_lines(spark: SparkSession, base: str) -> DataFrame:
    return reports.return_rate_by_lines(shop(spark, base))


def top_customers_compact(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return reports.top_customers_compact(shop(spark, base), k)


# -- RFM ---------------------------------------------------------------------
def rfm_metrics(spark: SparkSession, base: str) -> DataFrame:
    return shop(spark, base).rfm_metrics


def rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score customers, write the rfm_scores table, return it as written."""
    return _publish(spark, base, "rfm_scores", shop(spark, base).rfm_scores)


def rfm_segment_distribution(spark: SparkSession, base: str) -> DataFrame:
    return rfm.rfm_segment_distribution(shop(spark, base).rfm_scores)


def rfm_segment_profile(spark: SparkSession, base: str) -> DataFrame:
    return rfm.rfm_segment_profile(shop(spark, base).rfm_scores)


def rfm_points(spark: SparkSession, base: str) -> DataFrame:
    return rfm.rfm_points(shop(spark, base).rfm_scores)


def customer_spend_rank(spark: SparkSession, base: str) -> DataFrame:
    return rfm.customer_spend_rank(shop(spark, base).rfm_metrics)


def segment_category_revenue(spark: SparkSession, base: str) -> DataFrame:
    s = shop(spark, base)
    return rfm.segment_category_revenue(s, s.rfm_scores)


# -- marts -------------------------------------------------------------------
def kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    return marts.kpi_summary(shop(spark, base))


def monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return shop(spark, base).monthly_revenue


def category_performance(spark: SparkSession, base: str) -> DataFrame:
    return shop(spark, base).category_performance


def customer_segments(spark: SparkSession, base: str) -> DataFrame:
    return shop(spark, base).customer_segments


def product_performance(spark: SparkSession, base: str) -> DataFrame:
    return shop(spark, base).product_performance


def daily_orders(spark: SparkSession, base: str) -> DataFrame:
    return marts.daily_orders(shop(spark, base))


# -- exploratory datasets ----------------------------------------------------
def top_product_names(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return explore.top_product_names(shop(spark, base), k)


def revenue_year_over_year(spark: SparkSession, base: str,
                           years=explore.DEFAULT_YEARS) -> DataFrame:
    return explore.revenue_year_over_year(shop(spark, base), years)


def revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    return explore.revenue_by_category(shop(spark, base))


def payment_method_share(spark: SparkSession, base: str) -> DataFrame:
    return explore.payment_method_share(shop(spark, base))


def customer_segment_share(spark: SparkSession, base: str) -> DataFrame:
    return explore.customer_segment_share(shop(spark, base))


def weekly_order_trend(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    return explore.weekly_order_trend(shop(spark, base), n)


def return_rate_by_orders(spark: SparkSession, base: str) -> DataFrame:
    return explore.return_rate_by_orders(shop(spark, base))


def summary_statistics(spark: SparkSession, base: str) -> DataFrame:
    return explore.summary_statistics(shop(spark, base))


# -- dashboard views ---------------------------------------------------------
def view_category_revenue(spark: SparkSession, base: str) -> DataFrame:
    return views.view_category_revenue(shop(spark, base).category_performance)


def view_monthly_trend(spark: SparkSession, base: str, lo: int = 2022,
                       hi: int = 2023) -> DataFrame:
    return views.view_monthly_trend(shop(spark, base).monthly_revenue, lo, hi)


def view_payment_share(spark: SparkSession, base: str) -> DataFrame:
    return views.view_payment_share(shop(spark, base).orders)


def view_price_revenue(spark: SparkSession, base: str) -> DataFrame:
    return views.view_price_revenue(shop(spark, base).product_performance)


def view_rfm_scatter(spark: SparkSession, base: str) -> DataFrame:
    return views.view_rfm_scatter(shop(spark, base).customer_segments)


def view_rfm_share(spark: SparkSession, base: str) -> DataFrame:
    return views.view_rfm_share(shop(spark, base).customer_segments)


def view_return_rate(spark: SparkSession, base: str) -> DataFrame:
    return views.view_return_rate(shop(spark, base).category_performance)


def view_top_products(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return views.view_top_products(shop(spark, base).product_performance, k)


def view_top_customers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return views.view_top_customers(shop(spark, base).customer_segments, k)


def view_total_revenue(spark: SparkSession, base: str) -> DataFrame:
    return views.view_total_revenue(shop(spark, base).monthly_revenue)


def customers_by_state(spark: SparkSession, base: str) -> DataFrame:
    return views.customers_by_state(shop(spark, base).customer_segments)


def units_by_category(spark: SparkSession, base: str) -> DataFrame:
    return views.units_by_category(shop(spark, base).product_performance)


def price_margin_points(spark: SparkSession, base: str) -> DataFrame:
    return views.price_margin_points(shop(spark, base).product_performance)


def customer_leaderboard(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return views.customer_leaderboard(shop(spark, base).customer_segments, k)


def sliced_monthly_revenue(spark: SparkSession, base: str,
                           price_range: tuple[float, float] | None = None,
                           **filters) -> DataFrame:
    return views.sliced_monthly_revenue(shop(spark, base), price_range, **filters)


def sliced_customer_page(spark: SparkSession, base: str, **filters) -> DataFrame:
    return views.sliced_customer_page(shop(spark, base).customer_segments, **filters)


def sliced_product_page(spark: SparkSession, base: str,
                        price_range: tuple[float, float] | None = None,
                        **filters) -> DataFrame:
    return views.sliced_product_page(shop(spark, base), price_range, **filters)


# -- status changes ----------------------------------------------------------
def apply_order_status_changes(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the changes that are new since the last run into the stored table
    of current orders, and return it. Without new changes or orders nothing is
    written."""
    s, store = shop(spark, base), output_store(spark, base)
    run_id = store.newest_with("orders_current_changes")
    stored = store.read("orders_current", run_id) if run_id else None
    applied = store.read("orders_current_changes", run_id) if run_id else status.no_applied(spark)
    start = status.initial_current(s.orders) if stored is None else status.resumed_current(s.orders, stored)
    current, fresh = status.merge_changes(start, applied, s.status_changes)
    if stored is None or not fresh.isEmpty() or not status.same_orders(start, stored):
        run = store.begin()
        run.write("orders_current", current)
        run.write("orders_current_changes", applied.unionByName(fresh))
        run.commit()
        run_id = run.run_id
    return status.current_view(store.read("orders_current", run_id))


def build_order_status_history(spark: SparkSession, base: str) -> DataFrame:
    """Revise the stored history of order statuses by the changes that are new
    since the last run, and return it. Only orders that they name are derived
    anew; if there are none, nothing is written."""
    s, store = shop(spark, base), output_store(spark, base)
    run_id = store.newest_with("order_status_events")
    stored = (store.read("order_status_history", run_id), store.read("order_status_events", run_id)) if run_id else ()
    periods, log, touched = history.revise_history(s.orders, s.status_changes, *stored)
    if not stored or not touched.isEmpty():
        run = store.begin()
        run.write("order_status_history", periods)
        run.write("order_status_events", log)
        run.commit()
        run_id = run.run_id
    return store.read("order_status_history", run_id)


# -- end-to-end jobs ---------------------------------------------------------
def publish_raw_tables(spark: SparkSession, base: str) -> DataFrame:
    return pipeline.publish_raw_tables(spark, base, output_store(spark, base))


def build_clean_layer(spark: SparkSession, base: str) -> DataFrame:
    audit, _ = pipeline.build_clean_layer(spark, base, output_store(spark, base))
    return audit


def build_marts(spark: SparkSession, base: str) -> DataFrame:
    """Build the clean layer, then the six marts from it (tables and CSV)."""
    store = output_store(spark, base)
    _, clean_run = pipeline.build_clean_layer(spark, base, store)
    return pipeline.build_marts(spark, base, store, clean_run, f"{store.root}/csv")


def build_exploratory_datasets(spark: SparkSession, base: str) -> DataFrame:
    store = output_store(spark, base)
    _, clean_run = pipeline.build_clean_layer(spark, base, store)
    return pipeline.build_exploratory_datasets(spark, base, store, clean_run)


def run_sql_reports(spark: SparkSession, base: str, texts: dict[str, str] | None = None) -> DataFrame:
    """Publish the clean tables, run the exploratory SQL reports over them, and list
    their rows; ``texts`` replaces the SQL of reports by name."""
    store = output_store(spark, base)
    _, run_id = pipeline.build_clean_layer(spark, base, store)
    tables = {name: store.read(name, run_id) for name in pipeline.CLEAN_TABLES.values()}
    return sql_reports.run_sql_reports(spark, tables, texts)


# -- stand-in data -----------------------------------------------------------
def synthesize_orders(spark: SparkSession, base: str, n: int = 5000,
                      seed: int = 42) -> DataFrame:
    """n stand-in orders over the cleaned customers of ``base``."""
    return synth.synthesize_orders(spark, shop(spark, base).customers, n, seed)


def synthesize_order_items(spark: SparkSession, base: str, n: int = 8000,
                           seed: int = 42) -> DataFrame:
    """n stand-in lines over the cleaned orders and products of ``base``."""
    s = shop(spark, base)
    return synth.synthesize_order_items(spark, s.orders, s.products, n, seed)


# -- approximate aggregates --------------------------------------------------
def approx_feature_quartiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_feature_quartiles(shop(spark, base))


def approx_monthly_buyers(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_monthly_buyers(shop(spark, base))


# -- streams -----------------------------------------------------------------
def stream_order_status_current(spark: SparkSession, base: str) -> DataFrame:
    """Run the status change stream until the feed is consumed; return the
    maintained current-orders table."""
    from orderlens.streaming import jobs
    root = stream_state_root(spark, base, jobs.STATUS_CURRENT_STATE)
    orders = shop(spark, base).orders
    jobs.drain(jobs.start_order_status_current(spark, base, root, orders))
    jobs.compact_order_status(spark, root)
    return jobs.order_status_current(spark, root, orders)


def stream_status_change_counts(spark: SparkSession, base: str) -> DataFrame:
    from orderlens.streaming import jobs
    root = stream_state_root(spark, base, jobs.CHANGE_COUNTS_STATE)
    jobs.drain(jobs.start_status_change_counts(spark, base, root))
    return jobs.status_change_counts(spark, root)


def stream_daily_orders(spark: SparkSession, base: str) -> DataFrame:
    """Run the incremental daily orders stream until both feeds are consumed;
    return the maintained mart."""
    from orderlens.streaming import daily, jobs
    root = stream_state_root(spark, base, daily.DAILY_ORDERS_STATE)
    jobs.drain(daily.start_daily_orders_stream(spark, base, root))
    daily.compact_daily_orders(spark, root)
    return daily.daily_orders_mart(spark, root)


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each first-purchase month's buyers who buy again N months on."""
    return cohorts.cohort_retention(shop(spark, base))


def status_change_latency(spark: SparkSession, base: str) -> DataFrame:
    """Days from order date to each status change, per source and status."""
    s = shop(spark, base)
    return status.status_change_latency(s.orders, s.status_changes)


def repeat_purchase_interval(spark: SparkSession, base: str) -> DataFrame:
    """Days between a buyer's consecutive delivered orders, per segment."""
    return cohorts.repeat_purchase_interval(shop(spark, base))


# -- baskets -----------------------------------------------------------------
def products_bought_together(spark: SparkSession, base: str, min_orders: int = 2) -> DataFrame:
    return baskets.products_bought_together(shop(spark, base), min_orders)


def recommend_products(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Products that each customer has not bought yet, with their names."""
    s = shop(spark, base)
    found = baskets.recommend_products(baskets.baskets(s), s.products, k)
    return found.join(s.products.select("product_id", "product_name", "category"), "product_id").select(
        "customer_id", "rank", "product_id", "product_name", "category", "score")


# -- audits ------------------------------------------------------------------
def quarantine_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Write every rejected raw row to the quarantine table, and return it."""
    return _publish(spark, base, "quarantine", audit.quarantine_rejects(shop(spark, base).raw))


def export_revisions(spark: SparkSession, base: str) -> DataFrame:
    return audit.export_revisions(shop(spark, base).raw)


def gross_profit_rollup(spark: SparkSession, base: str) -> DataFrame:
    return profit.gross_profit_rollup(shop(spark, base))


def cross_table_audit(spark: SparkSession, base: str) -> DataFrame:
    return audit.cross_table_audit(shop(spark, base))


def restate_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    s = shop(spark, base)
    return status.restate_monthly_revenue(s.orders, s.status_changes, s.items)


# -- planning ----------------------------------------------------------------
def rfm_segment_migration(spark: SparkSession, base: str, **dates) -> DataFrame:
    return rfm.rfm_segment_migration(shop(spark, base), **dates)


def campaign_audience(spark: SparkSession, base: str) -> DataFrame:
    s = shop(spark, base)
    return planning.campaign_audience(s, s.rfm_scores)


def product_stock_cover(spark: SparkSession, base: str, **window) -> DataFrame:
    return planning.product_stock_cover(shop(spark, base), **window)


def reorder_probability(spark: SparkSession, base: str, **period) -> DataFrame:
    return reorder.reorder_probability(shop(spark, base), **period)
