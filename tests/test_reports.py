import pytest

from orderlens import queries
from orderlens.plans import cleaning, cohorts, explore, marts, reports, rfm, views
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    ("clean_customers", cleaning.CLEAN_CUSTOMERS_SQL, False),
    ("clean_products", cleaning.CLEAN_PRODUCTS_SQL, False),
    ("clean_orders", cleaning.CLEAN_ORDERS_SQL, False),
    ("clean_order_items", cleaning.CLEAN_ORDER_ITEMS_SQL, False),
    ("orders_by_year", cleaning.ORDERS_BY_YEAR_SQL, False),
    ("quality_report", cleaning.QUALITY_REPORT_SQL, True),
    ("order_status_distribution", cleaning.ORDER_STATUS_DISTRIBUTION_SQL, False),
    ("cleaning_audit", cleaning.CLEANING_AUDIT_SQL, False),
    ("feature_stats", cleaning.FEATURE_STATS_SQL, False),
    ("top_products", reports.TOP_PRODUCTS_SQL, True),
    ("monthly_revenue_trend", reports.MONTHLY_REVENUE_TREND_SQL, True),
    ("category_revenue", reports.CATEGORY_REVENUE_SQL, False),
    ("category_revenue_brief", reports.CATEGORY_REVENUE_BRIEF_SQL, False),
    ("category_item_value", reports.CATEGORY_ITEM_VALUE_SQL, False),
    ("customers_by_segment", reports.CUSTOMERS_BY_SEGMENT_SQL, False),
    ("top_customers", reports.TOP_CUSTOMERS_SQL, True),
    ("top_customers_brief", reports.TOP_CUSTOMERS_BRIEF_SQL, True),
    ("top_customers_compact", reports.TOP_CUSTOMERS_COMPACT_SQL, True),
    ("payment_method_breakdown", reports.PAYMENT_METHOD_BREAKDOWN_SQL, False),
    ("payment_method_brief", reports.PAYMENT_METHOD_BRIEF_SQL, False),
    ("return_rate_lines_per_order", reports.RETURN_RATE_LINES_PER_ORDER_SQL, False),
    ("monthly_order_value", reports.MONTHLY_ORDER_VALUE_SQL, True),
    ("monthly_order_value_in_years", reports.MONTHLY_ORDER_VALUE_IN_YEARS_SQL, True),
    ("category_gross_share", reports.CATEGORY_GROSS_SHARE_SQL, False),
    ("return_rate_by_lines", reports.RETURN_RATE_BY_LINES_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql, ordered):
    from tests.conftest import data_dir
    base = data_dir(folder)
    got = getattr(queries, name)(spark, base)
    assert_same(got, duck_for(base).sql(sql), ordered=ordered)


MORE = [
    ("rfm_metrics", rfm.RFM_METRICS_SQL, False),
    ("rfm_scores", rfm.RFM_SCORES_SQL, False),
    ("rfm_points", rfm.RFM_POINTS_SQL, False),
    ("rfm_segment_distribution", rfm.RFM_SEGMENT_DISTRIBUTION_SQL, False),
    ("rfm_segment_profile", rfm.RFM_SEGMENT_PROFILE_SQL, False),
    ("customer_spend_rank", rfm.CUSTOMER_SPEND_RANK_SQL, False),
    ("segment_category_revenue", rfm.SEGMENT_CATEGORY_REVENUE_SQL, False),
    ("kpi_summary", marts.KPI_SUMMARY_SQL, False),
    ("monthly_revenue", marts.MONTHLY_REVENUE_SQL, True),
    ("category_performance", marts.CATEGORY_PERFORMANCE_SQL, False),
    ("customer_segments", marts.CUSTOMER_SEGMENTS_SQL, False),
    ("product_performance", marts.PRODUCT_PERFORMANCE_SQL, False),
    ("daily_orders", marts.DAILY_ORDERS_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", MORE, ids=[c[0] for c in MORE])
def test_scores_and_marts_match_reference_sql(spark, folder, name, sql, ordered):
    from tests.conftest import data_dir
    base = data_dir(folder)
    got = getattr(queries, name)(spark, base)
    assert_same(got, duck_for(base).sql(sql), ordered=ordered)


VIEWS = [
    ("build_sales_fact", explore.SALES_FACT_SQL, False),
    ("top_product_names", explore.TOP_PRODUCT_NAMES_SQL, True),
    ("revenue_year_over_year", explore.REVENUE_YEAR_OVER_YEAR_SQL, False),
    ("revenue_by_category", explore.REVENUE_BY_CATEGORY_SQL, False),
    ("payment_method_share", explore.PAYMENT_METHOD_SHARE_SQL, False),
    ("customer_segment_share", explore.CUSTOMER_SEGMENT_SHARE_SQL, False),
    ("weekly_order_trend", explore.WEEKLY_ORDER_TREND_SQL, True),
    ("return_rate_by_orders", explore.RETURN_RATE_BY_ORDERS_SQL, False),
    ("summary_statistics", explore.SUMMARY_STATISTICS_SQL, False),
    ("view_category_revenue", views.VIEW_CATEGORY_REVENUE_SQL, False),
    ("view_monthly_trend", views.VIEW_MONTHLY_TREND_SQL, False),
    ("view_payment_share", views.VIEW_PAYMENT_SHARE_SQL, False),
    ("view_price_revenue", views.VIEW_PRICE_REVENUE_SQL, False),
    ("view_rfm_scatter", views.VIEW_RFM_SCATTER_SQL, False),
    ("view_rfm_share", views.VIEW_RFM_SHARE_SQL, False),
    ("view_return_rate", views.VIEW_RETURN_RATE_SQL, False),
    ("view_top_products", views.VIEW_TOP_PRODUCTS_SQL, True),
    ("view_top_customers", views.VIEW_TOP_CUSTOMERS_SQL, False),
    ("view_total_revenue", views.VIEW_TOTAL_REVENUE_SQL, False),
    ("customers_by_state", views.CUSTOMERS_BY_STATE_SQL, False),
    ("units_by_category", views.UNITS_BY_CATEGORY_SQL, False),
    ("price_margin_points", views.PRICE_MARGIN_POINTS_SQL, False),
    ("customer_leaderboard", views.CUSTOMER_LEADERBOARD_SQL, True),
    ("sliced_monthly_revenue", views.SLICED_MONTHLY_REVENUE_SQL, False),
    ("sliced_customer_page", views.SLICED_CUSTOMER_PAGE_SQL, False),
    ("sliced_product_page", views.SLICED_PRODUCT_PAGE_SQL, False),
    ("cohort_retention", cohorts.COHORT_RETENTION_SQL, True),
    ("repeat_purchase_interval", cohorts.REPEAT_PURCHASE_INTERVAL_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", VIEWS, ids=[c[0] for c in VIEWS])
def test_datasets_and_views_match_reference_sql(spark, folder, name, sql, ordered):
    from tests.conftest import data_dir
    base = data_dir(folder)
    got = getattr(queries, name)(spark, base)
    assert_same(got, duck_for(base).sql(sql), ordered=ordered)
