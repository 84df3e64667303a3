from pyspark.sql import functions as F

from orderlens import queries
from tests.conftest import data_dir


def _brute_force(spark, base, price_range=None, **filters):
    s = queries.shop(spark, base)
    rows = (s.sales_fact.join(s.products.select("product_id", "price"), "product_id", "left")
            .join(s.rfm_scores.select("customer_id", "rfm_segment"), "customer_id", "left"))
    for attr, values in filters.items():
        rows = rows.where(F.col(attr).isin(list(values)))
    if price_range:
        rows = rows.where(F.col("price").between(*price_range))
    rows = rows.where(F.col("status") == "Delivered")
    return {(r[0], r[1]): (r[2], float(r[3])) for r in rows.groupBy("order_year", "order_month").agg(
        F.count_distinct("order_id"), F.sum("total_price")).collect()}


def _got(df):
    return {(r.order_year, r.order_month): (r.order_count, r.total_revenue) for r in df.collect()}


def test_no_filter_equals_monthly_revenue(spark):
    base = data_dir("sf0.01")
    got = _got(queries.sliced_monthly_revenue(spark, base))
    monthly = {(r.year, r.month): (r.order_count, r.total_revenue)
               for r in queries.monthly_revenue(spark, base).collect()}
    assert got == monthly


def test_filters_equal_brute_force(spark):
    base = data_dir("odd")
    cases = [
        dict(category=["Books", "Beauty"]),
        dict(price_range=(500.0, 3000.0), payment_method=["UPI"]),
        dict(rfm_segment=["Champions"], order_quarter=["Q1", "Q4"]),
        dict(customer_segment=["Premium"], state=["Miravel", "Tasquen"], order_year=[2023]),
        dict(brand=["Voltik"]),
    ]
    for case in cases:
        price = case.pop("price_range", None)
        got = _got(queries.sliced_monthly_revenue(spark, base, price_range=price, **case))
        assert got == _brute_force(spark, base, price, **case), case


def test_page_filters_keep_the_unfiltered_rows_that_pass(spark):
    base = data_dir("odd")
    every = queries.sliced_customer_page(spark, base).collect()
    kept = queries.sliced_customer_page(spark, base, rfm_segment=["Lost", "Others"], state=["Miravel"]).collect()
    assert kept and kept == [r for r in every if r.rfm_segment in ("Lost", "Others") and r.state == "Miravel"]
    assert sum(r.customer_count for r in every) == queries.clean_customers(spark, base).count()
    every = queries.sliced_product_page(spark, base).collect()
    kept = queries.sliced_product_page(spark, base, category=["Books"]).collect()
    assert kept and kept == [r for r in every if r.category == "Books"]
    cheap = queries.sliced_product_page(spark, base, price_range=(0.0, 500.0)).collect()
    assert 0 < sum(r.product_count for r in cheap) < sum(r.product_count for r in every)


def test_slice_without_segments_starts_no_ranking(spark):
    queries.clear_cache()
    queries.sliced_monthly_revenue(spark, data_dir("odd"), category=["Books"])
    assert "rfm_scores" not in vars(queries.shop(spark, data_dir("odd")))
