"""Small hand-built shops whose results are known in advance.

All names, ids and values below are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import pytest

from orderlens import queries
from orderlens.plans import rfm
from orderlens.sources import RAW_SCHEMAS


def write_shop(spark, customers, products, orders, items, changes=()):
    base = tempfile.mkdtemp(prefix="shop-")
    for name, rows in (("shop_customers", customers), ("shop_products", products),
                       ("shop_orders", orders), ("shop_order_items", items),
                       ("order_status_changes", changes)):
        spark.createDataFrame(list(rows), RAW_SCHEMAS[name]).write.parquet(
            os.path.join(base, f"{name}.parquet"))
    return base


@pytest.fixture(scope="module")
def metric_shop(spark):
    customers = [("C1", "Ann Example", "ann@example.org", None, "Female", "Town", "State",
                  "Land", "2022-01-01", "New", 0)]
    products = [("P1", "Lamp", "Home", "Light", "Brand", "100", "60", 10, 0)]
    orders = [("O1", "C1", "2022-01-01", "Delivered", "UPI", "Town", "State", 0),
              ("O2", "C1", "2022-01-02", "Returned", "UPI", "Town", "State", 1),
              ("O3", "C1", "2022-01-03", "Delivered", "COD", "Town", "State", 2),
              ("O4", "C1", "2022-01-24", "Delivered", "UPI", "Town", "State", 3)]
    lines = [(1, "O1", "P1", "1", "100", "0", None), (2, "O1", "P1", "1", "50", "0", None),
             (3, "O2", "P1", "1", "30", "0", None), (4, "O2", "P1", "1", "20", "0", None),
             (5, "O3", "P1", "1", "50", "0", None)]
    return write_shop(spark, customers, products, orders, lines)


def one(df, col):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


def test_three_return_rates(spark, metric_shop):
    assert one(queries.return_rate_lines_per_order(spark, metric_shop), "return_rate_pct") == 66.67
    assert one(queries.category_performance(spark, metric_shop), "return_rate_pct") == 33.33
    assert one(queries.return_rate_by_lines(spark, metric_shop), "return_rate_pct") == 40.0
    assert one(queries.return_rate_by_orders(spark, metric_shop), "return_rate_pct") == \
        pytest.approx(100 / 3)


def test_two_order_values_and_shares(spark, metric_shop):
    assert one(queries.kpi_summary(spark, metric_shop), "avg_order_value") == 66.67
    assert one(queries.monthly_revenue(spark, metric_shop), "avg_order_value") == 100.0
    assert one(queries.monthly_order_value(spark, metric_shop), "avg_order_value") == 100.0
    assert one(queries.category_revenue(spark, metric_shop), "revenue_share_pct") == 80.0
    assert one(queries.category_gross_share(spark, metric_shop), "share_pct") == 100.0
    assert one(queries.rfm_metrics(spark, metric_shop), "frequency") == 3
    assert one(queries.top_customers(spark, metric_shop), "total_orders") == 2


def test_daily_and_weekly_series(spark, metric_shop):
    daily = queries.daily_orders(spark, metric_shop).collect()
    assert [(r.order_date, r.order_count) for r in daily] == [
        ("2022-01-01", 1), ("2022-01-02", 0), ("2022-01-03", 1)]
    assert daily[1].avg_order_value == 0.0
    weekly = queries.weekly_order_trend(spark, metric_shop).collect()
    assert [r.week_end.day for r in weekly] == [2, 9, 16, 23, 30]
    assert [r.order_count for r in weekly] == [2, 1, 0, 0, 1]
    assert [r.rolling_mean for r in weekly] == [2, 1.5, 1, 0.75, 0.5]


def test_cleaning_corner_cases(spark):
    customers = [
        ("C1", "Ann", "\t A@X.ORG ", None, "Female", None, "S", "L", "2023-12-22", "New", 0),
        ("C2", "Bo", "b@x.org", None, "Male", "T", "S", "L", "2022-02-30", "New", 1),
        ("C2", "Bo", "second@x.org", None, "Male", "T", "S", "L", "2022-03-01", "New", 2),
        ("C2", "Bo", "third@x.org", None, "Male", "T", "S", "L", "2022-03-02", "New", 3)]
    products = [("P1", "A", "Cat", "S", "B", "200", "150", 1, 0),
                ("P2", "B", "Cat", "S", "B", "abc", "5", 1, 1),
                ("P3", "C", "Cat", "S", "B", "0", "5", 1, 2)]
    orders = [("O1", "C1", "2022-01-01", "Delivered ", "UPI", "T", "S", 0)]
    lines = [(1, "O1", "P1", "2", "100", "15", "1"),
             (2, "O1", "P1", "0", "100", "0", None), (3, "O1", "P1", "1", "-1", "0", None),
             (4, "O1", "P1", "x", "100", "0", None), (5, "O1", "P1", "NaN", "100", "0", None),
             (6, "O1", "P1", "1", "100", None, None),
             (7, "O1", "P1", "1", "100", "150", None), (7, "O1", "P1", "1", "100", "150", None)]
    base = write_shop(spark, customers, products, orders, lines)
    c = {r.customer_id: r for r in queries.clean_customers(spark, base).collect()}
    assert c["C1"].email == "a@x.org" and c["C1"].tenure_days == 10 and c["C1"].city is None
    assert c["C2"].email == "second@x.org"
    margins = {r.product_id: r.profit_margin for r in queries.clean_products(spark, base).collect()}
    assert margins == {"P1": 25.0, "P2": None, "P3": None}
    o = queries.clean_orders(spark, base).first()
    assert (o.order_year, o.order_month, o.order_quarter, o.order_weekday,
            o.order_week_number) == (2022, 1, "Q1", "Saturday", 52)
    assert one(queries.kpi_summary(spark, base), "delivered_orders") == 0
    items = sorted((r.item_id, float(r.total_price))
                   for r in queries.clean_order_items(spark, base).collect())
    assert items == [(1, 170.0), (7, -50.0), (7, -50.0)]
    audit = {r.table_name: r for r in queries.cleaning_audit(spark, base).collect()}
    assert (audit["customers"].bad_dates, audit["customers"].duplicate_ids) == (1, 1)
    assert (audit["order_items"].invalid_values, audit["order_items"].null_totals) == (2, 3)
    k = queries.kpi_summary(spark, base).first()
    assert (k.total_revenue, k.avg_order_value, k.avg_items_per_order, k.top_category) == \
        (0.0, 0.0, None, "N/A")


def test_rfm_seven_customers_cover_all_segments(spark):
    metrics = spark.createDataFrame([
        ("C0001", dt.date(2023, 12, 31), 1, 9, 900.0),
        ("C0002", dt.date(2023, 12, 22), 10, 5, 500.0),
        ("C0003", dt.date(2022, 11, 27), 400, 1, 0.0),
        ("C0004", dt.date(2023, 6, 15), 200, 2, 200.0),
        ("C0005", dt.date(2023, 12, 2), 30, 1, 50.0),
        ("C0006", dt.date(2023, 12, 12), 20, 2, 200.0),
        ("C0007", dt.date(2023, 3, 7), 300, 2, 120.0),
    ], "customer_id string, last_order_date date, recency int, frequency long, monetary double")
    got = {r.customer_id: (r.rfm_score, r.rfm_segment) for r in rfm.rfm_scores(metrics).collect()}
    assert got == {
        "C0001": ("444", "Champions"), "C0002": ("444", "Champions"),
        "C0003": ("111", "Lost"), "C0004": ("222", "At Risk"), "C0005": ("311", "Others"),
        "C0006": ("323", "Others"), "C0007": ("132", "Loyal Customers")}


def test_cohort_retention_counts_later_months(spark):
    customers = [("C1", "A", "a@x.org", None, "Male", "T", "S", "L", "2021-01-01", "New", 0),
                 ("C2", "B", "b@x.org", None, "Male", "T", "S", "L", "2021-01-01", "New", 1)]
    products = [("P1", "Lamp", "Home", "Light", "Brand", "100", "60", 10, 0)]
    orders = [("O1", "C1", "2022-01-05", "Delivered", "UPI", "T", "S", 0),
              ("O2", "C1", "2022-01-20", "Delivered", "UPI", "T", "S", 1),
              ("O3", "C1", "2022-03-02", "Delivered", "UPI", "T", "S", 2),
              ("O4", "C2", "2022-01-09", "Delivered", "UPI", "T", "S", 3),
              ("O5", "C2", "2022-02-01", "Cancelled", "UPI", "T", "S", 4)]
    base = write_shop(spark, customers, products, orders, [])
    got = [(r.cohort_month, r.months_since, r.cohort_size, r.active_customers, r.retention_pct)
           for r in queries.cohort_retention(spark, base).collect()]
    assert got == [("2022-01", 0, 2, 2, 100.0), ("2022-01", 2, 2, 1, 50.0)]


def test_hot_id_repeated_thousands_of_times(spark):
    n = 6000
    rows = [("C1", f"Name {i}", f"c{i}@x.org", None, "Male", "T", "S", "L",
             "2022-02-30" if i == 0 else "2022-03-01", "New", n - i) for i in range(n)]
    rows.append(("C2", "Other", "o@x.org", None, "Male", "T", "S", "L", "2022-03-01", "New", 0))
    base = write_shop(spark, rows, [], [], [])
    got = {r.customer_id: r.email for r in queries.clean_customers(spark, base).collect()}
    # load_seq n - i: the row i = 0 is exported last; the earliest valid row is i = n - 1.
    assert got == {"C1": f"c{n - 1}@x.org", "C2": "o@x.org"}
    audit = {r.table_name: r for r in queries.cleaning_audit(spark, base).collect()}["customers"]
    assert (audit.rows_before, audit.rows_after, audit.bad_dates, audit.duplicate_ids) == \
        (n + 1, 2, 1, n - 2)


def test_repeat_purchase_interval_uses_consecutive_orders(spark):
    customers = [("C1", "A", "a@x.org", None, "Male", "T", "S", "L", "2021-01-01", "New", 0),
                 ("C2", "B", "b@x.org", None, "Male", "T", "S", "L", "2021-01-01", "Premium", 1)]
    orders = [("O1", "C1", "2022-01-01", "Delivered", "UPI", "T", "S", 0),
              ("O2", "C1", "2022-01-03", "Delivered", "UPI", "T", "S", 1),
              ("O3", "C1", "2022-01-03", "Cancelled", "UPI", "T", "S", 2),
              ("O4", "C1", "2022-01-10", "Delivered", "UPI", "T", "S", 3),
              ("O5", "C2", "2022-01-09", "Delivered", "UPI", "T", "S", 4)]
    base = write_shop(spark, customers, [], orders, [])
    got = [(r.customer_segment, r.gaps, r.mean_days, r.median_days)
           for r in queries.repeat_purchase_interval(spark, base).collect()]
    assert got == [("New", 2, 4.5, 4.5)]
