from pyspark.sql import functions as F

from orderlens import queries
from orderlens.functions import LAKH, MILLION, money_label, with_money_labels
from orderlens.operators import table_counts
from orderlens.plans import sql_reports
from orderlens.sources import run_sql
from tests.compare import assert_same
from tests.conftest import data_dir

# The top products report as SQL text, bound to the cleaned tables.
TOP_PRODUCTS_TEXT = """
SELECT p.product_id, p.product_name, p.category, p.brand,
       sum(i.quantity) AS total_units_sold, CAST(sum(i.total_price) AS DOUBLE) AS total_revenue
FROM order_items_clean i
JOIN orders_clean o ON i.order_id = o.order_id
JOIN products_clean p ON i.product_id = p.product_id
WHERE o.status = :status
GROUP BY p.product_id, p.product_name, p.category, p.brand
ORDER BY sum(i.total_price) DESC, p.product_id LIMIT :k"""


def test_sql_text_over_named_tables_equals_dataframe_report(spark):
    base = data_dir("sf0.01")
    s = queries.shop(spark, base)
    got = run_sql(spark, TOP_PRODUCTS_TEXT,
                  {"order_items_clean": s.items, "orders_clean": s.orders,
                   "products_clean": s.products}, status="Delivered", k=10)
    assert got.collect() == queries.top_products(spark, base).collect()


def test_money_labels(spark):
    df = spark.createDataFrame([(48814012.5, 1234.5)], "total_revenue double, other double")
    row = df.select(money_label("total_revenue", 0).alias("a"),
                    money_label("total_revenue", 1, MILLION, "M").alias("b"),
                    money_label("total_revenue", 1, LAKH, "L").alias("c")).first()
    assert (row.a, row.b, row.c) == ("₹48,814,012", "₹48.8M", "₹488.1L")
    labelled = with_money_labels(df).first()
    assert labelled.total_revenue == "₹48,814,012.50" and labelled.other == 1234.5


def test_table_counts(spark):
    a = spark.range(5)
    b = spark.range(3).withColumn("x", F.lit(1))
    got = {r.table_name: (r.row_count, r.column_count)
           for r in table_counts({"a": a, "b": b}).collect()}
    assert got == {"a": (5, 1), "b": (3, 2)}


def test_names_end_with_the_call(spark):
    spark.range(3).createOrReplaceTempView("orders_clean")
    before = {t.name for t in spark.catalog.listTables()}
    got = run_sql(spark, "WITH a AS (SELECT * FROM orders_clean) SELECT count(*) AS n FROM a -- all\n;",
                  {"orders_clean": spark.range(7)})
    assert got.first().n == 7 and {t.name for t in spark.catalog.listTables()} == before
    assert spark.table("orders_clean").count() == 3
    spark.catalog.dropTempView("orders_clean")


def test_sql_reports_equal_the_dataframe_reports(spark):
    for folder in ("sf0.001", "odd"):
        base = data_dir(folder)
        listed = {}
        for r in queries.run_sql_reports(spark, base).orderBy("report", "row_no").collect():
            listed.setdefault(r.report, []).append((r.label, r.order_count, r.money))
        money = lambda x: None if x is None else f"₹{x:,.2f}"
        want = {name: [(r[label], r[orders], money(r[amount]) if amount else None)
                       for r in getattr(queries, name)(spark, base).collect()]
                for name, (label, orders, amount, _) in sql_reports.LISTED.items()}
        assert listed == want
        for name in want:  # every column, not only those listed
            s = queries.shop(spark, base)
            tables = {"customers_clean": s.customers, "products_clean": s.products, "orders_clean": s.orders, "order_items_clean": s.items}
            got = run_sql(spark, sql_reports.report_text(name), tables)
            assert_same(got, getattr(queries, name)(spark, base).toPandas())


def test_a_report_can_be_replaced(spark):
    text = "SELECT 'x' AS category, -12 AS total_revenue, 5 AS total_orders"
    got = queries.run_sql_reports(spark, data_dir("sf0.001"), {"category_revenue_brief": text})
    assert tuple(got.where("report = 'category_revenue_brief'").first())[1:] == (1, "x", 5, "₹-12.00")
