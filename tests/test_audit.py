import pytest
from pyspark.sql import functions as F

from orderlens import queries
from orderlens.plans import audit, profit
from orderlens.plans.shop import Shop
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for

RAW = {"customers": "shop_customers", "products": "shop_products", "orders": "shop_orders", "order_items": "shop_order_items"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_and_clean_rows_add_up_to_the_exports(spark, folder):
    base = data_dir(folder)
    s = queries.shop(spark, base)
    rejects = queries.quarantine_rejects(spark, base)
    counts = {(r.table_name, r.reason): r["count"] for r in rejects.groupBy("table_name", "reason").count().collect()}
    columns = {"bad_dates": "bad_date", "duplicate_ids": "duplicate_id", "invalid_values": "invalid_value", "null_totals": "null_total"}
    for row in queries.cleaning_audit(spark, base).collect():
        assert {reason: row[column] for column, reason in columns.items()} == {
            reason: counts.get((row.table_name, reason), 0) for reason in columns.values()}
    for table, source in RAW.items():
        raw = s.raw[source]
        back = rejects.where(F.col("table_name") == table).select(F.from_json("raw_row", raw.schema).alias("r")).select("r.*")
        assert back.exceptAll(raw).count() == 0
        if table == "orders":
            kept = raw.exceptAll(back).select("order_id", "status")
            assert sorted(kept.collect()) == sorted(s.orders.select("order_id", "status").collect())


def test_rows_sent_many_times_are_counted(spark):
    row = ("P1", "x", "Books", "a", "b", "10", "5", 3, 7)
    columns = "product_id string, product_name string, category string, sub_category string, brand string, price string, cost_price string, stock_quantity int, load_seq long"
    raw = spark.createDataFrame([row] * 5 + [("P1", *row[1:8], 9), ("P2", *row[1:])], columns)
    got = audit._keyed_rejects("products", raw, "product_id", None).groupBy("row_key", "load_seq", "reason").count().collect()
    assert sorted(map(tuple, got)) == [("P1", 7, "duplicate_id", 4), ("P1", 9, "duplicate_id", 1)]


def test_cross_table_checks(spark):
    for folder in ("sf0.01", "odd"):
        base = data_dir(folder)
        assert_same(queries.cross_table_audit(spark, base), duck_for(base).sql(audit.CROSS_TABLE_AUDIT_SQL))


def test_cross_table_checks_of_empty_tables(spark):
    s = queries.shop(spark, data_dir("sf0.001"))
    none = Shop.from_clean(spark, s.base, *[t.limit(0) for t in (s.customers, s.products, s.orders, s.items)])
    none.__dict__["raw"] = {name: df.limit(0) for name, df in s.raw.items()}
    rows = audit.cross_table_audit(none).collect()
    assert len(rows) == 6 and all((r.checked, r.failed) == (0, 0) for r in rows)


def test_revisions_and_profit_match_reference_sql(spark):
    for folder in ("sf0.01", "odd"):
        base = data_dir(folder)
        got = queries.gross_profit_rollup(spark, base)
        assert_same(got, duck_for(base).sql(profit.GROSS_PROFIT_ROLLUP_SQL))
        totals = [round(r[1], 2) for r in got.groupBy("level").agg(F.sum("revenue")).collect()]
        assert len(totals) == 4 and max(totals) - min(totals) < 0.05
        assert_same(queries.export_revisions(spark, base), duck_for(base).sql(audit.EXPORT_REVISIONS_SQL))
