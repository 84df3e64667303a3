import datetime as dt

from pyspark.sql import functions as F

from orderlens import queries
from orderlens.plans import planning, reorder, rfm
from orderlens.plans.shop import Shop
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for


def test_lists_match_reference_sql(spark):
    for folder in ("sf0.01", "odd"):
        base = data_dir(folder)
        assert_same(queries.campaign_audience(spark, base), duck_for(base).sql(planning.CAMPAIGN_AUDIENCE_SQL))
        assert_same(queries.product_stock_cover(spark, base), duck_for(base).sql(planning.PRODUCT_STOCK_COVER_SQL))


def test_stock_cover_counts_both_ends_of_its_window(spark):
    day = dt.date(2023, 6, 30)
    orders = spark.createDataFrame([(f"O{n}", day - dt.timedelta(days=n), "Delivered") for n in (-1, 0, 9, 10)],
                                   "order_id string, order_date date, status string")
    items = spark.createDataFrame([(f"O{n}", "P1", q) for n, q in ((-1, 1.0), (0, 2.0), (9, 4.0), (10, 8.0))],
                                  "order_id string, product_id string, quantity double")
    products = spark.createDataFrame([("P1", "a", "b", 12), ("P2", "a", "b", 12)],
                                     "product_id string, product_name string, category string, stock_quantity int")
    got = planning.product_stock_cover(Shop.from_clean(spark, "", None, products, orders, items), day, 10)
    assert sorted((r.product_id, r.units_sold, r.days_of_cover) for r in got.collect()) == [("P1", 6.0, 20.0), ("P2", 0.0, None)]


def test_nobody_moves_between_equal_dates(spark):
    s = queries.shop(spark, data_dir("sf0.001"))
    day = dt.date(2023, 6, 1)
    moves = rfm.rfm_segment_migration(s, day, day).collect()
    assert moves and all(r.segment_before == r.segment_after and r.pct_of_before == 100.0 for r in moves)


def test_migration_starts_and_ends_with_the_scores(spark):
    s = queries.shop(spark, data_dir("sf0.01"))
    moves = rfm.rfm_segment_migration(s)
    after = {r[0]: r[1] for r in moves.groupBy("segment_after").agg(F.sum("customer_count")).collect()}
    assert after == {r[0]: r[1] for r in s.rfm_scores.groupBy("rfm_segment").count().collect()}
    before = {r[0]: r[1] for r in moves.where("segment_before IS NOT NULL").groupBy("segment_before").agg(F.sum("customer_count")).collect()}
    assert before == {r[0]: r[1] for r in rfm.scores_at(s, dt.date(2023, 1, 1)).groupBy("rfm_segment").count().collect()}


def test_reorder_probabilities_rank_customers_and_ignore_the_future(spark):
    s = queries.shop(spark, data_dir("sf0.01"))
    rows = reorder.reorder_probability(s).toPandas()
    assert rows.customer_id.is_unique and rows.reorder_probability.between(0, 1).all()
    again, other = (rows.reorder_probability[rows.reordered == x] for x in (True, False))
    ranks = rows.reorder_probability.rank()
    pairs = (ranks[rows.reordered].sum() - len(again) * (len(again) + 1) / 2) / (len(again) * len(other))
    assert pairs >= 0.6
    assert abs(rows.reorder_probability.mean() - rows.reordered.mean()) < 0.05
    early = s.orders.where(F.col("order_date") <= F.lit(reorder.CUTOFF))
    past = Shop.from_clean(spark, s.base, s.customers, s.products, early, s.items)
    alone = reorder.reorder_probability(past).toPandas().set_index("customer_id")
    assert not alone.reordered.any()
    assert (rows.set_index("customer_id").reorder_probability - alone.reorder_probability).abs().max() < 1e-9


def test_reorder_probability_without_a_past(spark):
    s = queries.shop(spark, data_dir("sf0.001"))
    first = s.orders.agg(F.min("order_date")).first()[0]
    rows = reorder.reorder_probability(s, first, 30).collect()
    assert rows and all(r.reorder_probability == 0.5 for r in rows)
