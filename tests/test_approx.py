import math

from pyspark.sql import functions as F

from orderlens import queries
from tests.conftest import data_dir


def test_quartiles_within_one_percent_of_rank(spark):
    base = data_dir("sf0.01")
    s = queries.shop(spark, base)
    got = {r["feature"]: r for r in queries.approx_feature_quartiles(spark, base).collect()}
    sources = {"tenure_days": s.customers, "profit_margin": s.products, "total_price": s.items}
    for feature, df in sources.items():
        values = sorted(float(r[0]) for r in df.select(feature).where(
            F.col(feature).isNotNull()).collect())
        n = len(values)
        row = got[feature]
        assert row["count"] == n
        assert row["min"] == values[0] and row["max"] == values[-1]
        for p, col in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            target = math.ceil(p * n)
            lo = values.index(row[col]) + 1
            hi = n - values[::-1].index(row[col])
            tol = 0.01 * n
            assert lo - tol <= target <= hi + tol, (feature, col)


def test_monthly_buyers_within_five_percent(spark):
    base = data_dir("sf0.01")
    s = queries.shop(spark, base)
    exact = {r[0]: (r[1], r[2]) for r in (
        s.orders.where((F.col("status") == "Delivered") & F.col("customer_id").isNotNull())
        .groupBy(F.date_format("order_date", "yyyy-MM"))
        .agg(F.count_distinct("customer_id"), F.count_distinct("order_id")).collect())}
    got = {r[0]: (r[1], r[2]) for r in queries.approx_monthly_buyers(spark, base).collect()}
    assert set(got) == set(exact)
    for month, (b, o) in exact.items():
        gb, go = got[month]
        for e, g in ((b, gb), (o, go)):
            if e < 100:
                assert g == e
            else:
                assert abs(g - e) <= 0.05 * e
