import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.functions import exact_ratio, parse_date, parse_number, round_half_even, trim_unicode
from orderlens.operators import describe_columns, fill_calendar, global_rank, rank_quartile


def test_rounding_rules(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (-1, 8), (5, 2), (7, 2)], "n long, d long")
    got = df.select(
        exact_ratio("n", "d", 2, "half_up").alias("up"),
        exact_ratio("n", "d", 2, "half_even").alias("even"),
        exact_ratio(F.col("n") * 100, "d", 0, "half_even").alias("pct")).collect()
    assert [r.up for r in got] == [0.13, 0.33, -0.13, 2.5, 3.5]
    assert [r.even for r in got] == [0.12, 0.33, -0.12, 2.5, 3.5]
    assert [r.pct for r in got] == [12.0, 33.0, -12.0, 250.0, 350.0]
    assert df.select(exact_ratio("n", F.lit(0), 2)).first()[0] is None
    one = spark.createDataFrame([(0.125,), (2.675,), (0.375,)], "x double")
    # Scale then round half to even: 2.675 * 100 is exactly 267.5 in double.
    assert [r[0] for r in one.select(round_half_even("x", 2)).collect()] == [0.12, 2.68, 0.38]


def test_parsing_and_trimming(spark):
    # Made-up exported text with the kinds of noise seen in the exports.
    rows = [("\t A@X.ORG  ", "2.5", "2022-02-30"), ("　Books　", "NaN", "2024-02-29"),
            (None, "-5.0", "31/12/2022"), ("a b", "", "2022-1-5"), ("x", "1e3", None)]
    df = spark.createDataFrame(rows, "s string, n string, d string")
    got = df.select(trim_unicode("s").alias("s"), parse_number("n").alias("n"),
                    parse_date("d").cast("string").alias("d")).collect()
    assert [r.s for r in got] == ["A@X.ORG", "Books", None, "a b", "x"]
    assert [r.n for r in got] == [2.5, None, -5.0, None, None]
    assert [r.d for r in got] == [None, "2024-02-29", None, None, None]


@pytest.mark.parametrize("parts", [None, 1, 3, 7])
def test_global_rank_matches_brute_force_with_heavy_ties(spark, parts):
    rng = random.Random(parts)
    # One value holds about a third of all rows, as a hot key would.
    rows = [(f"C{i:05d}", 1 if rng.random() < 0.34 else rng.randint(0, 40)) for i in range(3000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "customer_id string, frequency long").repartition(5)
    ranked = global_rank(df, "frequency", "customer_id", "r", num_partitions=parts)
    got = {r.customer_id: r.r for r in ranked.collect()}
    expected = {cid: i + 1 for i, (cid, _) in enumerate(sorted(rows, key=lambda t: (t[1], t[0])))}
    assert got == expected


def test_rank_quartiles_match_qcut_on_ranks(spark):
    for n in (1, 2, 5, 6, 7, 8, 11, 101):
        df = spark.range(1, n + 1).withColumn("n", F.lit(n))
        got = [r[0] for r in df.select(rank_quartile("id", "n")).orderBy("id").collect()]
        if n == 1:
            assert got == [1]
            continue
        want = pd.qcut(pd.Series(range(1, n + 1)), 4, labels=[1, 2, 3, 4]).astype(int).tolist()
        assert got == want, n


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    r = describe_columns(df, "x", "x").first()
    assert (r["count"], r["q25"], r["median"], r["q75"]) == (4, 1.75, 3.0, 5.5)
    assert r["std"] == pytest.approx(pd.Series([1, 2, 4, 10]).std())


def test_fill_calendar_adds_zero_days(spark):
    df = spark.createDataFrame([("2022-01-01", 2), ("2022-01-04", 1)], "d string, n long") \
        .select(F.to_date("d").alias("d"), "n")
    got = fill_calendar(df, "d", 1, {"n": F.lit(0).cast("long")}).orderBy("d").collect()
    assert [r.n for r in got] == [2, 0, 0, 1]
    empty = df.where(F.lit(False))
    assert fill_calendar(empty, "d", 1, {"n": F.lit(0)}).count() == 0


def test_null_profile_and_surplus_copies(spark):
    from orderlens.operators import column_profile, null_profile, surplus_copies
    df = spark.createDataFrame([("a", None, 1), ("a", None, 2), ("b", "x", 3), (None, None, 4)],
                               "k string, v string, seq long")
    nulls = {r.column_name: (r.null_count, r.null_pct) for r in null_profile(df, "t").collect()}
    assert nulls == {"k": (1, 25.0), "v": (3, 75.0), "seq": (0, 0.0)}
    assert surplus_copies(df, ignore=("seq",)).first()[0] == 1
    assert surplus_copies(df).first()[0] == 0
    prof = {r.column_name: (r.row_count, r.null_count, r.duplicate_rows)
            for r in column_profile(df, "t", ignore=("seq",)).collect()}
    assert prof == {"k": (4, 1, 1), "v": (4, 3, 1), "seq": (4, 0, 1)}
