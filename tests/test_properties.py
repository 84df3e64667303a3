"""Differential property tests against pandas, NumPy and exact fractions."""

import datetime as dt
from fractions import Fraction

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions import exact_ratio, round_half_even, week_ending_sunday
from orderlens.operators import fill_calendar, trailing_mean, value_quartile

SETTINGS = settings(max_examples=8, deadline=None)


def _half_up(n: int, d: int, places: int) -> float:
    x = Fraction(n, d) * 10 ** places
    q = abs(x.numerator) // x.denominator
    if abs(x) - q >= Fraction(1, 2):
        q += 1
    return float(Fraction(q if x >= 0 else -q, 10 ** places))


def _half_even(n: int, d: int, places: int) -> float:
    x = Fraction(n, d) * 10 ** places
    q, r = divmod(abs(x.numerator), x.denominator)
    if 2 * r > x.denominator or (2 * r == x.denominator and q % 2 == 1):
        q += 1
    return float(Fraction(q if x >= 0 else -q, 10 ** places))


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)),
                min_size=1, max_size=200))
def test_exact_ratio_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(exact_ratio("n", "d", 2, "half_up").alias("u"),
                    exact_ratio("n", "d", 2, "half_even").alias("e")).collect()
    for (n, d), row in zip(pairs, got):
        assert row.u == _half_up(n, d, 2)
        assert row.e == _half_even(n, d, 2)


@SETTINGS
@given(st.lists(st.floats(-1e7, 1e7, allow_nan=False), min_size=1, max_size=200))
def test_float_rounding_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [float(v) for v in np.round(np.array(values), 2)]


@SETTINGS
@given(st.lists(st.integers(0, 400), min_size=1, max_size=60), st.integers(1, 6))
def test_weekly_counts_and_trailing_mean_match_pandas(spark, offsets, n):
    start = dt.date(2022, 1, 1)
    days = [start + dt.timedelta(days=o) for o in offsets]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    weekly = df.groupBy(week_ending_sunday("d").alias("w")).agg(F.count(F.lit(1)).alias("c"))
    filled = fill_calendar(weekly, "w", 7, {"c": F.lit(0).cast("long")})
    got = trailing_mean(filled, "w", "c", n).orderBy("w").collect()
    s = pd.Series(1, index=pd.to_datetime(days)).resample("W").count()
    want = s.rolling(n, min_periods=1).mean()
    assert [r.w for r in got] == [t.date() for t in s.index]
    assert [r.c for r in got] == s.tolist()
    assert np.allclose([r.rolling_mean for r in got], want.tolist())


@SETTINGS
@given(st.lists(st.integers(0, 700), min_size=4, max_size=300))
def test_value_quartiles_match_qcut(spark, values):
    edges = np.percentile(values, [25, 50, 75]).tolist()
    if len(set([min(values)] + edges + [max(values)])) < 5:
        return
    df = spark.createDataFrame([(v,) for v in values], "v long").withColumn(
        "e", F.array(*[F.lit(float(e)) for e in edges]))
    got = [r[0] for r in df.select(value_quartile("v", "e")).collect()]
    want = pd.qcut(pd.Series(values), 4, labels=[1, 2, 3, 4]).astype(int).tolist()
    assert got == want
