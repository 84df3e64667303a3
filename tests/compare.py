"""Compare a Spark result with a DuckDB reference result as multisets."""

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if type(v).__name__ == "Decimal":
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def _rows(df_pd):
    rows = [tuple(_norm(v) for v in r) for r in df_pd.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((0, "") if x is None else (1, str(x) if not isinstance(x, (int, float)) else x) for x in r))


def assert_same(spark_df, duck_rel, rel_tol=1e-9, abs_tol=1e-6, ordered=False):
    got = spark_df.toPandas()
    want = duck_rel.df() if hasattr(duck_rel, "df") else duck_rel
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
        w = [tuple(_norm(v) for v in r) for r in want.itertuples(index=False, name=None)]
    else:
        g, w = _rows(got), _rows(want)
    for i, (a, b) in enumerate(zip(g, w)):
        for j, (x, y) in enumerate(zip(a, b)):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(
                    float(x), float(y), rel_tol=rel_tol, abs_tol=abs_tol), \
                    f"row {i} col {got.columns[j]}: {x!r} != {y!r}\n{a}\n{b}"
            else:
                assert x == y, f"row {i} col {got.columns[j]}: {x!r} != {y!r}\n{a}\n{b}"
