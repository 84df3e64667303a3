"""SQL fragments for the DuckDB reference queries that check the plans.

The reference queries restate each result in plain SQL over the raw exports,
independently of the DataFrame code, and the tests compare the two.
"""

_WS = r"[\s\x0B\x{85}\pZ]"


def trim(col: str) -> str:
    return rf"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def number(col: str) -> str:
    return (rf"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+(\.[0-9]+)?') "
            rf"THEN CAST({col} AS DOUBLE) END")


def date(col: str) -> str:
    return (rf"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            rf"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


def half_up(num: str, den: str, places: int = 2) -> str:
    """num / den rounded half away from zero at ``places``, exactly; num and
    den are exact (decimal or integer) expressions, den positive."""
    n = f"CAST(({num}) * {10 ** places} AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {d} > 0 THEN sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d}))"
            f" / {float(10 ** places)} END)")


def half_even(num: str, den: str, places: int = 2) -> str:
    """num / den rounded half to even at ``places``, exactly."""
    n = f"CAST(({num}) * {10 ** places} AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    q = f"(abs({n}) // {d})"
    r = f"(abs({n}) % {d})"
    up = f"(CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN {d} > 0 THEN sign({n}) * ({q} + {up}) / {float(10 ** places)} END)"


def float_round(expr: str, places: int = 2) -> str:
    """Scale, round half to even, scale back: the float report rule."""
    s = float(10 ** places)
    return f"(round_even(({expr}) * {s}, 0) / {s})"
