"""Money and rounding.

Two rounding rules are in use. Figures computed in floating point round half
to even after scaling (``round_half_even``). Ratios of exact amounts (cents,
counts) are rounded exactly in decimal arithmetic (``exact_ratio``), half to
even or half away from zero, so results do not depend on float noise or on
the order in which partitions were summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# Wide enough for sums of billions of lines, exact to the cent.
MONEY_SUM = "decimal(38,2)"
_EXACT = "decimal(30,8)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Scale, round half to even, scale back: the rule of float reports."""
    scale = float(10 ** places)
    return F.rint(_col(c) * scale) / scale


def money(c: str | Column) -> Column:
    """A float amount rounded half to even to the cent, as decimal(18,2)."""
    cents = F.rint(_col(c) * 100.0)
    return (cents / 100.0).try_cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Exact sum of decimal amounts; null when every input is null."""
    return F.sum(_col(c).cast(MONEY_SUM))


def to_double(c: str | Column) -> Column:
    return _col(c).cast("double")


def exact_ratio(num: str | Column, den: str | Column, places: int = 2,
                mode: str = "half_up") -> Column:
    """``num / den`` rounded at ``places`` decimals, exactly, as double.

    ``num`` and ``den`` are exact values (decimals or integers). ``mode`` is
    ``half_up`` (half away from zero, the SQL rule) or ``half_even``. Null when
    ``den`` is null or zero.
    """
    den = _col(den).cast(_EXACT)
    n = F.when(den < 0, -_col(num).cast(_EXACT)).otherwise(_col(num).cast(_EXACT)) * F.lit(
        10 ** places).cast("decimal(5,0)")
    d = F.nullif(F.abs(den), F.lit(0))
    rem = F.pmod(n, d)                      # in [0, d): floor division
    quot = ((n - rem) / d).cast("decimal(38,0)")
    twice = rem * 2
    if mode == "half_up":
        up = F.when(n >= 0, twice >= d).otherwise(twice > d)
    elif mode == "half_even":
        up = (twice > d) | ((twice == d) & (F.pmod(quot, F.lit(2)) == 1))
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    rounded = quot + F.when(up, 1).otherwise(0)
    return F.when(d.isNotNull(), rounded.cast("double") / float(10 ** places))
