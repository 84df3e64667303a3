"""Display labels for money, as the shop's charts and printed reports show it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE = "₹"
# Scales used on chart axes and bar labels.
MILLION, LAKH = 1e6, 1e5


def money_label(c: str | Column, places: int = 2, unit: float = 1.0, suffix: str = "") -> Column:
    """``₹`` and the amount with groups of three digits, or scaled by
    ``unit`` with a suffix (``M`` for millions, ``L`` for lakhs)."""
    x = F.col(c) if isinstance(c, str) else c
    value = x / F.lit(unit) if unit != 1.0 else x
    return F.concat(F.lit(RUPEE), F.format_number(value.cast("double"), places), F.lit(suffix))


def with_money_labels(df, columns=("total_spend", "total_revenue", "avg_order_value"),
                      places: int = 2):
    """Replace the money columns present in ``df`` by their display labels."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: money_label(c, places) for c in present})
