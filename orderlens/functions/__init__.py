"""Column expressions shared by the operators: parsing, rounding, calendar."""

from orderlens.functions.text import parse_date, parse_number, trim_unicode
from orderlens.functions.numeric import (
    exact_ratio,
    money,
    money_sum,
    round_half_even,
    to_double,
)
from orderlens.functions.labels import LAKH, MILLION, money_label, with_money_labels
from orderlens.functions.calendar import (
    month_short_name,
    quarter_label,
    utc_date,
    week_ending_sunday,
    weekday_name,
)

__all__ = [
    "parse_date", "parse_number", "trim_unicode",
    "exact_ratio", "money", "money_sum", "round_half_even", "to_double",
    "month_short_name", "quarter_label", "utc_date", "week_ending_sunday",
    "weekday_name", "LAKH", "MILLION", "money_label", "with_money_labels",
]
