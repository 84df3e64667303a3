"""Relational building blocks used by the named reports and marts."""

from orderlens.operators.dedupe import first_per_key
from orderlens.operators.rank import global_rank, rank_quartile, value_quartile
from orderlens.operators.calendar import fill_calendar, trailing_mean
from orderlens.operators.topk import keep_top_groups, top_k
from orderlens.operators.stats import (
    column_profile, describe_columns, null_profile, surplus_copies, table_counts,
)
from orderlens.operators.shares import share_of_total

__all__ = [
    "first_per_key", "global_rank", "rank_quartile", "value_quartile",
    "fill_calendar", "trailing_mean", "keep_top_groups", "top_k",
    "column_profile", "describe_columns", "null_profile", "surplus_copies", "share_of_total", "table_counts",
]
