"""Text cleaning and coercion of exported text to typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: ASCII blanks, NEL and every space, line and paragraph
# separator (no-break and ideographic spaces included).
_WS = r"[\s\x{85}\p{Z}]"
_TRIM_PATTERN = rf"^{_WS}+|{_WS}+$"

# A plain decimal number: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An ISO calendar date as exported.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _TRIM_PATTERN, "")


def parse_number(c: str | Column) -> Column:
    """The number a text writes, as double; anything else (NaN, words,
    empty text) becomes null."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """A real calendar date written as ``fmt``, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, fmt))
