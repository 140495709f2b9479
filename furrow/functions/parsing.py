"""Strict parsing of dates and numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with one- or two-digit month and day.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_ymd(col: Column) -> Column:
    """Trimmed year-month-day text to a date; anything else, or an impossible
    calendar date such as 2017-02-30, gives NULL."""
    t = F.trim(col)
    return F.when(t.rlike(YMD_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def parse_decimal(col: Column) -> Column:
    """Trimmed plain decimal text to double; 'NaN', '-', 'N/A', '' give NULL."""
    t = F.trim(col)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def is_finite(col: Column) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
