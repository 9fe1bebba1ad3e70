"""Calendar expressions: month keys, month distances, day names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(c: Column | str) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(_as_col(c), "yyyy-MM")


def month_number(c: Column | str) -> Column:
    """Months since year 0 (year*12 + month-1): consecutive months differ by exactly 1."""
    col = _as_col(c)
    return F.year(col) * 12 + F.month(col) - 1


def month_index(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later``: (y2-y1)*12 + m2-m1."""
    return month_number(later) - month_number(earlier)


def month_key_to_number(c: Column | str) -> Column:
    """Inverse of :func:`month_key` onto the month counter of :func:`month_number`."""
    col = _as_col(c)
    return F.substring(col, 1, 4).cast("int") * 12 + F.substring(col, 6, 2).cast("int") - 1


def day_name(c: Column | str) -> Column:
    """Full English day name (``Friday``)."""
    return F.date_format(_as_col(c), "EEEE")


def month_name(c: Column | str) -> Column:
    """Full English month name (``January``)."""
    return F.date_format(_as_col(c), "MMMM")


def is_weekend(c: Column | str) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(_as_col(c)).isin(1, 7)


def fractional_days(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in fractional days, exact to the microsecond; NULL if either is NULL."""
    micros = F.timestamp_diff("MICROSECOND", _as_col(earlier), _as_col(later))
    return micros.cast("double") / F.lit(86_400_000_000.0)
