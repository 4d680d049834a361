"""Calendar helpers on DATE and integer year/month columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c):
    if isinstance(c, (int, float)):
        return F.lit(c)
    return F.col(c) if isinstance(c, str) else c


def month_start(year, month) -> Column:
    """First day of a month."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def days_in_month(year, month) -> Column:
    """Number of calendar days of ``month`` in ``year`` (28 to 31)."""
    return F.dayofmonth(F.last_day(month_start(year, month)))


def month_label(month) -> Column:
    """English three-letter month abbreviation, 'Jan' to 'Dec'."""
    return F.date_format(month_start(F.lit(2000), month), "MMM")
