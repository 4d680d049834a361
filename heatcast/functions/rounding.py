"""Rounding rules.

Monthly means from the weather service and forecast figures round half to
even on the scaled value (``rint(x * 10^d) / 10^d``), as NumPy does.  Means
computed by the warehouse round half away from zero (SQL ``ROUND``).  Adding
0.0 turns a negative zero into zero so that results compare equal.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round half to even at ``digits`` decimals, on the scaled double."""
    scale = 10.0 ** digits
    if digits == 0:
        return F.rint(_col(c)) + F.lit(0.0)
    return F.rint(_col(c) * scale) / scale + F.lit(0.0)


def round_half_up(c: Column | str, digits: int = 0) -> Column:
    """Round half away from zero at ``digits`` decimals, on the scaled double."""
    scale = 10.0 ** digits
    return F.round(_col(c) * scale, 0) / scale + F.lit(0.0)


def mean_half_up(c: Column | str, digits: int = 2) -> Column:
    """Mean of an aggregated column, rounded half away from zero.

    Values count to 6 decimals and are summed as decimals, so exact ties round
    away from zero and the order of rows does not matter.
    """
    exact = _col(c).try_cast("decimal(18,6)")
    return F.round(F.try_divide(F.sum(exact), F.count(exact)), digits).cast("double") + F.lit(0.0)


def round_to_long(c: Column | str) -> Column:
    """Round half to even to a whole number, as BIGINT."""
    return F.rint(_col(c)).cast("bigint")
