"""Ordinary least-squares line of y on x, as one partial-aggregatable pass.

``fit_aggregates`` gives the aggregate columns for one measure so that many
measures fit in one ``groupBy``; ``finish_fit`` applies the rules a fit must
meet: at least ``min_points`` rows, two distinct x values (else the slope is
undefined), and r2 = 0 when y is constant.  The regr_* aggregates skip rows
where either value is null, and every part is a declarative aggregate, so
Spark combines map-side before the shuffle and a hot group costs no more
than any other.

Inputs are SQL expressions (column names or casts), and each output is a
single SQL expression, which keeps plan construction cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def fit_aggregates(y: str, x: str, prefix: str) -> list[Column]:
    """Aggregates ``{prefix}__slope/intercept/r2/n`` plus the x and y ranges."""
    both = f"({y}) IS NOT NULL AND ({x}) IS NOT NULL"
    return [F.expr(e) for e in (
        f"regr_slope({y}, {x}) AS {prefix}__slope",
        f"regr_intercept({y}, {x}) AS {prefix}__intercept",
        f"regr_r2({y}, {x}) AS {prefix}__r2",
        f"regr_count({y}, {x}) AS {prefix}__n",
        f"min(CASE WHEN {both} THEN {x} END) AS {prefix}__xmin",
        f"max(CASE WHEN {both} THEN {x} END) AS {prefix}__xmax",
        f"min(CASE WHEN {both} THEN {y} END) AS {prefix}__ymin",
        f"max(CASE WHEN {both} THEN {y} END) AS {prefix}__ymax",
    )]


def fit_ok_sql(prefix: str, min_points: int = 2) -> str:
    return f"({prefix}__n >= {min_points} AND {prefix}__xmin < {prefix}__xmax)"


def fit_ok(prefix: str, min_points: int = 2) -> Column:
    """True when the fit is defined: enough rows and two distinct x values."""
    return F.expr(fit_ok_sql(prefix, min_points))


def finish_fit(prefix: str, min_points: int = 2, names=("slope", "intercept", "r2", "n")) -> list[Column]:
    """Final slope, intercept, r2 and n columns; null when the fit is not defined."""
    ok = fit_ok_sql(prefix, min_points)
    slope, intercept, r2, n = names
    return [F.expr(e) for e in (
        f"CASE WHEN {ok} THEN {prefix}__slope END AS {slope}",
        f"CASE WHEN {ok} THEN {prefix}__intercept END AS {intercept}",
        f"CASE WHEN {ok} THEN (CASE WHEN {prefix}__ymin = {prefix}__ymax THEN 0.0D "
        f"ELSE {prefix}__r2 END) END AS {r2}",
        f"{prefix}__n AS {n}",
    )]
