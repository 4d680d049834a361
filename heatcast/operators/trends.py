"""Yearly linear trends per department.

Two measures are fitted against the year: heating sensitivity (kWh per
degree-day) and base load (MWh).  The long form has one row per department
and measure; the models table has one row per department fitted on both,
with the statistics of each fit under a suffix.  Both come from a single
aggregation over the clean rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from heatcast.functions import fit_aggregates, finish_fit
from heatcast.functions.fits import fit_ok
from heatcast.schemas import BASE_LOAD, MODEL_SUFFIX, SENSITIVITY

TREND_MEASURES = (SENSITIVITY, BASE_LOAD)


def department_trends(clean: DataFrame, measures=TREND_MEASURES, min_points: int = 2) -> DataFrame:
    """Long form: (code_departement, mesure, a_slope, b_intercept, r2, n)."""
    pairs = F.array(*[F.struct(F.lit(m).alias("mesure"), F.col(m).alias("y")) for m in measures])
    long = clean.select("code_departement", F.col("annee").cast("double").alias("x"),
                        F.inline(pairs))
    fits = long.groupBy("code_departement", "mesure").agg(*fit_aggregates("y", "x", "f"))
    return (fits.filter(fit_ok("f", min_points))
            .select("code_departement", "mesure",
                    *finish_fit("f", min_points, ("a_slope", "b_intercept", "r2", "n"))))


def fit_models(clean: DataFrame, min_points: int = 2) -> DataFrame:
    """Wide models: departments with both a sensitivity and a base-load fit."""
    aggs = []
    for measure, suffix in MODEL_SUFFIX.items():
        aggs += fit_aggregates(measure, "CAST(annee AS DOUBLE)", suffix)
    fits = clean.groupBy("code_departement").agg(*aggs)
    cols = ["code_departement"]
    for suffix in MODEL_SUFFIX.values():
        cols += finish_fit(suffix, min_points, tuple(f"{s}_{suffix}" for s in
                                                     ("a_slope", "b_intercept", "r2", "n")))
    both = fit_ok("thermosensibility", min_points) & fit_ok("non_thermosensible", min_points)
    return fits.filter(both).select(*cols)


def fit_counts(clean: DataFrame, min_points: int = 2) -> DataFrame:
    """Number of departments with each fit; used to guard a models refresh."""
    trends = department_trends(clean, min_points=min_points)
    return trends.agg(*[F.count(F.when(F.col("mesure") == m, 1)).alias(MODEL_SUFFIX[m])
                        for m in TREND_MEASURES])


def trends_ranked(trends: DataFrame, measure: str = SENSITIVITY) -> DataFrame:
    """Departments ranked by slope, steepest rise first, ties by code.

    The input has one row per department, so the global window holds at most
    a few hundred rows.
    """
    w = Window.orderBy(F.col("a_slope").desc(), F.col("code_departement").asc())
    return (trends.filter(F.col("mesure") == measure)
            .select(F.row_number().over(w).alias("position"), "code_departement", "a_slope", "r2"))


def extreme_trends(trends: DataFrame, measure: str = SENSITIVITY, k: int = 2) -> DataFrame:
    """The ``k`` steepest rising ('haut') and ``k`` steepest falling ('bas') departments."""
    one = trends.filter(F.col("mesure") == measure).select("code_departement", "a_slope")
    top = (one.orderBy(F.col("a_slope").desc(), F.col("code_departement").asc()).limit(k)
           .select("code_departement", F.lit("haut").alias("rang"), "a_slope"))
    bottom = (one.orderBy(F.col("a_slope").asc(), F.col("code_departement").asc()).limit(k)
              .select("code_departement", F.lit("bas").alias("rang"), "a_slope"))
    return top.unionByName(bottom)


def trend_line_series(clean: DataFrame, trends: DataFrame, last_year: int = 2025,
                      first_years: dict | None = None) -> DataFrame:
    """Fitted value beside the observed mean for every chart year.

    Sensitivity charts span fixed years (2017 by default); base-load charts
    start at the department's first year with a value.  All end at
    ``last_year``; a start after the end gives no rows.
    """
    first_years = first_years if first_years is not None else {SENSITIVITY: 2017}
    pairs = F.array(*[F.struct(F.lit(m).alias("mesure"), F.col(m).alias("y")) for m in TREND_MEASURES])
    long = clean.select("code_departement", "annee", F.inline(pairs)).filter(F.col("y").isNotNull())
    observed = long.groupBy("code_departement", "mesure", "annee").agg(F.avg("y").alias("observe"))
    first_seen = long.groupBy("code_departement", "mesure").agg(F.min("annee").alias("first_seen"))
    start = F.lit(None).cast("int")
    for measure, year in first_years.items():
        start = F.when(F.col("mesure") == measure, F.lit(year)).otherwise(start)
    start = F.coalesce(start, F.col("first_seen"))
    years = (trends.join(first_seen, ["code_departement", "mesure"], "left")
             .withColumn("y0", start)
             .filter(F.col("y0") <= last_year)
             .select("code_departement", "mesure", "a_slope", "b_intercept",
                     F.explode(F.sequence(F.col("y0"), F.lit(last_year))).alias("annee")))
    return (years.join(observed, ["code_departement", "mesure", "annee"], "left")
            .select("code_departement", "mesure", "annee",
                    (F.col("a_slope") * F.col("annee") + F.col("b_intercept")).alias("ajuste"),
                    "observe"))
