"""Consumption against weather across departments.

Annual department weather is the mean of rounded monthly department means
(the figures the correlation page shows).  The pairing is an inner equi-join
on (annee, code_departement): the weather side has one row per department
and year, so it stays small however many stations report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from heatcast.functions import fit_aggregates, finish_fit
from heatcast.operators.weather import annual_weather_by_department, in_years

WEATHER_MEASURES = ("temperature_moyenne", "ensoleillement_moyen")
CONSUMPTION_MEASURES = ("part_thermosensible", "thermosensibilite_totale_kWh_DJU",
                        "conso_usages_thermosensibles_MWh", "conso_usages_non_thermosensibles_MWh")


def join_consumption_weather(clean: DataFrame, weather: DataFrame, year: int | None = None) -> DataFrame:
    """Clean rows with temperature_moyenne and ensoleillement_moyen of their year and department.

    With ``year`` both sides are cut to that year before aggregating and
    joining; the weather side by a date range the Parquet reader can use.
    """
    if year is not None:
        clean = clean.filter(F.col("annee") == year)
        weather = weather.filter(in_years([year]))
    annual = (annual_weather_by_department(weather)
              .withColumnRenamed("departement", "code_departement"))
    return clean.join(annual, ["annee", "code_departement"], "inner")


def regression_grid(joined: DataFrame, year: int) -> DataFrame:
    """One least-squares line per (weather measure, consumption measure) for ``year``.

    Both axes are unpivoted into (x_name, x, y_name, y) rows and fitted in a
    single grouped aggregation.
    """
    xs = F.array(*[F.struct(F.lit(m).alias("x_name"), F.col(m).alias("x")) for m in WEATHER_MEASURES])
    ys = F.array(*[F.struct(F.lit(m).alias("y_name"), F.col(m).alias("y")) for m in CONSUMPTION_MEASURES])
    one = joined.filter(F.col("annee") == year)
    long = one.select(F.inline(xs), "*").select("x_name", "x", F.inline(ys))
    pairs = long.groupBy("x_name", "y_name").agg(*fit_aggregates("y", "x", "f"))
    cols = finish_fit("f", 2, ("slope", "intercept", "r2", "n"))
    grid = joined.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(m) for m in WEATHER_MEASURES])).alias("x_name"),
    ).select("x_name", F.explode(F.array(*[F.lit(m) for m in CONSUMPTION_MEASURES])).alias("y_name"))
    fitted = pairs.select("x_name", "y_name", *cols)
    return (grid.join(fitted, ["x_name", "y_name"], "left")
            .select("x_name", "y_name", "slope", "intercept", "r2",
                    F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n")))


def fitted_points(joined: DataFrame, year: int, x: str, y: str) -> DataFrame:
    """Points of one pair for ``year`` beside the line fitted over them.

    The line is a one-row aggregate read as scalar subqueries, not joined.
    """
    pts = (joined.filter((F.col("annee") == year) & F.col(x).isNotNull() & F.col(y).isNotNull())
           .select("code_departement", F.col(x).alias("x"), F.col(y).alias("y")))
    fit = pts.agg(*fit_aggregates("y", "x", "f")).select(
        *finish_fit("f", 2, ("slope", "intercept", "r2", "n")))
    slope = fit.select("slope").scalar()
    intercept = fit.select("intercept").scalar()
    return pts.select("code_departement", "x", "y", (slope * F.col("x") + intercept).alias("y_ajuste"))
