"""Weather stations from the landed commune lists.

A department's station is its most populous commune (ties to the one the
service listed first).  The winner is chosen with ``max_by`` over a
(population, -position) ordering, which aggregates map-side, so a department
with a third of all communes costs one small row per partition.  A winner
without a two-value [lon, lat] centre leaves the department without a
station; no runner-up is tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

WEATHER_VARIABLES = "temperature_2m_mean,sunshine_duration"
TIMEZONE = "Europe/Paris"


def _coords_ok(coords) -> F.Column:
    return F.coalesce(F.size(coords), F.lit(0)) == 2


def communes_flat(communes: DataFrame) -> DataFrame:
    """One typed row per commune with lon/lat when the centre has exactly two values."""
    coords = F.col("centre.coordinates")
    ok = _coords_ok(coords)
    return communes.select("departement", "pos", F.col("code").alias("code_insee"), "nom", "population",
                           F.when(ok, coords[0]).alias("lon"), F.when(ok, coords[1]).alias("lat"))


def department_winners(communes: DataFrame) -> DataFrame:
    """Per department, the most populous commune (null when no population is known)."""
    order = F.when(F.col("population").isNotNull(), F.struct(F.col("population"), -F.col("pos")))
    return communes.groupBy("departement").agg(
        F.max_by(F.struct(F.col("code"), F.col("nom"), F.col("centre.coordinates").alias("coords")),
                 order).alias("w"))


def select_stations(communes: DataFrame) -> DataFrame:
    """(departement, code_insee, nom, lat, lon) for departments that get a station."""
    w = department_winners(communes)
    return (w.filter(F.col("w").isNotNull() & _coords_ok(F.col("w.coords")))
            .select("departement", F.col("w.code").alias("code_insee"), F.col("w.nom").alias("nom"),
                    F.col("w.coords")[1].alias("lat"), F.col("w.coords")[0].alias("lon")))


def departments_without_station(communes: DataFrame) -> DataFrame:
    """Departments that get no station, with the cause."""
    w = department_winners(communes)
    cause = (F.when(F.col("w").isNull(), F.lit("no_population"))
             .when(~_coords_ok(F.col("w.coords")), F.lit("no_coordinates")))
    return w.select("departement", cause.alias("cause")).filter(F.col("cause").isNotNull())


def fetch_requests(stations: DataFrame, year: int) -> DataFrame:
    """The weather-archive request of each station for one calendar year."""
    return stations.select(
        "departement", "code_insee", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        F.lit(f"{year:04d}-01-01").alias("start_date"), F.lit(f"{year:04d}-12-31").alias("end_date"),
        F.lit(WEATHER_VARIABLES).alias("daily"), F.lit(TIMEZONE).alias("timezone"))


def missing_departments(stations: DataFrame, responses: DataFrame, year: int) -> DataFrame:
    """Departments whose station has no usable answer for ``year``."""
    from heatcast.operators.responses import reject_reason
    ok = (responses.filter((F.col("annee") == year) & reject_reason().isNull())
          .select("code_insee").distinct())
    return stations.join(ok, "code_insee", "left_anti").select("departement")


def missing_by_year(stations: DataFrame, usable: DataFrame, years: Column) -> DataFrame:
    """(annee, departement) for every year in the array ``years`` in which a department's station has no usable answer.

    ``usable`` has the station and year (code_insee, annee) of every usable answer.
    """
    expected = stations.select("departement", "code_insee", F.explode(years).alias("annee"))
    return expected.join(usable, ["code_insee", "annee"], "left_anti").select("annee", "departement")
