"""From the files that the public services publish to stored tables, models and a forecast.

The jobs start from text: commune lists and weather answers as JSON, the consumption export as CSV, department shapes
as GeoJSON.  Each file is parsed once; what follows works on the tables written from it.  All tables are published
under one ``store`` folder, so running a job again replaces them and gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from heatcast.operators import forecast as fc
from heatcast.operators import responses as rs
from heatcast.operators import stations as st
from heatcast.plans.consumption_jobs import publish_consumption
from heatcast.plans.weather_loads import new_monthly_rows
from heatcast.schemas import WEATHER_SCHEMA
from heatcast.sinks import publish
from heatcast.sources.consumption import read_consumption_export
from heatcast.sources.json_files import read_commune_lists, read_department_geojson, read_landed_answers


@dataclass(frozen=True)
class RawFiles:
    """Paths of the files as published: commune lists, landed weather answers, consumption export, department map."""
    communes: str
    answers: str
    consumption: str
    departments: str


@dataclass(frozen=True)
class IngestedWeather:
    """The stored monthly table, the unusable answers with their reason, and departments without a usable answer."""
    weather: DataFrame
    rejected: DataFrame
    missing: DataFrame


def ingest_weather(spark: SparkSession, communes: str, answers: str, store: str) -> IngestedWeather:
    """Turn commune lists and weather answers into the monthly weather table, one station per department.

    Publishes ``stations``, ``reponses`` (the parsed answers), ``rejets`` (unusable attempts with reason and text),
    ``departements_manquants`` (per year) and ``meteo_mensuelle``, partitioned by month.  Days outside an answer's
    year are left out.  An answer landed twice counts once.
    """
    stations = publish(st.select_stations(read_commune_lists(spark, communes)), f"{store}/stations")
    parsed = publish(read_landed_answers(spark, answers).withColumn("reason", rs.reject_reason()), f"{store}/reponses")
    rejected = publish(parsed.where("reason IS NOT NULL").dropDuplicates(["fetch_id"])
                       .select("fetch_id", "departement", "code_insee", "annee", "fetched_at", "reason", "error"),
                       f"{store}/rejets", ["annee"])
    years = parsed.agg(F.collect_set("annee")).scalar()
    usable = parsed.where("reason IS NULL").select("code_insee", "annee").distinct()
    missing = publish(st.missing_by_year(stations, usable, years), f"{store}/departements_manquants")

    chosen = stations.select("code_insee", "departement")
    monthly = new_monthly_rows(parsed.join(chosen, "code_insee", "left_semi")).drop("departement")
    rows = monthly.join(chosen, "code_insee").select(*WEATHER_SCHEMA.fieldNames())
    return IngestedWeather(publish(rows.hint("rebalance", "ym"), f"{store}/meteo_mensuelle", ["ym"]), rejected, missing)


def ingest_consumption(spark: SparkSession, export: str, store: str) -> tuple[DataFrame, DataFrame]:
    """Publish the cleaned rows of the export file and the models fitted from them; return both tables.

    An export that cannot be fitted leaves the former models in place.
    """
    return publish_consumption(read_consumption_export(spark, export), store)


def forecast_from_files(spark: SparkSession, files: RawFiles, thresholds: DataFrame, store: str,
                        year: int = 2026, offset: float = 0.0) -> DataFrame:
    """Annual consumption forecast of every department on the map, from raw files alone.

    ``statut`` says why a department has no total: 'no_model', or 'missing_weather' when some calendar month has no
    weather in any year.
    """
    weather = ingest_weather(spark, files.communes, files.answers, store).weather
    models = ingest_consumption(spark, files.consumption, store)[1]
    normals = publish(fc.monthly_normals(weather), f"{store}/normales")
    features = read_department_geojson(spark, files.departments).select("code", "nom")
    status = fc.forecast_coverage(models, normals, features).select(
        F.col("code_departement").alias("code"), "statut")
    totals = fc.annual_forecast(models, normals, thresholds, [(year, offset)]).select(
        F.col("code_departement").alias("code"), "conso_totale_MWh")
    return (features.join(status, "code", "left").join(totals, "code", "left")
            .select("code", "nom", F.coalesce("statut", F.lit("no_model")).alias("statut"), "conso_totale_MWh"))
