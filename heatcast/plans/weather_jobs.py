"""Jobs over the stored monthly weather table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from heatcast.operators import weather as ops
from heatcast.operators.consumption import clean_consumption
from heatcast.operators.geo import feature_collection, weather_properties
from heatcast.session import run_dir
from heatcast.sinks import publish, store_of
from heatcast.sinks.named_files import write_named_files
from heatcast.sources.consumption import read_landed_consumption
from heatcast.sources.json_files import read_department_geojson, read_features
from heatcast.sources.tables import read_table


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meteo_mensuelle")


def weather_by_month_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and sunshine per year, month and department."""
    return ops.weather_by_month_department(stored(spark, data_dir))


def national_monthly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """National mean temperature per year and month."""
    return ops.national_monthly_temperature(stored(spark, data_dir))


def weather_by_date_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and sunshine per month date and department."""
    return ops.weather_by_date_department(stored(spark, data_dir))


def department_vs_national_series(spark: SparkSession, data_dir: str, department: str = "59",
                                  start=(2010, 1), end=(2015, 12), metric: str = "temperature") -> DataFrame:
    """One department's monthly series beside the national mean of department values."""
    return ops.department_vs_national(stored(spark, data_dir), department, start, end, metric)


def national_annual_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over departments of each department's annual mean temperature."""
    return ops.national_annual_temperature(stored(spark, data_dir))


def annual_weather_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual temperature and sunshine per department from rounded monthly values."""
    return ops.annual_weather_by_department(stored(spark, data_dir))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal temperature per department and calendar month."""
    return ops.monthly_climatology(stored(spark, data_dir)).select(
        "departement", "mois", "temperature_normale", "nb_dates")


def year_comparison(spark: SparkSession, data_dir: str, years=(2010, 2015, 2020)) -> DataFrame:
    """National monthly temperatures of chosen years with month labels."""
    return ops.year_comparison(stored(spark, data_dir), list(years))


def weather_map_by_month(spark: SparkSession, data_dir: str, measure: str = "temperature_moyenne") -> DataFrame:
    """Monthly department temperature (or sunshine) with names and all-period colour bounds."""
    return ops.weather_map_by_month(stored(spark, data_dir), read_table(spark, data_dir, "departements"), measure)


def weather_map_geojson(spark: SparkSession, shapes: str, weather: DataFrame, out_dir: str, year: int = 2022,
                        month: int = 1) -> DataFrame:
    """Write one month's weather map as ``meteo-<year>-<month>.geojson`` in ``out_dir``; return its features read back.

    ``shapes`` is a GeoJSON file with the department shapes; their geometry is copied unchanged.
    """
    monthly = publish(ops.weather_by_month_department(weather), f"{out_dir}/valeurs_mensuelles")
    features = weather_properties(read_department_geojson(spark, shapes), monthly, year, month)
    name = f"meteo-{year:04d}-{month:02d}.geojson"
    write_named_files(feature_collection(features, "code").withColumn("fichier", F.lit(name)), out_dir)
    return read_features(spark, f"{out_dir}/{name}", features.drop("geometry").schema)


def stored_weather_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the stored weather with one row per station and month, partitioned by the month of its date."""
    table = f"{out_dir or store_of(spark, data_dir)}/meteo_mensuelle_reparee"
    return publish(ops.repaired_weather(stored(spark, data_dir)).hint("rebalance", "ym"), table, ["ym"])


def department_series_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each department's monthly temperature and sunshine as CSV files in date order; return their lines.

    A file is named by department and measure, such as ``59_temperature_moyenne.csv``.  The roll-up of the stored
    weather runs once; each department's file is then written by one task.
    """
    folder = f"{out_dir or run_dir(spark, 'department_series_export')}/series"
    values = ops.weather_by_date_department(stored(spark, data_dir)).unpivot(
        ["departement", "date"], ["temperature_moyenne", "ensoleillement_moyen"], "indicateur", "valeur")
    write_named_files(ops.series_files(values), folder)
    lines = spark.read.schema("date date, valeur double").option("header", True).csv(f"{folder}/*.csv")
    name = [F.regexp_extract("_metadata.file_name", r"^([^_]*)_(.*)\.csv$", part) for part in (1, 2)]
    return lines.select(name[0].alias("departement"), name[1].alias("indicateur"), "date", "valeur")


def weather_with_department_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with the department name attached."""
    return ops.weather_with_department_names(stored(spark, data_dir),
                                             read_table(spark, data_dir, "departements"))


def department_weather_window(spark: SparkSession, data_dir: str, department: str = "59",
                              start=(2012, 3), end=(2014, 2)) -> DataFrame:
    """One department's stored rows between two months, in date order."""
    return ops.department_weather_window(stored(spark, data_dir), department, start, end)


def stored_weather_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-months stored more than once with different values."""
    return ops.stored_weather_conflicts(stored(spark, data_dir))


def weather_consumption_join(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Clean consumption rows with their department's annual weather (inner), of one year if given."""
    from heatcast.operators.correlation import join_consumption_weather
    clean = clean_consumption(read_landed_consumption(spark, data_dir))
    return join_consumption_weather(clean, stored(spark, data_dir), year)


def weather_consumption_regression(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Least-squares lines of each consumption measure on each weather measure for a year."""
    from heatcast.operators.correlation import regression_grid
    return regression_grid(weather_consumption_join(spark, data_dir, year), year)


def weather_consumption_fitted_points(spark: SparkSession, data_dir: str, year: int = 2019,
                                      x: str = "temperature_moyenne",
                                      y: str = "conso_usages_non_thermosensibles_MWh") -> DataFrame:
    """Each department's point beside its value on the fitted line, for one pair."""
    from heatcast.operators.correlation import fitted_points
    return fitted_points(weather_consumption_join(spark, data_dir, year), year, x, y)
