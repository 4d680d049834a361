"""Jobs over the landed commune lists and weather-archive answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from heatcast.operators import responses as rs
from heatcast.operators import stations as st
from heatcast.operators.profile import distinct_counts, distinct_values as _distinct_values, profile_columns as _profile
from heatcast.session import run_dir
from heatcast.sinks import replace_table, write_csv
from heatcast.sources.consumption import read_landed_consumption
from heatcast.sources.tables import read_table


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meteo_reponses")


def communes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "communes")


def payload_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Verdict and first reason per attempt.

    The verdicts are written once, partitioned by ``valid``, and returned from there: the rejected attempts lie apart
    in ``verdicts/valid=false``, and the answers are read a single time.
    """
    path = f"{out_dir or run_dir(spark, 'payload_validation')}/verdicts"
    report = rs.validation_report(responses(spark, data_dir))
    replace_table(report, path, partition_by=["valid"])
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


def daily_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day of each station-year's counted answer."""
    return rs.counted_daily(responses(spark, data_dir))


def station_year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, days with temperature and longest temperature gap of each counted answer."""
    return rs.station_year_completeness(responses(spark, data_dir))


def station_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean temperature and sunshine per station."""
    return rs.station_monthly(responses(spark, data_dir)).select(
        "departement", "code_insee", "date", "temperature", "ensoleillement")


def department_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly weather per department taken at its station, as the stored table expects it.

    Answers are cut to the selected stations (one per department) before
    their days are expanded; a station-year's counted answer depends only on
    that station's own answers, so the result is unchanged.
    """
    stations = st.select_stations(communes(spark, data_dir)).select("departement", "code_insee")
    answers = responses(spark, data_dir).join(stations.select("code_insee"), "code_insee", "left_semi")
    monthly = rs.station_monthly(answers).drop("departement")
    return (monthly.join(stations, "code_insee", "inner")
            .select("date", "departement", "temperature", "ensoleillement"))


def missing_departments(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Departments whose station got no usable answer for ``year``."""
    stations = st.select_stations(communes(spark, data_dir))
    return st.missing_departments(stations, responses(spark, data_dir), year)


def departments_without_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments that get no station, with the cause."""
    return st.departments_without_station(communes(spark, data_dir))


def communes_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per commune with its coordinates."""
    return st.communes_flat(communes(spark, data_dir))


def station_selection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Choose each department's station and write the station table."""
    out_dir = out_dir or run_dir(spark, "station_selection")
    path = f"{out_dir}/stations"
    replace_table(st.select_stations(communes(spark, data_dir)), path)
    return spark.read.parquet(path).select("departement", "code_insee", "nom", "lat", "lon")


def weather_fetch_requests(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """The archive request of every selected station for one year."""
    return st.fetch_requests(st.select_stations(communes(spark, data_dir)), year)


def fetch_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, usable answers and last error per station and year."""
    return rs.fetch_outcomes(responses(spark, data_dir))


def landing_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stations, departments and attempts in the landed answers."""
    return rs.approx_distinct_counts(responses(spark, data_dir), ["code_insee", "departement", "fetch_id"])


def monthly_files_export(spark: SparkSession, data_dir: str, year: int = 2024,
                         out_dir: str | None = None) -> DataFrame:
    """Write a year of station monthly weather as one CSV folder per month; read it back as text.

    Values are written with exactly two decimals; a negative mean that
    rounds to zero is written '-0.00'.
    """
    out_dir = out_dir or run_dir(spark, "monthly_files_export")
    path = f"{out_dir}/meteo_mensuelle_csv"
    monthly = rs.station_monthly(responses(spark, data_dir).filter(F.col("annee") == year), keep_exact=True)

    def two_decimals(rounded: str, exact: str):
        text = F.format_string("%.2f", F.col(rounded))
        return F.when((F.col(exact) < 0) & (F.col(rounded) == 0), F.lit("-0.00")).otherwise(text)

    out = monthly.select(F.date_format("date", "yyyy-MM-dd").alias("date"), "departement", "code_insee",
                         two_decimals("temperature", "temperature_exacte").alias("temperature"),
                         two_decimals("ensoleillement", "ensoleillement_exact").alias("ensoleillement"),
                         F.date_format("date", "yyyyMM").alias("ym"))
    write_csv(out.hint("rebalance", "ym"), path, sep=",", partition_by=["ym"])
    back = (spark.read.option("header", True).option("inferSchema", False)
            .schema("date string, departement string, code_insee string, temperature string, "
                    "ensoleillement string, ym string").csv(path))
    return back.select("ym", "date", "departement", "code_insee", "temperature", "ensoleillement")


RAW_EXPORT_COLUMNS = ["annee", "grand_secteur", "categorie_consommation"]


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct years, sectors and categories in the raw consumption export."""
    return _distinct_values(read_landed_consumption(spark, data_dir), RAW_EXPORT_COLUMNS)


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per raw export column, null counted as one."""
    return distinct_counts(read_landed_consumption(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and non-null count per raw export column."""
    return _profile(read_landed_consumption(spark, data_dir))
