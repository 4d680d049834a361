"""Forecast jobs: models from the consumption export, normals from the stored
weather, thresholds from the threshold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from heatcast.functions.codes import is_department
from heatcast.operators import forecast as fc
from heatcast.operators import model_checks as mc
from heatcast.operators import trends as tr
from heatcast.operators.consumption import mean_base_load
from heatcast.operators.stations import select_stations
from heatcast.plans.consumption_jobs import clean_rows, models as fit_models
from heatcast.session import ensure_checkpoint_dir, run_dir
from heatcast.sinks import replace_table
from heatcast.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str, materialize: bool = False):
    """Models, monthly normals and thresholds.

    With ``materialize`` the two aggregates (at most one row per department,
    and per department and month) are checkpointed to the shared folder, so
    a job that uses them twice scans the large tables once.
    """
    normals = fc.monthly_normals(read_table(spark, data_dir, "meteo_mensuelle"))
    models = fit_models(spark, data_dir)
    if materialize:
        ensure_checkpoint_dir(spark)
        normals, models = normals.checkpoint(), models.checkpoint()
    return models, normals, read_table(spark, data_dir, "seuils_chauffage")


def project_sensitivity(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Projected sensitivity per modelled department with its r2."""
    return fc.project_sensitivity(fit_models(spark, data_dir), year)


def heating_degree_days(spark: SparkSession, data_dir: str, year: int = 2026, offset: float = 0.0) -> DataFrame:
    """Monthly degree-days per department from normal temperatures."""
    _, normals, thresholds = _inputs(spark, data_dir)
    return fc.heating_degree_days(normals, thresholds, year, offset)


def monthly_estimate(spark: SparkSession, data_dir: str, year: int = 2026, offset: float = 0.0) -> DataFrame:
    """Monthly heating, base and total per modelled department (calendar days)."""
    est = fc.monthly_estimate(*_inputs(spark, data_dir), year, offset, days="calendar")
    return est.select("code_departement", "mois", "total_brut", "conso_thermo", "conso_non_thermo",
                      "total", "temp_corrigee", "seuil")


def monthly_profile_observed_days(spark: SparkSession, data_dir: str, year: int = 2026,
                                  offset: float = 0.0) -> DataFrame:
    """Monthly estimate where a month's days are its number of distinct stored dates."""
    est = fc.monthly_estimate(*_inputs(spark, data_dir), year, offset, days="observed")
    return est.select("code_departement", "mois", "jours", "conso_thermo", "conso_non_thermo", "total")


def annual_forecast(spark: SparkSession, data_dir: str, year: int = 2026, offset: float = 0.0,
                    report_dir: str | None = None) -> DataFrame:
    """Annual consumption per department for a year and offset (the flagship).

    Departments whose model lacks stored weather for some month get no
    total; they are written with their missing months to
    ``report_dir/departements_incomplets`` (a fresh run folder by default).
    """
    models, normals, thresholds = _inputs(spark, data_dir, materialize=True)
    report_dir = report_dir or run_dir(spark, "annual_forecast")
    replace_table(fc.forecast_gaps(models, normals), f"{report_dir}/departements_incomplets")
    return (fc.annual_forecast(models, normals, thresholds, [(year, offset)])
            .select("code_departement", "conso_totale_MWh"))


def national_forecast_twh(spark: SparkSession, data_dir: str, year: int = 2026, offset: float = 0.0) -> DataFrame:
    """National forecast in TWh: sum of the rounded department totals."""
    settings = [(year, offset)]
    return fc.national_forecast(fc.annual_forecast(*_inputs(spark, data_dir), settings), settings)


def forecast_scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """National TWh for every dashboard setting (11 years x 21 offsets) in one job."""
    settings = fc.dashboard_settings()
    return fc.national_forecast(fc.annual_forecast(*_inputs(spark, data_dir), settings), settings)


def department_forecast_grid(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Each department's annual total for one year across all dashboard offsets."""
    settings = fc.dashboard_settings(years=[year])
    return (fc.annual_forecast(*_inputs(spark, data_dir), settings)
            .select("code_departement", "decalage", "conso_totale_MWh"))


def forecast_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled departments and calendar months without stored weather."""
    models, normals, _ = _inputs(spark, data_dir)
    return fc.forecast_gaps(models, normals)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual forecast at normal temperatures beside observed consumption per department and year."""
    models, normals, thresholds = _inputs(spark, data_dir)
    return fc.forecast_backtest(models, normals, thresholds, clean_rows(spark, data_dir))


def forecast_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: model present, months with weather, forecast status."""
    models, normals, _ = _inputs(spark, data_dir)
    return fc.forecast_coverage(models, normals, read_table(spark, data_dir, "departements"))


def forecast_map(spark: SparkSession, data_dir: str, year: int = 2026, offset: float = 0.0) -> DataFrame:
    """Every map department with its forecast and a unit label, or a missing-data label."""
    from heatcast.operators.geo import forecast_by_feature
    totals = annual_forecast(spark, data_dir, year, offset)
    return forecast_by_feature(read_table(spark, data_dir, "departements"), totals)


def monthly_estimate_mean_base(spark: SparkSession, data_dir: str, year: int = 2026,
                               offset: float = 0.0) -> DataFrame:
    """Variant with one 16 degree threshold and the historical mean base load."""
    clean = clean_rows(spark, data_dir)
    normals = fc.monthly_normals(read_table(spark, data_dir, "meteo_mensuelle"))
    return fc.monthly_estimate_mean_base(tr.department_trends(clean), mean_base_load(clean), normals,
                                         year, offset)


def monthly_estimate_prorated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant applying each year's observed figures to that year's monthly temperatures."""
    return fc.monthly_estimate_prorated(clean_rows(spark, data_dir),
                                        read_table(spark, data_dir, "meteo_mensuelle"))


def department_drilldown(spark: SparkSession, data_dir: str, department: str = "59", year: int = 2026,
                         offset: float = 0.0) -> DataFrame:
    """One department's monthly profile in long form for a chart."""
    weather = read_table(spark, data_dir, "meteo_mensuelle").filter(is_department(department))
    models = fit_models(spark, data_dir).filter(F.col("code_departement") == department)
    normals = fc.monthly_normals(weather)
    thresholds = read_table(spark, data_dir, "seuils_chauffage")
    return fc.drilldown_long(fc.monthly_estimate(models, normals, thresholds, year, offset), department)


def weather_effect_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each year's weather moved consumption from that of a normal year."""
    return mc.weather_effect_by_year(fit_models(spark, data_dir), read_table(spark, data_dir, "meteo_mensuelle"),
                                     read_table(spark, data_dir, "seuils_chauffage"))


def normals_by_period(spark: SparkSession, data_dir: str, first: int = 2013, last: int = 2022,
                      year: int = 2026) -> DataFrame:
    """Normal temperatures over a span of years beside those of all years, and the heating between them."""
    return mc.normals_by_period(fit_models(spark, data_dir), read_table(spark, data_dir, "meteo_mensuelle"),
                                read_table(spark, data_dir, "seuils_chauffage"), first, last, year)


def degree_day_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-days from monthly means, from daily temperatures and as published, per department and year."""
    return mc.degree_day_check(read_table(spark, data_dir, "meteo_reponses"),
                               select_stations(read_table(spark, data_dir, "communes")), fit_models(spark, data_dir),
                               clean_rows(spark, data_dir), read_table(spark, data_dir, "seuils_chauffage"))


def heating_threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heating threshold that fits each department's observed heating best, beside the one in use."""
    return mc.heating_threshold_calibration(clean_rows(spark, data_dir), read_table(spark, data_dir, "meteo_mensuelle"),
                                            read_table(spark, data_dir, "seuils_chauffage"))


def entry_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship with its gap report written to a fresh run folder."""
    return annual_forecast(spark, data_dir)
