"""Forecast figures worked out by hand, and the laws of the checks on the forecast's assumptions."""

from __future__ import annotations

import datetime

import pytest

from heatcast.operators import forecast as fc
from heatcast.operators import model_checks as mc

CLEAN = ("annee int, code_departement string, thermosensibilite_totale_kWh_DJU double, "
         "conso_usages_thermosensibles_MWh double, conso_usages_non_thermosensibles_MWh double, dju_a_tr double")
MODELS = ("code_departement string, a_slope_thermosensibility double, b_intercept_thermosensibility double, "
          "a_slope_non_thermosensible double, b_intercept_non_thermosensible double")
DAYS_2023 = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def stored(spark, temperatures):
    """One row per (year, month, temperature) of department 1, whose code lost its leading zero."""
    rows = [(datetime.date(year, month, 1), "1", "01053", t, 0.0) for year, month, t in temperatures]
    return spark.createDataFrame(rows, "date date, departement string, code_insee string, temperature double, ensoleillement double")


@pytest.fixture(scope="module")
def models(spark):
    """Sensitivity 1,000 kWh per degree-day and base load 1,200 MWh a year, whatever the year."""
    return spark.createDataFrame([("01", 0.0, 1000.0, 0.0, 1200.0)], MODELS)


@pytest.fixture(scope="module")
def no_thresholds(spark):
    return spark.createDataFrame([], "departement string, seuil double")


def test_january_at_five_degrees(spark):
    clean = spark.createDataFrame([(2023, "01", 127_000.0, None, 379_114.0, None)], CLEAN)
    row = fc.monthly_estimate_prorated(clean, stored(spark, [(2023, 1, 5.0)])).first()
    assert row.conso_thermo == pytest.approx(127 * 11 * 31)
    assert row.total == pytest.approx(75_505.7, abs=0.05)


def test_annual_forecast_of_constant_weather(spark, models, no_thresholds):
    weather = stored(spark, [(2023, m, 6.0) for m in range(1, 13)])
    normals = fc.monthly_normals(weather)
    total = lambda year, offset: fc.annual_forecast(models, normals, no_thresholds, [(year, offset)]).first().conso_totale_MWh
    assert total(2023, 0.0) == 10 * 365 + 1200
    assert total(2024, 0.0) == 10 * 366 + 1200
    assert total(2023, 2.5) == round(7.5 * 365) + 1200
    assert total(2023, 10.5) == 1200


def test_a_colder_year_costs_its_missing_degrees(spark, models, no_thresholds):
    months = range(1, 13)
    weather = stored(spark, [(2022, m, 10.0) for m in months] + [(2023, m, 6.0) for m in months] + [(2021, m, 8.0) for m in months[:11]])
    rows = {r.annee: r for r in mc.weather_effect_by_year(models, weather, no_thresholds).collect()}
    assert set(rows) == {2022, 2023}
    assert (rows[2023].conso_meteo_reelle_MWh, rows[2023].effet_meteo_MWh) == (10 * 365 + 1200, 2 * 365)
    assert rows[2022].effet_meteo_MWh == -2 * 365


def test_normals_of_all_years_have_no_effect(spark, models, no_thresholds):
    weather = stored(spark, [(2021, 1, 3.3), (2022, 1, 4.7), (2023, 1, 5.2), (2023, 2, None)])
    every = {r.mois: r for r in mc.normals_by_period(models, weather, no_thresholds, 2021, 2023, 2026).collect()}
    assert every[1].normale_periode == every[1].normale_totale and (every[1].nb_annees, every[1].effet_MWh) == (3, 0)
    assert (every[2].normale_periode, every[2].nb_annees, every[2].effet_MWh) == (None, 0, None)
    one = mc.normals_by_period(models, weather, no_thresholds, 2021, 2021, 2026).collect()
    assert [(r.mois, r.effet_MWh) for r in one] == [(1, round(31 * 1.1))]


def test_calibration_finds_the_threshold_behind_the_figures(spark):
    temperatures = [2.0, 4.0, 8.0, 11.0, 14.0, 17.0, 20.0, 21.0, 17.5, 13.0, 7.0, 3.0]
    weather = stored(spark, [(2023, m + 1, t) for m, t in enumerate(temperatures)])
    heating = lambda s: 2.0 * sum(max(0.0, s - t) * d for t, d in zip(temperatures, DAYS_2023, strict=True))
    clean = spark.createDataFrame([(2023, "01", 2000.0, heating(18.5), None, None), (2023, "01", 2000.0, heating(18.5), None, None),
                                   (2022, "01", 2000.0, 1.0, None, None), (2023, "01", None, 1.0, None, None)], CLEAN)
    fit = lambda current: mc.heating_threshold_calibration(
        clean, weather, spark.createDataFrame([("1", current)], "departement string, seuil double")).first()
    found = fit(16.25)
    assert (found.nb_lignes, found.seuil_actuel, found.seuil_estime) == (2, 16.25, 18.5)
    assert found.erreur_actuelle_MWh == pytest.approx(heating(18.5) - heating(16.25))
    assert found.erreur_estimee_MWh == pytest.approx(0, abs=1e-6)
    assert fit(18.5).erreur_actuelle_MWh == fit(18.5).erreur_estimee_MWh


def test_cold_days_of_mild_months_are_missed_by_monthly_means(spark, models):
    days = [datetime.date(2023, 1, 1) + datetime.timedelta(i) for i in range(365)]
    daily = {"time": [str(d) for d in days] + ["2024-01-01"],
             "temperature_2m_mean": [12.0 if d.day % 2 else 22.0 for d in days] + [-40.0], "sunshine_duration": [0.0] * 366}
    answers = spark.createDataFrame(
        [("f1", "01", "01053", 2023, datetime.datetime(2024, 1, 2), {"daily": daily}, None)],
        "fetch_id string, departement string, code_insee string, annee int, fetched_at timestamp, body struct<daily: "
        "struct<time: array<string>, temperature_2m_mean: array<double>, sunshine_duration: array<double>>>, error string")
    stations = spark.createDataFrame([("01", "01053")], "departement string, code_insee string")
    clean = spark.createDataFrame([(2023, "01", None, None, None, 700.0), (2023, "01", None, None, None, 800.0)], CLEAN)
    thresholds = spark.createDataFrame([("01", 16.0)], "departement string, seuil double")
    row = mc.degree_day_check(answers, stations, models, clean, thresholds).first()
    cold = sum(4.0 for d in days if d.day % 2)
    assert row.dju_mensuel == 0 and row.dju_quotidien == pytest.approx(cold)
    assert (row.dju_publie, row.ecart_MWh) == (750.0, round(cold))
