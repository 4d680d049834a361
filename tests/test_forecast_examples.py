"""Forecast figures worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from heatcast.operators import forecast as fc
from heatcast.schemas import CLEAN_SCHEMA, MODELS_SCHEMA


def test_one_month_from_observed_figures(spark):
    # 127,000 kWh a degree-day, 11 degrees below the threshold of 16 on 31 days, and 31 of 365 days of base load.
    clean = spark.createDataFrame([(2022, "59", 20.0, 127000.0, 1.0, 379114.0, 2000.0)], CLEAN_SCHEMA)
    weather = spark.createDataFrame([(datetime.date(2022, 1, 1), "59", 5.0)], "date date, departement string, temperature double")
    row = fc.monthly_estimate_prorated(clean, weather).first()
    assert row.conso_thermo == pytest.approx(43307.0)
    assert row.total == pytest.approx(75505.7, abs=0.05)


def test_a_year_at_normal_temperatures(spark):
    # Sensitivity 2 * 2024 - 3048 = 1000 kWh a degree-day; base load 2024 - 824 = 1200 MWh a year.
    models = spark.createDataFrame([("01", 2.0, -3048.0, 1.0, 2, 1.0, -824.0, 1.0, 2)], MODELS_SCHEMA)
    normals = spark.createDataFrame([("01", m, 5.0 if m == 2 else 20.0 if m < 12 else None, 1) for m in range(1, 13)],
                                    "departement string, mois int, normal double, nb_dates long")
    thresholds = spark.createDataFrame([("01", 17.0)], "departement string, seuil double")
    totals = fc.annual_forecast(models, normals, thresholds, [(2024, 0.0), (2024, -4.0), (2024, 13.0)]).collect()
    # Only February is cold: 12 degrees on its 29 days; at -4 degrees it is 16, and the warm months gain one degree each
    # on 31 + 31 + 30 + 31 + 30 + 31 + 31 + 30 + 31 + 30 = 306 days.
    assert {r.decalage: r.conso_totale_MWh for r in totals} == {0.0: 1548.0, -4.0: 1200.0 + 464.0 + 306.0, 13.0: 1200.0}
