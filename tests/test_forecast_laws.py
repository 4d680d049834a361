"""Laws the forecast must obey, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from heatcast.operators import forecast as fc
from heatcast.plans import forecast_jobs as fj
from heatcast.plans.consumption_jobs import models
from heatcast.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_warmer_never_raises(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    grid = fj.department_forecast_grid(spark, data_dir).toPandas()
    for _, g in grid.groupby("code_departement"):
        totals = g.sort_values("decalage")["conso_totale_MWh"].tolist()
        assert all(a >= b for a, b in zip(totals, totals[1:]))
    national = fj.forecast_scenario_grid(spark, data_dir).toPandas()
    assert len(national) == 231
    for _, g in national.groupby("annee"):
        values = g.sort_values("decalage")["conso_totale_TWh"].tolist()
        assert all(a >= b - 1e-12 for a, b in zip(values, values[1:]))


def test_annual_is_rounded_sum_of_monthly(spark, sf001):
    monthly = fj.monthly_estimate(spark, sf001).groupBy("code_departement").agg(
        F.count("*").alias("n"), F.sum("total_brut").alias("s"))
    annual = fj.annual_forecast(spark, sf001)
    joined = annual.join(monthly, "code_departement").collect()
    assert joined
    for r in joined:
        assert r.n == 12
        assert abs(r.conso_totale_MWh - round(r.s)) <= 1


def test_coverage_agrees_with_forecast(spark, odd):
    ok = {r.code_departement for r in fj.forecast_coverage_report(spark, odd).filter("statut = 'ok'").collect()}
    have = {r.code_departement for r in fj.annual_forecast(spark, odd).collect()}
    assert ok == have


def test_grid_row_equals_single_setting(spark, sf001):
    single = {r.code_departement: r.conso_totale_MWh
              for r in fj.annual_forecast(spark, sf001, year=2024, offset=-1.5).collect()}
    inputs = (models(spark, sf001), fc.monthly_normals(read_table(spark, sf001, "meteo_mensuelle")),
              read_table(spark, sf001, "seuils_chauffage"))
    grid = fc.annual_forecast(*inputs, fc.dashboard_settings()).filter("annee = 2024 AND decalage = -1.5")
    assert {r.code_departement: r.conso_totale_MWh for r in grid.collect()} == single


@pytest.mark.parametrize("job", ["annual_forecast", "station_monthly_weather", "department_trends"])
def test_independent_of_partitioning(spark, sf001, job):
    from heatcast.plans.catalog import JOBS
    fn = JOBS[job][0]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(fn(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(fn(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(1.0, abs(u)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_counts_within_five_percent(spark, request, folder):
    from heatcast.plans.ingestion_jobs import landing_distinct_counts_approx
    data_dir = request.getfixturevalue(folder)
    est = {r.colonne: r.estimation for r in landing_distinct_counts_approx(spark, data_dir).collect()}
    exact = read_table(spark, data_dir, "meteo_reponses").agg(
        *[F.count_distinct(c).alias(c) for c in ["code_insee", "departement", "fetch_id"]]).first()
    for c in ["code_insee", "departement", "fetch_id"]:
        assert abs(est[c] - exact[c]) <= 0.05 * exact[c]


def test_duplicate_models_fail_the_forecast(spark, sf001):
    from pyspark.errors import PySparkException
    doubled = models(spark, sf001).unionByName(models(spark, sf001).limit(1))
    inputs = (doubled, fc.monthly_normals(read_table(spark, sf001, "meteo_mensuelle")),
              read_table(spark, sf001, "seuils_chauffage"))
    with pytest.raises(PySparkException, match="more than one model"):
        fc.annual_forecast(*inputs, [(2026, 0.0)]).collect()


def test_strict_forecast_fails_on_missing_months(spark, odd):
    from pyspark.errors import PySparkException
    inputs = (models(spark, odd), fc.monthly_normals(read_table(spark, odd, "meteo_mensuelle")),
              read_table(spark, odd, "seuils_chauffage"))
    gaps = fc.forecast_gaps(inputs[0], inputs[1]).count()
    if gaps:
        with pytest.raises(PySparkException, match="no stored weather"):
            fc.annual_forecast(*inputs, [(2026, 0.0)], on_missing="raise").collect()
    normals = inputs[1]
    complete = normals.groupBy("departement").count().filter("count = 12").select("departement")
    full = (inputs[0].join(complete.withColumnRenamed("departement", "code_departement"), "code_departement"),
            normals, inputs[2])
    strict = fc.annual_forecast(*full, [(2026, 0.0)], on_missing="raise").collect()
    assert sorted(strict) == sorted(fc.annual_forecast(*full, [(2026, 0.0)]).collect())
