"""Physical plan checks: pruning, pushdown, no Python in the hot path, one pass over the big tables."""

from __future__ import annotations

from heatcast.plans import consumption_jobs as cj
from heatcast.plans import forecast_jobs as fj
from heatcast.plans import ingestion_jobs as ij
from heatcast.plans import weather_jobs as wj


def plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_no_python_evaluation(spark, sf001):
    for job in (fj.annual_forecast, fj.forecast_scenario_grid, ij.station_monthly_weather,
                wj.weather_by_month_department, cj.department_trends, ij.fetch_outcome_report):
        text = plan(job(spark, sf001))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_weather_scan_reads_only_needed_columns(spark, sf001):
    text = plan(fj.forecast_scenario_grid(spark, sf001))
    weather_scans = [line for line in text.splitlines() if "meteo_mensuelle" in line]
    assert weather_scans
    for line in weather_scans:
        assert "ensoleillement" not in line and "code_insee" not in line and "loaded_at" not in line


def test_window_filter_reaches_the_scan(spark, sf001):
    text = plan(wj.department_weather_window(spark, sf001))
    pushed = text.split("PushedFilters")[1][:400]
    assert "GreaterThanOrEqual(date" in pushed and "LessThanOrEqual(date" in pushed
    assert "In(departement" in pushed or "EqualTo(departement" in pushed


def test_month_window_can_prune_partitions(spark, tmp_path):
    import datetime
    from heatcast.operators.weather import month_window
    from heatcast.schemas import WEATHER_SCHEMA
    rows = [(datetime.date(2020, m, 1), "59", "59350", 1.0, 1.0, f"2020{m:02d}", None) for m in range(1, 13)]
    path = str(tmp_path / "meteo")
    spark.createDataFrame(rows, WEATHER_SCHEMA).write.partitionBy("ym").parquet(path)
    df = month_window(spark.read.schema(WEATHER_SCHEMA).parquet(path), (2020, 3), (2020, 5), prune_ym=True)
    assert df.count() == 3
    assert "PartitionFilters: [isnotnull(ym" in plan(df)


def test_scenario_grid_scans_weather_once(spark, sf001):
    text = plan(fj.forecast_scenario_grid(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan" in line and "meteo_mensuelle" in line]
    assert len(scans) == 1


def test_both_trends_in_one_aggregation(spark, sf001):
    df = cj.models(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert text.count("FileScan") == 1
    assert text.count("Exchange hashpartitioning") == 1


def test_one_year_reaches_the_weather_scan(spark, sf001):
    text = plan(wj.weather_consumption_regression(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan" in line and "meteo_mensuelle" in line]
    assert scans and all("GreaterThanOrEqual(date,2019-01-01)" in line for line in scans)


def test_drilldown_reads_one_department(spark, sf001):
    text = plan(fj.department_drilldown(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan" in line and "meteo_mensuelle" in line]
    assert scans and all("EqualTo(departement,59)" in line or "In(departement" in line for line in scans)


def test_flagship_reads_its_checkpointed_inputs(spark, sf001):
    final = plan(fj.annual_forecast(spark, sf001)).split("== Initial Plan ==")[0]
    assert "meteo_mensuelle" not in final and "conso_departements" not in final


def test_department_beside_national_scans_weather_once(spark, sf001):
    text = plan(wj.department_vs_national_series(spark, sf001)).split("== Initial Plan ==")[0]
    assert text.count("FileScan") == 1


def test_verdicts_are_read_from_their_own_table(spark, sf001):
    report = ij.payload_validation(spark, sf001)
    assert "meteo_reponses" not in plan(report)
    assert "PartitionFilters: [isnotnull(valid" in plan(report.where("NOT valid"))
