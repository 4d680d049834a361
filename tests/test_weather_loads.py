"""Year loads on small made-up answers."""

from __future__ import annotations

import datetime

from heatcast.operators.responses import station_monthly
from heatcast.plans.weather_loads import load_weather_year, stored_rows
from heatcast.schemas import COMMUNES_SCHEMA, RESPONSE_SCHEMA


def answer(fetch_id, department, year, days, hour=0):
    daily = (days, [1.5] * len(days), [10.0] * len(days))
    return (fetch_id, department, f"{department}001", year, 1, datetime.datetime(2024, 1, 1, hour), 200, None,
            (45.0, 1.0, "UTC", daily))


def test_a_stray_day_leaves_the_next_year_alone(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = [answer(1, "01", 2023, ["2023-01-05"]), answer(2, "02", 2023, ["2023-01-06"]),
            answer(3, "03", 2022, ["2022-12-31", "2023-01-01"])]
    answers = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    load_weather_year(spark, answers, table, 2023)
    load_weather_year(spark, answers, table, 2022)
    assert sorted((r.ym, r.departement) for r in stored_rows(spark, table).collect()) == [
        ("202212", "03"), ("202301", "01"), ("202301", "02")]


def test_a_later_good_answer_empties_the_report(spark, tmp_path):
    communes = spark.createDataFrame([("01001", "A", "01", 0, 10, ("Point", [1.0, 45.0]), None)], COMMUNES_SCHEMA)
    report = str(tmp_path / "report")
    for rows, missing in (([answer(1, "01", 2022, [])], 1), ([answer(1, "01", 2022, ["2022-01-01"])], 0)):
        load_weather_year(spark, spark.createDataFrame(rows, RESPONSE_SCHEMA), str(tmp_path / "t"), 2022,
                          communes=communes, report=report)
        assert spark.read.schema("departement string, annee int").parquet(report).count() == missing


def test_an_undated_latest_answer_counts_and_gives_no_months(spark):
    rows = [answer(1, "01", 2022, ["2022-01-01"]), answer(2, "01", 2022, ["soon"], hour=5)]
    assert station_monthly(spark.createDataFrame(rows, RESPONSE_SCHEMA)).count() == 0
