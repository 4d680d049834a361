"""Jobs that start from the published files, on small files written by hand.  All their content is made up."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from heatcast.plans.raw_file_jobs import RawFiles, forecast_from_files, ingest_consumption, ingest_weather
from heatcast.schemas import EXPORT_HEADERS, WEATHER_SCHEMA

HEADERS = {name: header for header, name in EXPORT_HEADERS.items()}
COLUMNS = ["annee", "code_departement", "part_thermosensible", "thermosensibilite_totale", "conso_thermosensible",
           "conso_non_thermosensible", "dju_a_tr"]


def answer(days, temperatures, sunshine=None):
    return json.dumps({"latitude": 50.6, "daily": {"time": days, "temperature_2m_mean": temperatures,
                                                   "sunshine_duration": sunshine or [60.0] * len(days)}})


def write_answers(folder, answers):
    """One landed attempt per (fetch id, station, year, text); a fetch id is also its minute of arrival."""
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/answers.json", "w", encoding="utf-8") as file:
        for number, station, year, text in answers:
            file.write(json.dumps({"fetch_id": number, "departement": station[:2], "code_insee": station, "annee": year,
                                   "fetched_at": f"2025-01-01T00:{number:02d}:00Z", "reponse": text}) + "\n")
    return folder


def write_communes(folder, communes):
    os.makedirs(folder, exist_ok=True)
    for department in {c[:2] for c, _ in communes}:
        rows = [{"nom": c, "code": c, "population": n, "centre": {"type": "Point", "coordinates": [3.0, 50.0]}}
                for c, n in communes if c[:2] == department]
        with open(f"{folder}/communes-{department}.json", "w", encoding="utf-8") as file:
            json.dump(rows, file)
    return folder


@pytest.fixture
def communes(tmp_path):
    return write_communes(f"{tmp_path}/communes", [("59001", 10), ("59350", 900), ("01004", 5), ("2A004", 7)])


def test_broken_answers_are_kept_apart_and_stop_nothing(spark, tmp_path, communes):
    good = answer(["2022-01-01", "2022-01-02", "2022-02-01", "2021-12-31"], [5.12, 5.13, None, 99.0])
    answers = write_answers(f"{tmp_path}/answers", [
        (1, "59350", 2022, answer(["2022-01-01"], [-40.0])), (2, "59350", 2022, good), (2, "59350", 2022, good),
        (3, "59350", 2022, "<html>502 Bad Gateway</html>"), (4, "01004", 2022, "[1, 2]"), (5, "01004", 2021, ""),
        (6, "01004", 2021, good[:-9]), (7, "59001", 2022, answer(["2022-01-01"], [30.0])),
        (8, "2A004", 2022, answer(["2022-03-05"], [5.135])), (9, "2A004", 2021, None)])
    with open(f"{answers}/more.json", "w", encoding="utf-8") as file:
        file.write("no line of JSON\n")
    found = ingest_weather(spark, communes, answers, f"{tmp_path}/store")
    rows = {(str(r.date), r.departement): (r.temperature, r.ensoleillement) for r in found.weather.collect()}
    assert rows == {("2022-01-01", "59"): (5.12, 60.0), ("2022-02-01", "59"): (None, 60.0),
                    ("2022-03-01", "2A"): (5.14, 60.0)}
    rejected = {r.fetch_id: (r.reason, r.error) for r in found.rejected.collect()}
    assert set(rejected) == {3, 4, 5, 6, 9, None} and {reason for reason, _ in rejected.values()} == {"no_body"}
    assert rejected[3][1].startswith("<html>") and rejected[None][1] == "no line of JSON"
    missing = {(r.annee, r.departement) for r in found.missing.collect()}
    assert missing == {(2022, "01"), (2021, "01"), (2021, "59"), (2021, "2A")}
    assert glob.glob(f"{tmp_path}/store/meteo_mensuelle/data/*/ym=202203")


def write_export(path, columns, rows):
    lines = [";".join(HEADERS.get(c, c) for c in columns)]
    lines += [";".join(row.get(c, "") for c in columns) for row in rows]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(lines))


def test_export_columns_and_lines_may_come_in_any_order(spark, tmp_path):
    rows = [dict(zip(COLUMNS, ("2020", "1", "20.5", "100", "10", "50", "n/a"))),
            dict(zip(COLUMNS, ("2021", "971", "30", "", "20", "60", "0"))),
            dict(zip(COLUMNS, ("2021", "59", "much", "1", "1", "1", "1"))),
            dict(zip(COLUMNS, ("2020", "1", "20.5", "100", "10", "50", "n/a")))]
    for row in rows:
        row["nom_departement"] = '"a ""name""; over\ntwo lines"'
    write_export(f"{tmp_path}/one/export.csv", ["nom_departement", *COLUMNS], rows)
    write_export(f"{tmp_path}/two/a.csv", [*reversed(COLUMNS), "nom_departement"], rows[:1])
    write_export(f"{tmp_path}/two/b.csv", [*COLUMNS[3:], "nom_departement", *COLUMNS[:3]], rows[:0:-1])
    clean, twice = (sorted(map(str, ingest_consumption(spark, f"{tmp_path}/{name}", f"{tmp_path}/store-{name}")[0].collect()))
                    for name in ("one", "two"))
    assert clean == twice and len(clean) == 3
    assert clean[0] == clean[1] and "code_departement='01'" in clean[0] and "dju_a_tr=None" in clean[0]


def test_forecast_from_files_twice(spark, tmp_path, communes):
    days = [f"2022-{m:02d}-15" for m in range(1, 13)]
    answers = write_answers(f"{tmp_path}/answers", [
        (1, "59350", 2022, answer(days, [6.0] * 12)), (2, "01004", 2022, answer(days[:11], [6.0] * 11))])
    rows = [dict(zip(COLUMNS, (str(year), code, "20", "1000", "10", "1200", "2000")))
            for year in (2020, 2021) for code in ("59", "1")]
    write_export(f"{tmp_path}/export/export.csv", COLUMNS, rows)
    shapes = [{"type": "Feature", "properties": {"code": c, "nom": f"D{c}"}, "geometry": None} for c in ("59", "01", "2A")]
    with open(f"{tmp_path}/map.geojson", "w", encoding="utf-8") as file:
        json.dump({"type": "FeatureCollection", "features": shapes}, file)
    files = RawFiles(communes, answers, f"{tmp_path}/export", f"{tmp_path}/map.geojson")
    thresholds = spark.createDataFrame([("59", 16.0)], "departement string, seuil double")
    # Ten degrees below the threshold on 365 days at 1000 kWh per degree-day are 3650 MWh, on 1200 MWh of base load.
    want = {("59", "D59", "ok", 4850.0), ("01", "D01", "missing_weather", None), ("2A", "D2A", "no_model", None)}
    for _ in range(2):
        assert {tuple(r) for r in forecast_from_files(spark, files, thresholds, f"{tmp_path}/store").collect()} == want


def test_headers_of_many_files_take_one_job(spark, tmp_path):
    from heatcast.sources.csv_files import csv_paths, headers
    jobs = []
    for count in (2, 9):
        os.makedirs(f"{tmp_path}/{count} files")
        for i in range(count):
            with open(f"{tmp_path}/{count} files/{i} é.csv", "w", encoding="utf-8") as file:
                file.write(f'date,"a,{i}"\n1,2\n' if i else "")
        spark.sparkContext.setJobGroup(f"headers-{count}", "")
        found = headers(spark, csv_paths(spark, f"{tmp_path}/{count} files"))
        assert sorted(found.values()) == [(), *[("date", f"a,{i}") for i in range(1, count)]]
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"headers-{count}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]


def test_an_export_that_cannot_be_fitted_keeps_the_published_models(spark, tmp_path):
    from heatcast.plans.consumption_jobs import consumption_clean, consumption_refresh
    folder = str(tmp_path)

    def land(years):
        spark.createDataFrame([(str(y), "59", "10", str(y), "1", "2", "3") for y in years],
                              ", ".join(f"{c} string" for c in COLUMNS)
                              ).write.mode("overwrite").parquet(f"{folder}/conso_departements.parquet")

    land([2020])
    assert consumption_refresh(spark, folder).count() == 0
    land([2020, 2021])
    assert consumption_refresh(spark, folder).first().a_slope_thermosensibility == pytest.approx(1.0)
    land([2022])
    assert consumption_refresh(spark, folder).first().n_thermosensibility == 2
    assert [r.annee for r in consumption_clean(spark, folder).collect()] == [2022]


WEATHER = [("2022-01-01", "1", "01004", 1.005, 10.0, "202201", "2022-02-01 00:00:00"),
           ("2022-01-01", "01", "01004", 1.0, None, "209901", "2022-03-01 00:00:00"),
           ("2022-01-09", "01", "01004", None, 30.0, "202201", "2022-03-01 00:00:00"),
           ("2021-06-01", "971", "97105", None, None, "202106", None)]


def landed_weather(spark, folder):
    rows = spark.createDataFrame(WEATHER, "date string, departement string, code_insee string, temperature double, "
                                          "ensoleillement double, ym string, loaded_at string")
    rows.select(*[F.col(f.name).cast(f.dataType) for f in WEATHER_SCHEMA]).write.parquet(f"{folder}/meteo_mensuelle.parquet")


def test_repair_takes_the_whole_latest_row_and_changes_nothing_twice(spark, tmp_path):
    from heatcast.operators.weather import repaired_weather
    from heatcast.plans.weather_jobs import stored_weather_repair
    landed_weather(spark, str(tmp_path))
    fixed = stored_weather_repair(spark, str(tmp_path))
    rows = sorted((str(r.date), r.departement, r.temperature, r.ensoleillement, r.ym) for r in fixed.collect())
    assert rows == [("2021-06-01", "971", None, None, "202106"), ("2022-01-01", "01", 1.0, None, "202201")]
    assert sorted(map(str, repaired_weather(fixed).collect())) == sorted(map(str, fixed.collect()))


def test_series_files_hold_ascending_dates(spark, tmp_path, sf001):
    from heatcast.plans.weather_jobs import department_series_export
    landed_weather(spark, str(tmp_path))
    small = department_series_export(spark, str(tmp_path), f"{tmp_path}/out")
    with open(f"{tmp_path}/out/series/01_temperature_moyenne.csv", encoding="utf-8") as file:
        assert file.read() == "date,temperature_moyenne\n2022-01-01,1.00\n2022-01-09,\n"
    assert {(r.departement, r.indicateur) for r in small.collect()} == {
        (d, i) for d in ("01", "971") for i in ("temperature_moyenne", "ensoleillement_moyen")}
    department_series_export(spark, sf001, f"{tmp_path}/large")
    files = glob.glob(f"{tmp_path}/large/series/*.csv")
    assert len(files) > 100
    for path in files:
        with open(path, encoding="utf-8") as file:
            dates = [line.split(",")[0] for line in file.read().splitlines()[1:]]
        assert dates == sorted(set(dates)) and dates


def test_weather_map_is_one_document_with_untouched_shapes(spark, tmp_path):
    from heatcast.plans.weather_jobs import weather_map_by_month, weather_map_geojson
    shape = '{"type": "Polygon", "coordinates": [[[1.10, 2.0], [3e0, 4], [1.10, 2.0]]]}'
    with open(f"{tmp_path}/map.geojson", "w", encoding="utf-8") as file:
        file.write('{"type": "FeatureCollection", "features": [{"type": "Feature", "geometry": ' + shape
                   + ', "properties": {"code": "01", "nom": "L\'\\"Ain\\""}},\n'
                   + ' {"type": "Feature", "properties": {"code": "02", "nom": null}, "geometry": null}]}')
    landed_weather(spark, str(tmp_path))
    weather = spark.read.parquet(f"{tmp_path}/meteo_mensuelle.parquet")
    rows = weather_map_geojson(spark, f"{tmp_path}/map.geojson", weather, f"{tmp_path}/out").orderBy("code").collect()
    assert rows[0].geometry == shape and rows[1].geometry is None
    assert (rows[0].temperature_moyenne, rows[0].ensoleillement_moyen, rows[1].temperature_moyenne) == (1.0, 20.0, None)
    with open(f"{tmp_path}/out/meteo-2022-01.geojson", encoding="utf-8") as file:
        document = json.load(file)
    assert document["type"] == "FeatureCollection" and document["features"][0]["geometry"] == json.loads(shape)
    assert document["features"][0]["properties"]["nom"] == 'L\'"Ain"'
    assert document["features"][1]["properties"]["ensoleillement_max"] == 20.0

    spark.createDataFrame([("01", "Ain", shape)], "code string, nom string, geometry string"
                          ).write.parquet(f"{tmp_path}/departements.parquet")
    sunshine = weather_map_by_month(spark, str(tmp_path), "ensoleillement_moyen").collect()
    assert [(r.annee, r.mois, r.valeur, r.valeur_max) for r in sunshine] == [(2022, 1, 20.0, 20.0)]
