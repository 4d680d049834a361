"""Round trips for readers and writers, each in a fresh folder."""

from __future__ import annotations

import datetime
import json
import os
import tempfile

from pyspark.sql import functions as F

from heatcast.operators.consumption import clean_consumption
from heatcast.schemas import WEATHER_SCHEMA
from heatcast.sinks import ensure_partitioned_table, overwrite_partitions
from heatcast.sources.consumption import read_consumption_export
from heatcast.sources.json_files import read_commune_lists, read_department_geojson, read_weather_answers
from heatcast.sources.monthly_files import scan_monthly_files


def fresh():
    return tempfile.mkdtemp(prefix="heatcast-test-")


def test_export_columns_bound_by_header(spark):
    # A made-up export: columns in another order than published, extra columns, an unpadded code,
    # a text that is not a number and a non-residential row.
    folder = fresh()
    header = ["DJU à TR", "Code Département", "Nom Département", "Année",
              "Conso totale  usages non thermosensibles (MWh)", "Part thermosensible (%)",
              "Conso totale  usages thermosensibles (MWh)", "Thermosensibilité totale (kWh/DJU)"]
    lines = [";".join(header),
             "2500.5;1;Ain;2020;1000.5;20.5;250.25;51000",
             "2400;971;Guadeloupe;2021;2000;n/a;10;5",
             "2300;59;Nord;2022;3000;30;x;6"]
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    clean = clean_consumption(read_consumption_export(spark, folder)).orderBy("annee").collect()
    assert [(r.annee, r.code_departement) for r in clean] == [(2020, "01"), (2022, "59")]
    first = clean[0]
    assert first.part_thermosensible == 20.5 and first.conso_usages_non_thermosensibles_MWh == 1000.5
    assert first.conso_usages_thermosensibles_MWh == 250.25 and first.dju_a_tr == 2500.5
    assert first.thermosensibilite_totale_kWh_DJU == 51000.0
    assert clean[1].conso_usages_thermosensibles_MWh is None


def test_partition_overwrite_keeps_other_months(spark):
    # Made-up monthly rows for the test.
    table = os.path.join(fresh(), "meteo")
    ensure_partitioned_table(spark, table, WEATHER_SCHEMA)
    ensure_partitioned_table(spark, table, WEATHER_SCHEMA)
    d = datetime.date
    rows = lambda items: spark.createDataFrame(
        [(dt, "59", "59350", t, 1.0, dt.strftime("%Y%m"), None) for dt, t in items], WEATHER_SCHEMA)
    overwrite_partitions(rows([(d(2022, 1, 1), 1.0), (d(2022, 2, 1), 2.0)]), table)
    overwrite_partitions(rows([(d(2022, 2, 1), 20.0), (d(2022, 3, 1), 30.0)]), table)
    got = sorted((r.ym, r.temperature) for r in spark.read.schema(WEATHER_SCHEMA).parquet(table).collect())
    assert got == [("202201", 1.0), ("202202", 20.0), ("202203", 30.0)]


def test_monthly_files_both_namings(spark):
    # Made-up monthly files for the test: one per naming style, and one without a date column.
    folder = fresh()
    with open(os.path.join(folder, "2022-01-open-meteo.csv"), "w") as f:
        f.write("date,departement,temperature,ensoleillement\n2022-01-01,59,3.25,1000.00\n2022-01-01,1,,\n")
    with open(os.path.join(folder, "2022-02-open-meteo.csv"), "w") as f:
        f.write("departement,temperature,ensoleillement\n59,4.00,2000.00\n")
    os.makedirs(os.path.join(folder, "ym=202204"))
    with open(os.path.join(folder, "ym=202204", "part-00000.csv"), "w") as f:
        f.write("date,departement,code_insee,temperature,ensoleillement\n2022-04-01,59,59350,11.00,9.50\n")
    loaded = scan_monthly_files(spark, folder, 2022)
    rows = sorted((r.ym, r.departement, r.code_insee, r.temperature) for r in loaded.rows.collect())
    assert rows == [("202201", "1", None, None), ("202201", "59", None, 3.25), ("202204", "59", "59350", 11.0)]
    skipped = {(r.mois, r.raison) for r in loaded.skipped.collect()}
    assert (2, "no_date_column") in skipped and (3, "absent") in skipped and (4, "absent") not in skipped


def test_json_readers(spark):
    folder = fresh()
    # Made-up service answers for the test.
    communes = [{"nom": "B", "code": "2A002", "population": 10, "centre": {"type": "Point", "coordinates": [9.1, 42.1]}},
                {"nom": "A", "code": "2A001", "population": None}]
    with open(os.path.join(folder, "communes-2A.json"), "w") as f:
        json.dump(communes, f)
    got = read_commune_lists(spark, os.path.join(folder, "communes-*.json")).orderBy("pos").collect()
    assert [(r.departement, r.pos, r.code) for r in got] == [("2A", 0, "2A002"), ("2A", 1, "2A001")]
    geo = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"code": "01", "nom": "Ain"},
         "geometry": {"type": "Polygon", "coordinates": [[[5.0, 46.0], [5.1, 46.0], [5.0, 46.1], [5.0, 46.0]]]}},
        {"type": "Feature", "properties": {"code": "2A", "nom": "Corse-du-Sud"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[9.0, 42.0], [9.1, 42.0], [9.0, 42.1], [9.0, 42.0]]]]}}]}
    gpath = os.path.join(folder, "departements.geojson")
    with open(gpath, "w") as f:
        json.dump(geo, f)
    shapes = {r.code: r for r in read_department_geojson(spark, gpath).collect()}
    assert json.loads(shapes["2A"].geometry)["type"] == "MultiPolygon" and shapes["01"].nom == "Ain"
    apath = os.path.join(folder, "answers.jsonl")
    with open(apath, "w") as f:
        f.write(json.dumps({"latitude": 1.0, "daily": {"time": ["2024-01-01"], "temperature_2m_mean": [2.5],
                                                        "sunshine_duration": [60.0]}}) + "\n")
    answer = read_weather_answers(spark, apath).first()
    assert answer.daily.temperature_2m_mean == [2.5]


def test_monthly_files_export_round_trip(spark, sf001):
    from heatcast.plans.ingestion_jobs import monthly_files_export, station_monthly_weather
    out = fresh()
    text = monthly_files_export(spark, sf001, year=2024, out_dir=out)
    assert os.path.isdir(os.path.join(out, "meteo_mensuelle_csv", "ym=202401"))
    back = text.select("code_insee", F.col("date").cast("date").alias("date"),
                       F.col("temperature").cast("double").alias("t")).collect()
    src = station_monthly_weather(spark, sf001).filter(F.year("date") == 2024).select(
        "code_insee", "date", F.col("temperature").alias("t")).collect()
    assert sorted(back, key=str) == sorted(src, key=str)
    assert all(r.temperature is None or r.temperature.split(".")[1].__len__() == 2 for r in text.collect())


def test_consumption_refresh_keeps_models_when_a_fit_set_is_empty(spark, sf001):
    from heatcast.plans.consumption_jobs import consumption_refresh
    out = fresh()
    first = consumption_refresh(spark, sf001, out_dir=out).count()
    assert first > 0
    # A made-up export with one row per department: no department can be fitted.
    folder = fresh()
    cols = ["annee", "code_departement", "part_thermosensible", "thermosensibilite_totale",
            "conso_thermosensible", "conso_non_thermosensible", "dju_a_tr"]
    spark.createDataFrame([("2020", "59", "10", "5", "1", "2", "3")], ", ".join(f"{c} string" for c in cols)) \
        .write.parquet(os.path.join(folder, "conso_departements.parquet"))
    kept = consumption_refresh(spark, folder, out_dir=out)
    assert kept.count() == first


def test_replace_table_replaces_every_partition(spark):
    from heatcast.sinks import replace_table
    path = os.path.join(fresh(), "t")
    replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "annee int, v string"), path, ["annee"])
    replace_table(spark.createDataFrame([(3, "c")], "annee int, v string"), path, ["annee"])
    assert [(r.annee, r.v) for r in spark.read.parquet(path).collect()] == [(3, "c")]
