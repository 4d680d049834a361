"""Answer validation, counted answers and exact monthly means on rows built here."""

from __future__ import annotations

import datetime

import pytest

from heatcast.operators import responses as rs
from heatcast.operators import stations as st
from heatcast.schemas import COMMUNES_SCHEMA, RESPONSE_SCHEMA

T0 = datetime.datetime(2024, 1, 5, 12, 0)


def answer(fid, code, year, fetched, daily, dep="59", body=True):
    b = None if not body else {"latitude": 50.6, "longitude": 3.1, "timezone": "Europe/Paris", "daily": daily}
    return (fid, dep, code, year, 1, fetched, 200 if body else None, None if body else "timeout", b)


def days(year, month, temps, suns=None):
    times = [datetime.date(year, month, d + 1).isoformat() for d in range(len(temps))]
    return {"time": times, "temperature_2m_mean": temps,
            "sunshine_duration": suns if suns is not None else [3600.0] * len(temps)}


@pytest.fixture(scope="module")
def answers(spark):
    # Made-up answers for the test, one per rejection reason plus usable ones.
    rows = [
        answer(1, "A", 2023, T0, None, body=False),
        answer(2, "A", 2023, T0, None),
        answer(3, "A", 2023, T0, {"time": ["2023-01-01"], "temperature_2m_mean": [], "sunshine_duration": []}),
        answer(4, "A", 2023, T0, {"time": ["2023-01-01"], "temperature_2m_mean": [None],
                                  "sunshine_duration": [1.0]}),
        answer(5, "A", 2023, T0, {"time": ["2023-01-01", "2023-01-02"], "temperature_2m_mean": [1.0],
                                  "sunshine_duration": [1.0]}),
        answer(6, "A", 2023, T0, {"time": ["2023-01-01"], "temperature_2m_mean": [1.0],
                                  "sunshine_duration": None}),
        # Usable; an older and a newer answer for station B, the newer one counts.
        answer(10, "B", 2023, T0, days(2023, 2, [1.0, 2.0])),
        answer(11, "B", 2023, T0 + datetime.timedelta(days=90), days(2023, 3, [5.0, None, 6.0])),
        answer(11, "B", 2023, T0 + datetime.timedelta(days=90), days(2023, 3, [5.0, None, 6.0])),
        # A February whose mean is an exact half-way case: 28 one-decimal values summing to 0.7.
        answer(20, "C", 2023, T0, days(2023, 2, [0.1] * 7 + [0.0] * 21)),
        # Same fetch time: the larger fetch_id counts.
        answer(30, "D", 2023, T0, days(2023, 4, [9.0])),
        answer(31, "D", 2023, T0, days(2023, 4, [10.0])),
        # All temperatures of a month missing, another month present.
        answer(40, "E", 2023, T0, {"time": ["2023-05-01", "2023-06-01"], "temperature_2m_mean": [None, 4.0],
                                   "sunshine_duration": [10.0, 20.0]}),
    ]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_reasons(answers):
    got = {r.fetch_id: r.reason for r in rs.validation_report(answers).collect()}
    assert got[1] == "no_body" and got[2] == "no_daily" and got[3] == "no_temperature"
    assert got[4] == "all_null_temperature" and got[5] == "unequal_lengths" and got[6] == "unequal_lengths"
    assert got[10] is None and got[11] is None


def test_copies_count_once(answers):
    assert rs.validation_report(answers).filter("fetch_id = 11").count() == 1


def test_station_monthly(answers):
    got = {(r.code_insee, r.date.month): (r.temperature, r.ensoleillement)
           for r in rs.station_monthly(answers).collect()}
    assert ("B", 2) not in got and got[("B", 3)] == (5.5, 3600.0)
    assert got[("C", 2)][0] == 0.02  # 0.025 exactly, half to even
    assert got[("D", 4)][0] == 10.0
    assert got[("E", 5)] == (None, 10.0) and got[("E", 6)] == (4.0, 20.0)


def test_counted_daily(answers):
    rows = rs.counted_daily(answers).filter("code_insee = 'B'").orderBy("date").collect()
    assert [r.temperature for r in rows] == [5.0, None, 6.0]


def test_fetch_outcomes(answers):
    got = {r.code_insee: r for r in rs.fetch_outcomes(answers).collect()}
    assert got["A"].attempts == 6 and got["A"].valid_responses == 0 and not got["A"].ok
    assert got["B"].attempts == 2 and got["B"].ok and got["B"].last_valid_at > got["B"].first_valid_at


def test_station_selection(spark):
    # Made-up commune lists for the test.
    pt = lambda lon, lat: {"type": "Point", "coordinates": [lon, lat]}
    rows = [
        ("01001", "Tie second", "01", 2, 500, pt(5.0, 46.0), T0),
        ("01002", "Tie first", "01", 1, 500, pt(5.1, 46.1), T0),
        ("01003", "Small", "01", 0, 10, pt(5.2, 46.2), T0),
        ("02001", "No centre", "02", 0, 900, None, T0),
        ("02002", "Runner-up", "02", 1, 800, pt(3.0, 49.0), T0),
        ("03001", "Unknown", "03", 0, None, pt(3.0, 46.0), T0),
        ("04001", "Short", "04", 0, 50, {"type": "Point", "coordinates": [6.0]}, T0),
    ]
    communes = spark.createDataFrame(rows, COMMUNES_SCHEMA)
    stations = {r.departement: r for r in st.select_stations(communes).collect()}
    assert set(stations) == {"01"} and stations["01"].code_insee == "01002" and stations["01"].lat == 46.1
    causes = {r.departement: r.cause for r in st.departments_without_station(communes).collect()}
    assert causes == {"02": "no_coordinates", "03": "no_population", "04": "no_coordinates"}
