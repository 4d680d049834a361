"""The distributed fetcher with a transport built in the test (no network)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from heatcast.operators.responses import validation_report
from heatcast.sources.weather_service import answer_is_usable, fetch_with_retry


class FlakyArchive:
    """Made-up archive for the test: station 'bad' always fails, 'slow' times out once,
    'empty' first sends an answer without temperatures, 'broken' first sends truncated JSON."""

    def __init__(self):
        self.calls = {}

    def __call__(self, params):
        key = params["latitude"]
        n = self.calls[key] = self.calls.get(key, 0) + 1
        if key == 1.0:
            return 503, None, "503 Service Unavailable"
        if key == 2.0 and n == 1:
            return None, None, "ReadTimeout"
        if key == 3.0 and n == 1:
            return 200, json.dumps({"daily": {"time": [], "temperature_2m_mean": []}}), None
        if key == 5.0 and n == 1:
            return 200, '{"daily": {"time": ["2025-01-01"], ', None
        body = {"latitude": key, "longitude": 0.0, "timezone": "Europe/Paris",
                "daily": {"time": ["2025-01-01", "2025-01-02"], "temperature_2m_mean": [1.5, None],
                          "sunshine_duration": [10.0, 20.0]}}
        return 200, json.dumps(body), None


def test_every_attempt_is_landed(spark):
    reqs = spark.createDataFrame(
        [(d, c, lat, 0.0, "2025-01-01", "2025-12-31", "temperature_2m_mean,sunshine_duration", "Europe/Paris")
         for d, c, lat in [("01", "bad", 1.0), ("02", "slow", 2.0), ("03", "empty", 3.0), ("04", "good", 4.0),
                           ("05", "broken", 5.0)]],
        "departement string, code_insee string, latitude double, longitude double, start_date string, "
        "end_date string, daily string, timezone string")
    landed = fetch_with_retry(reqs, transport=FlakyArchive(), run_id="test", pause_s=0, retry_pause_s=0,
                              partitions=2).cache()
    attempts = {r.code_insee: r.n for r in landed.groupBy("code_insee").agg(F.count("*").alias("n")).collect()}
    assert attempts == {"bad": 3, "slow": 2, "empty": 2, "good": 1, "broken": 2}
    assert landed.select("fetch_id").distinct().count() == 10
    broken = landed.filter("code_insee = 'broken' AND attempt = 1").first()
    assert broken.body is None and broken.raw_body.startswith('{"daily"')
    assert landed.filter("raw_body IS NOT NULL").count() == 1
    verdicts = {(r.code_insee, r.valid) for r in validation_report(landed).collect()}
    assert ("good", True) in verdicts and ("bad", False) in verdicts and ("empty", True) in verdicts
    assert landed.filter("code_insee = 'good'").first().body.daily.temperature_2m_mean == [1.5, None]


def test_fetch_times_are_utc_whatever_the_session_zone(spark):
    import datetime
    reqs = spark.createDataFrame(
        [("04", "good", 4.0, 0.0, "2025-01-01", "2025-12-31", "temperature_2m_mean,sunshine_duration", "Europe/Paris")],
        "departement string, code_insee string, latitude double, longitude double, start_date string, "
        "end_date string, daily string, timezone string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        landed = fetch_with_retry(reqs, transport=FlakyArchive(), run_id="tz", pause_s=0, retry_pause_s=0,
                                  partitions=1)
        epoch = landed.selectExpr("unix_timestamp(fetched_at) AS s").first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    now = datetime.datetime.now(datetime.timezone.utc).timestamp()
    assert abs(epoch - now) < 600


def test_odd_answers_are_not_usable():
    daily = {"time": ["2025-01-01"], "temperature_2m_mean": [1.0], "sunshine_duration": [2.0]}
    assert answer_is_usable(json.dumps({"daily": daily}))
    odd = [None, "", "null", "[]", '{"daily": []}', json.dumps({"daily": daily | {"time": []}}),
           json.dumps({"daily": daily | {"sunshine_duration": None}}), json.dumps({"daily": daily | {"temperature_2m_mean": [None]}})]
    assert not any(map(answer_is_usable, odd))
